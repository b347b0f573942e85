"""Jobs on the annotations themselves: cleaning, likely true emotions, and profiles of communities."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from raterlens.operators import cleaning
from raterlens.operators import communities as com
from raterlens.operators import truth as tru
from raterlens.session import stage_dir
from raterlens.sources.stage_io import store
from raterlens.sources.tables import TableSet

logger = logging.getLogger(__name__)


def clean_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The annotation dump as a clean table: one row per item and rater, one community per item.

    Written below ``out_dir``: ``clean``, and ``quarantine`` with the rows whose
    indicators are neither 0, 1 nor null.
    """
    tables = TableSet(spark, root)
    taxonomy = tables.taxonomy()
    out = out_dir or stage_dir(spark, "clean_ratings")
    usable, unusable = cleaning.split_usable(tables.ratings(rename=False), taxonomy)
    logger.info("%d rows in quarantine", store(unusable, spark, "quarantine", f"{out}/quarantine").count())
    return store(cleaning.clean_ratings(usable, taxonomy), spark, "clean", f"{out}/clean")


def estimate_true_emotions(spark: SparkSession, root: str) -> DataFrame:
    """How likely each item truly has each emotion, with reliable raters counting more."""
    tables = TableSet(spark, root)
    return tru.estimate_true_emotions(tables.ratings(), tables.taxonomy())


def community_emotions(spark: SparkSession, root: str) -> DataFrame:
    """Which emotions set each community apart from the others."""
    tables = TableSet(spark, root)
    return com.community_emotions(tables.ratings(), tables.taxonomy())
