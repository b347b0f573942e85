"""Jobs on how raters agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raterlens.operators import raters as rat
from raterlens.sources.tables import TableSet


def emotion_agreement(spark: SparkSession, root: str) -> DataFrame:
    """For each emotion, how far raters agree on it beyond chance."""
    tables = TableSet(spark, root)
    return rat.emotion_agreement(tables.ratings(), tables.taxonomy())


def rater_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each rater's workload, habits and agreement with others, to find unusual raters."""
    tables = TableSet(spark, root)
    return rat.rater_profiles(tables.ratings(), tables.taxonomy())


def emotion_confusions(spark: SparkSession, root: str) -> DataFrame:
    """Which emotions raters of the same item choose instead of each other."""
    tables = TableSet(spark, root)
    return rat.emotion_confusions(tables.ratings(), tables.taxonomy())
