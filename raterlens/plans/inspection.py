"""Inspection jobs: label strings, rater slots and the holdout lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raterlens.operators import inspection as insp
from raterlens.operators.features import item_features as item_features_op
from raterlens.operators.reports import attach_clusters as attach_op
from raterlens.sources.stage_io import read_csv_table, store, write_table
from raterlens.session import stage_dir
from raterlens.sources.tables import TableSet

HOLDOUT_KS = (3, 4)


def label_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per annotation row: the chosen label names joined into one readable string."""
    tables = TableSet(spark, root)
    return insp.label_strings(tables.ratings(), tables.taxonomy())


def annotator_slots(spark: SparkSession, root: str) -> DataFrame:
    """Per item: text and group of its first row and the first three raters' label strings."""
    tables = TableSet(spark, root)
    return insp.annotator_slots(tables.ratings(), tables.taxonomy())


def raters_agree(spark: SparkSession, root: str) -> DataFrame:
    """Per item: whether all rows, and whether the three rater slots, carry the same label set."""
    tables = TableSet(spark, root)
    return insp.raters_agree(tables.ratings(), tables.taxonomy())


def csv_stage_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rater slots written as header CSV and read back with the declared schema."""
    slots = annotator_slots(spark, root)
    path = out_dir or stage_dir(spark, "annotator_slots_csv")
    write_table(slots, path, fmt="csv")
    return read_csv_table(spark, path, slots.schema)


def holdout_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct holdout item ids of the k = 3 and k = 4 holdouts."""
    return insp.holdout_ids(TableSet(spark, root).holdout_truth(), HOLDOUT_KS)


def restrict_to_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Annotation rows of holdout items, the input of the text lookup."""
    tables = TableSet(spark, root)
    tax = tables.taxonomy()
    rows = insp.restrict_to_items(tables.ratings(), insp.holdout_ids(tables.holdout_truth(), HOLDOUT_KS))
    return rows.select(
        "comment_id", "rater_id", "text", "subreddit", "example_very_unclear", *tax.indicators
    )


def text_lookup_table(spark: SparkSession, root: str) -> DataFrame:
    tables = TableSet(spark, root)
    ids = insp.holdout_ids(tables.holdout_truth(), HOLDOUT_KS)
    return insp.annotator_slots(insp.restrict_to_items(tables.ratings(), ids), tables.taxonomy())


def text_lookup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Holdout items' text, group and three rater label strings, written for inspection."""
    return store(text_lookup_table(spark, root), spark, "text_lookup", out_dir)


def inspect_items(spark: SparkSession, root: str) -> DataFrame:
    """Caption of each holdout item: its id and the first 80 characters of its text."""
    return insp.inspect_items(text_lookup_table(spark, root))


def inference_view(spark: SparkSession, root: str) -> DataFrame:
    """Holdout items with features, true cluster, text, rater labels and each model's prediction side by side."""
    tables = TableSet(spark, root)
    ids = insp.holdout_ids(tables.holdout_truth(), HOLDOUT_KS)
    features = item_features_op(insp.restrict_to_items(tables.ratings(), ids), tables.taxonomy())
    labelled = attach_op(features, tables.group_clusters(), HOLDOUT_KS)
    return insp.inference_view(labelled, text_lookup_table(spark, root), tables.holdout_predictions())
