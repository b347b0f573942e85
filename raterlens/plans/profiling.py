"""Profiling jobs over the raw annotation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.functions.labels import n_labels
from raterlens.functions.text import word_len
from raterlens.operators import profiling as prof
from raterlens.operators.features import FEATURE_COLUMNS
from raterlens.operators.features import multilabel_unclear as multilabel_unclear_op
from raterlens.operators.features import item_features as item_features_op
from raterlens.operators.features import item_groups as item_groups_op
from raterlens.sources.tables import TableSet


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column names of the raw table and of the item features."""
    tables = TableSet(spark, root)
    raw = tables.ratings(rename=False)
    features = item_features_op(tables.ratings(), tables.taxonomy())
    return prof.table_overview([("ratings", raw), ("item_features", features)])


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null or NaN) per column of the raw table, plus a total."""
    return prof.null_counts(TableSet(spark, root).ratings(rename=False))


def describe_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of text lengths, labels per row and raters per item."""
    tables = TableSet(spark, root)
    return prof.describe_annotations(tables.ratings(), tables.taxonomy())


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of words per row's text in 50 equal-width bins."""
    ann = TableSet(spark, root).ratings()
    values = ann.filter(F.col("text").isNotNull()).select(word_len(F.col("text")).alias("value"))
    return prof.histogram(values, 50)


def label_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of labels chosen per row in 10 equal-width bins."""
    tables = TableSet(spark, root)
    values = tables.ratings().select(n_labels(tables.taxonomy().labels).alias("value"))
    return prof.histogram(values, 10)


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """The five texts repeated on the most rows."""
    return prof.duplicate_texts(TableSet(spark, root).ratings())


def label_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Votes per label, ranked, with the ten most chosen emotions marked."""
    tables = TableSet(spark, root)
    return prof.label_frequency(tables.ratings(), tables.taxonomy())


def labels_per_annotation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows per count of chosen emotions."""
    tables = TableSet(spark, root)
    rows = tables.ratings().select(n_labels(tables.taxonomy().labels).alias("n_labels"))
    return prof.value_counts(rows, "n_labels")


def unclear_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows per value of the unclear flag, null included."""
    return prof.value_counts(TableSet(spark, root).ratings(), "example_very_unclear")


def raters_per_item(spark: SparkSession, root: str) -> DataFrame:
    """Number of items per count of distinct raters."""
    return prof.raters_per_item(TableSet(spark, root).ratings())


def unclear_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of rows flagged very unclear."""
    return prof.unclear_rate(TableSet(spark, root).ratings())


def top_groups(spark: SparkSession, root: str) -> DataFrame:
    """The 15 groups with the most distinct items."""
    return prof.top_groups(TableSet(spark, root).ratings())


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct keys for the keys of the main tables."""
    tables = TableSet(spark, root)
    ann = tables.ratings()
    features = item_features_op(ann, tables.taxonomy())
    return prof.key_uniqueness([
        ("ratings.id", ann, ["comment_id"]),
        ("ratings.id_rater", ann, ["comment_id", "rater_id"]),
        ("item_features.comment_id", features, ["comment_id"]),
        ("item_groups.comment_id", item_groups_op(ann), ["comment_id"]),
        ("group_clusters.k_subreddit", tables.group_clusters(), ["k", "subreddit"]),
    ])


def annotation_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile: rows, items, raters, groups, rows per item, unclear share, neutral and empty rows."""
    tables = TableSet(spark, root)
    return prof.annotation_summary(tables.ratings(), tables.taxonomy())


def ratings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the raw table's known defects, one row per check."""
    tables = TableSet(spark, root)
    assigned = tables.group_clusters().filter(F.col("k") == 4)
    return prof.quality_report(tables.ratings(), assigned, tables.taxonomy())


def item_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of each item feature, every item counted once."""
    tables = TableSet(spark, root)
    features = item_features_op(tables.ratings(), tables.taxonomy())
    return prof.feature_summary(features.dropDuplicates(["comment_id"]), FEATURE_COLUMNS)


def label_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of items per count of distinct emotions that their raters chose."""
    tables = TableSet(spark, root)
    counts = multilabel_unclear_op(tables.ratings(), tables.taxonomy())
    return counts.groupBy(F.col("multi_label_count").cast("long").alias("multi_label_count")).agg(F.count("*").alias("n_items"))
