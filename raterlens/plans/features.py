"""Phase one jobs: item features from the raw annotation table.

Each function takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.functions.labels import n_labels, select_labels
from raterlens.functions.text import char_len, word_len
from raterlens.operators import features as feat
from raterlens.sources.stage_io import store
from raterlens.sources.tables import TableSet
from raterlens.taxonomy import META_COLUMNS


def load(spark: SparkSession, root: str):
    tables = TableSet(spark, root)
    return tables, tables.ratings(), tables.taxonomy()


def item_features_table(spark: SparkSession, root: str) -> DataFrame:
    """Item features, computed lazily (no stage write)."""
    _, ann, tax = load(spark, root)
    return feat.item_features(ann, tax)


def item_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Item features per (comment_id, subreddit), written as a stage table."""
    return store(item_features_table(spark, root), spark, "item_features", out_dir)


def feature_integration(spark: SparkSession, root: str) -> DataFrame:
    """Item features built from three separately stored per-item tables.

    Entropy, count and disagreement tables are written on their own, then
    full-outer-joined on the item and given their groups by a left join.
    """
    _, ann, tax = load(spark, root)
    entropy = store(feat.entropy_valence(ann, tax), spark, "entropy")
    counts = store(feat.multilabel_unclear(ann, tax), spark, "label_count")
    disagreement = store(feat.disagreement_scores(ann, tax), spark, "disagreement")
    merged = feat.merge_features(entropy, counts, disagreement, feat.item_groups(ann))
    return store(merged, spark, "integrated_features")


def multilabel_unclear(spark: SparkSession, root: str) -> DataFrame:
    """Per item: labels chosen by any row, whether any row is flagged unclear, and the flagged share."""
    _, ann, tax = load(spark, root)
    return feat.multilabel_unclear(ann, tax)


def entropy_valence(spark: SparkSession, root: str) -> DataFrame:
    """Per item: entropy of the chosen-label set and of its spread over the valence buckets."""
    _, ann, tax = load(spark, root)
    return feat.entropy_valence(ann, tax)


def disagreement_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per item: share of the labels chosen by some but not all of its rows."""
    _, ann, tax = load(spark, root)
    return feat.disagreement_scores(ann, tax)


def label_union(spark: SparkSession, root: str) -> DataFrame:
    """Per item and label: 1 when any of the item's rows chose the label."""
    _, ann, tax = load(spark, root)
    return feat.label_union(ann, tax)


def label_intersection(spark: SparkSession, root: str) -> DataFrame:
    """Per item and label: 1 when every one of the item's rows chose the label."""
    _, ann, tax = load(spark, root)
    return feat.label_intersection(ann, tax)


def read_annotations(spark: SparkSession, root: str) -> DataFrame:
    """The raw table as declared, ``id`` renamed ``comment_id``."""
    return TableSet(spark, root).ratings()


def label_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Item, rater and the emotion indicators (null as 0), found by excluding metadata."""
    tables, ann, tax = load(spark, root)
    labels = select_labels(ann.columns, exclude=META_COLUMNS + (tax.neutral,))
    return ann.select(
        "comment_id",
        "rater_id",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in labels],
    )


def labels_per_annotation(spark: SparkSession, root: str) -> DataFrame:
    """Per annotation row: how many emotion labels the rater chose."""
    _, ann, tax = load(spark, root)
    return ann.select("comment_id", "rater_id", n_labels(tax.labels).alias("n_labels"))


def text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Character and word lengths of each distinct (item, text) pair."""
    ann = TableSet(spark, root).ratings()
    pairs = ann.select("comment_id", "text").distinct()
    return pairs.select(
        "comment_id", "text", char_len(F.col("text")).alias("char_len"),
        word_len(F.col("text")).alias("word_len"),
    )


def item_groups(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (item, group) pairs of the annotation table."""
    return feat.item_groups(TableSet(spark, root).ratings())


def flags_as_integers(spark: SparkSession, root: str) -> DataFrame:
    """Item features with the unclear flag as 0/1 for numeric aggregation."""
    return feat.flags_as_integers(item_features_table(spark, root))
