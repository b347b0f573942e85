"""Declared schemas and readers for the input tables.

Every reader declares its schema instead of inferring it, and checks the
file's own schema first so that a missing or mistyped column fails at once
rather than turning into silent nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from raterlens.taxonomy import EMOTIONS, NEUTRAL


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def _ratings_schema() -> T.StructType:
    fields = [
        T.StructField("text", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("rater_id", T.LongType()),
        T.StructField("example_very_unclear", T.BooleanType()),
    ]
    fields += [T.StructField(name, T.IntegerType()) for name in EMOTIONS + (NEUTRAL,)]
    return T.StructType(fields)


RATINGS_SCHEMA = _ratings_schema()

GROUP_CLUSTERS_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

EMOTION_BUCKETS_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("bucket", T.StringType()),
])

HOLDOUT_TRUTH_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

HOLDOUT_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])


def check_schema(actual: T.StructType, declared: T.StructType, path: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name!r}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name!r} is {found[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema, after checking its footer."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_annotations(
    spark: SparkSession, path: str, schema: T.StructType = RATINGS_SCHEMA, rename: bool = True
) -> DataFrame:
    """The rater-level annotation table, with ``id`` renamed ``comment_id``.

    One row per stored row: repeated rows are kept and values are unchanged.
    """
    df = read_parquet(spark, path, schema)
    return df.withColumnRenamed("id", "comment_id") if rename else df


class TableSet:
    """The input tables of one dataset, stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def ratings(self, rename: bool = True) -> DataFrame:
        return read_annotations(self.spark, self.path("ratings"), rename=rename)

    def group_clusters(self) -> DataFrame:
        return read_parquet(self.spark, self.path("group_clusters"), GROUP_CLUSTERS_SCHEMA)

    def emotion_buckets(self) -> DataFrame:
        return read_parquet(self.spark, self.path("emotion_buckets"), EMOTION_BUCKETS_SCHEMA)

    def holdout_truth(self) -> DataFrame:
        return read_parquet(self.spark, self.path("holdout_truth"), HOLDOUT_TRUTH_SCHEMA)

    def holdout_predictions(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("holdout_predictions"), HOLDOUT_PREDICTIONS_SCHEMA
        )

    def taxonomy(self):
        from raterlens.taxonomy import Taxonomy

        return Taxonomy.from_table(self.emotion_buckets())
