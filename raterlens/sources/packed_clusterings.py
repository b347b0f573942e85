"""Read clusterings stored with one packed list of labels per number of clusters.

Some tools store a k-means sweep as one record per k: the labels as text, such as
``[2, 0, 1]``, and the members' names in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED = "k int, cluster_labels string, names array<string>"


def unpack_clusterings(packed: DataFrame) -> DataFrame:
    """One row (``k``, ``subreddit``, ``cluster``) per name: labels and names are paired by position.

    A record whose text is not a list of whole numbers, or that has more or
    fewer labels than names, is an error.
    """
    labels = F.from_json("cluster_labels", "array<int>")
    named = packed.select("k", "names", labels.alias("labels"), "cluster_labels")
    whole = F.col("labels").isNotNull() & F.forall("labels", lambda label: label.isNotNull())
    equal = F.size("labels") == F.size("names")
    pairs = F.when(whole & equal, F.arrays_zip(F.col("names").alias("subreddit"), F.col("labels").alias("cluster")))
    pairs = pairs.when(whole, F.raise_error(F.format_string(
        "k = %d has %d cluster labels for %d names", "k", F.size("labels"), F.size("names"))))
    pairs = pairs.otherwise(F.raise_error(F.format_string("k = %d: no list of cluster numbers: %s", "k", F.substring("cluster_labels", 1, 80))))
    return named.select("k", F.inline(pairs).alias("subreddit", "cluster"))


def read_packed_clusterings(spark: SparkSession, path: str) -> DataFrame:
    """Clusterings of a Parquet table of packed records, as :func:`unpack_clusterings` returns them."""
    return unpack_clusterings(spark.read.schema(PACKED).parquet(path))
