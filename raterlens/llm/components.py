"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with.

    ``edges`` has two long columns, ``a`` and ``b``; nodes without an edge to
    another node are absent.  Each pass hangs every node's larger neighbours,
    then its smaller ones, on the smallest of them, which ends in stars after
    about a logarithmic number of passes.  Neighbour lists are only ever
    reduced to their minimum, so no hub gathers in one task.
    """
    checkpoint_root(edges.sparkSession)

    def hang(links: DataFrame, larger: bool) -> DataFrame:
        both = links if not larger else links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        joined = both.join(lowest, "a")
        if larger:
            moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")).union(
                lowest.select("a", "low"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = hang(hang(links, larger=True), larger=False).checkpoint()
