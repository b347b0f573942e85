"""Bounded blocks of vectors, and a set of queries that meets every block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: Queries that meet a block at once; every further part needs another copy of all blocks.
QUERY_ROWS = 1 << 16


def finite_vectors(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared.

    Rows whose id or vector is null, or that hold a null or non-finite
    component, take no part; neither do zero vectors with ``nonzero``.  Of
    rows with the same id the smallest vector counts.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    kept = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", usable))
    if nonzero:
        kept = kept.where(F.exists("embedding", lambda x: x != 0))
    return kept.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def blocks_for(rows: int, size: int = BLOCK_ROWS) -> int:
    return max(1, -(-rows // size))


def block_of(rows: int, size: int = BLOCK_ROWS) -> Column:
    """A block number that spreads ``rows`` ids over blocks of about ``size``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks_for(rows, size))).cast("int")


def matrix(column: pa.ChunkedArray, kind: type, width: int = 0) -> np.ndarray:
    """Vectors as rows of numbers; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(np.asarray(rows.offsets)) if len(rows) else np.zeros(0, np.int64)
    width = max(width, int(sizes.max(initial=0)))
    values = np.asarray(rows.flatten(), dtype=kind)
    if len(values) == len(rows) * width:
        return values.reshape(len(rows), width)
    filled = np.zeros((len(rows), width), kind)
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


def meet(blocks: DataFrame, rows: int, queries: DataFrame, query_rows: int,
         search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``search`` on every pair of a block (``rows`` rows by ``shard``) and a bounded part of the queries."""
    parts = blocks_for(query_rows, QUERY_ROWS)
    left = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = queries.withColumn("part", block_of(query_rows, QUERY_ROWS)).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks_for(rows) - 1))))
    return left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInArrow(search, schema)


def best_of(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The ``k`` best of each query over all blocks, ranked from 1, equal scores by smaller id."""
    window = Window.partitionBy("query_id").orderBy(order, "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
