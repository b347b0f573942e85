"""Exact top-k search by inner product, a term at a time.

A vector's components are sparse integer weights.  For every term a block of
queries adds its weights times the term's postings to a dense array of scores;
the best of each row are then partitioned off and merged over all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlens.llm.vector_blocks import best_of, block_of, finite_vectors, matrix, meet
from raterlens.session import checkpoint_root

QUERY_ROWS = 256


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of all rows for each query, summed term by term over the postings."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(min(queries.shape[1], rows.shape[1])):
        weights, values = queries[:, term], rows[:, term]
        asking, posted = np.flatnonzero(weights), np.flatnonzero(values)
        if 2 * len(asking) >= len(weights) and 2 * len(posted) >= len(values):
            scores += weights[:, None] * values
        elif len(asking) and len(posted):
            scores[np.ix_(asking, posted)] += weights[asking, None] * values[posted]
    return scores


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Positions of each row's ``k`` highest scores; equal scores go to the smaller id.

    ``ids`` is sorted and scores of ``numpy.iinfo(int64).min`` never count.
    """
    found = []
    for row in scores:
        least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else np.iinfo(np.int64).min
        kept = np.flatnonzero((row >= least) & (row != np.iinfo(np.int64).min))
        found.append(kept[np.lexsort((ids[kept], -row[kept]))][:k])
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` highest inner products.

    Components become ``floor(scale * x)``; scores are exact 64-bit integers.
    Queries are the rows where ``is_query`` holds, candidates all rows but the
    query's own.  Null, non-finite and repeated rows are treated as
    :func:`finite_vectors` says; a missing component is zero.  With fewer than
    ``k`` candidates all are returned.
    """
    checkpoint_root(vectors.sparkSession)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = finite_vectors(vectors).select("vec_id", scaled.alias("terms")).checkpoint()
    total = rows.count()
    queries = rows.where(is_query)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids = np.asarray(block["vec_id"])
        order = np.argsort(ids)
        ids, postings = ids[order], matrix(block["terms"], np.int64)[order]
        names, weights = np.asarray(asked["vec_id"]), matrix(asked["terms"], np.int64)
        found: list[tuple[np.ndarray, ...]] = []
        for i in range(0, len(names) if len(ids) else 0, QUERY_ROWS):
            scores = accumulate(weights[i:i + QUERY_ROWS], postings)
            own = names[i:i + QUERY_ROWS]
            scores[own[:, None] == ids] = np.iinfo(np.int64).min
            for name, row, best in zip(own, scores, top_rows(scores, ids, k), strict=True):
                found.append((np.full(len(best), name), ids[best], row[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = meet(rows.withColumn("shard", block_of(total)), total, queries, queries.count(), search,
                 "query_id long, vec_id long, score long")
    return best_of(found, k, F.desc("score"))

