"""Approximate nearest neighbours with a robust-pruned directed graph.

Each shard of the vectors gets its own graph.  Points enter in growing
batches: a greedy search over the graph so far proposes neighbours, and
relaxed distance pruning keeps edges that point in different directions.
Queries run a beam search over every shard; all steps work on a whole batch
of points at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlens.llm.vector_blocks import best_of, block_of, finite_vectors, matrix, meet
from raterlens.session import checkpoint_root

EXPANDED = 4
BATCH = 256


def _distances(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of ids; infinite for id -1."""
    gap = points[ids] - queries[:, None]
    return np.where(ids < 0, np.inf, np.einsum("qnd,qnd->qn", gap, gap))


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest ids found for each query, nearest first, with squared distances.

    Starts at point 0 and sees the first ``size`` points.  In every step each
    query expands its nearest few ids that have not been expanded.
    """
    rows = np.arange(len(queries))[:, None]
    ids = np.full((len(queries), beam), -1)
    ids[:, 0] = 0
    far = _distances(points, ids, queries)
    done = ids < 0
    seen = np.zeros((len(queries), size + 1), bool)  # the last column stands for id -1
    seen[:, [0, size]] = True
    while not done.all():
        order = np.argsort(done, axis=1, kind="stable")[:, :EXPANDED]
        nodes = np.where(done[rows, order], -1, ids[rows, order])
        done[rows, order] = True
        near = np.where(nodes[:, :, None] < 0, -1, graph[nodes]).reshape(len(queries), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        all_ids = np.hstack([ids, near])
        all_far = np.hstack([far, _distances(points, near, queries)])
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids, far = all_ids[rows, best], all_far[rows, best]
        done = np.hstack([done, near < 0])[rows, best]
    return ids, far


def robust_prune(points: np.ndarray, ids: np.ndarray, far: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` of each row's ids, nearest first.

    A kept neighbour removes every id that is nearer to it than to the row's
    own point, by the factor ``relax``.
    """
    rows = np.arange(len(ids))
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = ids[rows[:, None], order], far[rows[:, None], order]
    own = points[ids]
    norm = np.einsum("qnd,qnd->qn", own, own)
    between = norm[:, :, None] + norm[:, None] - 2 * own @ own.transpose(0, 2, 1)
    alive = ids >= 0
    kept = np.full((len(ids), degree), -1)
    for k in range(degree):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        kept[:, k] = np.where(some, ids[rows, first], -1)
        alive &= ~(some[:, None] & (relax * relax * between[rows, first] <= far))
        alive[rows, first] = False
    return kept


def build_graph(points: np.ndarray, degree: int, beam: int, relax: float) -> np.ndarray:
    """Out-edges of each point, -1 where there are fewer than ``degree``."""
    graph = np.full((len(points), degree), -1)
    size = 1
    while size < len(points):
        new = np.arange(size, min(len(points), size + min(size, BATCH)))
        ids, far = beam_search(points, graph, points[new], beam, size)
        graph[new] = robust_prune(points, ids, far, degree, relax)
        sources, targets = np.repeat(new, degree), graph[new].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        touched, first, count = np.unique(targets, return_index=True, return_counts=True)
        incoming = np.full((len(touched), int(count.max())), -1)
        incoming[np.repeat(np.arange(len(touched)), count), np.arange(len(targets)) - np.repeat(first, count)] = sources
        both = np.hstack([graph[touched], incoming])
        away = _distances(points, both, points[touched])
        near = np.argsort(away, axis=1, kind="stable")[:, :4 * degree]
        rows = np.arange(len(touched))[:, None]
        both, away = both[rows, near], away[rows, near]
        full = (both >= 0).sum(axis=1) > degree
        graph[touched[~full]] = np.sort(both[~full], axis=1)[:, ::-1][:, :degree]
        if full.any():
            graph[touched[full]] = robust_prune(points, both[full], away[full], degree, relax)
        size += len(new)
    return graph


def build_index(vectors: DataFrame, rows: int, degree: int = 24, beam: int = 48, relax: float = 1.2) -> DataFrame:
    """One row per shard: its distinct vectors, their graph, and the ids that share each vector."""
    def build(shard: pa.Table) -> pa.Table:
        ids = np.asarray(shard["vec_id"])
        order = np.argsort(ids)
        ids, all_points = ids[order], matrix(shard["embedding"], np.float32)[order]
        points, inverse = np.unique(all_points, axis=0, return_inverse=True)
        mixed = np.random.default_rng(0).permutation(len(points))
        place = np.empty(len(points), np.int64)
        place[mixed] = np.arange(len(points))
        points = points[mixed]
        graph = build_graph(points, degree, beam, relax)
        return pa.table({
            "shard": pa.array([shard["shard"][0].as_py()], pa.int32()),
            "width": pa.array([points.shape[1]], pa.int32()),
            "ids": pa.array([ids]), "owners": pa.array([place[inverse.ravel()]]),
            "points": pa.array([points.ravel()]), "edges": pa.array([graph.astype(np.int32).ravel()]),
        })

    return vectors.withColumn("shard", block_of(rows)).groupBy("shard").applyInArrow(
        build, "shard int, width int, ids array<long>, owners array<long>, points array<float>, edges array<int>")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, beam: int = 96) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest rows found for each query.

    Queries are the rows where ``is_query`` holds, candidates all rows but the
    query's own.  ``score`` is the Euclidean distance in double precision.
    Equal vectors share a point of the graph and are listed by id, however
    many there are.  Null, zero and non-finite vectors take no part.
    """
    checkpoint_root(vectors.sparkSession)
    usable = finite_vectors(vectors, nonzero=True).checkpoint()
    total = usable.count()
    queries = usable.where(is_query)
    index = build_index(usable, total).checkpoint()

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        for row in range(shard.num_rows if asked.num_rows else 0):
            width = max(shard["width"][row].as_py(), 1)
            ids, owners = (np.asarray(shard[c][row].values) for c in ("ids", "owners"))
            points = np.asarray(shard["points"][row].values).reshape(-1, width)
            graph = np.asarray(shard["edges"][row].values).reshape(len(points), -1).astype(np.int64)
            names, targets = np.asarray(asked["vec_id"]), matrix(asked["embedding"], np.float32, width)
            if targets.shape[1] > width:
                points = np.pad(points, ((0, 0), (0, targets.shape[1] - width)))
            by_owner = np.argsort(owners, kind="stable")
            first = np.searchsorted(owners[by_owner], np.arange(len(points) + 1))
            for i in range(0, len(names), BATCH):
                near, _ = beam_search(points, graph, targets[i:i + BATCH], max(beam, k + 1), len(points))
                for name, target, own in zip(names[i:i + BATCH], targets[i:i + BATCH], near, strict=True):
                    own = own[own >= 0]
                    exact = np.sqrt(((points[own].astype(float) - target.astype(float)) ** 2).sum(axis=1))
                    members = [by_owner[first[p]:first[p + 1]][:k + 1] for p in own]
                    scores = np.repeat(exact, [len(m) for m in members])
                    listed = ids[np.concatenate(members)]
                    other = listed != name
                    scores, listed = scores[other], listed[other]
                    best = np.lexsort((listed, scores))[:k]
                    found.append((np.full(len(best), name), listed[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 3
        return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64),
                         "score": columns[2].astype(float)})

    found = meet(index, total, queries, queries.count(), search, "query_id long, vec_id long, score double")
    return best_of(found, k, F.col("score"))
