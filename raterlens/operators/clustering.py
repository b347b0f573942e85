"""Group vectors, scaling, clustering quality and the k-means sweep.

Groups (communities) are summarised into fixed-length vectors of feature
statistics.  Only fixed-size summaries reach the driver: column means and
deviations for scaling, and ``k`` cluster centres per k-means fit.

Exact silhouette needs the mean distance from every point to every
cluster, which is quadratic in the number of points.  It is computed as a
blocked all-pairs job: points are hashed into blocks, every (left block,
right block) pair meets in one task of a cogroup, and that task reduces
its distance block to per-(point, cluster) sums with NumPy.  Only those
sums leave the task, never the pairs, and the work spreads over
``blocks²`` tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterlens.functions.shipping import ship_module
from raterlens.operators.features import FEATURE_COLUMNS, GROUP

ship_module(__name__)

STATS = ("mean", "std", "median", "min", "max")
#: Distances this close are a tie.
TIE = 1e-9


def vector_columns(cols: Sequence[str] = FEATURE_COLUMNS) -> list[str]:
    return [f"{c}_{s}" for c in cols for s in STATS]


def group_vectors(
    features: DataFrame,
    cols: Sequence[str] = FEATURE_COLUMNS,
    group: str = GROUP,
    median_accuracy: int | None = None,
) -> DataFrame:
    """Per group: mean, sample std, median, min and max of each feature, plus the row count.

    The exact median buffers one count per distinct value of the feature,
    so its memory follows the number of distinct values, not rows.  With
    ``median_accuracy`` the median is ``percentile_approx`` instead, whose
    rank error is at most ``rows / median_accuracy``.
    """
    aggs: list[Column] = []
    for c in cols:
        v = F.col(c).cast("double")
        median = (
            F.median(v)
            if median_accuracy is None
            else F.percentile_approx(v, 0.5, median_accuracy).cast("double")
        )
        aggs += [
            F.avg(v).alias(f"{c}_mean"),
            F.stddev_samp(v).alias(f"{c}_std"),
            median.alias(f"{c}_median"),
            F.min(v).alias(f"{c}_min"),
            F.max(v).alias(f"{c}_max"),
        ]
    aggs.append(F.count(F.lit(1)).alias("comment_count"))
    return features.filter(F.col(group).isNotNull()).groupBy(group).agg(*aggs)


def complete_vectors(vectors: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose vector columns are all non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return vectors.filter(cond)


def incomplete_groups(vectors: DataFrame, cols: Sequence[str], group: str = GROUP) -> DataFrame:
    """Groups with a null statistic (for example a one-item group's std)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | F.isnan(F.col(c))
    return vectors.filter(cond).select(group)


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std per column (std 0 for a constant column).

    A column is constant when its min equals its max; testing that instead
    of the computed std avoids dividing by a rounding residue.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"a_{c}"), F.stddev_pop(c).alias(f"s_{c}"),
                 F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        std = 0.0 if row[f"lo_{c}"] == row[f"hi_{c}"] else float(row[f"s_{c}"] or 0.0)
        out[c] = (float(row[f"a_{c}"]) if row[f"a_{c}"] is not None else 0.0, std)
    return out


def apply_standardizer(df: DataFrame, params: dict[str, tuple[float, float]], keep: Sequence[str]) -> DataFrame:
    """(x - mean) / std, or 0 for a constant column."""
    scaled = []
    for c, (mean, std) in params.items():
        if std == 0.0:
            scaled.append(F.lit(0.0).alias(c))
        else:
            scaled.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(c))
    return df.select(*keep, *scaled)


def standardize_vectors(vectors: DataFrame, cols: Sequence[str], group: str = GROUP) -> DataFrame:
    """Complete group vectors scaled to zero mean and unit population variance."""
    complete = complete_vectors(vectors, cols)
    return apply_standardizer(complete, fit_standardizer(complete, cols), [group])


def as_points(vectors: DataFrame, cols: Sequence[str], group: str = GROUP) -> DataFrame:
    """(pid, vec) rows: the group name and its vector as an array of doubles."""
    return vectors.select(F.col(group).alias("pid"), F.array(*[F.col(c).cast("double") for c in cols]).alias("vec"))


def _distance_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Per (k, left point, right cluster): sum of Euclidean distances and member count."""
    empty = pd.DataFrame({"k": pd.Series(dtype="int32"), "pid": pd.Series(dtype="object"),
                          "cluster": pd.Series(dtype="int32"), "dist_sum": pd.Series(dtype="float64"),
                          "n": pd.Series(dtype="int64")})
    if left.empty or right.empty:
        return empty
    lv = np.stack(left["vec"].to_numpy()).astype(np.float64)
    rv = np.stack(right["vec"].to_numpy()).astype(np.float64)
    dist = np.empty((lv.shape[0], rv.shape[0]))
    step = max(1, 4_000_000 // max(1, rv.shape[0] * rv.shape[1]))
    for start in range(0, lv.shape[0], step):
        diff = lv[start:start + step, None, :] - rv[None, :, :]
        dist[start:start + step] = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
    members = right[["ks", "clusters"]].reset_index(drop=True)
    ks = np.concatenate([np.asarray(a, dtype=np.int64) for a in members["ks"]]) if len(members) else np.array([])
    cl = np.concatenate([np.asarray(a, dtype=np.int64) for a in members["clusters"]]) if len(members) else np.array([])
    idx = np.repeat(np.arange(len(members)), [len(a) for a in members["ks"]])
    parts = []
    lpid = left["pid"].to_numpy()
    for k in np.unique(ks):
        sel = ks == k
        ridx, rcl = idx[sel], cl[sel]
        labels, inv = np.unique(rcl, return_inverse=True)
        onehot = np.zeros((rv.shape[0], len(labels)))
        onehot[ridx, inv] = 1.0
        sums = dist @ onehot
        counts = onehot.sum(axis=0).astype(np.int64)
        parts.append(pd.DataFrame({
            "k": np.int32(k),
            "pid": np.repeat(lpid, len(labels)),
            "cluster": np.tile(labels.astype(np.int32), len(lpid)),
            "dist_sum": sums.reshape(-1),
            "n": np.tile(counts, len(lpid)),
        }))
    return pd.concat(parts, ignore_index=True) if parts else empty


def cluster_distance_sums(
    left: DataFrame, right: DataFrame, assignments: DataFrame, block_rows: int = 2048
) -> DataFrame:
    """Sum of distances from each left point to the members of each cluster, for every k.

    ``left`` and ``right`` are (pid, vec) point tables; ``assignments`` is
    (k, pid, cluster) for the right points.  Result: (k, pid, cluster,
    dist_sum, n).
    """
    n_left = left.count()
    n_right = right.count()
    bl = max(1, math.ceil(n_left / block_rows))
    br = max(1, math.ceil(n_right / block_rows))
    memberships = assignments.groupBy("pid").agg(
        F.collect_list("k").alias("ks"), F.collect_list("cluster").alias("clusters")
    )
    # Fresh column identities on each side: left and right may be one table.
    lhs = left.select(
        F.col("pid").alias("pid"), F.col("vec").alias("vec"),
        F.pmod(F.xxhash64("pid"), F.lit(bl)).alias("lb"),
        F.explode(F.sequence(F.lit(0), F.lit(br - 1))).alias("rb"),
    )
    rhs = right.join(memberships, "pid", "inner").select(
        F.col("pid").alias("pid"), F.col("vec").alias("vec"), "ks", "clusters",
        F.explode(F.sequence(F.lit(0), F.lit(bl - 1))).alias("lb"),
        F.pmod(F.xxhash64("pid"), F.lit(br)).alias("rb"),
    )

    def per_block(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        return _distance_block(lpdf, rpdf)

    sums = lhs.groupBy("lb", "rb").cogroup(rhs.groupBy("lb", "rb")).applyInPandas(
        per_block, schema="k int, pid string, cluster int, dist_sum double, n long"
    )
    return sums.groupBy("k", "pid", "cluster").agg(
        F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n")
    )


def point_silhouettes(sums: DataFrame, assignments: DataFrame) -> DataFrame:
    """Silhouette of each assigned left point: (b - a) / max(a, b).

    a = mean distance to the other members of its cluster, b = smallest
    mean distance to another cluster.  0 for a point alone in its cluster
    or when a = b = 0; null when there is no other cluster.
    """
    own = assignments.select("k", "pid", F.col("cluster").alias("_own"))
    joined = sums.join(own, ["k", "pid"], "inner")
    per_point = joined.groupBy("k", "pid").agg(
        F.max(F.when(F.col("cluster") == F.col("_own"), F.col("dist_sum"))).alias("_own_sum"),
        F.max(F.when(F.col("cluster") == F.col("_own"), F.col("n"))).alias("_own_n"),
        F.min(F.when((F.col("cluster") != F.col("_own")) & (F.col("n") > 0), F.col("dist_sum") / F.col("n"))).alias("b"),
    )
    a = F.col("_own_sum") / (F.col("_own_n") - 1)
    s = (
        F.when(F.col("b").isNull(), F.lit(None).cast("double"))
        .when(F.col("_own_n") <= 1, F.lit(0.0))
        .when(F.greatest(a, F.col("b")) == 0, F.lit(0.0))
        .otherwise((F.col("b") - a) / F.greatest(a, F.col("b")))
    )
    return per_point.select("k", "pid", s.alias("silhouette"))


def silhouette_by_k(points: DataFrame, assignments: DataFrame) -> DataFrame:
    """Mean silhouette per k (null with fewer than two clusters) and the points scored.

    ``points`` is (pid, vec); ``assignments`` (k, pid, cluster).
    """
    assigned = assignments.join(points.select("pid"), "pid", "left_semi")
    sums = cluster_distance_sums(points, points, assigned)
    per_point = point_silhouettes(sums, assigned)
    return per_point.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("silhouette").alias("silhouette")
    )


def inertia_by_k(vectors: DataFrame, assignments: DataFrame, cols: Sequence[str], group: str = GROUP) -> DataFrame:
    """Per k: points, clusters and the sum of squared distances to own cluster mean.

    Per cluster that sum is ``count * Σ var_pop`` over the columns, so it is
    a plain grouped aggregate.
    """
    joined = assignments.join(vectors, group, "inner")
    per_cluster = joined.groupBy("k", "cluster").agg(
        F.count(F.lit(1)).alias("_n"), *[F.var_pop(c).alias(f"_v{i}") for i, c in enumerate(cols)]
    )
    within = F.lit(0.0)
    for i in range(len(cols)):
        within = within + F.col(f"_v{i}")
    return per_cluster.groupBy("k").agg(
        F.sum("_n").alias("n_groups"),
        F.count(F.lit(1)).alias("n_clusters"),
        F.sum(F.col("_n") * within).alias("inertia"),
    )


def clustering_scores(vectors: DataFrame, assignments: DataFrame, cols: Sequence[str], group: str = GROUP) -> DataFrame:
    """Inertia and silhouette of stored clusterings, by k."""
    assigned = assignments.select("k", group, "cluster").join(vectors.select(group), group, "left_semi")
    inertia = inertia_by_k(vectors, assigned, cols, group)
    sil = silhouette_by_k(as_points(vectors, cols, group), assigned.withColumnRenamed(group, "pid"))
    return inertia.join(sil.select("k", "silhouette"), "k", "left").select(
        F.col("k").cast("int").alias("k"),
        F.col("n_groups").cast("long").alias("n_groups"),
        F.col("n_clusters").cast("long").alias("n_clusters"),
        "inertia",
        F.when(F.col("n_clusters") < 2, F.lit(None).cast("double")).otherwise(F.col("silhouette")).alias("silhouette"),
    )


def best_k(scores: DataFrame, score_col: str) -> DataFrame:
    """The k with the highest non-null score; the smallest k wins ties."""
    return scores.filter(F.col(score_col).isNotNull()).orderBy(F.desc(score_col), F.asc("k")).limit(1).select("k", score_col)


def place_groups(vectors: DataFrame, assignments: DataFrame, cols: Sequence[str], group: str = GROUP) -> DataFrame:
    """The nearest cluster of every group that a clustering does not know: (k, group, cluster, distance).

    A cluster's centre is the mean vector of its assigned groups; the new
    groups do not move it.  Clusters without any vector have no centre, and a k
    without centres gives no rows.  Distances within ``TIE`` are equal; the
    smallest cluster then counts.  Vectors must be complete.
    """
    members = assignments.select("k", group, "cluster").join(vectors, group)
    centers = members.groupBy("k", "cluster").agg(F.array(*[F.avg(c) for c in cols]).alias("center"))
    # One row per k, as long as its clusters are many.
    per_k = centers.groupBy("k").agg(F.array_sort(F.collect_list(F.struct("cluster", "center"))).alias("centers"))
    # Every vector meets every k: members by their assignment, the others through the list of ks.
    ks = assignments.agg(F.array_sort(F.collect_set("k"))).first()[0]
    points = as_points(vectors, cols, group).select("pid", "vec", F.explode(F.array(*[F.lit(k) for k in ks]).cast("array<int>")).alias("k"))
    known = assignments.select("k", F.col(group).alias("pid"))

    def distance(center: Column) -> Column:
        squares = F.zip_with("vec", center["center"], lambda a, b: (a - b) * (a - b))
        return F.struct(F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)).alias("distance"), center["cluster"].alias("cluster"))

    far = points.join(known, ["k", "pid"], "left_anti").join(per_k, "k").select("k", "pid", F.transform("centers", distance).alias("far"))
    nearest = F.array_min(F.transform("far", lambda d: d["distance"]))
    best = far.withColumn("nearest", nearest).select(
        "k", F.col("pid").alias(group), F.element_at(F.filter("far", lambda d: d["distance"] <= F.col("nearest") + TIE), 1).alias("best"))
    return best.select("k", group, "best.cluster", "best.distance")


def clustering_agreement(first: DataFrame, second: DataFrame, group: str = GROUP) -> DataFrame:
    """Adjusted Rand index of two clusterings for each k of the first: (k, n_groups, agreement).

    Both are (k, group, cluster).  Only groups in both count.  1 means the same
    clusters, whatever their numbers; about 0 is what chance gives.  Null
    if chance alone explains everything, as with a single cluster on each side.
    """
    def pairs(n: str) -> Column:
        return F.sum(F.col(n) * (F.col(n) - 1) / 2)

    other = second.select("k", group, F.col("cluster").alias("other"))
    cells = first.select("k", group, "cluster").join(other, ["k", group], "left").groupBy("k", "cluster", "other").agg(F.count("other").alias("n"))
    same = cells.groupBy("k").agg(pairs("n").alias("both"), F.sum("n").alias("n_groups"))
    one = cells.groupBy("k", "cluster").agg(F.sum("n").alias("n")).groupBy("k").agg(pairs("n").alias("p"))
    two = cells.groupBy("k", "other").agg(F.sum("n").alias("n")).groupBy("k").agg(pairs("n").alias("q"))
    every = F.col("n_groups") * (F.col("n_groups") - 1) / 2
    p, q = F.col("p"), F.col("q")
    chance = F.try_divide(p * q, every)
    defined = (p + q > 0) & (p + q < 2 * every)
    return same.join(one, "k").join(two, "k").select(
        "k", "n_groups", F.when(defined, F.try_divide(F.col("both") - chance, (p + q) / 2 - chance)).alias("agreement"))


# --- k-means -----------------------------------------------------------------


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def _spread_start(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ start: each next centre is drawn by squared distance to the ones before."""
    centers = [sample[rng.integers(len(sample))]]
    while len(centers) < k:
        far = _distances(sample, np.array(centers)).min(axis=1)
        centers.append(sample[rng.choice(len(sample), p=far / far.sum())] if far.any() else sample[rng.integers(len(sample))])
    return np.array(centers)


def _lloyd_step(points: DataFrame, width: int, runs: dict[int, tuple[np.ndarray, np.ndarray]]) -> list:
    """One aggregate for all runs: size, sums, cost, moved points and farthest point of every cluster.

    ``runs`` maps a run to its previous and current centres.
    """
    shared = points.sparkSession.sparkContext.broadcast(runs)
    sums = [f"s{i}" for i in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([np.asarray(c, dtype=float) for c in batch.columns])
            rows = []
            for run, (before, now) in shared.value.items():
                far = _distances(x, now)
                own = far.argmin(axis=1)
                moved = own != _distances(x, before).argmin(axis=1)
                cost = far[np.arange(len(x)), own]
                for cluster in np.unique(own):
                    mine = own == cluster
                    top = int(np.where(mine, cost, -1).argmax())
                    rows.append((run, int(cluster), int(mine.sum()), float(cost[mine].sum()), int(moved[mine].sum()),
                                 float(cost[top]), x[top].tolist(), *x[mine].sum(axis=0).tolist()))
            names = ["run", "cluster", "n", "cost", "moved", "far", "point", *sums]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=pa.schema(
                [("run", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64()), ("cost", pa.float64()), ("moved", pa.int64()),
                 ("far", pa.float64()), ("point", pa.list_(pa.float64())), *[(c, pa.float64()) for c in sums]]))

    schema = "run int, cluster int, n long, cost double, moved long, far double, point array<double>, " + ", ".join(f"{c} double" for c in sums)
    return points.mapInArrow(partial, schema).groupBy("run", "cluster").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.sum("moved").alias("moved"),
        F.max(F.struct("far", "point")).alias("last"), *[F.sum(c).alias(c) for c in sums]).collect()


def _next_centers(rows: list, centers: np.ndarray) -> tuple[np.ndarray, bool]:
    """Cluster means; an empty cluster takes the farthest point of the others."""
    new = np.full_like(centers, np.nan)
    for r in rows:
        new[r["cluster"]] = [r[f"s{i}"] / r["n"] for i in range(centers.shape[1])]
    empty = np.flatnonzero(np.isnan(new[:, 0]))
    for cluster, r in zip(empty, sorted(rows, key=lambda r: -r["last"]["far"]), strict=False):
        new[cluster] = r["last"]["point"]
    still = np.isnan(new[:, 0])
    new[still] = centers[still]
    return new, bool(len(empty))


def kmeans(
    vectors: DataFrame, cols: Sequence[str], ks: Sequence[int], restarts: int = 10, seed: int = 42,
    group: str = GROUP, fill: float | None = None, start_rows: int = 10_000,
) -> DataFrame:
    """k-means for every k, the best of ``restarts`` settled runs by cost: (k, group, cluster).

    All runs advance together, with one aggregate over the vectors per step,
    until no point changes its cluster.  Starts are drawn from at most
    ``start_rows`` vectors, chosen by hash.  Clusters are numbered by their
    smallest member name.  Null components take the value ``fill``; without
    one they are an error, as are fewer distinct vectors than clusters.
    """
    data = vectors.select(group, *cols)
    if fill is not None:
        data = data.fillna(fill, subset=list(cols))
    else:
        bad = [r[0] for r in incomplete_groups(data, cols, group).orderBy(group).limit(5).collect()]
        if bad:
            raise ValueError(f"null statistics in {', '.join(map(str, bad))}: leave such rows out or give a fill value")
    data = data.persist()
    points = data.select(*[F.col(c).cast("double") for c in cols])
    distinct = points.distinct().limit(max(ks)).count()
    if distinct < max(ks):
        raise ValueError(f"{max(ks)} clusters need as many distinct vectors, found {distinct}")
    sample = np.array([list(r)[1:] for r in data.select(F.xxhash64(group), *[F.col(c).cast("double") for c in cols])
                       .orderBy(F.xxhash64(group)).limit(start_rows).collect()], dtype=float)
    size = {i: k for i, k in enumerate(k for k in ks for _ in range(restarts))}
    centers = {i: _spread_start(sample, k, np.random.default_rng(seed + i)) for i, k in size.items()}
    active = {i: (np.zeros_like(c), c) for i, c in centers.items()}
    cost = dict.fromkeys(size, np.inf)
    first = True
    while active:
        found: dict[int, list] = {}
        for row in _lloyd_step(points, len(cols), active):
            found.setdefault(row["run"], []).append(row)
        following = {}
        for i, rows in found.items():
            now, total = active[i][1], sum(r["cost"] for r in rows)
            new, reseeded = _next_centers(rows, now)
            settled = not first and not reseeded and (not any(r["moved"] for r in rows) or total >= cost[i])
            cost[i], centers[i] = total, now
            if not settled:
                following[i] = (now, new)
        active, first = following, False
    best = {k: centers[min((i for i in size if size[i] == k), key=lambda i: (cost[i], i))] for k in ks}
    assigned = _assign(data, group, cols, best)
    names = assigned.groupBy("k", "cluster").agg(F.min(group).alias("_first"))
    numbered = names.select("k", "cluster", (F.row_number().over(Window.partitionBy("k").orderBy("_first")) - 1).alias("_new"))
    return assigned.join(F.broadcast(numbered), ["k", "cluster"]).select("k", group, F.col("_new").cast("int").alias("cluster"))


def _assign(data: DataFrame, group: str, cols: Sequence[str], centers: dict[int, np.ndarray]) -> DataFrame:
    """The nearest centre of each vector for every k."""
    shared = data.sparkSession.sparkContext.broadcast(centers)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([np.asarray(c, dtype=float) for c in batch.columns[1:]])
            for k, own in shared.value.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k] * len(x), pa.int32()), batch.column(0), pa.array(_distances(x, own).argmin(axis=1), pa.int32())],
                    ["k", group, "cluster"])

    return data.select(group, *[F.col(c).cast("double") for c in cols]).mapInArrow(
        nearest, f"k int, `{group}` {dict(data.dtypes)[group]}, cluster int")
