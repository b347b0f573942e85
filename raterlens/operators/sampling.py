"""Model inputs: constant-column pruning, feature vectors, exact stratified splits.

Split and fold membership follow a reproducible hash order: ascending
``md5('<seed>:' || item)``, then item, then group.  A window partitioned by
class alone would put each class into one task, so ranks are computed
within (class, first three hex digits of the hash) - 4,096 buckets per class
in hash order - and offset by the sizes of the earlier buckets, taken from
a small count table.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterlens.operators.features import GROUP, ITEM

MODEL_FEATURES = (
    "emotional_entropy",
    "valence_mixing",
    "multi_label_count",
    "example_very_unclear",
    "annotator_disagreement_score",
)

# Columns that are never model inputs.
NOT_FEATURES = ("unclear_fraction", ITEM, GROUP, "cluster", "k")


def constant_columns(labelled: DataFrame, exclude: Sequence[str] = ("cluster", "k")) -> DataFrame:
    """Per k: columns with at most one distinct non-null value (all-null counts).

    Tested as min = max over non-null values, one aggregate for all columns.
    """
    cols = [c for c in labelled.columns if c not in exclude]
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("long") if dict(labelled.dtypes)[c] == "boolean" else F.col(c)
        aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    per_k = labelled.groupBy("k").agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            (F.col(f"_lo{i}").isNull() | (F.col(f"_lo{i}") == F.col(f"_hi{i}"))).alias("_const"),
        )
        for i, c in enumerate(cols)
    ]
    return per_k.select("k", F.inline(F.array(*rows))).filter("_const").select(
        F.col("k").cast("int").alias("k"), "column"
    )


def kept_features(constant: DataFrame, ks: Sequence[int], candidates: Sequence[str] = MODEL_FEATURES) -> dict[int, list[str]]:
    """Model features left per k once constant columns are removed (a small list per k)."""
    dropped: dict[int, set[str]] = {k: set() for k in ks}
    for r in constant.collect():
        dropped.setdefault(r["k"], set()).add(r["column"])
    return {k: [c for c in candidates if c not in dropped.get(k, set())] for k in ks}


def feature_matrix(labelled: DataFrame, kept: dict[int, list[str]]) -> DataFrame:
    """(k, item, group, features, feature_names, cluster) for labelled rows with a cluster."""
    features: Column | None = None
    names: Column | None = None
    for k, cols in kept.items():
        arr = F.array(*[F.col(c).cast("double") for c in cols]) if cols else F.array().cast("array<double>")
        nm = F.array(*[F.lit(c) for c in cols]) if cols else F.array().cast("array<string>")
        features = F.when(F.col("k") == k, arr) if features is None else features.when(F.col("k") == k, arr)
        names = F.when(F.col("k") == k, nm) if names is None else names.when(F.col("k") == k, nm)
    return labelled.filter(F.col("cluster").isNotNull() & F.col("k").isin(list(kept))).select(
        "k", ITEM, GROUP, features.alias("features"), names.alias("feature_names"), "cluster"
    )


def hash_key(seed: int = 42) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(ITEM)))


def _ranked_within(df: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Adds ``_rank`` (0-based) in hash order within ``by`` without one task per class."""
    keyed = df.withColumn("_h", hash_key(seed)).withColumn("_b", F.substring("_h", 1, 3))
    local = Window.partitionBy(*by, "_b").orderBy("_h", ITEM, F.col(GROUP).asc_nulls_last())
    keyed = keyed.withColumn("_local", F.row_number().over(local) - 1)
    sizes = keyed.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_b", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = keyed.join(F.broadcast(offsets), [*by, "_b"], "inner")
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_local")).drop("_h", "_b", "_local", "_offset")


def class_quotas(counts: DataFrame, train: float = 0.9) -> DataFrame:
    """Train rows per (k, class): floor of the share, remaining places by largest remainder.

    The share is applied as a fraction of whole numbers, so no rounding
    residue can move a row.
    """
    share = Fraction(train).limit_denominator(10_000)
    parts, of = share.numerator, share.denominator
    n_k = Window.partitionBy("k")
    by_rem = Window.partitionBy("k").orderBy(F.desc("_rem"), F.asc("cluster"))
    q = counts.select(
        "k", "cluster", "n",
        F.floor(F.col("n") * parts / of).cast("long").alias("_base"),
        ((F.col("n") * parts) % of).alias("_rem"),
    )
    q = q.withColumn("_total", F.floor(F.sum("n").over(n_k) * parts / of).cast("long"))
    q = q.withColumn("_left", F.col("_total") - F.sum("_base").over(n_k))
    q = q.withColumn("_pos", F.row_number().over(by_rem))
    return q.select("k", "cluster", (F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0)).alias("quota"))


def stratified_split(matrix: DataFrame, train: float = 0.9, seed: int = 42) -> DataFrame:
    """'train' / 'test' per row, keeping class proportions, in hash order."""
    return split_with_folds(matrix.select("k", ITEM, GROUP, "cluster"), train, seed=seed).drop("fold")


def split_with_folds(matrix: DataFrame, train: float = 0.9, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """All columns with each row's ``split``, and the ``fold`` of its train rows (null for test rows).

    The folds are those of ``stratified_folds``: train rows are the first of
    their class, so one ranking serves both and nothing is joined afterwards.
    """
    counts = matrix.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("n"))
    lower = Window.partitionBy("k").orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1)
    quotas = class_quotas(counts, train).withColumn("_class_offset", F.coalesce(F.sum("quota").over(lower), F.lit(0)))
    ranked = _ranked_within(matrix, ["k", "cluster"], seed).join(F.broadcast(quotas), ["k", "cluster"], "inner")
    trained = F.col("_rank") < F.col("quota")
    return ranked.select(
        *matrix.columns,
        F.when(trained, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.when(trained, (F.col("_class_offset") + F.col("_rank")) % n_folds).cast("int").alias("fold"),
    )


def stratified_folds(split: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..n-1 per train row: (rows of lower classes + rank in class) mod n."""
    rows = split.filter(F.col("split") == "train").select("k", ITEM, GROUP, "cluster")
    counts = rows.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("n"))
    lower = Window.partitionBy("k").orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("k", "cluster", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("_class_offset"))
    ranked = _ranked_within(rows, ["k", "cluster"], seed).join(F.broadcast(offsets), ["k", "cluster"], "inner")
    return ranked.select(
        "k", ITEM, GROUP, "cluster",
        ((F.col("_class_offset") + F.col("_rank")) % n_folds).cast("int").alias("fold"),
    )


def class_distribution(split: DataFrame) -> DataFrame:
    return split.groupBy("k", "split", "cluster").agg(F.count(F.lit(1)).alias("n"))


def fit_scaler(rows: DataFrame, fit_filter: Column | None = None) -> dict[int, list[tuple[float, float]]]:
    """Per k and feature position: mean and population std over the fitting rows.

    A position whose min equals its max has std 0.  The result is a few
    numbers per k: a fixed-size summary.
    """
    fit = rows if fit_filter is None else rows.filter(fit_filter)
    long = fit.select("k", F.posexplode("features").alias("pos", "x"))
    stats = long.groupBy("k", "pos").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).collect()
    out: dict[int, list[tuple[float, float]]] = {}
    for r in sorted(stats, key=lambda r: (r["k"], r["pos"])):
        std = 0.0 if r["lo"] == r["hi"] else float(r["std"])
        out.setdefault(r["k"], []).append((float(r["mean"]), std))
    return out


def scale_column(params: dict[int, list[tuple[float, float]]], col: str = "features") -> Column:
    """(x - mean) / std per position, or x - mean when std is 0, chosen by the row's k."""
    expr: Column | None = None
    for k, stats in params.items():
        arr = F.array(*[
            ((F.col(col)[i] - F.lit(m)) / F.lit(s)) if s != 0.0 else (F.col(col)[i] - F.lit(m))
            for i, (m, s) in enumerate(stats)
        ]) if stats else F.array().cast("array<double>")
        expr = F.when(F.col("k") == k, arr) if expr is None else expr.when(F.col("k") == k, arr)
    return expr if expr is not None else F.col(col)


def scaled_inputs(matrix: DataFrame, split: DataFrame) -> tuple[DataFrame, dict]:
    """Features standardised with train-only statistics, applied to train and test rows."""
    joined = matrix.join(split.select("k", ITEM, GROUP, "split"), ["k", ITEM, GROUP], "inner")
    params = fit_scaler(joined, F.col("split") == "train")
    return joined.select("k", ITEM, GROUP, "split", scale_column(params).alias("scaled"), "cluster"), params
