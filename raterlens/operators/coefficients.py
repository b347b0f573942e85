"""Predict clusters from a table of linear model coefficients, without a fitted model object.

A coefficient table has a row per ``k``, ``cluster`` and ``feature`` with the
feature's ``mean`` and ``std`` (to scale it) and its ``coefficient``.  A row with
a null ``feature`` holds the cluster's intercept.  The table is as large as the
model, not the data: it becomes column expressions, so that scoring is one
projection over the items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.operators.models import FittedModel

COEFFICIENTS = "k int, cluster int, feature string, mean double, std double, coefficient double"
#: Scores this close are a tie.
TIE = 1e-9
MOST_COEFFICIENTS = 100_000


def coefficient_table(
    spark: SparkSession, k: int, clusters: Sequence[int], features: Sequence[str], scaler: Sequence[tuple[float, float]],
    coefficients: Sequence[Sequence[float]], intercepts: Sequence[float],
) -> DataFrame:
    """The table of one model: ``scaler`` has mean and std of each feature, ``coefficients`` a row per cluster."""
    rows = []
    for cluster, weights, intercept in zip(clusters, coefficients, intercepts, strict=True):
        rows.append((k, int(cluster), None, None, None, float(intercept)))
        rows += [(k, int(cluster), name, float(mean), float(std), float(weight))
                 for name, (mean, std), weight in zip(features, scaler, weights, strict=True)]
    return spark.createDataFrame(rows, COEFFICIENTS)


def logistic_coefficients(spark: SparkSession, k: int, fitted: FittedModel, scaler: Sequence[tuple[float, float]]) -> DataFrame:
    """The coefficient table of a fitted logistic regression."""
    weights, intercepts = fitted.model.coefficientMatrix.toArray(), fitted.model.interceptVector.toArray()
    return coefficient_table(spark, k, fitted.classes, fitted.feature_names, scaler, weights, intercepts)


def _scores(rows: list) -> dict[int, Column]:
    """Score of each cluster of one k as an expression over the feature columns."""
    scores: dict[int, Column] = {}
    for r in sorted(rows, key=lambda r: (r["cluster"], r["feature"] or "")):
        if r["feature"] is None:
            term = F.lit(r["coefficient"])
        else:
            centred = F.col(r["feature"]).cast("double") - F.lit(r["mean"])
            term = F.lit(r["coefficient"]) * (centred / F.lit(r["std"]) if r["std"] else centred)
        scores[r["cluster"]] = scores[r["cluster"]] + term if r["cluster"] in scores else term
    return scores


def score_items(features: DataFrame, coefficients: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``k``, the ``keep`` columns, ``predicted`` and ``probability`` for every row of ``features`` and every k.

    The cluster with the highest score is predicted, the smallest of those
    within ``TIE`` of it; its probability is its share of the exponentials of
    all scores.  A feature with a std of 0 is only centred.  A table without
    coefficients gives no rows.
    """
    rows = coefficients.limit(MOST_COEFFICIENTS + 1).collect()
    if len(rows) > MOST_COEFFICIENTS:
        raise ValueError(f"a model of more than {MOST_COEFFICIENTS} coefficients does not fit column expressions")
    by_k: dict[int, list] = {}
    for r in rows:
        by_k.setdefault(r["k"], []).append(r)
    per_k = []
    for k, own in sorted(by_k.items()):
        scored = [F.struct(F.lit(cluster).alias("cluster"), score.alias("score")) for cluster, score in sorted(_scores(own).items())]
        per_k.append(F.struct(F.lit(k).cast("int").alias("k"), F.array(*scored).alias("scores")))
    if not per_k:
        return features.select(F.lit(0).alias("k"), *keep, F.lit(0).alias("predicted"), F.lit(0.0).alias("probability")).limit(0)
    found = features.select(*keep, F.inline(F.array(*per_k))).withColumn("top", F.array_max(F.transform("scores", lambda s: s["score"])))
    best = F.element_at(F.filter("scores", lambda s: s["score"] >= F.col("top") - TIE), 1)
    total = F.aggregate("scores", F.lit(0.0), lambda t, s: t + F.exp(s["score"] - F.col("top")))
    return found.withColumn("best", best).select(
        "k", *keep, F.col("best.cluster").cast("int").alias("predicted"), (F.exp(F.col("best.score") - F.col("top")) / total).alias("probability"))


def coefficient_importance(coefficients: DataFrame) -> DataFrame:
    """Per k and feature, the mean absolute coefficient over the clusters."""
    return coefficients.where("feature is not null").groupBy("k", "feature").agg(F.avg(F.abs("coefficient")).alias("importance"))
