"""Four classifier families behind one interface, with CV, importance and persistence.

- ``logistic_regression``: MLlib multinomial logistic regression.  The
  objective sum(log loss) + 0.5 ||W||² (C = 1) is Spark's mean log loss
  plus regParam/2 ||W||² with regParam = 1 / n.  Equal input rows are
  collapsed into weights first, which leaves the loss unchanged.
- ``random_forest``: 100 bootstrap trees, Gini, sqrt of the features per
  split, no limit of depth, see ``raterlens.operators.forest``.  Tables with
  more than ``MOST_DISTINCT`` different rows go to MLlib's forest, whose trees
  end at a depth of 30.
- ``xgboost``: softmax boosting grown level by level (depth 6, rate 0.3,
  L2 1), see ``raterlens.operators.boosting``.
- ``lightgbm``: softmax boosting grown best leaf first (31 leaves, rate
  0.1, 20 rows per leaf).

Every family learns the same from equal rows as from one row with their
number, so training tables may be given in that form (``weight``).

Labels are mapped to dense indices of the classes seen in training, so a
model only ever predicts a class it was trained on.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.operators import boosting as bst
from raterlens.operators import forest as frs
from raterlens.operators.evaluation import classification_metrics, metrics_long
from raterlens.sources.stage_io import store

FAMILIES = ("logistic_regression", "random_forest", "xgboost", "lightgbm")
#: Different rows that a task can hold while it grows trees of a forest.
MOST_DISTINCT = 1_000_000


@dataclass
class FittedModel:
    family: str
    classes: list[int]
    feature_names: list[str]
    model: Any


def _class_index(label: str, classes: Sequence[int]) -> Column:
    idx = F.lit(None).cast("double")
    for i, c in enumerate(classes):
        idx = F.when(F.col(label) == c, F.lit(float(i))).otherwise(idx)
    return idx


def _class_of(index_col: str, classes: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(c)) for c in classes])[F.col(index_col).cast("int")]


def fit_model(
    family: str, train: DataFrame, feature_names: Sequence[str], features: str = "scaled",
    label: str = "cluster", seed: int = 42, weight: str | None = None,
) -> FittedModel:
    """One fitted model; a row counts ``weight`` times if that column is given."""
    return _fit_family(family, _distinct_rows({0: train}, features, label, weight), {0: list(feature_names)}, seed)[0]


def _distinct_rows(trains: dict, features: str, label: str, weight: str | None) -> DataFrame:
    """Stored rather than cached: a cached table keeps all shuffle partitions, however few its rows are."""
    rows = bst.distinct_rows(trains, features, label, weight)
    return store(rows, rows.sparkSession, "distinct_rows")


def _fit_family(family: str, rows: DataFrame, names: dict, seed: int = 42) -> dict:
    """A model per key of ``names``, from the distinct (fit, x, label, w) rows; ``fit`` is a key's position."""
    if family == "logistic_regression":
        return {key: _fit_logistic(rows.where(F.col("fit") == i), own) for i, (key, own) in enumerate(names.items())}
    if family == "random_forest":
        return _fit_forests(rows, names, seed)
    if family in ("xgboost", "lightgbm"):
        return _fit_boosted(family, rows, names)
    raise ValueError(f"unknown model family {family!r}")


def _fit_logistic(rows: DataFrame, names: list[str]) -> FittedModel:
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.sum("w").alias("n")).collect()}
    classes = sorted(sizes)
    data = rows.select(
        array_to_vector("x").alias("features"), _class_index("label", classes).alias("label"), F.col("w").cast("double").alias("_w")
    )
    lr = LogisticRegression(
        family="multinomial", regParam=1.0 / float(sum(sizes.values())), elasticNetParam=0.0, standardization=False,
        maxIter=1000, tol=1e-8, fitIntercept=True, weightCol="_w",
    )
    return FittedModel("logistic_regression", classes, names, lr.fit(data))


def _fit_boosted(family: str, rows: DataFrame, names: dict) -> dict:
    params = (lambda n: bst.depthwise_params()) if family == "xgboost" else bst.leafwise_params
    models = bst.fit_boosted_rows(rows, list(names), params)
    return {key: FittedModel(family, m.classes, list(names[key]), m) for key, m in models.items()}


def _fit_forests(rows: DataFrame, names: dict, seed: int) -> dict:
    keys = list(names)
    sizes = sorted(rows.groupBy("fit", "label").count().collect())
    classes = {i: [r["label"] for r in sizes if r["fit"] == i] for i in range(len(keys))}
    if max(sum(r["count"] for r in sizes if r["fit"] == i) for i in classes) <= MOST_DISTINCT:
        models = frs.fit_forests(rows, classes, dict(enumerate(keys)), seed=seed)
    else:
        each = rows.withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("w").cast("int"))))
        rf = RandomForestClassifier(
            numTrees=100, maxDepth=30, featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True,
            subsamplingRate=1.0, maxBins=256, minInstancesPerNode=1, seed=seed, cacheNodeIds=True,
        )
        models = {key: rf.fit(each.where(F.col("fit") == i).select(
            array_to_vector("x").alias("features"), _class_index("label", classes[i]).alias("label"))) for i, key in enumerate(keys)}
    return {key: FittedModel("random_forest", classes[i], list(names[key]), models[key]) for i, key in enumerate(keys)}


def fit_models(families: Sequence[str], trains: dict, names: dict, parallelism: int = 4, weight: str | None = None) -> dict[tuple, FittedModel]:
    """A model per (key of ``trains``, family); the tree models of a family are fitted together.

    All families learn from one stored table of distinct rows.  The many short
    jobs of the logistic regressions run while trees grow.
    """
    if not trains:
        return {}
    rows = _distinct_rows(trains, "scaled", "cluster", weight)
    trees = [(_fit_family, fam, rows, {key: names[key] for key in trains}) for fam in families if fam != "logistic_regression"]
    single = list(trains) if "logistic_regression" in families else []
    logistic = [(_fit_logistic, rows.where(F.col("fit") == i), list(names[key])) for i, key in enumerate(single)]
    fits = fit_all([*trees, *logistic], len(trees) + parallelism)
    fitted = {(key, m.family): m for together in fits[:len(trees)] for key, m in together.items()}
    fitted |= {(key, m.family): m for key, m in zip(single, fits[len(trees):], strict=True)}
    return {(key, fam): fitted[key, fam] for key in trains for fam in families}


def predict(fitted: FittedModel, df: DataFrame, keep: Sequence[str], features: str = "scaled") -> DataFrame:
    """``keep`` columns plus ``predicted`` (a training class)."""
    keep = list(keep)
    if isinstance(fitted.model, (bst.BoostedModel, frs.ForestModel)):
        return bst.predict_boosted(fitted.model, df, features, keep)
    data = df.select(*keep, array_to_vector(features).alias("features"))
    out = fitted.model.transform(data)
    return out.select(*keep, _class_of("prediction", fitted.classes).alias("predicted"))


def importances(fitted: FittedModel) -> list[tuple[str, float]]:
    """Native importance: forest impurity decrease, depthwise gain, leafwise split count,
    mean absolute coefficient for logistic regression."""
    if fitted.family == "logistic_regression":
        values = np.abs(fitted.model.coefficientMatrix.toArray()).mean(axis=0)
    elif fitted.family == "random_forest":
        own = fitted.model
        values = own.importance() if isinstance(own, frs.ForestModel) else own.featureImportances.toArray()
    elif fitted.family == "xgboost":
        values = fitted.model.importance("gain")
    else:
        values = fitted.model.importance("split")
    return [(n, float(v)) for n, v in zip(fitted.feature_names, values)]


def fit_all(jobs: Sequence[tuple], parallelism: int = 4) -> list:
    """Run independent fits, or other work on models, from driver threads; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda job: job[0](*job[1:]), jobs))


def cross_validate(
    rows: DataFrame, feature_names: dict[int, list[str]], out: str, families: Sequence[str] = FAMILIES,
    n_folds: int = 5, parallelism: int = 4,
) -> DataFrame:
    """Per (k, model, fold, metric): fit on the other folds, score the held-out fold.

    ``rows`` has distinct (k, fold, scaled, cluster) rows and how often each
    occurs, ``n``.  Without any k there is nothing to validate: the result is empty.
    """
    return score_folds(rows, fit_folds(rows, feature_names, families, n_folds, parallelism), out, parallelism)


def fit_folds(
    rows: DataFrame, feature_names: dict[int, list[str]], families: Sequence[str] = FAMILIES, n_folds: int = 5,
    parallelism: int = 4, whole: bool = False,
) -> dict[tuple[int, int | None, str], FittedModel]:
    """A model per (k, fold, family), fitted on the other folds.

    With ``whole`` there is also one fitted on all rows, its fold being None;
    fitted along with the others it takes little more time.
    """
    folds = [(k, f) for k in sorted(feature_names) for f in [*range(n_folds), *([None] if whole else [])]]
    trains = {(k, f): rows.filter((F.col("k") == k) & (F.lit(True) if f is None else F.col("fold") != f)) for k, f in folds}
    fitted = fit_models(families, trains, {(k, f): feature_names[k] for k, f in folds}, parallelism, "n")
    return {(k, f, fam): model for ((k, f), fam), model in fitted.items()}


def score_folds(rows: DataFrame, fitted: dict[tuple[int, int, str], FittedModel], out: str, parallelism: int = 4) -> DataFrame:
    """Per (k, model, fold, metric): the value of each model of ``fit_folds`` on the fold it has not seen.

    Each fold's predictions are written to their own folder under ``out``, so
    the metrics read a stored table instead of re-running 40 fits' plans, and
    a lost executor never refits a model.
    """
    spark = rows.sparkSession
    if not fitted:
        return spark.createDataFrame([], "k int, model string, fold int, metric string, value double")

    def score(k, f, fam):
        held = rows.filter((F.col("k") == k) & (F.col("fold") == f))
        pred = predict(fitted[k, f, fam], held, ["cluster", "n"])
        pred.select(F.col("cluster").alias("actual"), "predicted", "n").write.mode("overwrite").parquet(
            f"{out}/k={k}/model={fam}/fold={f}"
        )

    fit_all([(score, *key) for key in fitted], parallelism)
    stored = spark.read.schema("actual int, predicted int, n long, k int, model string, fold int").parquet(out)
    metrics = classification_metrics(stored, ["k", "model", "fold"], weight="n")
    return metrics_long(metrics, ["k", "model", "fold"])


# --- persistence ----------------------------------------------------------------


def save_model(spark: SparkSession, fitted: FittedModel, path: str) -> None:
    """Spark ML persistence for MLlib models; a Parquet table of trees or their nodes for the others."""
    meta = {"family": fitted.family, "classes": fitted.classes, "feature_names": fitted.feature_names}
    if fitted.family in ("xgboost", "lightgbm"):
        m = fitted.model
        meta.update({"edges": m.edges, "learning_rate": m.learning_rate, "n_features": m.n_features, "growth": m.growth})
        spark.createDataFrame(m.node_table(), bst.NODE).write.mode("overwrite").parquet(f"{path}/nodes")
    elif isinstance(fitted.model, frs.ForestModel):
        meta["n_features"] = fitted.model.n_features
        spark.createDataFrame(fitted.model.rows(), frs.TREE).write.mode("overwrite").parquet(f"{path}/trees")
    else:
        fitted.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(meta),)], "value string").write.mode("overwrite").text(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> FittedModel:
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    family = meta["family"]
    if family in ("xgboost", "lightgbm"):
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        model = bst.BoostedModel.from_node_table(
            nodes, meta["classes"], meta["edges"], meta["learning_rate"], meta["n_features"], meta["growth"]
        )
    elif family == "logistic_regression":
        model = LogisticRegressionModel.load(f"{path}/model")
    elif "n_features" in meta:
        trees = spark.read.schema(frs.TREE).parquet(f"{path}/trees").toPandas()
        model = frs.ForestModel(meta["classes"], meta["n_features"], trees)
    else:
        model = RandomForestClassificationModel.load(f"{path}/model")
    return FittedModel(family, meta["classes"], meta["feature_names"], model)


def save_scaler(spark: SparkSession, params: dict[int, list[tuple[float, float]]], path: str) -> None:
    rows = [(int(k), i, float(m), float(s)) for k, stats in params.items() for i, (m, s) in enumerate(stats)]
    spark.createDataFrame(rows, "k int, pos int, mean double, std double").write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> dict[int, list[tuple[float, float]]]:
    out: dict[int, list[tuple[float, float]]] = {}
    for r in sorted(spark.read.parquet(path).collect(), key=lambda r: (r["k"], r["pos"])):
        out.setdefault(r["k"], []).append((r["mean"], r["std"]))
    return out


def top_importances(fitted_by_key: dict[tuple[int, str], FittedModel], spark: SparkSession, top: int = 10) -> DataFrame:
    rows = []
    for (k, fam), fitted in fitted_by_key.items():
        for name, value in importances(fitted):
            rows.append((int(k), fam, name, max(0.0, float(value))))
    pdf = pd.DataFrame(rows, columns=["k", "model", "feature", "importance"])
    df = spark.createDataFrame(pdf, "k int, model string, feature string, importance double")
    from pyspark.sql import Window

    w = Window.partitionBy("k", "model").orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("*", F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= top)
