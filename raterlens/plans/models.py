"""Phase three jobs that fit models: per-family holdout predictions, CV, experiment."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.operators import evaluation as ev
from raterlens.operators import models as mdl
from raterlens.operators import sampling as smp
from raterlens.operators import unseen as uns
from raterlens.operators.features import GROUP, ITEM
from raterlens.plans.classification import (
    MODEL_KS,
    feature_matrix_table,
    labelled_with_cluster,
    read_metrics_document,
    write_metrics_document,
)
from raterlens.plans.clustering import segment_communities
from raterlens.session import stage_dir
from raterlens.sources.stage_io import store, write_table

logger = logging.getLogger(__name__)

KEYS = ["k", "comment_id", "subreddit"]
KEY_TYPES = "k int, comment_id string, subreddit string"
#: Prefix of each model family's columns in the comparison table.
PREFIXES = {"logistic_regression": "lr", "random_forest": "rf", "xgboost": "xgb", "lightgbm": "lgbm"}


class Prepared:
    """Labelled rows turned into model inputs: kept features, split, scaled, folds.

    All rows are dealt out once and written with their features, split and
    fold, so the many fits neither recompute the feature pipeline nor hold
    cached blocks.

    ``folds`` has the distinct (k, fold, scaled, cluster) train rows and how
    often each occurs, ``n``.  The models learn from these: item features take
    few different values, so this table hardly grows with the number of items.
    """

    def __init__(self, spark: SparkSession, labelled: DataFrame):
        self.kept = smp.kept_features(smp.constant_columns(labelled.select("k", *smp.MODEL_FEATURES)), MODEL_KS)
        matrix = smp.feature_matrix(labelled, self.kept).drop("feature_names")
        self.split = store(smp.split_with_folds(matrix), spark, "model_split")
        named = self.split.where(F.col(ITEM).isNotNull())
        self.scaler = smp.fit_scaler(named, F.col("split") == "train")
        self.scaled = named.withColumn("scaled", smp.scale_column(self.scaler))
        counted = self.scaled.where(F.col("split") == "train").groupBy("k", "fold", "scaled", "cluster").agg(F.count("*").alias("n"))
        self.folds = store(counted, spark, "model_folds")
        self.ks = sorted(r["k"] for r in self.folds.select("k").distinct().collect())

    def train(self, k: int) -> DataFrame:
        return self.scaled.filter((F.col("k") == k) & (F.col("split") == "train"))

    @cached_property
    def tested(self) -> DataFrame:
        """All test rows, stored on first use since every model predicts them."""
        return store(self.scaled.filter(F.col("split") == "test"), self.split.sparkSession, "model_tests")

    def test(self, k: int) -> DataFrame:
        return self.tested.filter(F.col("k") == k)

    def fit(self, families: Sequence[str]) -> dict[tuple[int, str], mdl.FittedModel]:
        """A model per k and family, fitted on all train rows."""
        return mdl.fit_models(families, {k: self.folds.filter(F.col("k") == k) for k in self.ks}, self.kept, weight="n")


def _prepare(spark: SparkSession, root: str) -> Prepared:
    """Inputs from the items labelled with the stored clusters."""
    return Prepared(spark, labelled_with_cluster(spark, root, MODEL_KS))


def _family_predictions(spark: SparkSession, root: str, family: str) -> DataFrame:
    prep = _prepare(spark, root)
    fitted = prep.fit([family])
    return _all_rows(spark, [mdl.predict(fitted[k, family], prep.test(k), KEYS) for k in prep.ks], f"{KEY_TYPES}, predicted int")


def _all_rows(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    """All parts together; an empty table if there was nothing to train on."""
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of multinomial logistic regression (C = 1), per k."""
    return _family_predictions(spark, root, "logistic_regression")


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of a 100-tree random forest, per k."""
    return _family_predictions(spark, root, "random_forest")


def boosted_trees_depthwise(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of level-wise softmax boosting, per k."""
    return _family_predictions(spark, root, "xgboost")


def boosted_trees_leafwise(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of best-leaf-first softmax boosting, per k."""
    return _family_predictions(spark, root, "lightgbm")


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold CV of the four families on the train split: (k, model, fold, metric, value)."""
    prep = _prepare(spark, root)
    kept = {k: prep.kept[k] for k in prep.ks}
    return mdl.cross_validate(prep.folds, kept, stage_dir(spark, "cv_predictions"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top-10 features by native importance for each family fitted on the train split."""
    prep = _prepare(spark, root)
    return mdl.top_importances(prep.fit(mdl.FAMILIES), spark).select("k", "model", "feature", "importance", "rank")


def model_persistence(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save scaler and models per k, load them back and predict the raw test rows again."""
    prep = _prepare(spark, root)
    fitted = prep.fit(mdl.FAMILIES)
    out = out_dir or stage_dir(spark, "models")
    mdl.save_scaler(spark, prep.scaler, f"{out}/scaler")
    mdl.fit_all([(mdl.save_model, spark, m, f"{out}/k={k}/{fam}") for (k, fam), m in fitted.items()])
    scaler = mdl.load_scaler(spark, f"{out}/scaler")
    # Both inputs stand on one row, so that the predictions need no join with each other.
    rows = prep.tested.select(*KEYS, "scaled", smp.scale_column(scaler).alias("rescaled"))
    parts = []
    for (k, fam), m in fitted.items():
        before = mdl.predict(m, rows.filter(F.col("k") == k), [*KEYS, "rescaled"]).withColumnRenamed("predicted", "before")
        after = mdl.predict(mdl.load_model(spark, f"{out}/k={k}/{fam}"), before, [*KEYS, "before"], "rescaled")
        parts.append(after.select("k", F.lit(fam).alias("model"), "comment_id", "subreddit", F.col("before").alias("predicted"),
                                  F.col("predicted").alias("reloaded_predicted")))
    return _all_rows(spark, parts, "k int, model string, comment_id string, subreddit string, predicted int, reloaded_predicted int")


def classification_experiment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per k: split, scale, cross-validate and refit four families, predict and store everything.

    Writes class counts, truth and predictions partitioned by k and model,
    the nested metric document per k, and the scaler and models; returns
    (k, model, split, metric, value, std) with CV means and test values.
    """
    return _experiment(spark, _prepare(spark, root), out_dir or stage_dir(spark, "experiment"))


def _experiment(spark: SparkSession, prep: Prepared, out: str) -> DataFrame:
    counts = store(smp.class_distribution(prep.split), spark, "class_counts", f"{out}/class_counts")
    for row in counts.orderBy("k", "split", "cluster").collect():
        logger.info("k = %d, %s: %d rows of cluster %d", row["k"], row["split"], row["n"], row["cluster"])
    kept = {k: prep.kept[k] for k in prep.ks}
    models = mdl.fit_folds(prep.folds, kept, whole=True)
    cv = mdl.score_folds(prep.folds, {key: m for key, m in models.items() if key[1] is not None}, f"{out}/cv_predictions")
    cv_summary = cv.groupBy("k", "model", "metric").agg(
        F.avg("value").alias("value"), F.stddev_pop("value").alias("std")
    ).select("k", "model", F.lit("cv").alias("split"), "metric", "value", "std")
    cv_summary = store(cv_summary, spark, "cv_metrics")  # like the test metrics below
    fitted = {(k, fam): m for (k, fold, fam), m in models.items() if fold is None}
    mdl.save_scaler(spark, prep.scaler, f"{out}/models/scaler")
    mdl.fit_all([(mdl.save_model, spark, m, f"{out}/models/k={k}/{fam}") for (k, fam), m in fitted.items()])
    preds = []
    for (k, fam), m in fitted.items():
        p = mdl.predict(m, prep.test(k), [*KEYS, "cluster"])
        preds.append(p.select("k", F.lit(fam).alias("model"), "comment_id", "subreddit", "cluster", "predicted"))
    pred_rows = _all_rows(spark, preds, f"{KEY_TYPES}, model string, cluster int, predicted int")
    stored = pred_rows.select("k", "model", "comment_id", "subreddit", F.col("predicted").alias("cluster"))
    truth = prep.tested.select("k", F.lit("truth").alias("model"), "comment_id", "subreddit", "cluster")
    write_table(stored.unionByName(truth), f"{out}/predictions", partition_by=["k", "model"])
    back = spark.read.schema("comment_id string, subreddit string, cluster int, k int, model string").parquet(
        f"{out}/predictions"
    )
    actual = back.filter(F.col("model") == "truth").select("k", "comment_id", "subreddit", F.col("cluster").alias("actual"))
    predicted = back.filter(F.col("model") != "truth").select(
        "k", "model", "comment_id", "subreddit", F.col("cluster").alias("predicted")
    )
    test_metrics = ev.classification_metrics(predicted.join(actual, KEYS, "inner"), ["k", "model"])
    test_long = ev.metrics_long(test_metrics, ["k", "model"]).select(
        "k", "model", F.lit("test").alias("split"), "metric", "value", F.lit(None).cast("double").alias("std")
    )
    test_long = store(test_long, spark, "test_metrics")  # a few rows that the document and the result share
    result = cv_summary.unionByName(test_long)
    doc = test_long.select("k", "model", "split", "metric", "value").unionByName(
        cv_summary.select("k", "model", "split", F.concat("metric", F.lit("_mean")).alias("metric"), "value")
    ).unionByName(
        cv_summary.select("k", "model", "split", F.concat("metric", F.lit("_std")).alias("metric"), F.col("std").alias("value"))
    )
    write_metrics_document(doc, f"{out}/metrics")
    return result


def model_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The experiment's result table: every model's cross-validated mean ± std beside its test value.

    Runs the experiment and shows the numbers of the metrics document that it wrote.
    """
    out = out_dir or stage_dir(spark, "experiment")
    classification_experiment(spark, root, out)
    return ev.comparison_table(read_metrics_document(spark, f"{out}/metrics"), PREFIXES)


def community_prediction_study(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole study from raw annotations alone, without stored clusters.

    Communities are clustered afresh, their items take their cluster for k = 3
    and 4, and the experiment runs on those items.  Items whose community has
    no cluster take no part.  Everything is written below ``out_dir``: what
    ``segment_communities`` writes under ``communities``, and what
    ``classification_experiment`` writes under ``experiment``.
    """
    out = out_dir or stage_dir(spark, "study")
    segmented = segment_communities(spark, root, f"{out}/communities")
    labelled = segmented.where(F.col("label").isin([f"k{k}" for k in MODEL_KS]) & F.col("cluster").isNotNull()).drop("label")
    return _experiment(spark, Prepared(spark, labelled), f"{out}/experiment")


def predict_unseen_communities(spark: SparkSession, root: str) -> DataFrame:
    """Each community's cluster, predicted from its items by a model that has seen none of them."""
    matrix = store(feature_matrix_table(spark, root), spark, "model_matrix")
    folds = store(uns.community_folds(matrix), spark, "community_folds")
    rows = store(matrix.join(folds, ["k", GROUP]).select("k", GROUP, "fold", "features", "cluster"), spark, "community_rows")
    return uns.predict_unseen(rows)
