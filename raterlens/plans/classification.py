"""Phase three jobs: model inputs, stored-prediction evaluation and result stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.operators import evaluation as ev
from raterlens.operators import sampling as smp
from raterlens.operators import significance as sig
from raterlens.operators.features import item_features as item_features_op
from raterlens.operators.reports import attach_clusters as attach_op
from raterlens.session import stage_dir
from raterlens.sources.stage_io import store, write_table
from raterlens.sources.tables import TableSet

MODEL_KS = (3, 4)


def labelled_with_cluster(spark: SparkSession, root: str, ks: Sequence[int] = MODEL_KS) -> DataFrame:
    """Labelled item rows (item features + stored cluster) that have a cluster.

    Stored as a stage table: the model-input jobs read it several times
    (constant columns, scaler statistics, the rows themselves).
    """
    tables = TableSet(spark, root)
    labelled = attach_op(item_features_op(tables.ratings(), tables.taxonomy()), tables.group_clusters(), ks)
    return store(labelled.filter(F.col("cluster").isNotNull()), spark, "labelled_items")


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per k: labelled-table columns with at most one distinct value, dropped before training."""
    return smp.constant_columns(labelled_with_cluster(spark, root))


def feature_matrix_table(spark: SparkSession, root: str, ks: Sequence[int] = MODEL_KS) -> DataFrame:
    labelled = labelled_with_cluster(spark, root, ks)
    kept = smp.kept_features(smp.constant_columns(labelled.select("k", *smp.MODEL_FEATURES)), ks)
    return smp.feature_matrix(labelled, kept)


def model_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model input per labelled item: the kept features as an array, their names and the target."""
    return feature_matrix_table(spark, root)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Class-proportional 90/10 train/test split in a reproducible hash order."""
    return smp.stratified_split(feature_matrix_table(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five class-balanced cross-validation folds of the train rows."""
    return smp.stratified_folds(stratified_split(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class counts in the train and test splits per k."""
    return smp.class_distribution(stratified_split(spark, root))


def scaled_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Model features standardised with train-only statistics."""
    matrix = feature_matrix_table(spark, root)
    split = store(smp.stratified_split(matrix), spark, "model_split")  # read for the scaler and for the rows
    scaled, _ = smp.scaled_inputs(matrix, split)
    return scaled


def _holdout(spark: SparkSession, root: str):
    tables = TableSet(spark, root)
    return tables.holdout_truth(), tables.holdout_predictions()


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro / weighted precision, recall and F1 of each stored model."""
    truth, preds = _holdout(spark, root)
    return ev.classification_metrics(ev.holdout_pairs(truth, preds), ["k", "model"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual x predicted counts per stored model and k, zero cells kept."""
    truth, preds = _holdout(spark, root)
    return ev.confusion_matrix(ev.holdout_pairs(truth, preds), ["k", "model"])


def metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics per model as three-decimal display strings."""
    return ev.metrics_table(holdout_metrics(spark, root))


def compare_to_chance(spark: SparkSession, root: str) -> DataFrame:
    """Macro precision, recall and F1 against uniform chance and the majority share."""
    truth, _ = _holdout(spark, root)
    return ev.compare_to_chance(holdout_metrics(spark, root), truth)


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Which stored models truly differ, and whether any beats guessing the largest cluster."""
    truth, preds = _holdout(spark, root)
    return sig.compare_classifiers(truth, preds)


def prediction_correctness(spark: SparkSession, root: str) -> DataFrame:
    """Each stored prediction flagged right or wrong."""
    truth, preds = _holdout(spark, root)
    return ev.prediction_correctness(truth, preds)


def write_predictions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Truth (as model 'truth') and every model's predictions in one table partitioned by k and model."""
    truth, preds = _holdout(spark, root)
    rows = preds.select("k", "model", "comment_id", "cluster").unionByName(
        truth.select("k", F.lit("truth").alias("model"), "comment_id", "cluster")
    )
    out = out_dir or stage_dir(spark, "predictions")
    write_table(rows, out, partition_by=["k", "model"])
    return read_predictions(spark, out)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("comment_id string, cluster int, k int, model string").parquet(path).select(
        "k", "model", "comment_id", "cluster"
    )


def write_metrics_document(metrics: DataFrame, path: str) -> None:
    """One nested JSON document per k: {model: {split: {metric: value}}}.

    ``metrics`` is long: (k, model, split, metric, value).  The document is
    assembled with map aggregates, so no row passes through the driver.
    """
    per_split = metrics.groupBy("k", "model", "split").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("_m")
    )
    per_model = per_split.groupBy("k", "model").agg(
        F.map_from_entries(F.collect_list(F.struct("split", "_m"))).alias("_s")
    )
    docs = per_model.groupBy("k").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("model", "_s")))).alias("value"))
    docs.write.mode("overwrite").partitionBy("k").text(path)


def read_metrics_document(spark: SparkSession, path: str) -> DataFrame:
    """Flatten stored metric documents back to (k, model, split, metric, value) rows."""
    docs = spark.read.schema("value string").text(path)
    k = F.col("k") if "k" in docs.columns else F.lit(None)  # a store without documents has no partitions
    parsed = docs.select(k.cast("int").alias("k"), F.from_json("value", "map<string, map<string, map<string, double>>>").alias("doc"))
    models = parsed.select("k", F.explode("doc").alias("model", "splits"))
    splits = models.select("k", "model", F.explode("splits").alias("split", "metrics"))
    return splits.select("k", "model", "split", F.explode("metrics").alias("metric", "value"))


def metrics_document_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Nested per-k metric documents written, read back and flattened."""
    metrics = ev.metrics_long(holdout_metrics(spark, root), ["k", "model"]).withColumn("split", F.lit("test"))
    out = out_dir or stage_dir(spark, "metrics_documents")
    write_metrics_document(metrics.select("k", "model", "split", "metric", "value"), out)
    return read_metrics_document(spark, out)
