"""Classification metrics, confusion matrices and their display tables.

Everything is derived from one confusion-count aggregate per evaluation
group: (group..., actual, predicted, n).  That table has at most
classes² rows per group, so the per-class arithmetic after it is cheap
whatever the number of predictions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from raterlens.functions.shipping import ship_module

ship_module(__name__)

METRICS = (
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)

#: Metrics of display tables and their titles.
TITLES = {
    "accuracy": "Accuracy",
    "macro_precision": "Macro Precision",
    "macro_recall": "Macro Recall",
    "macro_f1": "Macro F1",
    "weighted_f1": "Weighted F1",
}


def confusion_counts(
    preds: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted", weight: str | None = None
) -> DataFrame:
    """Rows per actual and predicted class; a row counts ``weight`` times if that column is given."""
    return preds.groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("n")
    )


def _classes(conf: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        conf.select(*by, F.col("actual").alias("cls"))
        .unionByName(conf.select(*by, F.col("predicted").alias("cls")))
        .distinct()
    )


def confusion_matrix(preds: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Actual x predicted counts over every pair of the group's classes, zeros kept.

    The class grid of a group has classes² cells; it is built by an
    equi-join of the (small) class list with itself on the group keys.
    """
    conf = confusion_counts(preds, by, actual, predicted)
    classes = _classes(conf, by)
    grid = classes.select(*by, F.col("cls").alias("actual")).join(
        classes.select(*by, F.col("cls").alias("predicted")), list(by), "inner"
    )
    return grid.join(conf, [*by, "actual", "predicted"], "left").select(
        *by, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_metrics(
    preds: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted", weight: str | None = None
) -> DataFrame:
    """Accuracy and macro / weighted precision, recall and F1 per group; 0/0 counts as 0.

    Classes are the values occurring as actual or predicted in the group.
    """
    by = list(by)
    conf = confusion_counts(preds, by, actual, predicted, weight)
    act = conf.groupBy(*by, F.col("actual").alias("cls")).agg(F.sum("n").alias("support"))
    prd = conf.groupBy(*by, F.col("predicted").alias("cls")).agg(F.sum("n").alias("pred_n"))
    tp = conf.filter(F.col("actual") == F.col("predicted")).select(*by, F.col("actual").alias("cls"), F.col("n").alias("tp"))
    per_class = (
        _classes(conf, by)
        .join(act, [*by, "cls"], "left")
        .join(prd, [*by, "cls"], "left")
        .join(tp, [*by, "cls"], "left")
        .fillna(0, subset=["support", "pred_n", "tp"])
    )
    p = _ratio(F.col("tp"), F.col("pred_n"))
    r = _ratio(F.col("tp"), F.col("support"))
    per_class = per_class.select(*by, "support", "tp", p.alias("p"), r.alias("r"))
    per_class = per_class.withColumn(
        "f1", F.when(F.col("p") + F.col("r") == 0, F.lit(0.0)).otherwise(2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r")))
    )
    total = F.sum("support")
    return per_class.groupBy(*by).agg(
        total.cast("long").alias("n"),
        (F.sum("tp") / total).alias("accuracy"),
        F.avg("p").alias("macro_precision"),
        F.avg("r").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("p") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("weighted_f1"),
    )


def metrics_long(metrics: DataFrame, by: Sequence[str], names: Sequence[str] = METRICS) -> DataFrame:
    """Wide metric columns as (by..., metric, value) rows."""
    rows = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names]
    return metrics.select(*by, F.inline(F.array(*rows)))


def fold_summary(fold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Mean and population std over folds of each metric."""
    long = metrics_long(fold_metrics, [*by, "fold"])
    return long.groupBy(*by, "metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def holdout_pairs(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Predictions matched to truth on (k, item): (k, model, item, actual, predicted)."""
    t = truth.select("k", "comment_id", F.col("cluster").alias("actual"))
    p = predictions.select("k", "model", "comment_id", F.col("cluster").alias("predicted"))
    return p.join(t, ["k", "comment_id"], "inner").select("k", "model", "comment_id", "actual", "predicted")


def prediction_correctness(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    return holdout_pairs(truth, predictions).withColumn("correct", F.col("predicted") == F.col("actual"))


@F.pandas_udf(StringType())
def display_number(values: pd.Series) -> pd.Series:
    """Three decimals: the nearest thousandth to the exact binary value, a true tie to the even digit.

    Spark's own formats round the decimal text of a number instead.  Display
    tables have a row per model, so Python formats them.
    """
    return pd.Series([None if pd.isna(v) else f"{v:.3f}" for v in values], dtype=object)


def metrics_table(metrics: DataFrame) -> DataFrame:
    """Test metrics per (k, model) as three-decimal strings with a display name."""
    return metrics.select(
        "k", "model",
        F.initcap(F.regexp_replace("model", "_", " ")).alias("display_model"),
        *[display_number(c).alias(c) for c in TITLES],
    )


def comparison_table(document: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Per k and metric, each model's cross-validated 'mean ± std' beside its test value.

    ``document`` has the rows of a stored metrics document: (k, model, split,
    metric, value), where split 'cv' has ``<metric>_mean`` and ``<metric>_std``.
    ``models`` maps a model to the prefix of its two columns.
    """
    metric = F.regexp_replace("metric", "_(mean|std)$", "")
    shown = document.withColumn("shown", display_number("value"))

    def cell(model: str, split: str, ending: str) -> Column:
        return F.max(F.when((F.col("model") == model) & (F.col("split") == split) & F.col("metric").endswith(ending), F.col("shown")))

    cells = []
    for model, prefix in models.items():
        cells += [F.concat_ws(" ± ", cell(model, "cv", "_mean"), cell(model, "cv", "_std")).alias(f"{prefix}_cv"),
                  cell(model, "test", "").alias(f"{prefix}_test")]
    table = shown.groupBy("k", metric.alias("name")).agg(*cells)
    title = F.create_map(*[F.lit(x) for pair in TITLES.items() for x in pair])
    return table.where(F.col("name").isin(list(TITLES))).select("k", title[F.col("name")].alias("metric"), *[
        f"{prefix}_{split}" for prefix in models.values() for split in ("cv", "test")])


def compare_to_chance(metrics: DataFrame, truth: DataFrame) -> DataFrame:
    """Macro precision, recall and F1 against uniform chance 1/k and the majority share."""
    counts = truth.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("_c"))
    majority = counts.groupBy("k").agg((F.max("_c") / F.sum("_c")).alias("majority_share"))
    long = metrics_long(metrics, ["k", "model"], ("macro_precision", "macro_recall", "macro_f1"))
    chance = F.lit(1.0) / F.col("k")
    return long.join(majority, "k", "left").select(
        "k", "model", "metric", "value",
        chance.alias("chance"),
        (F.col("value") / chance - 1).alias("lift"),
        "majority_share",
    )
