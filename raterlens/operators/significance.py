"""Whether classifiers truly differ on the same items (McNemar's test)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAJORITY = "majority_class"
#: The test's statistic exceeds this by chance in 5% of cases.
FIVE_PERCENT = 3.841459


def majority_predictions(truth: DataFrame) -> DataFrame:
    """Predictions of the most common cluster of each k, the smallest on a tie, for every item."""
    counts = truth.groupBy("k", "cluster").agg(F.count("*").alias("n"))
    common = counts.groupBy("k").agg(F.min(F.struct(-F.col("n"), "cluster"))["cluster"].alias("common"))
    return truth.join(common, "k").select("k", F.lit(MAJORITY).alias("model"), "comment_id", F.col("common").alias("cluster"))


def compare_classifiers(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per k and pair of models, the items that only one of them got right, and the better model if the difference is significant.

    ``truth`` has (k, comment_id, cluster), ``predictions`` also the model; the
    largest cluster as a constant prediction joins in as a model of its own.
    Items are first counted by which models predicted them and were right.  So
    few patterns are paired, not the items.
    """
    everything = predictions.select("k", "model", "comment_id", "cluster").unionByName(majority_predictions(truth))
    actual = truth.select("k", "comment_id", F.col("cluster").alias("actual"))
    judged = everything.join(actual, ["k", "comment_id"]).select("k", "comment_id", "model", (F.col("cluster") == F.col("actual")).alias("right"))
    patterns = judged.groupBy("k", "comment_id").agg(F.array_sort(F.collect_list(F.struct("model", "right"))).alias("found"))
    counts = patterns.groupBy("k", "found").agg(F.count("*").alias("n"))
    pairs = counts.select("k", "n", "found", F.explode("found").alias("a")).select(
        "k", "n", "a", F.explode(F.filter("found", lambda b: b["model"] > F.col("a.model"))).alias("b"))

    def items(first: str, second: str):
        return F.sum(F.when(F.col(f"{first}.right") & ~F.col(f"{second}.right"), F.col("n")).otherwise(0))

    table = pairs.groupBy("k", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.sum("n").alias("n"), items("a", "b").alias("only_a"), items("b", "a").alias("only_b"))
    difference, either = F.col("only_a") - F.col("only_b"), F.col("only_a") + F.col("only_b")
    tested = table.withColumn("statistic", F.when(either == 0, 0.0).otherwise(difference * difference / either))
    better = F.when(F.col("statistic") > FIVE_PERCENT, F.when(difference > 0, F.col("model_a")).otherwise(F.col("model_b")))
    return tested.withColumn("better", better)
