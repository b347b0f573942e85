"""Scoring from a coefficient table, with values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from raterlens.operators import coefficients as coef
from raterlens.operators.models import fit_model, predict

ITEMS = "comment_id string, subreddit string, predicted string, length double, flag boolean"


def test_hand_worked_scores(spark):
    # One feature with mean 2 and std 4, one that is only centred.
    three = coef.coefficient_table(spark, 3, [0, 2], ["length", "flag"], [(2.0, 4.0), (1.0, 0.0)], [[1.0, 0.0], [0.0, 3.0]], [0.5, 0.0])
    four = coef.coefficient_table(spark, 4, [1, 0], ["length"], [(0.0, 1.0)], [[1.0], [1.0 + 1e-12]], [0.0, 0.0])
    items = spark.createDataFrame([("a", None, "", 10.0, True), ("b", "g", "", 2.0, False), ("b", "g", "", 2.0, False)], ITEMS)
    table = three.union(four).repartition(3)
    found = {(r["k"], r["comment_id"]): r for r in coef.score_items(items, table, ["comment_id", "subreddit"]).collect()}
    assert coef.score_items(items, table, ["comment_id"]).count() == 6
    share = math.exp(2.5) / (math.exp(2.5) + 1)  # scores 0.5 + 8 / 4 and 3 * 0
    assert (found[3, "a"]["predicted"], found[3, "a"]["probability"]) == (0, pytest.approx(share))
    share = math.exp(0.5) / (math.exp(0.5) + math.exp(-3))
    assert (found[3, "b"]["predicted"], found[3, "b"]["probability"]) == (0, pytest.approx(share))
    assert (found[4, "a"]["predicted"], found[4, "a"]["probability"]) == (0, pytest.approx(0.5))  # a tie
    importance = {(r["k"], r["feature"]): r["importance"] for r in coef.coefficient_importance(table).collect()}
    assert importance == pytest.approx({(3, "length"): 0.5, (3, "flag"): 1.5, (4, "length"): 1.0})


def test_large_scores_and_an_empty_table(spark):
    table = coef.coefficient_table(spark, 3, [0, 1], ["length"], [(0.0, 1.0)], [[1.0], [-1.0]], [0.0, 0.0])
    items = spark.createDataFrame([("a", "g", "", 5000.0, True)], ITEMS)
    assert coef.score_items(items, table, ["comment_id"]).collect() == [(3, "a", 0, 1.0)]
    empty = coef.score_items(items, table.limit(0), ["comment_id"])
    assert empty.count() == 0 and empty.columns == ["k", "comment_id", "predicted", "probability"]


def test_exported_logistic_regression_predicts_the_same(spark):
    rows = spark.range(300).select(
        F.col("id").cast("string").alias("comment_id"), (F.rand(3) * 10).alias("x"), (F.rand(4) * 2).alias("y"))
    rows = rows.withColumn("cluster", F.when(F.col("x") > 6, 2).when(F.col("y") > 1, 1).otherwise(0)).checkpoint()
    scaler = [(5.0, 3.0), (1.0, 0.5)]
    train = rows.withColumn("scaled", F.array((F.col("x") - 5) / 3, (F.col("y") - 1) / 0.5))
    fitted = fit_model("logistic_regression", train, ["x", "y"])
    table = coef.logistic_coefficients(spark, 3, fitted, scaler)
    scored = {r["comment_id"]: r["predicted"] for r in coef.score_items(rows, table, ["comment_id"]).collect()}
    assert scored == {r["comment_id"]: r["predicted"] for r in predict(fitted, train, ["comment_id"]).collect()}
    assert set(scored.values()) == {0, 1, 2}
