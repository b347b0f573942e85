"""Metrics and confusion matrix on a small made-up prediction set."""

import pytest
from pyspark.sql import functions as F

from raterlens.operators import evaluation as ev


@pytest.fixture(scope="module")
def preds(spark):
    actual = [0, 0, 0, 1, 1, 2]
    predicted = [0, 0, 1, 1, 0, 0]
    return spark.createDataFrame([("m", a, p) for a, p in zip(actual, predicted)], "model string, actual int, predicted int")


def test_known_metrics(preds):
    m = ev.classification_metrics(preds, ["model"]).collect()[0]
    assert m["accuracy"] == pytest.approx(0.5)
    assert (m["macro_precision"], m["macro_recall"], m["macro_f1"]) == (
        pytest.approx(1 / 3), pytest.approx(0.3888889, abs=1e-7), pytest.approx(0.3571429, abs=1e-7))
    assert (m["weighted_precision"], m["weighted_f1"]) == (pytest.approx(0.4166667, abs=1e-7), pytest.approx(0.4523810, abs=1e-7))
    assert m["weighted_recall"] == pytest.approx(m["accuracy"])


def test_confusion_keeps_zero_cells(preds):
    cells = {(r["actual"], r["predicted"]): r["n"] for r in ev.confusion_matrix(preds, ["model"]).collect()}
    assert len(cells) == 9
    assert [cells[(0, p)] for p in range(3)] == [2, 1, 0]
    assert [cells[(2, p)] for p in range(3)] == [1, 0, 0]
    assert sum(cells.values()) == 6


def test_fold_summary_uses_population_std(spark):
    rows = [("m", f, a, p) for f, (a, p) in enumerate([(0, 0), (0, 1)]) for _ in range(2)]
    df = spark.createDataFrame(rows, "model string, fold int, actual int, predicted int")
    summary = {r["metric"]: r for r in ev.fold_summary(ev.classification_metrics(df, ["model", "fold"]), ["model"]).collect()}
    assert summary["accuracy"]["mean"] == pytest.approx(0.5)
    assert summary["accuracy"]["std"] == pytest.approx(0.5)


def test_display_table(spark):
    df = spark.createDataFrame([(3, "random_forest", 0, 0), (3, "random_forest", 1, 0)], "k int, model string, actual int, predicted int")
    row = ev.metrics_table(ev.classification_metrics(df, ["k", "model"])).collect()[0]
    assert row["display_model"] == "Random Forest"
    assert row["accuracy"] == "0.500" and row["macro_precision"] == "0.250"


def test_displayed_numbers_round_the_exact_binary_value(spark):
    values = {0.0625: "0.062", 0.1875: "0.188", 0.3665: "0.366", 0.0005: "0.001", 1.0: "1.000", None: None}
    df = spark.createDataFrame([(v,) for v in values], "value double")
    assert {r["value"]: r["shown"] for r in df.select("value", ev.display_number("value").alias("shown")).collect()} == values
