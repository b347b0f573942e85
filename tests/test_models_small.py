"""Classifier families, boosting and persistence on small learnable data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from raterlens.operators import models as mdl


@pytest.fixture(scope="module")
def learnable(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        c = i % 3
        x = [float(c + rng.normal(0, 0.35)), float(rng.integers(0, 4)), float((c == 2) + rng.normal(0, 0.3))]
        rows.append((f"i{i:04d}", "g", x, c, "train" if i < 480 else "test"))
    return spark.createDataFrame(rows, "comment_id string, subreddit string, scaled array<double>, cluster int, split string")


def _accuracy(pred):
    rows = pred.collect()
    return sum(r["predicted"] == r["cluster"] for r in rows) / len(rows)


@pytest.mark.parametrize("family", mdl.FAMILIES)
def test_family_beats_majority_and_reloads(spark, tmp_path, learnable, family):
    train = learnable.filter(F.col("split") == "train")
    test = learnable.filter(F.col("split") == "test")
    fitted = mdl.fit_model(family, train, ["a", "b", "c"])
    pred = mdl.predict(fitted, test, ["comment_id", "cluster"])
    assert _accuracy(pred) > 0.6
    mdl.save_model(spark, fitted, str(tmp_path / family))
    loaded = mdl.load_model(spark, str(tmp_path / family))
    again = mdl.predict(loaded, test, ["comment_id", "cluster"]).withColumnRenamed("predicted", "again")
    both = pred.join(again, ["comment_id", "cluster"])
    assert both.filter(F.col("predicted") != F.col("again")).count() == 0
    assert both.count() == test.count()
    assert all(v >= 0 for _, v in mdl.importances(fitted))


def _brute_force_first_split(x, y, c, n_classes, params):
    """Best first cut for class c over all values, from zero margins."""
    p = 1 / n_classes
    g, h = p - (y == c), np.full(len(y), params.hessian_factor * p * (1 - p))

    def score(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + params.reg_lambda)

    best = (-1.0, None, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= params.min_child_rows and min(h[left].sum(), h[~left].sum()) >= params.min_child_weight:
                best = max(best, (score(left) + score(~left) - score(left | ~left), f, cut), key=lambda b: b[0])
    return best


@pytest.mark.parametrize("family", mdl.FAMILIES)
def test_counted_rows_teach_the_same_as_repeated_ones(learnable, family):
    coarse = learnable.select("cluster", F.transform("scaled", lambda v: F.round(v)).alias("scaled"))
    counted = coarse.groupBy("scaled", "cluster").agg(F.count("*").alias("n")).withColumn("point", F.concat_ws(" ", "scaled"))
    assert counted.count() < coarse.count() / 3
    models = [mdl.fit_model(family, coarse, ["a", "b", "c"]), mdl.fit_model(family, counted, ["a", "b", "c"], weight="n")]
    first, second = ({(r["point"], r["predicted"]) for r in mdl.predict(m, counted, ["point"]).collect()} for m in models)
    assert first == second
    assert dict(mdl.importances(models[0])) == pytest.approx(dict(mdl.importances(models[1])))


def test_forest_of_very_many_rows(spark):
    """Billions of equal rows, and classes that alternate along one feature: more splits than one level each can make."""
    rows = [([float(i), 0.0], i % 2, 10 ** 9) for i in range(80)] + [([5.0, 0.0], 0, 10)]
    train = spark.createDataFrame(rows, "scaled array<double>, cluster int, n long")
    fitted = mdl.fit_model("random_forest", train, ["a", "b"], weight="n")
    assert _accuracy(mdl.predict(fitted, train.where("n > 10"), ["cluster"])) == 1
    assert dict(mdl.importances(fitted)) == pytest.approx({"a": 1, "b": 0})


def test_forest_of_many_different_rows(spark, tmp_path, learnable, monkeypatch):
    monkeypatch.setattr(mdl, "MOST_DISTINCT", 100)
    train, test = (learnable.filter(F.col("split") == part) for part in ("train", "test"))
    mdl.save_model(spark, mdl.fit_model("random_forest", train, ["a", "b", "c"]), str(tmp_path))
    assert _accuracy(mdl.predict(mdl.load_model(spark, str(tmp_path)), test, ["cluster"])) > 0.6


def test_forest_in_a_session_without_arrow(spark, tmp_path, learnable):
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        fitted = mdl.fit_model("random_forest", learnable, ["a", "b", "c"])
        mdl.save_model(spark, fitted, str(tmp_path))
        loaded = mdl.load_model(spark, str(tmp_path))
        assert _accuracy(mdl.predict(fitted, learnable, ["cluster"])) == _accuracy(mdl.predict(loaded, learnable, ["cluster"])) > 0.9
        assert mdl.importances(fitted) == mdl.importances(loaded)
    finally:
        spark.conf.set(setting, before)


def test_all_families_read_their_training_rows_once(spark, learnable):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for pdf in batches:
            read.add(len(pdf))
            yield pdf

    train = learnable.select("scaled", "cluster").mapInPandas(counted, "scaled array<double>, cluster int")
    fitted = mdl.fit_models(mdl.FAMILIES, {"all": train}, {"all": ["a", "b", "c"]})
    assert read.value == 600
    assert set(fitted) == {("all", family) for family in mdl.FAMILIES}
    assert all(_accuracy(mdl.predict(model, learnable, ["cluster"])) > 0.8 for model in fitted.values())
