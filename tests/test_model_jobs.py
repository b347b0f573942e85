"""End-to-end invariants of the model jobs on the smallest tables."""

import pytest

from raterlens.plans import classification as cls
from raterlens.plans import models as mdl


@pytest.mark.parametrize("job", [mdl.logistic_regression, mdl.random_forest, mdl.boosted_trees_depthwise, mdl.boosted_trees_leafwise])
def test_holdout_accuracy_reaches_the_largest_class(spark, sf0001, job):
    keys = ["k", "comment_id", "subreddit"]
    inputs = cls.scaled_model_inputs(spark, sf0001).select(*keys, "split", "cluster").toPandas()
    found = job(spark, sf0001).toPandas().merge(inputs[inputs["split"] == "test"], on=keys)
    for k, test in found.groupby("k"):
        train = inputs[(inputs["k"] == k) & (inputs["split"] == "train")]
        largest = train["cluster"].value_counts().idxmax()
        assert len(test) == ((inputs["k"] == k) & (inputs["split"] == "test")).sum()
        assert (test["predicted"] == test["cluster"]).mean() >= (test["cluster"] == largest).mean() - 0.02


def test_cross_validation_metrics(spark, sf0001):
    rows = mdl.cross_validate(spark, sf0001).collect()
    assert len(rows) == 2 * 4 * 5 * 7
    by = {(r["k"], r["model"], r["fold"], r["metric"]): r["value"] for r in rows}
    for (k, model, fold, metric), value in by.items():
        assert 0.0 <= value <= 1.0
        if metric == "weighted_recall":
            assert value == pytest.approx(by[(k, model, fold, "accuracy")])


def test_feature_importance_ranks(spark, sf0001):
    rows = mdl.feature_importance(spark, sf0001).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["k"], r["model"]), []).append(r)
    assert len(groups) == 8
    for part in groups.values():
        part.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in part] == list(range(1, len(part) + 1))
        assert len(part) <= 10 and all(r["importance"] >= 0 for r in part)
        assert all((a["importance"], b["feature"]) >= (b["importance"], a["feature"]) for a, b in zip(part, part[1:]))


def test_reloaded_models_predict_the_same(spark, sf0001, capsys):
    found = mdl.model_persistence(spark, sf0001)
    found.explain()
    assert "Join" not in capsys.readouterr().out  # such joins of all models met in one task
    rows = found.collect()
    assert rows and all(r["predicted"] == r["reloaded_predicted"] for r in rows)
    assert {r["model"] for r in rows} == {"logistic_regression", "random_forest", "xgboost", "lightgbm"}


def test_experiment_and_its_comparison_table(spark, sf0001, tmp_path, monkeypatch):
    fits, fit_models = [], mdl.mdl.fit_models
    monkeypatch.setattr(mdl.mdl, "fit_models", lambda families, trains, *rest, **named: fits.append(len(trains)) or fit_models(families, trains, *rest, **named))
    table = mdl.model_comparison(spark, sf0001, str(tmp_path)).collect()
    assert fits == [2 * (5 + 1)]  # the folds' models and the final ones grow together
    document = {(r["k"], r["model"], r["split"], r["metric"]): r["value"]
                for r in cls.read_metrics_document(spark, str(tmp_path / "metrics")).collect()}
    titles = {"Accuracy": "accuracy", "Macro Precision": "macro_precision", "Macro Recall": "macro_recall", "Macro F1": "macro_f1",
              "Weighted F1": "weighted_f1"}
    assert sorted((r["k"], r["metric"]) for r in table) == sorted((k, title) for k in (3, 4) for title in titles)
    for row in table:
        for model, prefix in mdl.PREFIXES.items():
            name = titles[row["metric"]]
            mean, std = (document[row["k"], model, "cv", f"{name}_{part}"] for part in ("mean", "std"))
            assert row[f"{prefix}_cv"] == f"{mean:.3f} ± {std:.3f}"
            assert row[f"{prefix}_test"] == f"{document[row['k'], model, 'test', name]:.3f}"

    stored = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    truth = stored[stored["model"] == "truth"].drop(columns="model")
    for (k, model), predicted in stored[stored["model"] != "truth"].groupby(["k", "model"]):
        both = predicted.merge(truth, on=["k", "comment_id", "subreddit"])
        assert len(both) == (truth["k"] == k).sum()
        assert document[k, model, "test", "accuracy"] == pytest.approx((both["cluster_x"] == both["cluster_y"]).mean())
    counts = {(r["k"], r["split"]): r["n"] for r in spark.read.parquet(str(tmp_path / "class_counts")).groupBy("k", "split").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()}
    assert {k: n for (k, split), n in counts.items() if split == "test"} == dict(truth["k"].value_counts())
    assert all((tmp_path / "models" / f"k={k}" / model).exists() for k in (3, 4) for model in mdl.PREFIXES)


def test_study_from_raw_annotations(spark, sf0001, tmp_path):
    rows = mdl.community_prediction_study(spark, sf0001, str(tmp_path)).collect()
    values = {(r["k"], r["model"], r["split"], r["metric"]): r for r in rows}
    assert len(rows) == len(values) == 2 * 4 * 2 * 7
    for (k, model, split, metric), r in values.items():
        assert 0.0 <= r["value"] <= 1.0 and (r["std"] is None) == (split == "test")
        if metric == "accuracy":
            assert r["value"] == pytest.approx(values[k, model, split, "weighted_recall"]["value"])
    clusters = {(r["k"], r["subreddit"]): r["cluster"] for r in spark.read.parquet(f"{tmp_path}/communities/assignments").collect()}
    truth = spark.read.parquet(f"{tmp_path}/experiment/predictions").where("model = 'truth'").collect()
    assert truth and all(clusters[r["k"], r["subreddit"]] == r["cluster"] for r in truth)
