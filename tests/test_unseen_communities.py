"""Stability of clusters, and prediction for communities that a model has not seen."""

from itertools import combinations

import numpy as np
import pytest

from raterlens.operators.clustering import clustering_agreement
from raterlens.operators.unseen import community_folds, predict_unseen
from raterlens.plans import clustering as clu
from raterlens.plans import models as mdl

ASSIGNED = "k int, subreddit string, cluster int"
ROWS = "k int, subreddit string, fold int, features array<double>, cluster int"


def by_pairs(a, b):
    """Adjusted Rand index by looking at every pair."""
    common = sorted(a.keys() & b.keys())
    every = list(combinations(common, 2))
    one, two = ([x[i] == x[j] for i, j in every] for x in (a, b))
    p, q, both = sum(one), sum(two), sum(x and y for x, y in zip(one, two, strict=True))
    if not every or p + q in (0, 2 * len(every)):
        return None
    chance = p * q / len(every)
    return (both - chance) / ((p + q) / 2 - chance)


def test_agreement_equals_a_look_at_every_pair(spark):
    rng = np.random.default_rng(5)
    first, second = {}, {}
    for k in (2, 3, 5):
        first[k] = {f"g{i}": int(rng.integers(k)) for i in range(30)}
        second[k] = {g: c if rng.random() < 0.7 else int(rng.integers(k)) for g, c in first[k].items() if rng.random() < 0.8} | {"new": 0}
    first[6], second[6] = {"a": 0, "b": 1}, {"a": 1, "b": 0}  # no pair together
    first[7], second[7] = {"a": 0, "b": 0}, {"a": 1, "b": 1}  # every pair together
    first[8], second[8] = {"a": 0}, {"b": 0}  # nothing in common
    frames = [spark.createDataFrame([(k, g, c) for k, own in side.items() for g, c in own.items()], ASSIGNED) for side in (first, second)]
    found = {r["k"]: r for r in clustering_agreement(*frames).collect()}
    assert found.keys() == first.keys()
    for k in first:
        assert found[k]["n_groups"] == len(first[k].keys() & second[k].keys())
        assert found[k]["agreement"] == pytest.approx(by_pairs(first[k], second[k]))


def test_stability_follows_from_the_written_assignments(spark, sf0001, tmp_path):
    found = clu.cluster_stability(spark, sf0001, str(tmp_path), ks=(2, 3, 4), restarts=2).collect()
    halves = [spark.read.parquet(f"{tmp_path}/assignments/half={i}").collect() for i in range(2)]
    items = spark.read.parquet(f"{tmp_path}/items").select("comment_id", "half").distinct()
    assert items.count() == items.select("comment_id").distinct().count()
    assert sorted(r["k"] for r in found) == [2, 3, 4]
    for r in found:
        a, b = ({x["subreddit"]: x["cluster"] for x in half if x["k"] == r["k"]} for half in halves)
        assert r["n_groups"] == len(a.keys() & b.keys())
        assert r["agreement"] == pytest.approx(by_pairs(a, b))


def test_folds_deal_communities_evenly(spark):
    rows = spark.createDataFrame([(3, f"g{i}", 0, [0.0], i % 4 // 2) for i in range(43)] * 2, ROWS)
    folds = community_folds(rows.drop("fold")).toPandas()
    assert sorted(folds["subreddit"]) == sorted(f"g{i}" for i in range(43))
    assert set(folds.groupby("fold").size()) == {8, 9}


def test_clear_communities_are_predicted_and_lone_ones_are_not(spark):
    rng = np.random.default_rng(1)
    rows = [(3, f"g{i}", i % 5, [float(i % 2) + rng.normal(0, 0.5)], i % 2 + 1) for i in range(40) for _ in range(5 + i)]
    rows += [(4, "lone", 2, [1.0], 0)] * 3
    found = {(r["k"], r["subreddit"]): r for r in predict_unseen(spark.createDataFrame(rows, ROWS)).collect()}
    assert len(found) == 41
    for i in range(40):
        r = found[3, f"g{i}"]
        assert (r["fold"], r["n_items"], r["actual"], r["predicted"]) == (i % 5, 5 + i, i % 2 + 1, i % 2 + 1)
    assert found[4, "lone"]["predicted"] is None


def test_unseen_communities_do_not_fall_behind_the_largest_cluster(spark, sf001):
    found = mdl.predict_unseen_communities(spark, sf001).toPandas()
    assert not found.duplicated(["k", "subreddit"]).any()
    for _, own in found.groupby("k"):
        sizes = own.groupby("fold").size()
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
        assert (own["predicted"] == own["actual"]).mean() >= own["actual"].value_counts(normalize=True).max() - 0.1
