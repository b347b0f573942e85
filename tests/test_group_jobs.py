"""Invariants of the group jobs that have no fixed output."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from raterlens.operators import clustering
from raterlens.operators.clustering import STATS
from raterlens.operators.features import FEATURE_COLUMNS
from raterlens.plans import clustering as clu
from raterlens.plans import features as feat


def test_approximate_medians_stay_within_one_percent_of_the_middle_rank(spark, sf001):
    approx = {r["subreddit"]: r for r in clu.group_vectors_approx(spark, sf001).collect()}
    exact = {r["subreddit"]: r for r in clu.group_vectors_table(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    values = {}
    for r in feat.item_features_table(spark, sf001).filter(F.col("subreddit").isNotNull()).collect():
        for c in FEATURE_COLUMNS:
            values.setdefault((r["subreddit"], c), []).append(float(r[c]))
    for group, row in approx.items():
        for c in FEATURE_COLUMNS:
            for s in STATS:
                if s != "median":
                    a, b = row[f"{c}_{s}"], exact[group][f"{c}_{s}"]
                    assert (a is None and b is None) or a == pytest.approx(b)
            xs = np.sort(values[(group, c)])
            n = len(xs)
            slack = max(1.0, 0.01 * n)
            ranks = np.nonzero(xs == row[f"{c}_median"])[0]
            middle = (n - 1) / 2
            assert len(ranks) and np.min(np.abs(ranks - middle)) <= slack


def test_kmeans_sweep_assignments(spark, sf0001):
    sweep = clu.kmeans_sweep(spark, sf0001, ks=range(2, 16), restarts=10).collect()
    scaled = {r["subreddit"]: np.array([r[c] for c in clu.VECTOR_COLUMNS])
              for r in clu.standardized_group_vectors(spark, sf0001).collect()}
    for k in range(2, 16):
        rows = [r for r in sweep if r["k"] == k]
        assert {r["subreddit"] for r in rows} == set(scaled)
        clusters = sorted({r["cluster"] for r in rows})
        assert clusters == list(range(k))
        firsts = sorted((min(r["subreddit"] for r in rows if r["cluster"] == c), c) for c in clusters)
        assert [c for _, c in firsts] == clusters
        means = {c: np.mean([scaled[r["subreddit"]] for r in rows if r["cluster"] == c], axis=0) for c in clusters}
        inertia = 0.0
        for r in rows:
            d = {c: float(np.sum((scaled[r["subreddit"]] - m) ** 2)) for c, m in means.items()}
            assert d[r["cluster"]] <= min(d.values()) + 1e-9
            inertia += d[r["cluster"]]
        assert rows[0]["inertia"] == pytest.approx(round(inertia, 4), abs=1e-3)


def test_null_statistics_and_scaled_vectors_cover_all_groups(spark, sf0001):
    nulls = {r["subreddit"]: r for r in clu.group_vector_nulls(spark, sf0001).collect()}
    scaled = {r["subreddit"] for r in clu.standardized_group_vectors(spark, sf0001).collect()}
    groups = {r["subreddit"] for r in clu.group_vectors(spark, sf0001).collect()}
    assert nulls.keys() | scaled == groups and not nulls.keys() & scaled
    assert all((r["comment_count"], r["null_statistics"]) == (1, 6) for r in nulls.values())


def test_sampling_everything_gives_the_exact_silhouette(spark, sf0001):
    exact = {r["k"]: r["silhouette"] for r in clu.clustering_scores(spark, sf0001).collect()}
    sampled = {r["k"]: r["silhouette_estimate"] for r in clu.silhouette_sampled(spark, sf0001, fraction=1.0).collect()}
    assert sampled == pytest.approx(exact)


def test_new_groups_take_the_nearest_centre(spark):
    points = {"a": (0.0, 0.0), "b": (0.0, 2.0), "c": (6.0, 1.0), "new": (1.0, 1.0), "tie": (3.0, 1.0), "A": (6.0, 1.0)}
    vectors = spark.createDataFrame([(n, *p) for n, p in points.items()], "subreddit string, x double, y double")
    stored = [(2, "a", 1), (2, "b", 1), (2, "c", 0), (3, "unknown", 0), (4, "a", 0), (4, "unknown", 1)]
    found = clustering.place_groups(vectors, spark.createDataFrame(stored, "k int, subreddit string, cluster int"), ["x", "y"])
    result = {(r["k"], r["subreddit"]): (r["cluster"], r["distance"]) for r in found.collect()}
    assert {key: v for key, v in result.items() if key[0] == 2} == {(2, "new"): (1, 1.0), (2, "tie"): (0, 3.0), (2, "A"): (0, 0.0)}
    assert {key[1] for key in result if key[0] == 4} == {"b", "c", "new", "tie", "A"}
    assert not any(k == 3 for k, _ in result)


def test_segmented_items_follow_the_stored_sweep(spark, sf0001, tmp_path):
    result = clu.segment_communities(spark, sf0001, str(tmp_path), ks=range(2, 7), restarts=2)
    items = feat.item_features_table(spark, sf0001)
    assert result.columns == ["label", "k", *items.columns, "cluster"]
    sweep = {(r["k"], r["subreddit"]): r["cluster"] for r in spark.read.parquet(str(tmp_path / "assignments")).collect()}
    rows = result.collect()
    plain = sorted(map(str, items.collect()))
    chosen = {r["label"]: r["k"] for r in rows}
    assert {label: k for label, k in chosen.items() if label != "best"} == {"k3": 3, "k4": 4, "k5": 5}
    for label, k in chosen.items():
        own = [r for r in rows if r["label"] == label]
        assert sorted(map(str, result.where(F.col("label") == label).select(*items.columns).collect())) == plain
        assert all(r["cluster"] == sweep.get((k, r["subreddit"])) and r["k"] == k for r in own)
        assert {r["cluster"] for r in own} - {None} == set(range(k))
        counted = spark.read.parquet(str(tmp_path / "unlabelled_counts")).where(F.col("label") == label).first()
        assert counted["unlabelled_rows"] == sum(r["cluster"] is None for r in own)

    vectors = clustering.complete_vectors(spark.read.parquet(str(tmp_path / "group_vectors")), clu.VECTOR_COLUMNS)
    stored = spark.read.parquet(str(tmp_path / "assignments"))
    scores = clustering.silhouette_by_k(clustering.as_points(vectors, clu.VECTOR_COLUMNS), stored.withColumnRenamed("subreddit", "pid")).collect()
    assert chosen["best"] == min(scores, key=lambda r: (-r["silhouette"], r["k"]))["k"]
    assert {r["k"] for r in spark.read.parquet(str(tmp_path / "scores")).collect()} == set(range(2, 7))
