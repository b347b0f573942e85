"""Silhouette, inertia, k-means and cluster matching on small made-up points."""

import pytest
from pyspark.sql import functions as F

from raterlens.operators import clustering as clu
from raterlens.operators import reports as rep


@pytest.fixture(scope="module")
def line_points(spark):
    pts = spark.createDataFrame([("p0", 0.0), ("p1", 1.0), ("p4", 4.0), ("p6", 6.0), ("p20", 20.0)], "subreddit string, x double")
    assign = spark.createDataFrame([(1, "p0", 0), (1, "p1", 0), (1, "p4", 1), (1, "p6", 1), (1, "p20", 2)],
                                   "k int, subreddit string, cluster int")
    return pts, assign


def test_exact_silhouette_and_inertia(line_points):
    pts, assign = line_points
    scores = clu.clustering_scores(pts, assign, ["x"]).collect()[0]
    assert scores["silhouette"] == pytest.approx(0.5229870, abs=1e-7)
    assert scores["inertia"] == pytest.approx(2.5)
    assert (scores["n_groups"], scores["n_clusters"]) == (5, 3)


def test_silhouette_blocks_do_not_change_the_result(line_points):
    pts, assign = line_points
    points = clu.as_points(pts, ["x"])
    a = assign.withColumnRenamed("subreddit", "pid")
    sums_one = clu.cluster_distance_sums(points, points, a, block_rows=1000)
    sums_many = clu.cluster_distance_sums(points, points, a, block_rows=2)
    key = lambda r: (r["k"], r["pid"], r["cluster"])
    one = sorted(sums_one.collect(), key=key)
    many = sorted(sums_many.collect(), key=key)
    assert [key(r) for r in one] == [key(r) for r in many]
    assert all(abs(x["dist_sum"] - y["dist_sum"]) < 1e-9 for x, y in zip(one, many))


def test_single_cluster_has_no_silhouette(spark, line_points):
    pts, _ = line_points
    one = spark.createDataFrame([(7, s, 0) for s in ("p0", "p1", "p4")], "k int, subreddit string, cluster int")
    assert clu.clustering_scores(pts, one, ["x"]).collect()[0]["silhouette"] is None


def test_kmeans_recovers_separated_blobs(spark):
    rows = [(f"g{c}_{i:02d}", float(c * 100 + (i % 5)), float(c * -50 + (i % 3))) for c in range(3) for i in range(12)]
    vecs = spark.createDataFrame(rows, "subreddit string, a double, b double")
    got = clu.kmeans(vecs, ["a", "b"], [3], restarts=3).collect()
    by_blob = {}
    for r in got:
        x = next(v for v in rows if v[0] == r["subreddit"])[1]
        by_blob.setdefault(int(x // 100), set()).add(r["cluster"])
    assert all(len(s) == 1 for s in by_blob.values()) and len(set().union(*by_blob.values())) == 3
    # Clusters are numbered by their smallest member name.
    first = {}
    for r in sorted(got, key=lambda r: r["subreddit"]):
        first.setdefault(r["cluster"], r["subreddit"])
    assert sorted(first, key=lambda c: first[c]) == [0, 1, 2]


def test_kmeans_refuses_nulls_and_too_few_distinct_vectors(spark):
    rows = [("a", 0.0), ("b", 0.0), ("c", 5.0), ("d", None), ("e", 9.0)]
    vectors = spark.createDataFrame(rows, "subreddit string, x double")
    with pytest.raises(ValueError, match="null statistics in d"):
        clu.kmeans(vectors, ["x"], [2])
    filled = clu.kmeans(vectors, ["x"], [3], fill=0.0).collect()
    assert {(r["subreddit"], r["cluster"]) for r in filled} == {("a", 0), ("b", 0), ("d", 0), ("c", 1), ("e", 2)}
    with pytest.raises(ValueError, match="4 clusters need as many distinct vectors, found 3"):
        clu.kmeans(vectors, ["x"], [2, 4], fill=0.0)


def test_flows_and_pairings(spark):
    a = spark.createDataFrame(
        [(3, "x1", 0), (3, "x2", 0), (3, "x3", 1), (3, "x4", 1), (3, "x5", 1), (3, "x6", 2),
         (4, "x1", 3), (4, "x2", 3), (4, "x3", 1), (4, "x4", 1), (4, "x5", 0), (4, "x6", 1)],
        "k int, subreddit string, cluster int")
    flows = rep.cluster_flows(a)
    assert sum(r["n_groups"] for r in flows.collect()) == 6
    pairs = sorted(((r["from_cluster"], r["to_cluster"]) for r in rep.cluster_pairings(flows).collect()), key=str)
    assert pairs == sorted([(0, 3), (1, 1), (2, None), (None, 0)], key=str)
