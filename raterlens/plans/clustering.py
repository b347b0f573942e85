"""Phase two jobs: group vectors, clustering quality, cluster reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.operators import clustering as clu
from raterlens.operators import reports as rep
from raterlens.operators.features import GROUP, ITEM
from raterlens.operators.features import item_features as item_features_op
from raterlens.session import stage_dir
from raterlens.sources.stage_io import store, write_table
from raterlens.sources.tables import TableSet

logger = logging.getLogger(__name__)

VECTOR_COLUMNS = clu.vector_columns()
REPORT_KS = (3, 4)
ATTACH_KS = (3, 4, 5)
EXPORT_KS = (3, 4, 5)


def _features(tables: TableSet) -> DataFrame:
    return item_features_op(tables.ratings(), tables.taxonomy())


def group_vectors_table(spark: SparkSession, root: str, median_accuracy: int | None = None) -> DataFrame:
    return clu.group_vectors(_features(TableSet(spark, root)), median_accuracy=median_accuracy)


def group_vectors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-community feature statistics, written as a stage table."""
    return store(group_vectors_table(spark, root), spark, "group_vectors", out_dir)


def group_vectors_approx(spark: SparkSession, root: str) -> DataFrame:
    """As group_vectors, with approximate medians (rank error under 0.1% of the group)."""
    return group_vectors_table(spark, root, median_accuracy=10_000)


def _stored_vectors(spark: SparkSession, root: str) -> DataFrame:
    return group_vectors(spark, root).select(GROUP, *VECTOR_COLUMNS)


def standardized_group_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Complete group vectors scaled to zero mean and unit population variance."""
    return clu.standardize_vectors(_stored_vectors(spark, root), VECTOR_COLUMNS)


def clustering_scores(spark: SparkSession, root: str) -> DataFrame:
    """Inertia and exact silhouette of every stored clustering on scaled vectors."""
    tables = TableSet(spark, root)
    scaled = store(clu.standardize_vectors(_stored_vectors(spark, root), VECTOR_COLUMNS), spark, "scaled_vectors")
    return clu.clustering_scores(scaled, tables.group_clusters(), VECTOR_COLUMNS)


def rescore_table(spark: SparkSession, root: str) -> DataFrame:
    tables = TableSet(spark, root)
    vectors = clu.complete_vectors(_stored_vectors(spark, root), VECTOR_COLUMNS)
    assigned = tables.group_clusters().join(vectors.select(GROUP), GROUP, "left_semi")
    sil = clu.silhouette_by_k(clu.as_points(vectors, VECTOR_COLUMNS), assigned.withColumnRenamed(GROUP, "pid"))
    sizes = assigned.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_groups"), F.countDistinct("cluster").alias("_clusters")
    )
    return sizes.join(sil, "k", "left").select(
        F.col("k").cast("int").alias("k"),
        F.col("n_groups").cast("long"),
        F.when(F.col("_clusters") < 2, F.lit(None).cast("double")).otherwise(F.col("silhouette")).alias("silhouette_raw"),
    )


def rescore_clusterings(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of every stored clustering on unscaled vectors."""
    return rescore_table(spark, root)


def best_k(spark: SparkSession, root: str) -> DataFrame:
    """The stored clustering with the highest unscaled silhouette (smallest k on ties)."""
    return clu.best_k(rescore_table(spark, root), "silhouette_raw")


def cluster_selection(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Assignments of the best k (by unscaled silhouette) and of k = 3, 4, 5, one table per label."""
    tables = TableSet(spark, root)
    vectors = group_vectors(spark, root)
    out = out_dir or stage_dir(spark, "cluster_selection")
    write_table(clu.incomplete_groups(vectors, VECTOR_COLUMNS), f"{out}/incomplete_groups")
    best = clu.best_k(rescore_table(spark, root), "silhouette_raw").select(
        F.lit("best").alias("label"), "k"
    )
    fixed = spark.createDataFrame([(f"k{k}", k) for k in EXPORT_KS], "label string, k int")
    labels = best.unionByName(fixed)
    chosen = tables.group_clusters().join(F.broadcast(labels), "k", "inner").select("label", "k", GROUP, "cluster")
    write_table(chosen, f"{out}/assignments", partition_by=["label"])
    return spark.read.schema("k int, subreddit string, cluster int, label string").parquet(
        f"{out}/assignments"
    ).select("label", "k", GROUP, "cluster")


def silhouette_sampled(spark: SparkSession, root: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Silhouette per stored clustering, as that of a hash sample of communities.

    Only sampled communities are compared with each other.  The sample is
    fixed by the hash of the name, so reruns agree.
    """
    tables = TableSet(spark, root)
    scaled = clu.standardize_vectors(_stored_vectors(spark, root), VECTOR_COLUMNS)
    points = clu.as_points(scaled, VECTOR_COLUMNS)
    buckets = 10_000
    points = points.filter(
        F.pmod(F.xxhash64(F.col("pid"), F.lit(seed)), F.lit(buckets)) < int(fraction * buckets)
    )
    assigned = tables.group_clusters().withColumnRenamed(GROUP, "pid")
    est = clu.silhouette_by_k(points, assigned)
    return est.select(
        F.col("k").cast("int").alias("k"),
        F.lit(fraction).alias("fraction"),
        F.col("n_scored").cast("long").alias("n_sampled"),
        F.col("silhouette").alias("silhouette_estimate"),
    )


def kmeans_sweep(
    spark: SparkSession, root: str, ks: Sequence[int] = range(2, 16), restarts: int = 10,
    seed: int = 42, out_dir: str | None = None,
) -> DataFrame:
    """k-means on scaled community vectors for each k, best of the restarts by inertia."""
    assignments, scores = _sweep(spark, root, ks, restarts, seed, out_dir)
    return assignments.join(scores, "k", "inner").select("k", GROUP, "cluster", "inertia", "silhouette")


def kmeans_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Inertia and silhouette of the k-means sweep, stored next to the assignments they belong to."""
    return _sweep(spark, root, range(2, 16), 10, 42, out_dir)[1]


def _sweep(spark: SparkSession, root: str, ks: Sequence[int], restarts: int, seed: int, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Assignments and scores of the sweep, both written below ``out_dir``."""
    return _sweep_vectors(spark, _stored_vectors(spark, root), ks, restarts, seed, out_dir)


def _sweep_vectors(
    spark: SparkSession, vectors: DataFrame, ks: Sequence[int], restarts: int, seed: int, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    scaled = store(clu.standardize_vectors(vectors, VECTOR_COLUMNS), spark, "scaled_vectors")
    assignments = clu.kmeans(scaled, VECTOR_COLUMNS, list(ks), restarts=restarts, seed=seed)
    out = out_dir or stage_dir(spark, "kmeans_sweep")
    assignments = store(assignments, spark, "kmeans_assignments", f"{out}/assignments")
    scores = clu.clustering_scores(scaled, assignments, VECTOR_COLUMNS)
    scores = store(
        scores.select("k", F.round("inertia", 4).alias("inertia"), F.round("silhouette", 4).alias("silhouette")),
        spark, "kmeans_scores", f"{out}/scores",
    )
    return assignments, scores


def segment_communities(
    spark: SparkSession, root: str, out_dir: str | None = None, ks: Sequence[int] = range(2, 16), restarts: int = 10, seed: int = 42,
) -> DataFrame:
    """Cluster all communities afresh, choose k, and label every item with its community's cluster.

    One k-means sweep feeds everything.  The best k has the highest silhouette
    on unscaled vectors, the smallest on a tie; its labels are stored as
    ``best``, those of k = 3, 4 and 5 as ``k3``, ``k4`` and ``k5``.  Items whose
    community is null or has a null statistic keep a null cluster.

    Written below ``out_dir``: ``group_vectors``, ``null_statistics``,
    ``scores`` and ``assignments`` of the sweep, ``chosen`` (an assignment table
    per label), ``labelled_items`` (an item table per label) and
    ``unlabelled_counts``.
    """
    out = out_dir or stage_dir(spark, "segment_communities")
    items = store(_features(TableSet(spark, root)), spark, "item_features", f"{out}/item_features")
    vectors = store(clu.group_vectors(items), spark, "group_vectors", f"{out}/group_vectors")
    nulls = store(_null_statistics(vectors), spark, "null_statistics", f"{out}/null_statistics")
    logger.info("%d null statistics before clustering", nulls.agg(F.sum("null_statistics")).first()[0] or 0)

    assignments, _ = _sweep_vectors(spark, vectors, ks, restarts, seed, out)
    raw = clu.as_points(clu.complete_vectors(vectors, VECTOR_COLUMNS), VECTOR_COLUMNS)
    best = clu.best_k(clu.silhouette_by_k(raw, assignments.withColumnRenamed(GROUP, "pid")), "silhouette").first()["k"]
    logger.info("k = %d has the highest silhouette", best)

    labels = {"best": best} | {f"k{k}": k for k in EXPORT_KS}
    named = F.explode(F.array(*[F.struct(F.lit(label).alias("label"), F.lit(k).cast("int").alias("k")) for label, k in labels.items()]))
    per_label = spark.createDataFrame(list(labels.items()), "label string, k int")
    chosen = store(assignments.join(F.broadcast(per_label), "k").select("label", "k", GROUP, "cluster"), spark, "chosen", f"{out}/chosen", ["label"])
    labelled = items.select(named.alias("named"), *items.columns).select("named.*", *items.columns).join(
        chosen.drop("k"), ["label", GROUP], "left").select("label", "k", *items.columns, "cluster")
    stored = store(labelled, spark, "labelled_items", f"{out}/labelled_items", ["label"])
    unlabelled = stored.groupBy("label").agg(F.count_if(F.col("cluster").isNull()).alias("unlabelled_rows"))
    for row in store(unlabelled, spark, "unlabelled_counts", f"{out}/unlabelled_counts").collect():
        logger.info("%s: %d item rows without a cluster", row["label"], row["unlabelled_rows"])
    return stored


def cluster_stability(
    spark: SparkSession, root: str, out_dir: str | None = None, ks: Sequence[int] = range(2, 16), restarts: int = 10, seed: int = 42,
) -> DataFrame:
    """For each k, how alike communities are clustered when other items of theirs are used.

    Every item goes to one of two halves by its hash, and each half is
    clustered on its own.  A k whose clusters come back in both halves is a
    better choice than one whose clusters depend on the items drawn.  The
    assignments are written below ``out_dir``, as ``half=0`` and ``half=1``.
    """
    out = out_dir or stage_dir(spark, "cluster_stability")
    half = F.pmod(F.xxhash64(F.lit(seed), ITEM), F.lit(2)).alias("half")
    items = store(_features(TableSet(spark, root)).select("*", half), spark, "item_halves", f"{out}/items", ["half"])
    halves = []
    for i in range(2):
        scaled = clu.standardize_vectors(clu.group_vectors(items.where(F.col("half") == i)), VECTOR_COLUMNS)
        scaled = store(scaled, spark, "scaled_vectors", f"{out}/vectors/half={i}")
        assigned = clu.kmeans(scaled, VECTOR_COLUMNS, list(ks), restarts=restarts, seed=seed)
        halves.append(store(assigned, spark, "kmeans_assignments", f"{out}/assignments/half={i}"))
    return clu.clustering_agreement(*halves)


def place_new_communities(spark: SparkSession, root: str) -> DataFrame:
    """The nearest stored cluster of each community that a stored clustering does not know."""
    scaled = store(standardized_group_vectors(spark, root), spark, "scaled_vectors")
    return clu.place_groups(scaled, TableSet(spark, root).group_clusters(), VECTOR_COLUMNS)


def _null_statistics(vectors: DataFrame) -> DataFrame:
    nulls = sum((F.col(c).isNull().cast("long") for c in VECTOR_COLUMNS), F.lit(0).cast("long"))
    return vectors.select(GROUP, "comment_count", nulls.alias("null_statistics")).where("null_statistics > 0")


def group_vector_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Communities with a null statistic, their item count and number of nulls; logs the total."""
    found = store(_null_statistics(group_vectors_table(spark, root)), spark, "group_vector_nulls")
    total = found.agg(F.sum("null_statistics")).first()[0] or 0
    logger.info("%d null statistics before clustering", total)
    return found


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Number of groups in each stored cluster, for every k."""
    return rep.cluster_sizes(TableSet(spark, root).group_clusters())


def attach_clusters_table(spark: SparkSession, root: str, ks: Sequence[int] = ATTACH_KS) -> DataFrame:
    tables = TableSet(spark, root)
    return rep.attach_clusters(_features(tables), tables.group_clusters(), ks)


def attach_clusters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Labelled items for k = 3, 4, 5, one stored table per k, with the unmatched count logged."""
    labelled = attach_clusters_table(spark, root)
    out = out_dir or stage_dir(spark, "labelled_items")
    write_table(labelled, f"{out}/labelled", partition_by=["k"])
    stored = spark.read.schema(labelled.schema).parquet(f"{out}/labelled").select(*labelled.columns)
    unmatched = stored.groupBy("k").agg(F.count(F.lit(1)).alias("n_rows"), F.count("cluster").alias("_with"))
    counts = store(unmatched.select("k", (F.col("n_rows") - F.col("_with")).alias("unmatched_rows")), spark, "unmatched", f"{out}/unmatched_counts")
    for row in counts.collect():
        logger.info("k = %d: %d item rows without a cluster", row["k"], row["unmatched_rows"])
    return stored


def assignment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per k: item rows without a cluster and how the assignments cover the item groups."""
    tables = TableSet(spark, root)
    return rep.assignment_coverage(_features(tables), tables.group_clusters())


def cluster_distinctiveness(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of each cluster's mean features against all items, with direction, for k = 3 and 4."""
    tables = TableSet(spark, root)
    return rep.cluster_distinctiveness(_features(tables), tables.group_clusters(), REPORT_KS)


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Sorted member groups per cluster; items are reduced to their distinct groups first."""
    tables = TableSet(spark, root)
    groups = _features(tables).select(GROUP).distinct()
    return rep.cluster_members(rep.attach_clusters(groups, tables.group_clusters(), REPORT_KS))


def member_list_files(spark: SparkSession, root: str, out_dir: str | None = None, prefix: str = "r/") -> DataFrame:
    """One sorted text file of 'r/<name>' lines per (k, cluster), read back line by line."""
    members = cluster_members(spark, root)
    lines = rep.member_lines(members, prefix)
    out = out_dir or stage_dir(spark, "member_lists")
    (
        lines.repartition("k", "cluster")
        .sortWithinPartitions("k", "cluster", "value")
        .write.mode("overwrite")
        .partitionBy("k", "cluster")
        .text(out)
    )
    files = spark.read.schema("value string, k int, cluster int").text(out, wholetext=True)
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return files.select("k", "cluster", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "k", "cluster", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def cluster_flows(spark: SparkSession, root: str, k_from: int = 3, k_to: int = 4) -> DataFrame:
    """Groups moving between the clusters of two stored clusterings."""
    return rep.cluster_flows(TableSet(spark, root).group_clusters(), k_from, k_to)


def cluster_pairings(spark: SparkSession, root: str, k_from: int = 3, k_to: int = 4) -> DataFrame:
    """Clusters of two clusterings matched by mutual largest overlap."""
    return rep.cluster_pairings(cluster_flows(spark, root, k_from, k_to))


def cluster_feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Per stored cluster: item count and mean of each item feature."""
    tables = TableSet(spark, root)
    return rep.cluster_feature_means(_features(tables), tables.group_clusters())
