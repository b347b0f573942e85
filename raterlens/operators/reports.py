"""Reports over stored cluster assignments: sizes, coverage, profiles, flows.

Assignment tables hold one row per (k, group) and do not grow with the
annotation data; item tables do.  How the two are joined is left to adaptive
execution, which also splits a group that holds a large share of all items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterlens.operators.features import FEATURE_COLUMNS, GROUP

PROFILE_FEATURES = (
    "emotional_entropy",
    "valence_mixing",
    "multi_label_count",
    "annotator_disagreement_score",
    "example_very_unclear",
)


def assignments_for(assignments: DataFrame, ks: Sequence[int]) -> DataFrame:
    return assignments.filter(F.col("k").isin(list(ks))).select("k", GROUP, "cluster")


def attach_clusters(features: DataFrame, assignments: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Item rows for each k with that k's cluster of their group (null when unassigned).

    Each item row is repeated once per requested k (a fixed, small factor),
    then one left join on (k, group) attaches the clusters.
    """
    ks = list(ks)
    per_k = features.select(F.explode(F.array(*[F.lit(k).cast("int") for k in ks])).alias("k"), *features.columns)
    joined = per_k.join(assignments_for(assignments, ks), ["k", GROUP], "left")
    return joined.select("k", *features.columns, "cluster")


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("k", "cluster").agg(F.countDistinct(GROUP).alias("n_groups"))


def assignment_coverage(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per k: item rows left without a cluster and group-level coverage counts."""
    rows_per_group = features.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_rows"))
    totals = rows_per_group.agg(
        F.sum("_rows").alias("_all_rows"),
        F.count(F.col(GROUP)).alias("item_groups"),
    ).first()
    all_rows = int(totals["_all_rows"] or 0)
    item_groups = int(totals["item_groups"] or 0)
    assigned = assignments.select("k", GROUP).distinct()
    matched = assigned.join(rows_per_group.filter(F.col(GROUP).isNotNull()), GROUP, "left")
    per_k = matched.groupBy("k").agg(
        F.count(F.lit(1)).alias("assigned_groups"),
        F.count("_rows").alias("_matched_groups"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_matched_rows"),
    )
    return per_k.select(
        F.col("k").cast("int").alias("k"),
        (F.lit(all_rows) - F.col("_matched_rows")).cast("long").alias("unmatched_rows"),
        F.lit(item_groups).cast("long").alias("item_groups"),
        F.col("assigned_groups").cast("long"),
        (F.lit(item_groups) - F.col("_matched_groups")).cast("long").alias("missing_groups"),
        (F.col("assigned_groups") - F.col("_matched_groups")).cast("long").alias("unused_groups"),
    )


def group_sums(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per group: row count and the sum of each feature (the only pass over item rows)."""
    return features.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols]
    )


def cluster_distinctiveness(
    features: DataFrame, assignments: DataFrame, ks: Sequence[int], cols: Sequence[str] = PROFILE_FEATURES,
    weak: float = 0.1,
) -> DataFrame:
    """z of each cluster's feature means against all item rows, for each k.

    z = (cluster mean - overall mean) / overall sample std, 2 decimals.
    Every item row is a labelled row of every k (a null cluster included),
    so the overall statistics are one aggregate over the items; cluster
    means come from per-group sums joined to the (small) assignment table.
    """
    overall = features.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols],
    ).first()
    sums = group_sums(features, cols).filter(F.col(GROUP).isNotNull())
    per_cluster = sums.join(assignments_for(assignments, ks), GROUP, "inner").groupBy("k", "cluster").agg(
        *[(F.sum(f"_s_{c}") / F.sum("_n")).alias(f"_c_{c}") for c in cols]
    )
    rows = []
    for c in cols:
        mean, std = overall[f"_m_{c}"], overall[f"_s_{c}"]
        if std is None or std == 0 or mean is None:
            z = F.lit(None).cast("double")
        else:
            z = F.round((F.col(f"_c_{c}") - F.lit(float(mean))) / F.lit(float(std)), 2)
        rows.append(F.struct(F.lit(c).alias("feature"), z.alias("z")))
    long = per_cluster.select("k", "cluster", F.inline(F.array(*rows)))
    direction = (
        F.when(F.col("z").isNull(), F.lit(None).cast("string"))
        .when(F.abs(F.col("z")) < weak, F.lit("weak"))
        .when(F.col("z") > 0, F.lit("high"))
        .otherwise(F.lit("low"))
    )
    return long.select(F.col("k").cast("int").alias("k"), "cluster", "feature", "z", direction.alias("direction"))


def cluster_members(labelled: DataFrame, preview: int = 25) -> DataFrame:
    """Per (k, cluster): sorted member groups, their count and a preview.

    The member list of a cluster is bounded by the number of groups, not by
    the number of items: items are reduced to distinct (k, group, cluster)
    first.
    """
    pairs = labelled.filter(F.col(GROUP).isNotNull() & F.col("cluster").isNotNull()).select("k", GROUP, "cluster").distinct()
    grouped = pairs.groupBy("k", "cluster").agg(F.array_sort(F.collect_list(GROUP)).alias("members"))
    return grouped.select(
        "k", "cluster",
        F.size("members").cast("long").alias("n_members"),
        "members",
        F.slice("members", 1, preview).alias("preview"),
        F.greatest(F.size("members") - preview, F.lit(0)).cast("long").alias("n_more"),
    )


def cluster_flows(assignments: DataFrame, k_from: int = 3, k_to: int = 4) -> DataFrame:
    """Groups moving between the clusters of two clusterings."""
    a = assignments.filter(F.col("k") == k_from).select(GROUP, F.col("cluster").alias("from_cluster"))
    b = assignments.filter(F.col("k") == k_to).select(GROUP, F.col("cluster").alias("to_cluster"))
    return a.join(b, GROUP, "inner").groupBy("from_cluster", "to_cluster").agg(
        F.count(F.lit(1)).alias("n_groups")
    ).select(
        F.lit(k_from).cast("int").alias("k_from"), F.lit(k_to).cast("int").alias("k_to"),
        "from_cluster", "to_cluster", "n_groups",
    )


def cluster_pairings(flows: DataFrame) -> DataFrame:
    """Clusters of two clusterings matched by mutual largest overlap; orphans paired with null."""
    by_from = Window.partitionBy("from_cluster").orderBy(F.desc("n_groups"), F.asc("to_cluster"))
    by_to = Window.partitionBy("to_cluster").orderBy(F.desc("n_groups"), F.asc("from_cluster"))
    ranked = flows.select(
        "from_cluster", "to_cluster",
        F.row_number().over(by_from).alias("_rf"),
        F.row_number().over(by_to).alias("_rt"),
    )
    pairs = ranked.filter((F.col("_rf") == 1) & (F.col("_rt") == 1)).select("from_cluster", "to_cluster")
    froms = flows.select("from_cluster").distinct().join(pairs, "from_cluster", "left_anti").select(
        "from_cluster", F.lit(None).cast("int").alias("to_cluster")
    )
    tos = flows.select("to_cluster").distinct().join(pairs, "to_cluster", "left_anti").select(
        F.lit(None).cast("int").alias("from_cluster"), "to_cluster"
    )
    return pairs.unionByName(froms).unionByName(tos)


def cluster_feature_means(features: DataFrame, assignments: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per (k, cluster): item rows and the mean of each feature (the cluster centroids).

    Items are reduced to per-group sums before the join, so the join and
    the final aggregate see groups x clusterings, not items.
    """
    sums = group_sums(features, cols).filter(F.col(GROUP).isNotNull())
    joined = sums.join(assignments.select("k", GROUP, "cluster"), GROUP, "inner")
    return joined.groupBy("k", "cluster").agg(
        F.sum("_n").alias("n_rows"), *[(F.sum(f"_s_{c}") / F.sum("_n")).alias(c) for c in cols]
    )


def member_lines(members: DataFrame, prefix: str = "r/") -> DataFrame:
    """One text line per member, for writing one file per (k, cluster)."""
    return members.select("k", "cluster", F.explode("members").alias("_m")).select(
        "k", "cluster", F.concat(F.lit(prefix), F.col("_m")).alias("value")
    )
