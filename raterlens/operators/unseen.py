"""Clusters of communities that a model has never seen, told from their items.

Splitting items at random puts items of one community into both training and
test data, so a model can look good by knowing the community.  Here whole
communities are held out instead.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.operators.features import GROUP, ITEM
from raterlens.operators.models import fit_all, fit_model
from raterlens.operators.sampling import fit_scaler, scale_column, stratified_folds
from raterlens.session import checkpoint_root

#: How much the items of a community may count against the sizes of the clusters.
STRENGTHS = (0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)


def community_folds(rows: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """(k, group, fold): communities dealt evenly over the folds, each cluster too."""
    communities = rows.select("k", F.col(GROUP).alias(ITEM), GROUP, "cluster").distinct()
    return stratified_folds(communities.withColumn("split", F.lit("train")), n_folds, seed).select("k", GROUP, "fold")


def predict_unseen(rows: DataFrame, parallelism: int = 4) -> DataFrame:
    """(k, group, fold, n_items, actual, predicted) of every community.

    ``rows`` are items (k, group, fold, features, cluster).  A logistic
    regression fitted on the other folds gives each item's cluster
    probabilities.  A community's items add up their log ratios to the
    clusters' shares of items, and the log of a cluster's share of communities
    is added.  The strength of the items against that share is the one of
    ``STRENGTHS`` that is right for most training communities.

    ``predicted`` is null if the other folds are empty.
    """
    checkpoint_root(rows.sparkSession)
    profiles = rows.groupBy("k", GROUP, "fold", "cluster", "features").agg(F.count("*").alias("n")).checkpoint()
    communities = profiles.groupBy("k", GROUP, "fold", F.col("cluster").alias("actual")).agg(F.sum("n").alias("n_items"))
    sizes = communities.groupBy("k", "fold", "actual").agg(F.sum("n_items").alias("items"), F.count("*").alias("communities")).collect()
    scalers = {fold: fit_scaler(rows, F.col("fold") != fold) for fold in {s["fold"] for s in sizes}}

    def weigh(k: int, fold: int) -> DataFrame:
        scaled = scale_column(scalers[fold])
        train = rows.where((F.col("k") == k) & (F.col("fold") != fold)).select(scaled.alias("scaled"), "cluster")
        fitted = fit_model("logistic_regression", train, ())
        items, known = Counter(), Counter()
        for s in sizes:
            if s["k"] == k and s["fold"] != fold:
                items[s["actual"]] += s["items"]
                known[s["actual"]] += s["communities"]
        share = F.array(*[F.lit(items[c] / items.total()) for c in fitted.classes])
        ratios = F.zip_with(vector_to_array("probability"), share, lambda p, s: F.log(F.greatest(p, F.lit(1e-12)) / s))
        scored = fitted.model.transform(profiles.where(F.col("k") == k).withColumn("features", array_to_vector(scaled)))
        scored = scored.select("k", GROUP, "fold", F.col("cluster").alias("actual"), "n", ratios.alias("ratios"))
        choices = [F.struct(F.lit(c).alias("cluster"), F.lit(math.log(known[c] / known.total())).alias("prior"),
                            F.sum(F.col("n") * F.col("ratios")[i]).alias("items")) for i, c in enumerate(fitted.classes)]
        return scored.groupBy("k", GROUP, "fold", "actual").agg(F.array(*choices).alias("choices")).withColumn("left_out", F.lit(fold))

    present = {(s["k"], s["fold"]) for s in sizes}
    keys = sorted((k, fold) for k, fold in present if any(k == other and fold != f for other, f in present))
    if not keys:
        return communities.select("k", GROUP, "fold", "n_items", "actual", F.lit(None).cast("int").alias("predicted"))
    weighed = reduce(DataFrame.unionByName, fit_all([(weigh, *key) for key in keys], parallelism)).checkpoint()

    strength = F.explode(F.array(*[F.lit(s) for s in STRENGTHS])).alias("strength")
    total = F.transform("choices", lambda c: F.struct(
        (c["prior"] + F.col("strength") * c["items"]).alias("total"), (-c["cluster"]).alias("lower")))
    tried = weighed.select("*", strength).withColumn("predicted", -F.array_max(total)["lower"])
    right = tried.where("fold <> left_out").groupBy("k", "left_out", "strength").agg(F.count_if(F.col("predicted") == F.col("actual")).alias("right"))
    best = right.groupBy("k", "left_out").agg((-F.max(F.struct("right", (-F.col("strength")).alias("weaker")))["weaker"]).alias("strength"))
    unseen = tried.where("fold = left_out").join(best, ["k", "left_out", "strength"]).select("k", GROUP, "predicted")
    return communities.join(unseen, ["k", GROUP], "left").select("k", GROUP, "fold", "n_items", "actual", "predicted")
