"""Emotional profiles of communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterlens.operators.features import GROUP, ITEM
from raterlens.operators.raters import bit_names, packed_labels
from raterlens.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def community_emotions(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per community and emotion, how much more common the emotion is there than overall.

    An item has an emotion if any of its rows does, and belongs to every
    community that its rows name.  ``z`` is the distance of the community's
    share from the overall one in standard errors, null for an emotion that no
    item or every item has.  Repeated rows change nothing.
    """
    names = bit_names(taxonomy)
    pairs = ann.groupBy(ITEM, GROUP).agg(F.bit_or(packed_labels(taxonomy)).alias("labels"))
    whole = F.bit_or("labels").over(Window.partitionBy(ITEM)).alias("labels")
    counts = pairs.select(GROUP, whole).where(F.col(GROUP).isNotNull()).groupBy(GROUP).agg(
        F.count("*").alias("n_items"),
        F.array(*[F.sum(F.shiftright("labels", i).bitwiseAND(F.lit(1))) for i in range(len(names))]).alias("having"))
    total = counts.agg(F.sum("n_items").alias("n"), *[F.sum(F.col("having")[i]).alias(f"v{i}") for i in range(len(names))]).first()
    rows = [F.struct(F.lit(name).alias("label"), (F.col("having")[i] / F.col("n_items")).alias("share"),
                     F.lit(total[f"v{i}"] / total["n"] if total["n"] else 0.0).alias("overall_share")) for i, name in enumerate(names)]
    overall = F.col("overall_share")
    error = F.sqrt(overall * (1 - overall) / F.col("n_items"))
    return counts.select(GROUP, "n_items", F.inline(F.array(*rows))).select(
        GROUP, "label", "n_items", "share", "overall_share", F.when(error > 0, (F.col("share") - overall) / error).alias("z"))
