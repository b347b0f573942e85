"""Per-row label strings, per-item rater slots and the holdout inspection tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterlens.functions.labels import label_string
from raterlens.operators.features import ITEM, features_from_votes, item_votes
from raterlens.taxonomy import DEFAULT_TAXONOMY, Taxonomy

SLOT_COLUMNS = ("annotator_1_emotions", "annotator_2_emotions", "annotator_3_emotions")
MODEL_NAMES = ("logistic_regression", "random_forest", "xgboost", "lightgbm")


def label_strings(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per annotation row: the chosen emotion names joined by ', ' (or '(none)')."""
    return ann.select(ITEM, "rater_id", label_string(taxonomy.labels).alias("emotions"))


def annotator_slots(
    ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, slots: int = 3
) -> DataFrame:
    """Per item: text and group of its first row and the label strings of its first rows.

    Rows are ordered by rater, label string, text and group (nulls last).
    Missing slots hold "" and rows past the last slot are dropped.  The
    ``row_number() <= slots`` filter lets Spark keep only the top rows of each
    item before the shuffle, so even a huge item moves only ``slots`` rows.
    """
    rows = ann.select(
        ITEM, "rater_id", "text", "subreddit",
        label_string(taxonomy.labels).alias("_emotions"),
    )
    order = Window.partitionBy(ITEM).orderBy(
        F.col("rater_id").asc_nulls_last(),
        F.col("_emotions").asc_nulls_last(),
        F.col("text").asc_nulls_last(),
        F.col("subreddit").asc_nulls_last(),
    )
    ranked = rows.withColumn("_slot", F.row_number().over(order)).filter(F.col("_slot") <= slots)
    slot_cols = [
        F.coalesce(F.max(F.when(F.col("_slot") == i + 1, F.col("_emotions"))), F.lit("")).alias(
            f"annotator_{i + 1}_emotions"
        )
        for i in range(slots)
    ]
    return ranked.groupBy(ITEM).agg(
        F.max(F.when(F.col("_slot") == 1, F.col("text"))).alias("text"),
        F.max(F.when(F.col("_slot") == 1, F.col("subreddit"))).alias("subreddit"),
        *slot_cols,
    )


def raters_agree(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per item: whether all rows carry the same label set, and whether the three slots do.

    All rows carry the same label string exactly when every label is chosen
    by none or by all of the item's rows, i.e. when the disagreement score is
    zero, so the test is a by-product of the vote aggregate.
    """
    votes = item_votes(ann, taxonomy).select(
        ITEM,
        F.col("_n").alias("n_rows"),
        (features_from_votes(taxonomy)[-1] == 0).alias("all_agree"),
    )
    slots = annotator_slots(ann, taxonomy).select(
        ITEM,
        (
            (F.col(SLOT_COLUMNS[0]) == F.col(SLOT_COLUMNS[1]))
            & (F.col(SLOT_COLUMNS[1]) == F.col(SLOT_COLUMNS[2]))
        ).alias("slots_agree"),
    )
    return votes.join(slots, ITEM, "inner")


def holdout_ids(truth: DataFrame, ks: Sequence[int] = (3, 4)) -> DataFrame:
    """Distinct holdout item ids over the given numbers of clusters."""
    return truth.filter(F.col("k").isin(list(ks))).select(ITEM).distinct()


def restrict_to_items(ann: DataFrame, ids: DataFrame) -> DataFrame:
    """Annotation rows of the given items (a semi join; rows stay as they are)."""
    return ann.join(ids, ITEM, "left_semi")


def caption(text_col: str = "text", width: int = 80):
    """id — first ``width`` characters of the text, with '...' when cut."""
    text = F.col(text_col)
    cut = F.concat(F.substring(text, 1, width), F.when(F.length(text) > width, F.lit("...")).otherwise(F.lit("")))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.col(ITEM), F.lit(" — "), cut)
    )


def inspect_items(lookup: DataFrame, width: int = 80, ids: DataFrame | None = None) -> DataFrame:
    """Caption items of the lookup table, all of them or those listed in ``ids`` (a semi join)."""
    rows = lookup if ids is None else lookup.join(ids.select(ITEM), ITEM, "left_semi")
    return rows.select(ITEM, caption("text", width).alias("caption"))


def predictions_wide(predictions: DataFrame, models: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """(k, item) with one ``pred_<model>`` column per model; items missing any model drop out."""
    wide = (
        predictions.filter(F.col("model").isin(list(models)))
        .groupBy("k", ITEM)
        .agg(*[F.max(F.when(F.col("model") == m, F.col("cluster"))).alias(f"pred_{m}") for m in models])
    )
    cond = None
    for m in models:
        c = F.col(f"pred_{m}").isNotNull()
        cond = c if cond is None else cond & c
    return wide.filter(cond)


def inference_view(
    labelled: DataFrame, lookup: DataFrame, predictions: DataFrame,
    models: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Labelled items side by side with their text, rater labels and each model's prediction."""
    joined = labelled.join(lookup.select(ITEM, "text", *SLOT_COLUMNS), ITEM, "inner").join(
        predictions_wide(predictions, models), ["k", ITEM], "inner"
    )
    return joined.select(
        *labelled.columns, "text", *SLOT_COLUMNS, *[f"pred_{m}" for m in models]
    )
