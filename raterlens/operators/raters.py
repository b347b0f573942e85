"""How raters agree: on each label, with each other, and which labels they mix up.

A rater's labels on an item are the bits of one integer, ``labels``, numbered in
alphabetical order.  Counts per item then answer questions about pairs of raters
without pairing them, so an item with very many raters costs no more per rater
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterlens.functions.labels import chosen
from raterlens.operators.features import FLAG, ITEM
from raterlens.taxonomy import DEFAULT_TAXONOMY, Taxonomy

RATER = "rater_id"
#: Label sets of one item that a task compares with the item's other sets.
SETS_PER_TASK = 1000


def bit_names(taxonomy: Taxonomy) -> list[str]:
    """The label that each bit stands for."""
    names = sorted(taxonomy.labels)
    if len(names) > 63:
        raise ValueError(f"{len(names)} labels do not fit one 64-bit integer")
    return names


def _bit(labels: Column | str, place: int) -> Column:
    return F.shiftright(labels, place).bitwiseAND(F.lit(1))


def packed_labels(taxonomy: Taxonomy) -> Column:
    """The labels chosen on a row as the bits of one long; a null indicator is not chosen."""
    packed = F.lit(0).cast("long")
    for place, name in enumerate(bit_names(taxonomy)):
        packed = packed + chosen(name).cast("long") * F.lit(1 << place)
    return packed


def rater_choices(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One row per item and rater: their ``labels``, ``n_rows`` and ``n_flagged``.

    A rater chose a label if any of their rows for the item has it; repeated
    rows only raise the row counts.
    """
    return ann.groupBy(ITEM, RATER).agg(
        F.bit_or(packed_labels(taxonomy)).alias("labels"), F.count("*").alias("n_rows"), F.count_if(FLAG).alias("n_flagged"))


def emotion_agreement(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per label, how far raters agree on it beyond chance: Fleiss' kappa for any number of raters.

    Of the n raters of an item, v chose the label: v(v-1)/2 + (n-v)(n-v-1)/2 of
    the n(n-1)/2 pairs agree.  Items with a single rater say nothing about
    agreement and are left out; without any other item the counts are 0 and the
    rest is null.
    """
    names = bit_names(taxonomy)
    # Dealt out by item first: before that, a task would hold wide sums for nearly every rating.
    votes = rater_choices(ann, taxonomy).select(ITEM, "labels").repartition(ITEM).groupBy(ITEM).agg(
        F.count("*").alias("n"), *[F.sum(_bit("labels", i)).alias(f"v{i}") for i in range(len(names))]).where("n > 1")
    n = F.col("n")

    def agreeing(v: Column) -> Column:
        return (v * (v - 1) + (n - v) * (n - v - 1)) / (n * (n - 1))

    sums = [s for i in range(len(names)) for s in (F.sum(f"v{i}").alias(f"v{i}"), F.avg(agreeing(F.col(f"v{i}"))).alias(f"o{i}"))]
    total = votes.agg(F.count("*").alias("n_items"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"), *sums)
    rows = [F.struct(F.lit(name).alias("label"), (F.col(f"v{i}") / F.col("n_ratings")).alias("chosen_share"), F.col(f"o{i}").alias("observed"))
            for i, name in enumerate(names)]
    share = F.col("chosen_share")
    per_label = total.select("n_items", "n_ratings", F.inline(F.array(*rows))).withColumn("expected", share * share + (1 - share) * (1 - share))
    kappa = F.when(F.col("expected") < 1, (F.col("observed") - F.col("expected")) / (1 - F.col("expected")))
    return per_label.select("label", "n_items", "n_ratings", "chosen_share", "observed", "expected", kappa.alias("kappa"))


def _set_agreement(choices: DataFrame) -> DataFrame:
    """Per item and label set: how many other raters there are, and the summed overlap with their sets.

    Equal sets of an item are compared once, weighted by their raters.  An
    item's sets are dealt to several tasks if there are very many.
    """
    sets = choices.groupBy(ITEM, "labels").agg(F.count("*").alias("n"))
    tasks = F.ceil(F.count("*").over(Window.partitionBy(ITEM)) / SETS_PER_TASK)
    sets = sets.withColumn("tasks", tasks)
    own = sets.select(ITEM, "labels", F.pmod(F.xxhash64("labels"), "tasks").alias("task"))
    others = sets.select(ITEM, F.col("labels").alias("others"), "n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"))
    either = F.bit_count(F.col("labels").bitwiseOR(F.col("others")))
    both = F.bit_count(F.col("labels").bitwiseAND(F.col("others")))
    overlap = F.when(either == 0, 1.0).otherwise(both / either)
    # Each rater's own set is among the others once, with an overlap of 1.
    return own.join(others, [ITEM, "task"]).groupBy(ITEM, "labels").agg(
        (F.sum("n") - 1).alias("n_others"), (F.sum(F.col("n") * overlap) - 1).alias("overlap"))


def rater_profiles(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per rater: workload, labelling habits, and agreement with the other raters of the same items.

    Two raters agree on an item by the labels that both chose over those that
    either chose, fully if neither chose any.  ``agreement`` is the mean over all
    (item, other rater) pairs, null for a rater who never shares an item.
    """
    choices = rater_choices(ann, taxonomy)
    compared = choices.join(_set_agreement(choices), [ITEM, "labels"])
    return compared.groupBy(RATER).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_items"),
        (F.sum("n_flagged") / F.sum("n_rows")).alias("unclear_fraction"),
        F.avg(F.bit_count("labels")).alias("labels_per_item"),
        F.sum("n_others").alias("n_pairs"),
        F.when(F.sum("n_others") > 0, F.sum("overlap") / F.sum("n_others")).alias("agreement"))


def emotion_confusions(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Pairs of labels that raters of one item choose instead of each other.

    For each label chosen on an item, ``missed`` holds the labels that some
    rater who chose it did not choose.  Two labels are confused on the item if
    each is among those missed with the other.  Only labels chosen on an item
    are paired, so pairs that never meet give no row.
    """
    names = bit_names(taxonomy)
    places = F.array_compact(F.array(*[F.when(_bit("labels", i) == 1, F.lit(i)) for i in range(len(names))]))
    missed = rater_choices(ann, taxonomy).select(ITEM, "labels", F.explode(places).alias("label")).groupBy(ITEM, "label").agg(
        F.bit_or(F.bitwise_not("labels")).alias("missed"))
    chosen_labels = missed.groupBy(ITEM).agg(F.collect_list(F.struct("label", "missed")).alias("found"))
    pairs = chosen_labels.select("found", F.explode("found").alias("a")).select(
        "a", F.explode(F.filter("found", lambda b: b["label"] > F.col("a.label"))).alias("b"))
    confused = F.expr("shiftright(a.missed, b.label) & shiftright(b.missed, a.label) & 1") == 1
    counts = pairs.groupBy(F.col("a.label").alias("a"), F.col("b.label").alias("b")).agg(
        F.count("*").alias("n_both"), F.count_if(confused).alias("n_confused"))
    name = F.array(*[F.lit(n) for n in names])
    return counts.select(
        F.get(name, F.col("a")).alias("emotion_a"), F.get(name, F.col("b")).alias("emotion_b"), "n_both", "n_confused",
        (F.col("n_confused") / F.col("n_both")).alias("confused_share"))
