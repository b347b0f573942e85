"""Item-level features: collapse rater rows into one row per item.

For an item with ``n`` annotation rows let ``v[l]`` be the rows choosing
label ``l``, ``m`` the labels with ``v[l] >= 1`` and ``u`` those with
``v[l] = n``.  Every feature is a function of ``n``, ``m``, ``u`` and the
count of rows flagged unclear, so one hash aggregate on the item key
computes all of them.  Its buffers are plain numbers, which keeps it in
whole-stage codegen and lets Spark combine rows map-side before the shuffle.
Null indicators count as 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterlens.functions.entropy import set_entropy, shannon_entropy
from raterlens.functions.labels import chosen
from raterlens.taxonomy import BUCKET_ORDER, DEFAULT_TAXONOMY, Taxonomy

ITEM = "comment_id"
GROUP = "subreddit"
FLAG = "example_very_unclear"

FEATURE_COLUMNS = (
    "emotional_entropy",
    "valence_mixing",
    "multi_label_count",
    "example_very_unclear",
    "unclear_fraction",
    "annotator_disagreement_score",
)

#: Labels that fit one number, a bit each.
LABELS_PER_MASK = 63


def _votes_column(label: str) -> str:
    return f"_v_{label}"


def vote_aggregates(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> list[Column]:
    """Sufficient statistics of an item: rows, flagged rows and votes per label.

    All are sums, so they can be merged across partitions, batches or
    stream epochs.
    """
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col(FLAG), 1).otherwise(0)).cast("long").alias("_flagged"),
    ]
    aggs += [F.sum(chosen(l)).cast("long").alias(_votes_column(l)) for l in taxonomy.labels]
    return aggs


def item_votes(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, item: str = ITEM) -> DataFrame:
    """One row per item with ``_n``, ``_flagged`` and ``_v_<label>`` columns."""
    return ann.groupBy(item).agg(*vote_aggregates(taxonomy))


def _union_count(taxonomy: Taxonomy, labels=None) -> Column:
    labels = taxonomy.labels if labels is None else labels
    total = F.lit(0).cast("long")
    for l in labels:
        total = total + F.when(F.col(_votes_column(l)) > 0, 1).otherwise(0)
    return total


def _intersection_count(taxonomy: Taxonomy) -> Column:
    total = F.lit(0).cast("long")
    for l in taxonomy.labels:
        total = total + F.when(F.col(_votes_column(l)) == F.col("_n"), 1).otherwise(0)
    return total


def multi_label_count_expr(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    return _union_count(taxonomy)


def emotional_entropy_expr(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Entropy of the 0/1 union vector, which is log2(m) (0 when m <= 1)."""
    return set_entropy(_union_count(taxonomy))


def valence_mixing_expr(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Entropy of the counts of union labels per valence bucket."""
    counts = [_union_count(taxonomy, taxonomy.bucket_labels(b)) for b in BUCKET_ORDER]
    return shannon_entropy(counts)


def disagreement_expr(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """(labels chosen by some row - labels chosen by every row) / number of labels."""
    return (_union_count(taxonomy) - _intersection_count(taxonomy)).cast("double") / F.lit(
        float(len(taxonomy.labels))
    )


def unclear_fraction_expr() -> Column:
    return F.col("_flagged").cast("double") / F.col("_n").cast("double")


def features_from_votes(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> list[Column]:
    """The six item features as expressions over the vote columns."""
    return _features(taxonomy, lambda labels: _union_count(taxonomy, labels), _intersection_count(taxonomy))


def _features(taxonomy: Taxonomy, by_any: Callable[[Sequence[str]], Column], by_all: Column) -> list[Column]:
    """``by_any`` counts those of some labels that any row chose, ``by_all`` the labels that all rows chose."""
    chosen_by_any = by_any(taxonomy.labels)
    return [
        set_entropy(chosen_by_any).alias("emotional_entropy"),
        shannon_entropy([by_any(taxonomy.bucket_labels(b)) for b in BUCKET_ORDER]).alias("valence_mixing"),
        chosen_by_any.alias("multi_label_count"),
        (F.col("_flagged") > 0).alias("example_very_unclear"),
        unclear_fraction_expr().alias("unclear_fraction"),
        ((chosen_by_any - by_all).cast("double") / F.lit(float(len(taxonomy.labels)))).alias("annotator_disagreement_score"),
    ]


def item_features(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """All six features, one row per distinct (item, group) pair.

    Features are computed over all of an item's rows whatever their group;
    an item whose rows name two groups (for example two letter cases)
    gives two rows with equal features, and a null group is a group of its
    own.  A row's labels are the bits of a number; the OR of an item's numbers
    has the labels that any row chose, their AND those that all rows chose.
    So only a few numbers move, first per (item, group), combined map-side so
    that even a very hot key moves one row per task; the few rows of an
    item then meet in a window over the item.
    """
    parts = [taxonomy.labels[i:i + LABELS_PER_MASK] for i in range(0, len(taxonomy.labels), LABELS_PER_MASK)]
    masks = [sum((chosen(label) * F.lit(1 << bit).cast("long") for bit, label in enumerate(part)), F.lit(0).cast("long")) for part in parts]
    rows = ann.select(ITEM, GROUP, FLAG, *[mask.alias(f"_mask{i}") for i, mask in enumerate(masks)])
    either = [(f"_any{i}", F.bit_or, f"_mask{i}") for i in range(len(parts))]
    every = [(f"_all{i}", F.bit_and, f"_mask{i}") for i in range(len(parts))]
    per_pair = rows.groupBy(ITEM, GROUP).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(FLAG).alias("_flagged"), *[join(mask).alias(name) for name, join, mask in either + every])
    item = Window.partitionBy(ITEM)
    per_item = per_pair.select(
        ITEM, GROUP, *[F.sum(c).over(item).alias(c) for c in ("_n", "_flagged")], *[join(name).over(item).alias(name) for name, join, _ in either + every])

    def count(masks: str, labels: Sequence[str]) -> Column:
        wanted = [sum(1 << bit for bit, label in enumerate(part) if label in labels) for part in parts]
        return sum((F.bit_count(F.col(f"{masks}{i}").bitwiseAND(F.lit(bits).cast("long"))) for i, bits in enumerate(wanted)), F.lit(0).cast("long"))

    return per_item.select(ITEM, GROUP, *_features(taxonomy, lambda labels: count("_any", labels), count("_all", taxonomy.labels)))


def multilabel_unclear(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per item: labels chosen by any row, whether any row is flagged, flagged share."""
    return item_votes(ann, taxonomy).select(
        ITEM,
        multi_label_count_expr(taxonomy).alias("multi_label_count"),
        (F.col("_flagged") > 0).alias("example_very_unclear"),
        unclear_fraction_expr().alias("unclear_fraction"),
    )


def entropy_valence(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per item: entropy of the chosen-label set and of its valence-bucket spread."""
    return item_votes(ann, taxonomy).select(
        ITEM,
        emotional_entropy_expr(taxonomy).alias("emotional_entropy"),
        valence_mixing_expr(taxonomy).alias("valence_mixing"),
    )


def disagreement_scores(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per item: share of labels chosen by some but not all of its rows."""
    return item_votes(ann, taxonomy).select(
        ITEM, disagreement_expr(taxonomy).alias("annotator_disagreement_score")
    )


def label_union(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per item and label: 1 if any row chose it (OR across rows)."""
    return ann.groupBy(ITEM).agg(*[F.max(chosen(l)).alias(l) for l in taxonomy.labels])


def label_intersection(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Per item and label: 1 if every row chose it (AND across rows; null breaks it)."""
    return ann.groupBy(ITEM).agg(*[F.min(chosen(l)).alias(l) for l in taxonomy.labels])


def item_groups(ann: DataFrame) -> DataFrame:
    """Distinct (item, group) pairs; a null group is a value of its own."""
    return ann.select(ITEM, GROUP).distinct()


def flags_as_integers(df: DataFrame) -> DataFrame:
    """Every boolean column as 0/1 int (null stays null), other columns unchanged."""
    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name)
            if f.dataType.typeName() == "boolean"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def merge_features(
    entropy: DataFrame, counts: DataFrame, disagreement: DataFrame, groups: DataFrame
) -> DataFrame:
    """Integrate separately computed feature tables.

    The three per-item tables are full-outer-joined on the item key, then
    the (item, group) pairs are attached with a left join, so an item under
    two groups gives two rows.
    """
    joined = entropy.join(counts, ITEM, "full").join(disagreement, ITEM, "full")
    return joined.join(groups, ITEM, "left").select(
        ITEM,
        "emotional_entropy",
        "valence_mixing",
        "multi_label_count",
        "example_very_unclear",
        "unclear_fraction",
        "annotator_disagreement_score",
        GROUP,
    )
