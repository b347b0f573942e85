"""Turn the raw annotation dump into a clean table: one row per item and rater."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.operators.features import FLAG, GROUP
from raterlens.taxonomy import DEFAULT_TAXONOMY, Taxonomy

#: Columns that describe the item and are equal on all its rows once cleaned.
ITEM_COLUMNS = ("text", "author", "subreddit", "link_id", "parent_id", "created_utc")


def split_usable(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> tuple[DataFrame, DataFrame]:
    """Rows whose indicators are all 0, 1 or null, and the other rows."""
    wrong = F.lit(False)
    for name in taxonomy.indicators:
        wrong = wrong | F.coalesce(~F.col(name).isin(0, 1), F.lit(False))
    return ann.where(~wrong), ann.where(wrong)


def _packed(usable: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Rows with their indicators in one long, two bits each: 0 for null, 1 for 0 and 2 for 1."""
    if len(indicators) > 31:
        raise ValueError(f"{len(indicators)} indicators do not fit one 64-bit integer")
    marks = F.lit(0).cast("long")
    for i, name in enumerate(indicators):
        marks = marks + F.coalesce(F.col(name) + 1, F.lit(0)).cast("long") * F.lit(1 << 2 * i)
    return usable.select("id", "rater_id", FLAG, *ITEM_COLUMNS, marks.alias("marks"))


def item_communities(rows: DataFrame) -> DataFrame:
    """The community of every item that has one.

    Names that are equal in lower case take their most frequent spelling in the
    table, then an item takes its most frequent name; the first by code point on a tie.
    Only counts per item and name are joined to the spellings, not the rows.
    Null names are left out by their count: a filter on the name would reach
    down to the table, and the rows would be dealt out once more for it.
    """
    named = rows.withColumn("folded", F.lower(GROUP))
    spellings = named.groupBy(F.col("folded").alias("name")).agg(F.mode(GROUP, True).alias("spelling"))
    counts = named.groupBy("id", "folded").agg(F.count(GROUP).alias("n")).where("n > 0")
    return counts.join(spellings, F.col("folded").eqNullSafe(F.col("name"))).groupBy("id").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias(GROUP))


def clean_ratings(usable: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One row per ``id`` and ``rater_id`` from usable rows, with the same columns.

    Exact copies of a row count once.  A rater chose a label, or flagged the
    item, if any of their rows for it says so.  The item's own columns take the
    most frequent non-null value among its rows, the smallest on a tie, after
    the names of communities got one spelling.  Cleaning the result again
    changes nothing.

    The rows are dealt out by item once, with packed indicators; every later
    step that needs whole rows works where they lie.
    """
    rows = _packed(usable, taxonomy.indicators).where("id is not null").repartition("id").distinct()
    items = rows.groupBy("id").agg(*[F.mode(c, True).alias(c) for c in ITEM_COLUMNS if c != GROUP])
    raters = rows.groupBy("id", "rater_id").agg(F.coalesce(F.bool_or(FLAG), F.lit(False)).alias(FLAG), F.bit_or("marks").alias("marks"))
    chosen = [F.shiftright("marks", 2 * i + 1).bitwiseAND(F.lit(1)).cast("int").alias(name) for i, name in enumerate(taxonomy.indicators)]
    found = raters.join(items, "id").join(item_communities(rows), "id", "left")
    return found.select("id", "rater_id", FLAG, *ITEM_COLUMNS, *chosen).select(*usable.columns)
