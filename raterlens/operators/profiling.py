"""Data profiling and quality checks of the annotation table.

Everything here is a distributed aggregate; only fixed-size summaries (a
min and max for histogram edges, schema metadata) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raterlens.functions.labels import n_labels
from raterlens.functions.text import char_len, word_len
from raterlens.operators.features import ITEM
from raterlens.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def one_row(parts: Sequence[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row.

    A union followed by a global aggregate: no join, so no cartesian product
    appears in the plan.
    """
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    names = []
    for p in parts:
        names += [c for c in p.columns if c not in names]
    return out.agg(*[F.max(c).alias(c) for c in names])


def _stack(columns: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An explode of (name, value) structs: a wide one-row aggregate as long rows."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in columns])
    )


def table_overview(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count, column count and column names of each named table."""
    parts = []
    for name, df in tables:
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column, plus a total row."""
    exprs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        exprs.append(F.count_if(missing).alias(f"_m{len(exprs)}"))
    wide = df.agg(*exprs)
    total = F.lit(0).cast("long")
    for i in range(len(exprs)):
        total = total + F.col(f"_m{i}")
    rows = [
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("column_pos"), F.col(f"_m{i}").alias("n_missing"))
        for i, f in enumerate(df.schema.fields)
    ]
    rows.append(F.struct(F.lit("(total)").alias("column"), F.lit(0).alias("column_pos"), total.alias("n_missing")))
    return wide.select(F.inline(F.array(*rows)))


def describe(values: DataFrame, measure: str, value_col: str = "value") -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of one column."""
    v = F.col(value_col).cast("double")
    return values.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, F.lit(0.25)).alias("q25"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.percentile(v, F.lit(0.75)).alias("q75"),
        F.max(v).alias("max"),
    ).select(F.lit(measure).alias("measure"), "*")


def feature_summary(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """As :func:`describe` for several columns, in one pass over ``items``."""
    def stats(name: str) -> Column:
        v = F.col(name).cast("double")
        quartiles = [F.percentile(v, F.lit(p)).alias(q) for p, q in ((0.25, "q25"), (0.5, "median"), (0.75, "q75"))]
        return F.struct(F.lit(name).alias("feature"), F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                        F.min(v).alias("min"), *quartiles, F.max(v).alias("max"))

    return items.agg(F.array(*[stats(c) for c in columns]).alias("rows")).select(F.inline("rows"))


def describe_annotations(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Summary statistics of text lengths, labels per row and raters per item."""
    text_rows = ann.filter(F.col("text").isNotNull())
    parts = [
        describe(text_rows.select(char_len(F.col("text")).alias("value")), "char_len"),
        describe(text_rows.select(word_len(F.col("text")).alias("value")), "word_len"),
        describe(ann.select(n_labels(taxonomy.labels).alias("value")), "n_labels"),
        describe(
            ann.groupBy(ITEM).agg(F.countDistinct("rater_id").alias("value")), "raters"
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(values: DataFrame, bins: int, value_col: str = "value") -> DataFrame:
    """Equal-width histogram between min and max; the last bin is closed; empty bins kept.

    The two edges are a fixed-size summary fetched first; binning and
    counting stay distributed, and the bin grid is a generated range.
    """
    v = F.col(value_col).cast("double")
    edges = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = values.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if edges["lo"] is None:
        return grid.select(
            "bin", F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"),
        )
    lo, hi = float(edges["lo"]), float(edges["hi"])
    width = (hi - lo) / bins if hi > lo else 1.0
    binned = (
        values.filter(v.isNotNull())
        .select(F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1)).alias("bin"))
        .groupBy("bin")
        .count()
    )
    return grid.join(binned, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"),
    )


def duplicate_texts(ann: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` texts on the most rows among those on more than one row."""
    counts = (
        ann.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    top_rows = counts.orderBy(F.desc("n"), F.asc("text")).limit(top)
    w = Window.orderBy(F.desc("n"), F.asc("text"))
    return top_rows.select(F.row_number().over(w).alias("rank"), "text", "n")


def label_frequency(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, top: int = 10) -> DataFrame:
    """Votes per indicator (emotions and neutral), ranked, with the top emotions marked."""
    indicators = taxonomy.indicators
    wide = ann.agg(
        *[F.count_if(F.col(l) == 1).alias(l) for l in indicators]
    )
    long = wide.select(_stack([(l, F.col(l)) for l in indicators], "label", "votes").alias("r")).select("r.*")
    is_emotion = F.col("label") != F.lit(taxonomy.neutral)
    rank_all = Window.orderBy(F.desc("votes"), F.asc("label"))
    rank_emotion = Window.partitionBy(is_emotion).orderBy(F.desc("votes"), F.asc("label"))
    return long.select(
        "label",
        "votes",
        F.row_number().over(rank_all).alias("rank"),
        (is_emotion & (F.row_number().over(rank_emotion) <= top)).alias("top10_emotions"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Frequency of each value of a column; null forms its own row."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def raters_per_item(ann: DataFrame) -> DataFrame:
    """How many items have 1, 2, 3 ... distinct raters."""
    per_item = ann.groupBy(ITEM).agg(F.countDistinct("rater_id").alias("raters"))
    return per_item.groupBy("raters").agg(F.count(F.lit(1)).alias("n_items"))


def unclear_rate(ann: DataFrame) -> DataFrame:
    """Percentage of rows flagged very unclear among rows with a flag value."""
    flag = F.col("example_very_unclear")
    return ann.agg(
        (F.lit(100.0) * F.count_if(flag) / F.count(flag)).alias("unclear_pct")
    ).select(F.when(F.col("unclear_pct").isNull(), None).otherwise(F.col("unclear_pct")).alias("unclear_pct"))


def top_groups(ann: DataFrame, top: int = 15) -> DataFrame:
    """Groups with the most distinct items (null group left out)."""
    per_group = (
        ann.filter(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.countDistinct(ITEM).alias("n_items"))
    )
    best = per_group.orderBy(F.desc("n_items"), F.asc("subreddit")).limit(top)
    w = Window.orderBy(F.desc("n_items"), F.asc("subreddit"))
    return best.select(F.row_number().over(w).alias("rank"), "subreddit", "n_items")


def key_uniqueness(checks: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows against distinct keys per named check; a null key is a value."""
    parts = []
    for name, df, keys in checks:
        parts.append(
            df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .select(
                F.lit(name).alias("check"),
                F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                "n_distinct",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("unique", F.col("n_rows") == F.col("n_distinct"))


def annotation_summary(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One-row headline profile of the annotation table."""
    indicators = taxonomy.indicators
    any_chosen = F.lit(False)
    for l in indicators:
        any_chosen = any_chosen | F.coalesce(F.col(l) != 0, F.lit(False))
    base = ann.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("example_very_unclear")).alias("_flagged"),
        F.count_if(F.col(taxonomy.neutral) == 1).alias("neutral_rows"),
        F.count_if(~any_chosen).alias("empty_rows"),
    )
    items = ann.agg(F.countDistinct(ITEM).alias("n_items"))
    raters = ann.agg(F.countDistinct("rater_id").alias("n_raters"))
    groups = ann.agg(F.countDistinct("subreddit").alias("n_groups"))
    one = one_row([base, items, raters, groups])
    return one.select(
        "n_rows", "n_items", "n_raters", "n_groups",
        F.try_divide("n_rows", "n_items").alias("mean_rows_per_item"),
        F.try_divide(100.0 * F.col("_flagged"), "n_rows").alias("unclear_pct"),
        "neutral_rows", "empty_rows",
    )


def quality_report(
    ann: DataFrame, assigned_groups: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Counts of the annotation table's known defects, one row per check.

    ``assigned_groups`` holds the group names of one stored clustering.
    """
    indicators = taxonomy.indicators
    null_label = F.lit(False)
    bad = F.lit(False)
    for l in indicators:
        null_label = null_label | F.col(l).isNull()
        bad = bad | (F.col(l).isNotNull() & ~F.col(l).isin(0, 1))
    totals = ann.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("subreddit").isNull()).alias("null_subreddit"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(null_label).alias("null_label_rows"),
        F.count_if(bad).alias("bad_indicator_rows"),
    )
    # Dealt out by item first: few rows are copies, so tasks that read the table would hold nearly all of theirs.
    distinct_rows = ann.repartition(ITEM).distinct().agg(F.count(F.lit(1)).alias("_d"))
    rater_pairs = ann.groupBy(ITEM, "rater_id").agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count(F.lit(1)).alias("_p")
    )
    groups_per_item = ann.groupBy(ITEM).agg(F.countDistinct("subreddit").alias("_g"))
    items = groups_per_item.agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("_g") >= 2).alias("multi_group_items"),
    )
    names = assigned_groups.select(F.col("subreddit").alias("_s")).distinct()
    assigned_items = (
        ann.select(ITEM, "subreddit")
        .join(names, F.col("subreddit") == F.col("_s"), "left_semi")
        .select(ITEM)
        .distinct()
        .agg(F.count(F.lit(1)).alias("_assigned"))
    )
    one = one_row([totals, distinct_rows, rater_pairs, items, assigned_items])
    checks = [
        ("rows", F.col("rows")),
        ("items", F.col("items")),
        ("repeated_rows", F.col("rows") - F.col("_d")),
        ("repeated_rater_rows", F.col("rows") - F.col("_p")),
        ("null_subreddit", F.col("null_subreddit")),
        ("null_text", F.col("null_text")),
        ("null_label_rows", F.col("null_label_rows")),
        ("bad_indicator_rows", F.col("bad_indicator_rows")),
        ("multi_group_items", F.col("multi_group_items")),
        ("unassigned_items", F.col("items") - F.col("_assigned")),
    ]
    return one.select(_stack([(n, c.cast("long")) for n, c in checks], "check", "n").alias("r")).select("r.*")

