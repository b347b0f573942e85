"""Mix sources to target weights: nested hash thresholds instead of a sort.

Each source gets a word budget.  A document's hash gives it a fixed place in
its source, and the source takes every document below a threshold.  Word
counts are summed by source and hash bucket, the bucket in which the budget
runs out is found, and only that bucket is looked at again with finer buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterlens.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10
LEVELS = 4
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Word budget of each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, get ``weights`` in turn.  Together
    they share the words of the whole table; a source stops at
    ``most_repeats`` times its own words and the others share the rest by
    weight.  Sorted by how soon they stop, the sources that stop are the first
    ones, so running sums find them without iterating.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = (F.col("source_size") * most_repeats).cast("double")
    ranked = totals.withColumn("weight", weight).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weights_left)
    stops = F.col("cap") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~stops, F.col("level"))).over(everything)
    # Past the first source that does not stop, levels only fall: the largest is the common one.
    return level.select("source", "source_size",
                        F.when(stops, F.col("cap")).otherwise(shared * F.col("weight")).alias("target"))


def _refine(sized: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """Narrow each source's threshold by one more group of hash bits.

    ``budgets`` has ``source``, ``prefix`` (the bucket reached so far) and
    ``budget`` (words still to take inside it); ``words`` is what that bucket
    holds.
    """
    shift = 63 - BUCKET_BITS * level
    inside = sized.join(budgets.select("source", "prefix"), sized["source"].eqNullSafe(budgets["source"]))
    inside = inside.where(F.shiftright("place", shift + BUCKET_BITS) == F.col("prefix"))
    sums = (inside.groupBy(sized["source"], F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("words")))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    reached = sums.withColumn("before", running).alias("s").join(
        budgets.select("source", "budget").alias("b"), F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("before") <= F.col("budget")))
    return reached.groupBy(F.col("b.source").alias("source")).agg(
        F.max(F.struct("bucket", (F.col("budget") - F.col("before")).alias("rest"), "words")).alias("last")
    ).select("source", F.col("last.bucket").alias("prefix"), F.col("last.rest").alias("budget"), F.col("last.words").alias("words"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id``, ``text`` and ``source``.  Returns ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (the source's
    budget in words), ``copies`` and the ``keep`` columns.  A budget above a
    source's own words takes every document the whole number of times and
    those below the threshold once more, so ``copies`` never exceeds
    ``most_repeats``.  The document in which the budget runs out is taken if the
    source then comes nearer its target.  A document's place depends only on its id and text:
    reruns agree, and equal rows are taken together.

    A null text is empty; null sources form one source; an empty table gives
    an empty result.
    """
    checkpoint_root(documents.sparkSession)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("place")
    size = word_count(F.col("text")).alias("size")
    sized = documents.select("doc_id", "source", size, place).checkpoint()
    targets = source_targets(sized, weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("whole", whole.cast("int")).checkpoint()
    budgets = targets.select("source", F.lit(0).cast("long").alias("prefix"),
                             (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    for level in range(1, LEVELS + 1):
        budgets = _refine(sized, _small(budgets), level).checkpoint()
    shift = 63 - BUCKET_BITS * LEVELS
    # The last bucket, by now one document as a rule, is taken if the source then ends nearer its target.
    reached = F.col("b.prefix") + F.when(2 * F.col("b.budget") > F.col("b.words"), 1).otherwise(0)
    limits = targets.alias("t").join(budgets.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left")
    limits = _small(limits.select("t.*", F.coalesce(reached, F.lit(0)).alias("threshold")).checkpoint())
    rows = documents.select("doc_id", "source", size, place, *keep) if keep else sized
    joined = rows.alias("d").join(limits.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    once_more = (F.shiftright("place", shift) < F.col("threshold")) & (F.col("whole") < most_repeats)
    return joined.select("doc_id", "d.source", "size", "source_size", "target",
                         (F.col("whole") + once_more.cast("int")).alias("copies"), *keep)


def _small(sources: DataFrame) -> DataFrame:
    """Broadcast a table of sources if it is short; otherwise Spark joins it by shuffle."""
    return F.broadcast(sources) if len(sources.take(BROADCAST_SOURCES + 1)) <= BROADCAST_SOURCES else sources
