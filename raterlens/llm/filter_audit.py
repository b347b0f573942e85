"""Audit how text filters overlap: what each removes in every order of applying them.

Each document gets a mask with one bit per filter that it fails.  Documents are
counted by mask; what any order of filters keeps and removes are sums of these
few counts.

One filter fails repeated texts.  A counting Bloom filter over all texts comes
first: its counters stop at two, and a text that owns a counter below two occurs
once.  Only texts that may repeat are shuffled, as a digest of the whole text, to
find the smallest id of each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raterlens.llm.text_arrays import mix
from raterlens.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
#: Counters that each text raises, counters per text, and the bits that number a block of counters.
PROBES = 4
COUNTERS_PER_TEXT = 8
BLOCK_BITS = 16
#: The filter reaches every task.  Beyond this many counters (128 MB) it stops growing and clears fewer texts.
MOST_BITS = 30


def short_text(words: Column, text: Column) -> Column:
    """Fewer than 200 words."""
    return F.size(words) < 200


def repetitive(words: Column, text: Column) -> Column:
    """Distinct words are less than half of all words."""
    return 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)


def shouting(words: Column, text: Column) -> Column:
    """More than 3% of the characters are A-Z."""
    return 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text)


def symbols(words: Column, text: Column) -> Column:
    """Holds one of ``# $ % & * |``."""
    return text.rlike("[#$%&*|]")


TEXT_FILTERS = (short_text, repetitive, shouting, symbols)


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Counters of each hash, a row per probe."""
    hashes = mix(hashes.view(np.uint64))
    step = mix(hashes) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) >> np.uint64(64 - bits) for i in range(PROBES)]).astype(np.int64)


def _raised(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Counters that the batches raise, at most twice each, by block of counters."""
    for batch in batches:
        hashes, times = np.unique(np.asarray(batch.column(0)), return_counts=True)
        places = np.sort(_probes(np.concatenate([hashes, hashes[times > 1]]), bits).ravel())
        third = np.zeros(len(places), bool)
        third[2:] = places[2:] == places[:-2]
        places = places[~third]
        blocks, first = np.unique(places >> BLOCK_BITS, return_index=True)
        inner = (places & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks), pa.array([p.tobytes() for p in np.split(inner, first[1:])] if len(blocks) else [], pa.binary())],
            ["block", "places"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit per counter of a block: whether it reached two.  Rows of a block come one after another."""
    block, counts = None, np.zeros(1 << BLOCK_BITS, np.int64)

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(counts > 1).tobytes()])], ["block", "again"])

    for batch in batches:
        for number, places in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if number != block:
                if block is not None:
                    yield finished()
                block, counts = number, np.zeros(1 << BLOCK_BITS, np.int64)
            counts += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=1 << BLOCK_BITS)
    if block is not None:
        yield finished()


def repeat_filter(hashes: DataFrame, texts: int) -> tuple[np.ndarray, int]:
    """Bits of the counters that reached two, and the number of address bits.

    ``hashes`` has one column, a 64-bit hash of each text.  Tasks send the
    counters that they raise to one place per block of counters, where they add up.
    """
    bits = min(MOST_BITS, max(BLOCK_BITS, (COUNTERS_PER_TEXT * texts - 1).bit_length()))
    raised = hashes.mapInArrow(lambda batches: _raised(batches, bits), "block long, places binary")
    merged = raised.repartition("block").sortWithinPartitions("block").mapInArrow(_merged, "block long, again binary")
    again = np.zeros((1 << bits) // 8, np.uint8)
    size = (1 << BLOCK_BITS) // 8
    for row in merged.toLocalIterator():
        again[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["again"], np.uint8)
    return again, bits


def mark_documents(documents: DataFrame, filters: Sequence = TEXT_FILTERS) -> DataFrame:
    """``doc_id``, ``lang`` and ``failed``: a bit for each of ``filters``, then one for repeated texts.

    A text is repeated if a document with a smaller id has the same one.  A
    null text is an empty one; a null id is larger than all others.  There is
    one row per input row.  Equal rows don't repeat each other.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    again, bits = repeat_filter(documents.select(F.xxhash64(text)), documents.count())
    shared = spark.sparkContext.broadcast(again)

    def keep_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probes = _probes(np.asarray(batch.column("hash")), bits)
            hit = ((shared.value[probes >> 3] >> (7 - (probes & 7)).astype(np.uint8)) & 1).all(axis=0)
            digest = pa.compute.if_else(pa.array(hit), batch.column("digest"), None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], digest], ["doc_id", "lang", "failed", "digest"])

    texts = documents.select("doc_id", "lang", text.alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    failed = sum((F.when(fails(F.col("words"), F.col("text")), 1 << i).otherwise(0) for i, fails in enumerate(filters)), F.lit(0))
    types = dict(documents.dtypes)
    marked = texts.select(
        "doc_id", "lang", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("hash")
    ).mapInArrow(keep_repeats, f"doc_id {types['doc_id']}, lang {types['lang']}, failed int, digest binary").checkpoint()

    first = marked.where("digest is not null").groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"))
    repeated = F.col("digest").isNotNull() & F.col("same").isNull()
    return marked.join(first, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("same")), "left").select(
        "doc_id", "lang", (F.col("failed") + F.when(repeated, 1 << len(filters)).otherwise(0)).alias("failed"))


def _orders(spark: SparkSession, names: str) -> DataFrame:
    """Every step of every order of the filters, with the mask of the filters before it."""
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, place in enumerate(order, 1):
            rows.append(("".join(names[i] for i in order), step, 1 << place, before))
            before |= 1 << place
    return spark.createDataFrame(rows, "filter_order string, step int, filter int, before int")


def audit_orders(marked: DataFrame, labels: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of each order, per language.

    ``marked`` is the result of :func:`mark_documents`; ``names`` has a letter
    for each bit.  ``labels`` says by ``doc_id`` whether ``quality`` and
    ``toxic`` are 1.  Counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, gone before),
    ``unique_fails`` (failing its filter only), ``good_lost`` and
    ``toxic_lost`` among the removed.  ``shapley`` adds up what the filter
    removes over all orders.

    A null language counts as an empty one; documents without a label, or with
    a null one, are neither good nor toxic.  Of several labels the highest counts.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    part = F.coalesce("lang", F.lit("")).alias("part")
    counts = marked.join(known, "doc_id", "left").groupBy(part, "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    orders = _orders(marked.sparkSession, names)
    every = (1 << len(names)) - 1
    steps = [F.struct(F.lit(1 << i).alias("filter"), F.lit(before).alias("before"))
             for i in range(len(names)) for before in range(every + 1) if not before >> i & 1]
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(of: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    sums = counts.select("*", F.inline(F.array(*steps))).groupBy("part", "filter", "before").agg(
        total("n", ~fails & ~gone).alias("kept"),
        total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"),
        total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"),
        total("toxic", fails & ~gone).alias("toxic_lost"))
    placed = sums.join(F.broadcast(orders), ["filter", "before"])
    return placed.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
