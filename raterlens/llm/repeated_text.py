"""Removal of repeated byte strings with a sparse, range-partitioned suffix array.

A string of ``length`` bytes that occurs twice has the same anchors in both
places: its ``GRAM``-byte grams with the lowest hash.  So only suffixes that
start at an anchor are sorted, about one in thirty.

1.  Anchors are counted by hash; those that occur once are done with.
2.  The suffixes of the others, with the bytes before them that belong to
    them, are partitioned by range of their leading bytes; Spark samples the
    splitters.  Equal leading bytes stay together, but very common ones are
    spread over several parts.
3.  Each bucket is sorted by multikey quicksort, eight bytes at a time, and
    strings equal to an earlier one are marked.
4.  The strings of spread suffixes that no earlier one in their part equals are
    compared between the parts by digest: the first of each digest stays.
5.  Each document gathers its marks and drops the bytes they cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.llm.text_arrays import mix, small_batches, text_buffers

GRAM = 36
SEGMENT = 1 << 20
BUCKET_BYTES = 8 << 20
#: Occurrences of one anchor that are compared at once.
TOGETHER = 4096
#: Common anchors are marked in a table of this many bits, sent to every executor,
#: as long as it stays mostly empty; more of them are joined by shuffle.
SKETCH_BITS = 27
#: Common anchors that are spread over parts by their own number of occurrences.  The others
#: are spread over as many parts as the last of these.
MOST_COMMON = 100_000
SUFFIX = "doc_id long, start long, before binary, suffix binary, parts int"
#: A run of marked strings, or a suffix whose ``fresh`` strings (one byte each, 1 if so) are still to be compared.
JUDGED = "doc_id long, start long, count long, before binary, suffix binary, fresh binary"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    powers, inverses = (np.multiply.accumulate(np.append(np.uint64(1), np.full(SEGMENT + 4096, b, np.uint64)))
                        for b in (base, pow(base, -1, 1 << 64)))
    return mix(np.arange(1, 257, dtype=np.uint64)), powers, inverses


def _segments(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first text, its byte offset, bounds) of runs of texts, long texts in overlapping pieces."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SEGMENT, "right")) - 1)
        size = int(bounds[row + 1] - bounds[row])
        if last == row + 1 and size > SEGMENT:
            for at in range(0, size - length + 1, SEGMENT - length + 1):
                yield row, at, np.array([at, min(size, at + SEGMENT)]) + bounds[row]
        else:
            yield row, 0, bounds[row:last + 1]
        row = last


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor, first string, number of strings and hash of each anchor; positions within the text.

    Every string start of a text belongs to exactly one anchor.  The last
    array marks anchors whose strings all repeat those of an earlier anchor in
    the same text.
    """
    found = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64), np.zeros(0, bool))]
    codes, powers, inverses = _tables()
    window = length - GRAM + 1
    for row, shift, part in _segments(data, bounds, length):
        text = data[part[0]:part[-1]]
        if len(text) < length:
            continue
        running = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes[text] * powers[:len(text)], out=running[1:])
        grams = (running[GRAM:] - running[:-GRAM]) * inverses[:len(text) - GRAM + 1]
        hashes = mix(grams)
        lowest = (hashes & ~np.uint64((1 << 21) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= window:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if span < window:
            lowest = np.minimum(lowest[:span - window], lowest[window - span:])
        anchor = (lowest & np.uint64((1 << 21) - 1)).astype(np.int64)
        local = part - part[0]
        ends = np.repeat(local[1:], np.diff(local))[:len(anchor)]
        valid = np.arange(len(anchor)) + length <= ends
        change = np.ones(len(anchor), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1]
        first = np.flatnonzero(change & valid)
        if not len(first):
            continue
        edge = np.flatnonzero(change | ~valid)
        after = np.append(edge, len(anchor))[np.searchsorted(edge, first, "right")]
        owner = np.searchsorted(local, first, "right") - 1
        # The lowest hashes are all small; mixing spreads them over the whole range again.
        place, count, keys = anchor[first], after - first, mix(hashes[anchor[first]])
        again = _same_as_before(text, owner, keys, place, first, count, length)
        base = local[owner] - shift
        found.append((row + owner, place - base, first - base, count, keys, again))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _same_as_before(text: np.ndarray, owner: np.ndarray, keys: np.ndarray, place: np.ndarray, first: np.ndarray,
                    count: np.ndarray, length: int) -> np.ndarray:
    again = np.zeros(len(keys), bool)
    order = np.lexsort((first, keys, owner))
    a, b = order[:-1], order[1:]
    alike = (owner[a] == owner[b]) & (keys[a] == keys[b]) & (count[a] == count[b]) & (place[a] - first[a] == place[b] - first[b])
    a, b = a[alike], b[alike]
    sizes = count[b] + length - 1
    for k in range(0, int(sizes.max(initial=0)), 8):
        at = np.minimum(k, sizes - 8)
        same = _eight(text, first[a] + at) == _eight(text, first[b] + at)
        a, b, sizes = a[same], b[same], sizes[same]
    again[b] = True
    return again


def _eight(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number that sorts like them."""
    return np.ndarray((len(data) - 7,), ">u8", np.ascontiguousarray(data), strides=(1,))[at].astype(np.uint64)


def multikey_sort(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by group, then by their words; returns the order and whether a row equals the one before.

    Multikey quicksort: a group is split by its next word only if that word
    differs within it, and single rows drop out.  Equal rows keep their order.
    """
    order = np.argsort(group, kind="stable")
    equal = np.append(False, group[order][1:] == group[order][:-1])
    for column in range(words.shape[1]):
        open_rows = np.flatnonzero(equal | np.append(equal[1:], False))
        if not len(open_rows):
            break
        own = np.cumsum(~equal[open_rows])
        word = words[order[open_rows], column]
        mixed = np.zeros(int(own[-1]) + 1, bool)
        mixed[own[1:][(own[1:] == own[:-1]) & (word[1:] != word[:-1])]] = True
        split = mixed[own]
        if split.any():
            rows, own, word = open_rows[split], own[split], word[split]
            sorted_rows = np.lexsort((word, own))
            order[rows] = order[rows[sorted_rows]]
            word = word[sorted_rows]
            equal[rows] = np.append(False, (own[1:] == own[:-1]) & (word[1:] == word[:-1]))
    return order, equal


def _aligned(before: pa.Array, suffix: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in columns around the anchor, and how many stand before and after it."""
    left = length - GRAM
    table = np.zeros((len(before), -(-(left + length) // 8) * 8 + 8), np.uint8)
    sizes = []
    for column, shift in ((before, None), (suffix, left)):
        _, offsets, raw = column.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        size = np.diff(offsets)
        rows = np.repeat(np.arange(len(size)), size)
        start = left - size if shift is None else np.full(len(size), shift)
        if len(rows):
            at = np.arange(offsets[0], offsets[-1])
            table[rows, at - np.repeat(offsets[:-1] - start, size)] = np.frombuffer(raw, np.uint8)[at]
        sizes.append(size)
    return table, sizes[0], sizes[1]


def _judge(rows: pa.Table, length: int) -> pa.Table:
    """The strings of these suffixes that repeat an earlier one, and suffixes that other parts still have to see."""
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    before, suffix = (rows[c].combine_chunks() for c in ("before", "suffix"))
    table, lead, tail = _aligned(before, suffix, length)
    left = length - GRAM
    words = table.view(">u8").astype(np.uint64)
    order, equal = multikey_sort(words, lead * 1024 + tail)
    copy = np.zeros(len(order), bool)
    copy[order[equal]] = True
    kept = np.flatnonzero(~copy)
    grams = np.ascontiguousarray(np.pad(table[kept, left:left + GRAM], ((0, 0), (0, -GRAM % 8)))).view(">u8").astype(np.uint64)
    order, equal = multikey_sort(grams, np.zeros(len(kept), np.int64))
    gram = np.empty(len(kept), np.int64)
    gram[order] = np.cumsum(~equal)
    shared = np.bincount(gram, minlength=len(kept) + 2)[gram] > 1
    kept, gram = kept[shared], gram[shared]
    marks = [(np.flatnonzero(copy), np.zeros(int(copy.sum()), np.int64), (lead + tail - length + 1)[copy])]
    for back in range(left + 1):
        own = np.flatnonzero((lead[kept] >= back) & (tail[kept] >= length - back))
        if len(own) < 2:
            continue
        piece = np.zeros((len(own), -(-length // 8) * 8), np.uint8)
        piece[:, :length] = table[kept[own], left - back:left - back + length]
        order, equal = multikey_sort(piece.view(">u8").astype(np.uint64), gram[own])
        hit = kept[own[order[equal]]]
        marks.append((hit, lead[hit] - back, np.ones(len(hit), np.int64)))
    row, offset, count = (np.concatenate(m) for m in zip(*marks, strict=True))
    order = np.lexsort((offset, row))
    row, offset, count = row[order], offset[order], count[order]
    starts = np.asarray(rows["start"])[row] + offset
    alone = (row[1:] != row[:-1]) | (starts[1:] != starts[:-1] + count[:-1])
    first = np.flatnonzero(np.append(True, alone)[:len(row)])
    marked = pa.table({
        "doc_id": rows["doc_id"].take(pa.array(row[first])), "start": pa.array(starts[first]),
        "count": pa.array(np.add.reduceat(count, first) if len(first) else first), "before": pa.nulls(len(first), pa.binary()),
        "suffix": pa.nulls(len(first), pa.binary()), "fresh": pa.nulls(len(first), pa.binary())})
    edges = np.append(0, np.cumsum(lead + tail - length + 1))
    change = np.zeros(edges[-1] + 1, np.int32)
    np.add.at(change, edges[row] + offset, 1)
    np.add.at(change, edges[row] + offset + count, -1)
    fresh = (np.cumsum(change[:-1]) == 0).astype(np.uint8)
    left_over = np.flatnonzero(~copy & (np.asarray(rows["parts"]) > 1))
    waiting = rows.take(pa.array(left_over)).append_column("count", pa.nulls(len(left_over), pa.int64()))
    waiting = waiting.append_column("fresh", _slices(fresh, edges[left_over], edges[left_over + 1])).select(marked.column_names)
    return pa.concat_tables([marked, waiting.cast(marked.schema)])


def _repeats(suffixes: DataFrame, length: int) -> DataFrame:
    """Range-partition the suffixes by their leading bytes and judge each bucket."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < BUCKET_BYTES:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            leads = rows["lead"].combine_chunks()
            last = leads[-1]
            cut = len(rows)
            while cut and leads[cut - 1] == last and rows["part"][cut - 1] == rows["part"][-1]:
                cut -= 1
            if cut:
                yield from _judge(rows.slice(0, cut).drop_columns(["lead", "part"]), length).to_batches()
            held = rows.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
        if held:
            yield from _judge(pa.Table.from_batches(held).drop_columns(["lead", "part"]), length).to_batches()

    keyed = suffixes.withColumn("lead", F.substring("suffix", 1, GRAM)).withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.col("parts")).cast("int"))
    return keyed.repartitionByRange("lead", "part").sortWithinPartitions("lead", "part").mapInArrow(
        judge, JUDGED)


def _repeats_between_parts(waiting: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``count`` of each fresh string that is not the first of its kind."""
    offset = F.explode(F.sequence(F.lit(1), F.octet_length("fresh"))).alias("offset")
    strings = waiting.select("doc_id", "start", "fresh", F.concat("before", "suffix").alias("bytes"), offset)
    strings = strings.where(F.substring("fresh", F.col("offset"), F.lit(1)) == F.lit(b"\1")).select(
        "doc_id", (F.col("start") + F.col("offset") - 1).alias("start"),
        F.unhex(F.md5(F.substring("bytes", F.col("offset"), F.lit(length)))).alias("digest"))
    place = F.struct("doc_id", "start")
    first = strings.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(first, "digest").where(place > F.col("first")).select("doc_id", "start", F.lit(1).cast("long").alias("count"))


def _anchor_keys(rows: DataFrame, length: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = text_buffers(batch.column(1))
            row, _, _, _, keys, again = anchors(data, bounds, length)
            ids = np.asarray(batch.column(0))[row[~again]]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys[~again].view(np.int64))], ["doc_id", "key"])

    return rows.mapInArrow(read, "doc_id long, key long")


def _sketch(common: DataFrame) -> np.ndarray | None:
    """One bit per hash of a common anchor, or None if there are too many for a sparse table."""
    if common.count() > 1 << (SKETCH_BITS - 4):
        return None
    bit = F.shiftrightunsigned("key", 64 - SKETCH_BITS)
    words = common.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - SKETCH_BITS}) & 31))")).alias("bits")).toArrow()
    table = np.zeros(1 << (SKETCH_BITS - 5), np.uint32)
    table[np.asarray(words["word"])] = np.asarray(words["bits"]).astype(np.uint32)
    return table


def _marked(sketch: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Whether the table has each hash; without a table all count."""
    if sketch is None:
        return np.ones(len(keys), bool)
    bit = keys >> np.uint64(64 - SKETCH_BITS)
    return (sketch[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def _suffixes(rows: DataFrame, keys: DataFrame, length: int) -> DataFrame:
    """The suffixes of all anchors that occur more than once.

    Those that occur more than ``TOGETHER`` times are spread over several parts.
    Spreading a rarer one as well, as a bit of the table may tell, costs work but changes nothing.
    """
    common = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    sketch = _sketch(common)
    often = common.where(F.col("n") > TOGETHER).orderBy(F.desc("n"), "key").limit(MOST_COMMON).orderBy("key").toArrow()
    often_keys, often_parts = np.asarray(often["key"]), -(-np.asarray(often["n"]) // TOGETHER)
    fewest = int(min(often["n"].to_pylist(), default=0))
    more = common.where((F.col("n") > TOGETHER) & (F.col("n") <= fewest)) if len(often) == MOST_COMMON else None
    more_parts = 1 if more is None else -(-fewest // TOGETHER)
    shared = rows.sparkSession.sparkContext.broadcast((sketch, often_keys, often_parts, None if more is None else _sketch(more)))
    if sketch is None:
        wanted = keys.join(common, "key").groupBy("doc_id").agg(F.collect_set("key").alias("wanted"))
        rows = rows.join(wanted, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, often_keys, often_parts, more = shared.value
        for batch in small_batches(batches):
            data, bounds = text_buffers(batch.column(1))
            row, place, first, count, keys, again = anchors(data, bounds, length)
            if sketch is None:
                listed = batch.column(2)
                known = np.zeros(len(row), bool)
                for i, j, own in zip(np.searchsorted(row, np.arange(len(listed))), np.searchsorted(row, np.arange(len(listed)), "right"), listed, strict=True):
                    known[i:j] = np.isin(keys[i:j].view(np.int64), np.asarray(own.values))
            else:
                known = _marked(sketch, keys)
            known &= ~again
            row, place, first, count, keys = row[known], place[known], first[known], count[known], keys[known]
            parts = np.where(_marked(more, keys), more_parts, 1).astype(np.int32)
            if len(often_keys):
                at = np.minimum(np.searchsorted(often_keys, keys.view(np.int64)), len(often_keys) - 1)
                parts = np.where(often_keys[at] == keys.view(np.int64), often_parts[at], parts).astype(np.int32)
            ids = np.asarray(batch.column(0))[row]
            start, middle, end = (bounds[row] + x for x in (first, place, first + count + length - 1))
            for i in range(0, len(row), 8192):
                cut = slice(i, i + 8192)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[cut]), pa.array(first[cut]), _slices(data, start[cut], middle[cut]), _slices(data, middle[cut], end[cut]),
                     pa.array(parts[cut])], ["doc_id", "start", "before", "suffix", "parts"])

    return rows.mapInArrow(read, SUFFIX)


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    at = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def _covered(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + counts + length - 1, size), -1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept`` of each document.

    A byte of the UTF-8 text goes if a ``length``-byte string that covers it
    also starts earlier: in a document with a smaller id, or further ahead in
    the same one.  ``kept`` are the remaining bytes; ``n_spans`` counts the
    gaps.  A null text is empty, and texts shorter than ``length`` stay whole.
    Rows without an id are left out; ids should be unique.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    once = _repeats(_suffixes(rows, _anchor_keys(rows, length), length), length).checkpoint()
    between = _repeats_between_parts(once.where("suffix is not null"), length)
    marks = once.where("suffix is null").select("doc_id", "start", "count").union(between)
    listed = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = text_buffers(batch.column(1))
            row, _, first, count, _, again = anchors(data, bounds, length)
            row, first, count = row[again], first[again], count[again]
            lists = batch.column(2).fill_null([])
            listed = lists.flatten()
            row = np.append(row, np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets))))
            first = np.append(first, np.asarray(listed.field("start")))
            count = np.append(count, np.asarray(listed.field("count")))
            gone = _covered(len(data), bounds[row] + first, count, length)
            results = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                out = gone[a:b]
                kept = data[a:b][~out].tobytes()
                spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
                results.append((b - a, b - a - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return rows.join(listed, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
