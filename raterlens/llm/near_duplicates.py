"""N-gram Jaccard join with adaptive multi-match prefixes.

Every text becomes its set of word shingles.  If the shingles are put in one
common order, two sets that are similar enough share at least m shingles among
their first ``size - overlap + m``: a longer prefix has to match more often.

1.  Short texts' prefixes in hash order already tell which texts have no
    partner: those whose prefix matches other texts too rarely.  Most of a
    corpus ends here.
2.  What remains is ordered by how rare its shingles are.  Texts that share a
    rare prefix shingle form candidate groups, which are split into blocks of
    bounded size.
3.  Within two blocks, each text's prefix is longer the more candidates it
    has, and only pairs with enough prefix matches are compared in full.
    Documents that are connected already are not compared again.

Equal sets are joined once.  Pairs stay inside their task; out comes a spanning
set of links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlens.llm.components import connected_components
from raterlens.llm.text_arrays import chunks, mix, shingle_sets, text_buffers
from raterlens.session import checkpoint_root

#: One more match is asked of the first prefix for so many shingles.
SHINGLES_PER_MATCH = 16
BLOCK_SHINGLES = 1 << 20
#: So many ids, at most, are sent to every executor; longer lists are joined by shuffle.
BROADCAST_IDS = 1_000_000


def _overlap(size: Column | np.ndarray, percent: int) -> Column | np.ndarray:
    """The least number of shingles that a similar set can share with one of ``size``."""
    return (size * percent + 99) // 100 if isinstance(size, np.ndarray) else F.ceil(size * percent / 100)


def _matches(size: np.ndarray) -> np.ndarray:
    return 1 + size // SHINGLES_PER_MATCH


def _identity(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    with np.errstate(over="ignore"):
        return (int(mix(shingles).sum(dtype=np.uint64).view(np.int64)),
                int(np.bitwise_xor.reduce(mix(shingles + np.uint64(len(shingles)))).view(np.int64)))


def _first_prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """Length of the prefix in which similar sets share at least the matches asked of the smaller one."""
    least = _overlap(size, percent)
    return np.minimum(size, size - least + _matches(least))


def _shingled(rows: DataFrame, words: int, length: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id``, ``size``, ``low``, ``high`` and the first ``shingles``, as many as ``length`` says for a size."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            for i, j in chunks(bounds):
                ids = batch.column(0).slice(i, j - i)
                sets = shingle_sets(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], words)
                sizes = np.array([len(s) for s in sets])
                # Without words nothing is shared: the document's own id makes its set unlike all others.
                names = [_identity(s) if len(s) else (doc, 0) for s, doc in zip(sets, ids.to_pylist(), strict=True)]
                sets = [s[:e] for s, e in zip(sets, length(sizes).tolist(), strict=True)]
                flat = np.concatenate(sets).view(np.int64)
                offsets = np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array([n[0] for n in names], pa.int64()), pa.array([n[1] for n in names], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                    ["doc_id", "size", "low", "high", "shingles"])

    return rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, size long, low long, high long, shingles array<long>")


def _with_partners(prefixes: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Ids of the documents whose first prefix matches other documents often enough."""
    prefix = prefixes.select("doc_id", F.explode("shingles").alias("shingle"))
    shared = prefix.groupBy("shingle").count().where("count > 1").select("shingle")
    hits = prefix.join(shared, "shingle").groupBy("doc_id").agg(F.count("*").alias("hits"))
    # A partner may be smaller; the matches asked of the smallest possible one are certain.
    smallest = _overlap(_overlap(F.col("size"), percent), percent)
    found = prints.select("doc_id", "size").join(hits, "doc_id")
    return found.where(F.col("hits") >= 1 + F.floor(smallest / SHINGLES_PER_MATCH)).select("doc_id")


def _only(rows: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose ids are wanted."""
    short = wanted.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(wanted) if short else wanted, on, "left_semi")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that can have a partner, with shared shingles by rarity and the matches each prefix needs.

    ``unshared`` shingles occur in one set only; they stand first in the order
    and never match.
    """
    shingles = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = shingles.join(common, "shingle").groupBy("doc_id", "size").agg(
        F.sort_array(F.collect_set(F.struct("sets", "shingle"))).alias("ranked"))
    spare = F.col("size") - _overlap(F.col("size"), percent)
    ranked = ranked.withColumn("unshared", F.col("size") - F.size("ranked")).where(F.col("unshared") <= spare)
    keys = F.slice("ranked", F.lit(1), (spare - F.col("unshared") + 1).cast("int"))
    cost = F.aggregate(keys, F.lit(0).cast("long"), lambda total, x: total + x["sets"] - 1)
    longest = _overlap(F.col("size"), percent)
    return ranked.select("doc_id", "size", "unshared", F.transform("ranked", lambda x: x["shingle"]).alias("shingles"),
                         F.transform(keys, lambda x: x["shingle"]).alias("keys"),
                         F.least(longest, 1 + F.floor(F.log2(cost + 1)) * F.ceil(F.col("size") / 64)).alias("matches"))


class _Block:
    """The documents of two blocks, or of one, with an index of their prefixes."""

    def __init__(self, rows: pa.Table, percent: int):
        self.percent = percent
        self.ids, self.size, self.matches, self.copies, self.block, unshared = (
            np.asarray(rows[c]) for c in ("doc_id", "size", "matches", "copies", "block", "unshared"))
        self.within = rows["first"][0].as_py() == rows["second"][0].as_py()
        lists = rows["shingles"].combine_chunks()
        offsets = np.asarray(lists.offsets).astype(np.int64)
        self.offsets = offsets - offsets[0]
        _, self.tokens = np.unique(np.asarray(lists.flatten()), return_inverse=True)
        least = _overlap(self.size, percent)
        first, last = self.offsets[:-1], self.offsets[1:]
        self.ends = np.clip(first + self.size - least + self.matches - unshared, first + 1, last)
        self.marked = np.zeros(int(self.tokens.max(initial=0)) + 1, bool)
        self.waiting = np.ones(len(self.ids), bool)
        self.build()

    def build(self) -> None:
        """Index the prefixes of the waiting documents by shingle."""
        rows = np.flatnonzero(self.waiting)
        places, count = _spans(self.offsets[rows], self.ends[rows])
        found = self.tokens[places]
        self.posted = np.repeat(rows, count)[np.argsort(found, kind="stable")]
        self.starts = np.append(0, np.cumsum(np.bincount(found, minlength=len(self.marked))))
        self.wasted = 0

    def linked(self, row: int, everything: bool = False) -> np.ndarray:
        """Waiting documents similar to this one; with ``everything`` others as well."""
        prefix = self.tokens[self.offsets[row]:self.ends[row]]
        places, _ = _spans(self.starts[prefix], self.starts[prefix + 1])
        found = self.posted[places]
        if not everything:
            found = found[self.waiting[found]]
            self.wasted += len(places) - len(found)
        near, count = np.unique(found, return_counts=True)
        size, own = self.size[near], self.size[row]
        near = near[(count >= np.minimum(self.matches[near], self.matches[row])) & (near != row)
                    & (np.minimum(size, own) * 100 >= self.percent * np.maximum(size, own))
                    & (self.within | (self.block[near] != self.block[row]))]
        if len(near):
            mine = self.tokens[self.offsets[row]:self.offsets[row + 1]]
            self.marked[mine] = True
            places, count = _spans(self.offsets[near], self.offsets[near + 1])
            both = np.add.reduceat(self.marked[self.tokens[places]], np.cumsum(count) - count, dtype=np.int64)
            self.marked[mine] = False
            near = near[100 * both >= self.percent * (self.size[near] + own - both)]
        return near


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each ``first`` up to its ``last``, and how many each has."""
    count = last - first
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()), count


def _spanning_links(percent: int, rows: pa.Table) -> pa.Table:
    """Links that connect all similar documents of two blocks, or within one.

    A breadth-first search compares each document with those not reached yet.
    So a group of near copies is done after one look at each, not at each pair.
    """
    docs, edges = _Block(rows, percent), []
    for seed in range(len(docs.ids)):
        reached = [seed] if docs.waiting[seed] else []
        docs.waiting[seed] = False
        while reached:
            row = reached.pop()
            near = docs.linked(row)
            docs.waiting[near] = False
            reached += near.tolist()
            edges.append((np.full(len(near), docs.ids[row]), docs.ids[near]))
            if docs.wasted > len(docs.posted):
                docs.build()
    a, b = (np.concatenate(side) for side in zip(*edges, strict=True))
    return pa.table({"a": a, "b": b, "links": np.zeros(len(a), np.int64)})


def _counted_links(percent: int, rows: pa.Table) -> pa.Table:
    """As ``_spanning_links``, and as ``a`` = ``b`` each document's number of links; looks at every similar pair."""
    docs = _Block(rows, percent)
    spanning = _spanning_links(percent, rows)
    links = np.array([docs.copies[docs.linked(row, everything=True)].sum() for row in range(len(docs.ids))], np.int64)
    return pa.concat_tables([spanning, pa.table({"a": docs.ids, "b": docs.ids, "links": links})])


def _links(candidates: DataFrame, percent: int, count: bool) -> DataFrame:
    """Spanning links between the sets, and with ``count`` the number of links of each as ``a`` = ``b``."""
    keys = candidates.select("doc_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub <> last")
    groups = connected_components(keys.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    grouped = candidates.drop("keys").join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id")
    blocks = grouped.groupBy("group").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = grouped.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))

    def compare(rows: pa.Table) -> pa.Table:
        return (_counted_links if count else _spanning_links)(percent, rows)

    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumn("first", F.least("block", "with")).withColumn("second", F.greatest("block", "with")).drop("with", "blocks")
    return pairs.groupBy("group", "first", "second").applyInArrow(compare, "a long, b long, links long")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Two documents are linked when their sets of ``words``-word shingles
    (ASCII letters in lower case) have a Jaccard similarity of at least
    ``percent`` hundredths.  ``component_id`` is the smallest id reachable
    over links.  With ``count_links`` there is also ``n_links``, the number of
    documents linked directly; that takes a look at every similar pair, of which
    n near copies have n².  A text with fewer words is one shingle; null and
    empty texts have none and no links.  Rows without an id are left out.  Ids should be unique: rows that
    repeat one stay, and count as copies where their texts are equal.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select("doc_id", "text").where("doc_id is not null")
    prints = _shingled(rows, words, np.zeros_like).drop("shingles").checkpoint()
    firsts = prints.groupBy("low", "high", "size").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")).checkpoint()
    prefixes = _shingled(rows, words, partial(_first_prefix, percent=percent))
    chosen = firsts.join(_with_partners(prefixes, prints, percent), "doc_id", "left_semi").select("doc_id", "low", "high").checkpoint()
    sets = _shingled(_only(rows, chosen.select("doc_id"), ["doc_id"]), words, lambda size: size)
    candidates = _candidates(_only(sets, chosen, ["doc_id", "low", "high"]), percent)
    candidates = candidates.join(firsts.select("doc_id", "copies"), "doc_id").checkpoint()
    links = _links(candidates, percent, count_links).checkpoint()
    components = connected_components(links.select("a", "b"))
    named = firsts.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component_id", F.coalesce("component", "doc_id"))
    if not count_links:
        return prints.join(named.select("low", "high", "size", "component_id"), ["low", "high", "size"]).select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id")
    degrees = links.where("a = b").groupBy("a").agg(F.sum("links").alias("links"))
    twins = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
    named = named.join(degrees.withColumnRenamed("a", "doc_id"), "doc_id", "left").select(
        "low", "high", "size", "component_id", (F.coalesce("links", F.lit(0)) + twins).alias("n_links"))
    return prints.join(named, ["low", "high", "size"]).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links")
