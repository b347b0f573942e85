"""Estimate which emotions items truly have, trusting reliable raters more than others.

This is the Dawid-Skene model with a yes-or-no question per emotion.  Each emotion
is estimated alone, and all of them advance together.

An item's probabilities follow from its raters' rates, so only the rates are kept
from one round to the next.  The choices are stored once, with all raters of an item
in one row.  A round reads them, works out the probabilities in memory and adds them
up per rater; nothing of an item's size is moved or written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.functions.shipping import ship_module
from raterlens.operators.features import ITEM
from raterlens.operators.raters import RATER, bit_names, packed_labels
from raterlens.sources.stage_io import store
from raterlens.taxonomy import DEFAULT_TAXONOMY, Taxonomy

ship_module(__name__)

#: Items whose probabilities are worked out together.
ITEMS_AT_ONCE = 2048
#: Per rater and label, the summed probabilities that items have the label and that they lack it: over all their items, then where they chose it.
SUMS = ("t", "f", "ht", "hf")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``part / whole``, or 0 for 0 / 0."""
    return np.divide(part, whole, out=np.zeros(whole.shape), where=whole != 0)


def _log(rate: np.ndarray) -> np.ndarray:
    return np.log(rate, out=np.full(rate.shape, -np.inf), where=rate > 0)


def _rates(sums: pa.Table, raters: np.ndarray, n_labels: int, n_items: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logarithms of how likely each rater leaves a label out and chooses it, and how common each label is.

    The logarithms have the labels twice: for items that have it, then for
    others.  The rates of all raters together count like one more rating.
    """
    at, label = np.searchsorted(raters, sums[RATER].to_numpy()), sums["label"].to_numpy()
    t, f, ht, hf = both = np.zeros((len(SUMS), len(raters), n_labels))
    for own, name in zip(both, SUMS, strict=True):
        own[at, label] = sums[name].to_numpy()
    a, b = ((_share(hit.sum(axis=0), every.sum(axis=0)) + hit) / (1 + every) for hit, every in ((ht, t), (hf, f)))
    rate = np.hstack([a, b])
    return _log(1 - rate), _log(rate), np.bincount(label, sums["total"].to_numpy(), n_labels) / n_items


class _Ratings:
    """The ratings of some items: each one's ``item`` and ``rater`` by position, and the (``row``, ``label``) pairs chosen."""

    def __init__(self, votes: pa.ListArray, raters: np.ndarray, n_labels: int):
        ids, labels = (c.to_numpy(zero_copy_only=False) for c in votes.flatten().flatten())
        self.n_raters, self.n_labels = np.diff(votes.offsets.to_numpy()), n_labels
        self.starts = self.n_raters.cumsum() - self.n_raters
        self.item, self.rater = np.repeat(np.arange(len(votes)), self.n_raters), np.searchsorted(raters, ids)
        bits = np.unpackbits(labels.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        self.row, self.label = np.nonzero(bits[:, :n_labels])

    def n_chose(self) -> np.ndarray:
        """Per item and label, the raters who chose it."""
        shape = len(self.n_raters), self.n_labels
        return np.bincount(self.item[self.row] * self.n_labels + self.label, minlength=shape[0] * shape[1]).reshape(shape)

    def probabilities(self, rates: tuple | None) -> np.ndarray:
        """Per item and label, how likely the item has it; without rates, the share of its raters who chose it."""
        if rates is None:
            return self.n_chose() / self.n_raters[:, None]
        omitted, chosen, common = rates
        logs = omitted[self.rater]
        for label in (self.label, self.label + self.n_labels):
            logs[self.row, label] = chosen[self.rater[self.row], label]
        yes, no = np.hsplit(np.add.reduceat(logs, self.starts, axis=0), 2)
        top = np.maximum(yes, no)
        top[np.isneginf(top)] = 0.0
        has, lacks = common * np.exp(yes - top), (1 - common) * np.exp(no - top)
        return _share(has, has + lacks)

    def add_to(self, sums: np.ndarray, truth: np.ndarray) -> None:
        """Add the items' probabilities to the (all or chosen, rater, label twice) sums."""
        both = np.hstack([truth, 1 - truth])
        order = np.argsort(self.rater, kind="stable")
        own, firsts = np.unique(self.rater[order], return_index=True)
        sums[0, own] += np.add.reduceat(both[self.item[order]], firsts, axis=0)
        chosen, first = sums[1].reshape(-1), self.rater[self.row] * both.shape[1]
        for label in (self.label, self.label + self.n_labels):
            np.add.at(chosen, first + label, both[self.item[self.row], label])


def _some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ITEMS_AT_ONCE):
            yield batch.slice(first, ITEMS_AT_ONCE)


def _round(votes: DataFrame, raters: np.ndarray, n_labels: int, rates: tuple | None) -> pa.Table:
    """The ``SUMS`` of all items; a label's ``total`` probability is spread over any of its rows."""
    shared = votes.sparkSession.sparkContext.broadcast((raters, rates))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, current = shared.value
        sums, total = np.zeros((2, len(known), 2 * n_labels)), np.zeros(n_labels)
        for batch in _some(batches):
            ratings = _Ratings(batch.column("votes"), known, n_labels)
            truth = ratings.probabilities(current)
            ratings.add_to(sums, truth)
            total += truth.sum(axis=0)
        met = np.flatnonzero(sums[0].any(axis=1))
        if len(met):
            totals = np.zeros((len(met), n_labels))
            totals[0] = total
            values = [half for part in sums[:, met] for half in np.hsplit(part, 2)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(known[met], n_labels)), pa.array(np.tile(np.arange(n_labels, dtype=np.int32), len(met))),
                 *[pa.array(v.ravel()) for v in (*values, totals)]], [RATER, "label", *SUMS, "total"])

    values = (*SUMS, "total")
    schema = f"{RATER} long, label int, " + ", ".join(f"{name} double" for name in values)
    sums = votes.select("votes").mapInArrow(partial, schema).groupBy(RATER, "label").agg(*[F.sum(name).alias(name) for name in values]).toArrow()
    shared.unpersist()
    return sums


def estimate_true_emotions(ann: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, rounds: int = 20) -> DataFrame:
    """Per item and emotion that any rater chose: ``n_raters``, ``n_chose`` and the ``probability`` that the item has it.

    The probability starts as the share of the item's raters who chose the
    emotion.  Each round estimates every rater's hit and false-alarm rates from
    the current probabilities, then the probabilities from those rates.  Every
    task holds the rates of all raters, 1 KB for each.
    """
    spark, names = ann.sparkSession, bit_names(taxonomy)
    rows = ann.where(F.col(ITEM).isNotNull() & F.col(RATER).isNotNull()).select(ITEM, F.col(RATER).cast("long"), packed_labels(taxonomy).alias("labels"))
    # A fixed number of partitions: the stored table is small, but every round has much to compute on it.
    dealt = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), ITEM)
    choices = dealt.groupBy(ITEM, RATER).agg(F.bit_or("labels").alias("labels"))
    votes = store(choices.groupBy(ITEM).agg(F.collect_list(F.struct(RATER, "labels")).alias("votes")), spark, "votes")
    raters = np.sort(votes.select(F.explode(f"votes.{RATER}").alias(RATER)).distinct().toArrow()[RATER].to_numpy())
    n_items, rates = votes.count(), None
    for _ in range(rounds if n_items else 0):
        rates = _rates(_round(votes, raters, len(names), rates), raters, len(names), n_items)
    shared = spark.sparkContext.broadcast((raters, rates))

    def estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _some(batches):
            ratings = _Ratings(batch.column("votes"), shared.value[0], len(names))
            truth, n_chose = ratings.probabilities(shared.value[1]), ratings.n_chose()
            item, label = np.nonzero(n_chose)
            yield pa.RecordBatch.from_arrays(
                [batch.column(ITEM).take(pa.array(item)), pa.array(names).take(pa.array(label)), pa.array(ratings.n_raters[item].astype(np.int64)),
                 pa.array(n_chose[item, label]), pa.array(truth[item, label])], [ITEM, "label", "n_raters", "n_chose", "probability"])

    return votes.mapInArrow(estimates, f"{ITEM} string, label string, n_raters long, n_chose long, probability double")
