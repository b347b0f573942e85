"""Toxicity by maximum-scoring segments.

A word scores its log-odds between toxic and other labelled texts under a
Dirichlet prior, less a few standard errors, so that only words with evidence
score above zero; every other word costs a small drift.  A word's first letters,
which its inflected forms share, score likewise: the word takes their score as far
as its own counts allow it, so they decide about rare words and not about common
ones.  In scripts without spaces overlapping runs of a few characters take the
place of words.

One linear scan per text finds all maximal segments.  Under clean text the best
of them follows an extreme-value law whose decay ``decay`` solves
E[exp(decay * score)] = 1, so ``decay * best - log(words)`` compares texts of any
length.  The same law says how unlikely several high segments are together.  A
logistic curve turns a text's evidence into a probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.llm.calibration import fit_logistic
from raterlens.llm.text_arrays import chunks, hash_spans, text_buffers

WORD_BITS, STEM_BITS = 22, 20
STEM_LETTERS = 5
#: Evidence beyond these says no more.  Without the upper one, extreme texts would flatten the logistic curve.
NO_EVIDENCE, CERTAIN = -10.0, 20.0
#: The decay if no clean text has a word that scores: its segments never reach any score.
LARGEST_DECAY = 64.0
#: Passages that clean text of that length reaches with at most this chance are significant.
CHANCE = 0.01
#: Scripts written without spaces: first and last character, and how many characters stand for a word.
UNSPACED = (
    (0x3005, 0x3007, 2), (0x3040, 0x30FF, 2), (0x31F0, 0x31FF, 2), (0x3400, 0x4DBF, 2), (0x4E00, 0x9FFF, 2), (0xF900, 0xFAFF, 2),
    (0xFF66, 0xFF9F, 2), (0x1B000, 0x1B16F, 2), (0x20000, 0x3FFFF, 2),  # Chinese and Japanese
    (0x0E00, 0x0EFF, 4), (0x0F00, 0x0FFF, 4), (0x1000, 0x109F, 4), (0x1780, 0x17FF, 4), (0x1950, 0x19FF, 4), (0x1A20, 0x1AAF, 4),
    (0x1B00, 0x1B7F, 4), (0xA980, 0xA9FF, 4), (0xAA60, 0xAADF, 4),  # Thai, Lao, Tibetan, Burmese, Khmer and their neighbours
)
PASSAGES = "array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores by hash bucket (tables of fixed size) and the calibration.

    ``words`` holds NaN for words not seen before; ``stems``, of their first letters, then counts.
    """

    words: np.ndarray
    stems: np.ndarray
    drift: float
    decay: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def surprise(self, score: float, words: int) -> float:
        """Log of how unlikely clean text of that length has a segment of that score."""
        return math.log(max(math.expm1(min(self.decay * score, 500.0)), 1e-9)) - math.log(max(words, 1))

    def evidence(self, scores: list[float], words: int) -> float:
        """Log of how unlikely clean text has these segments; lowest without any.

        The best segment counts, or the best r significant ones together if
        that is less likely: their surprises sum to at least t with a chance of
        about exp(-t) t^(r-1) / (r! (r-1)!), halved for each further r tried.
        """
        found = sorted((self.surprise(s, words) for s in scores), reverse=True)
        best = total = found[0] if found else NO_EVIDENCE
        for r, surprise in enumerate(found[1:], 2):
            if surprise < -math.log(CHANCE):
                break
            total += surprise
            best = max(best, total - (r - 1) * math.log(2 * total) + math.lgamma(r + 1) + math.lgamma(r))
        return min(max(best, NO_EVIDENCE), CERTAIN)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -500, 500)))


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """By character: 0 between words, 1 in a word, more for the length of the runs in a script without spaces."""
    kinds = np.ones(0x110000, np.uint8)
    for first, last, size in UNSPACED:
        kinds[first:last + 1] = size
    outside = [c < 128 and not chr(c).isalnum() or unicodedata.category(chr(c)) in ("Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po", "Zs", "Zl", "Zp", "Cc")
               for c in range(0x20000)]
    kinds[:0x20000][outside] = 0
    return kinds


def _character_kinds(data: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The kind of the character that starts at each of these bytes."""
    first = data[letters]
    kinds = _kinds()[first]
    wide = np.flatnonzero(first >= 0xC0)
    more = 1 + (first[wide] >= 0xE0).astype(np.int64) + (first[wide] >= 0xF0)
    codes = first[wide] & (0x3F >> more)
    for k in range(1, 4):
        following = data[np.minimum(letters[wide] + k, len(data) - 1)] & 0x3F
        codes = np.where(more >= k, codes << 6 | following, codes)
    kinds[wide] = _kinds()[np.minimum(codes, 0x10FFFF)]
    return kinds


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, their buckets, and those of their first letters."""
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _character_kinds(data, letters)
    change = np.ones(len(letters) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[np.searchsorted(letters, bounds)] = True
    edges = np.flatnonzero(change)
    runs = np.flatnonzero(kinds[edges[:-1]])
    first, last, size = edges[runs], edges[runs + 1], kinds[edges[runs]].astype(np.int64)
    spaced = size == 1
    count = np.where(spaced, 1, np.maximum(last - first - size + 1, 1))
    begin = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    last, size, spaced = (np.repeat(x, count) for x in (last, size, spaced))
    end = np.where(spaced, last, np.minimum(begin + size, last))
    stem = np.minimum(end, begin + STEM_LETTERS)
    place = np.append(letters, len(data))
    starts, ends = place[begin], place[end]
    whole = (hash_spans(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return starts, ends, whole, (hash_spans(data, starts, place[stem]) >> np.uint64(64 - STEM_BITS)).astype(np.int64)


def maximal_segments(before: list[float], after: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, last, score), in linear time.

    ``before`` and ``after`` are the running sums around each run of positive scores.
    """
    # Each kept segment also links to the nearest earlier one that starts from a lower sum.
    kept: list[tuple[float, float, int, int, int]] = []
    for k, (low, high) in enumerate(zip(before, after, strict=True)):
        first, j = k, len(kept) - 1
        while True:
            while j >= 0 and kept[j][0] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][1] >= high:
                kept.append((low, high, first, k, j))
                break
            low, _, first, _, link = kept[j]
            del kept[j:]
            j = link
    return [(first, last, high - low) for low, high, first, last, _ in kept]


def _segments(data: np.ndarray, bounds: np.ndarray, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Word count and segments (byte start, byte end, score) of each text."""
    starts, ends, whole, stems = _words(data, bounds)
    scores = model.words[whole].astype(float)
    scores = np.where(np.isnan(scores), model.stems[stems], scores)
    hit = np.append(scores > 0, False)
    sums = np.concatenate([[0.0], np.cumsum(np.where(scores > 0, scores, -model.drift))])
    first_word = np.searchsorted(starts, bounds)
    opens = hit.copy()  # a run of positive words is never divided, but ends with its text
    opens[1:] &= ~hit[:-1]
    opens[first_word] |= hit[first_word]
    closes = hit[:-1] & (opens | ~hit)[1:]
    firsts, lasts = np.flatnonzero(opens), np.flatnonzero(closes)
    before, after = sums[firsts], sums[lasts + 1]
    first_run = np.searchsorted(firsts, first_word)
    for row in range(len(bounds) - 1):
        own = slice(first_run[row], first_run[row + 1])
        found = []
        if own.start < own.stop:
            for a, b, score in maximal_segments(before[own].tolist(), after[own].tolist()):
                found.append((int(starts[firsts[own][a]] - bounds[row]), int(ends[lasts[own][b]] - bounds[row]), score))
        yield int(first_word[row + 1] - first_word[row]), found


def _count_words(rows: DataFrame) -> DataFrame:
    """How often clean and toxic texts have each word, by the buckets of the word and its first letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1).fill_null(0)) == 1
            data, bounds = text_buffers(batch.column(0))
            for i, j in chunks(bounds):
                part = bounds[i:j + 1] - bounds[i]
                starts, _, whole, stems = _words(data[bounds[i]:bounds[j]], part)
                marked = toxic[i:j][np.searchsorted(part, starts, "right") - 1]
                seen, places = np.unique(whole << STEM_BITS | stems, return_inverse=True)
                both = [np.bincount(places[marked == m], minlength=len(seen)) for m in (False, True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen >> STEM_BITS), pa.array(seen & ((1 << STEM_BITS) - 1)), *[pa.array(b) for b in both]],
                    ["word", "stem", "clean", "toxic"])

    counts = rows.select("text", "toxic").mapInArrow(count, "word long, stem long, clean long, toxic long")
    return counts.groupBy("word", "stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _log_odds(clean: np.ndarray, toxic: np.ndarray, prior_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the log-odds, four standard errors wide, with a Dirichlet prior of ``prior_share`` times the pooled counts."""
    prior = prior_share * (clean + toxic)
    a, b = toxic + prior, clean + prior
    with np.errstate(divide="ignore", invalid="ignore"):
        odds = np.log(a / np.maximum(a.sum() - a, 1)) - np.log(b / np.maximum(b.sum() - b, 1))
        error = 4 * np.sqrt(1 / a + 1 / b)
        return np.nan_to_num(odds - error, nan=-np.inf), np.nan_to_num(odds + error, nan=np.inf)


def _decay(share: np.ndarray, scores: np.ndarray, drift: float) -> float:
    """The positive root of E[exp(decay * score)] = 1 over clean words.

    Without a scoring word in clean text there is no root; ``LARGEST_DECAY``
    stands for it, as for any larger one.
    """
    hit = (scores > 0) & (share > 0)
    gains, shares = scores[hit].astype(float), share[hit]
    rest = max(1 - shares.sum(), 0.0)

    def excess(x: float) -> float:
        return float((shares * np.exp(np.minimum(x * gains, 500))).sum() + rest * np.exp(-x * drift) - 1)

    low, high = 0.0, 1.0
    while high < LARGEST_DECAY and excess(high) < 0:
        high *= 2
    if excess(high) < 0:
        return LARGEST_DECAY
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, prior_share: float = 0.1,
                 drift: float = 0.02) -> ToxicityModel:
    """Learn from the texts of at most ``sample_rows`` labelled rows, chosen by hash.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; rows with a null are
    left out).  The bound keeps the sampled ids small enough to broadcast;
    with no labelled text of one class every text gets a probability near the
    other class's share.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = _count_words(rows).toArrow()
    whole, stems, clean, toxic = (np.asarray(counts[c]) for c in ("word", "stem", "clean", "toxic"))

    def bounds(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of each row's bucket, and how many rows share it."""
        _, places, rows_in = np.unique(buckets, return_inverse=True, return_counts=True)
        low, high = _log_odds(*[np.bincount(places, times) for times in (clean, toxic)], prior_share)
        return low[places], high[places], rows_in[places]

    of_stems = np.maximum(bounds(stems)[0], 0)
    low, high, sharing = bounds(whole)
    scores = np.where(sharing > 1, of_stems, np.maximum(np.clip(of_stems, low, high), 0))
    stem_scores, word_scores = np.zeros(1 << STEM_BITS, np.float16), np.full(1 << WORD_BITS, np.nan, np.float16)
    stem_scores[stems] = of_stems
    word_scores[whole] = np.where(sharing > 1, np.nan, scores)  # words that share a bucket have no score of their own
    share = clean / max(clean.sum(), 1)
    drift = max(drift, 2 * float(share @ scores))  # clean text has to lose score on average
    model = ToxicityModel(word_scores, stem_scores, drift, _decay(share, scores, drift))
    fitted = find_toxic_passages(rows, model, keep=("toxic",)).select("evidence", "toxic").toArrow()
    found, labelled = (np.asarray(fitted[c]).astype(float) for c in ("evidence", "toxic"))
    slope, intercept = fit_logistic(found, labelled) if len(found) else (1.0, 0.0)
    return replace(model, slope=slope, intercept=intercept)


def find_toxic_passages(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``words``, ``evidence``, ``score`` and ``passages`` of each document, then the ``keep`` columns.

    ``score`` is the probability that the whole text is toxic, from the
    ``evidence`` of its segments; ``passages`` are the significant segments, as
    code point spans.  A null or empty text has no words and no passages, and
    its score is that of a text without evidence.  Repeated rows are scored each
    for itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    others = [c for c in keep if c != "text"]  # tasks get the text once, even if it is kept
    kinds = dict(documents.dtypes)
    schema = ", ".join([f"doc_id {kinds['doc_id']}, words long, evidence double, score double, passages {PASSAGES}",
                        *[f"`{c}` {kinds[c]}" for c in keep]])
    passages_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            words, evidence, passages = [], [], []
            for i, j in chunks(bounds):
                part, inner = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
                letters = np.flatnonzero((part & 0xC0) != 0x80)
                for start, (count, found) in zip(inner.tolist(), _segments(part, inner, fitted), strict=False):
                    words.append(count)
                    evidence.append(fitted.evidence([s for _, _, s in found], count))
                    telling = [f for f in found if fitted.surprise(f[2], count) >= -math.log(CHANCE)]
                    places = np.searchsorted(letters, [start] + [start + at for f in telling for at in f[:2]]).tolist()
                    passages.append([
                        {"start": a - places[0], "end": b - places[0], "score": f[2]}
                        for f, a, b in zip(telling, places[1::2], places[2::2], strict=True)])
            evidence = np.array(evidence, float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(evidence), pa.array(fitted.probability(evidence)),
                 pa.array(passages, passages_type), *[batch.column(c) for c in keep]],
                ["doc_id", "words", "evidence", "score", "passages", *keep])

    return documents.select("doc_id", "text", *others).mapInArrow(scan, schema)
