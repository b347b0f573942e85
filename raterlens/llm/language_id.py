"""Language identification with character language models.

One interpolated Kneser-Ney model per language scores every character given
the ones before it.  The n-grams of all languages share sorted key arrays with
one column of log-probabilities per language, so a text is looked up once for
all of them.  The language with the lowest cross-entropy per character wins;
texts that fit it worse than nearly all of its training texts are rejected.

Every counted n-gram is kept.  Models too large to send to every executor stay
in Spark tables; blocks of texts are then joined to the n-grams they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raterlens.llm.calibration import fit_logistic
from raterlens.llm.text_arrays import chunks, text_buffers
from raterlens.session import checkpoint_root

ORDER = 4
CHARACTER_BITS = 16
DISCOUNT = 0.75
UNKNOWN = "und"
#: Characters times languages of a block of texts that is scored from stored tables.
BLOCK_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """Sorted key arrays by order, from 1 up, each with a matrix of log-probabilities by language.

    ``contexts`` and ``backoffs`` hold the weight that each seen context gives
    to the next lower order.
    """

    languages: tuple[str, ...]
    keys: tuple[np.ndarray, ...]
    logs: tuple[np.ndarray, ...]
    contexts: tuple[np.ndarray, ...]
    backoffs: tuple[np.ndarray, ...]
    floor: float
    limits: np.ndarray | None = None
    slope: float = 1.0
    intercept: float = 0.0


@dataclass(frozen=True)
class StoredLanguageModel:
    """The same models as tables by order, from 1 up; ``model`` holds all but the n-grams.

    ``grams`` have ``gram`` and its counts ``n`` by language, ``contexts`` have
    ``context`` with the ``total`` and the ``kinds`` of what follows it.
    """

    model: LanguageModel
    grams: tuple[DataFrame, ...]
    contexts: tuple[DataFrame, ...]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased letters with each run of other characters as one space.

    Also returns where each text begins and ends.  ``ORDER - 1`` spaces stand
    between texts, so no n-gram spans two of them.
    """
    gap = "\0" * (ORDER - 1)
    folded = [t.lower().replace("\0", " ") for t in texts]
    codes = np.frombuffer((gap + gap.join(folded) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    kept = letter | (codes == 0)
    kept[1:] |= letter[:-1]
    sizes = np.fromiter(map(len, folded), np.int64, len(folded))
    starts = np.cumsum(sizes + len(gap)) - sizes
    place = np.append(0, np.cumsum(kept))
    low, high = codes & 0xFFFF, codes >> 16
    codes = np.where(letter, low ^ (high * 0x9E37 & 0xFFFF), 32)[kept].astype(np.uint64)
    return codes, place[starts], place[starts + sizes]


def _grams(codes: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each character, the oldest character in the highest bits."""
    grams = codes.copy()
    for k in range(1, ORDER):
        grams[k:] |= codes[:-k] << np.uint64(CHARACTER_BITS * k)
    return grams


def _within(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def count_grams(documents: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over the whole texts of all rows with a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            _, bounds = text_buffers(batch.column(0))
            languages = batch.column(1).to_pylist()
            for i, j in chunks(bounds):
                texts = batch.column(0).slice(i, j - i).to_pylist()
                for language in set(languages[i:j]):
                    own = [t or "" for t, x in zip(texts, languages[i:j], strict=True) if x == language]
                    codes, starts, ends = _characters(own)
                    grams, n = np.unique(_grams(codes)[_within(len(codes), starts, ends)], return_counts=True)
                    parts = found.setdefault(language, [])
                    parts.append((grams, n))
                    if len(parts) > 8 and sum(len(k) for k, _ in parts[1:]) > max(len(parts[0][0]), 1 << 18):
                        parts[:] = [merged(parts)]
        for language, parts in found.items():
            keys, n = merged(parts)
            for k in range(0, len(keys), 1 << 16):
                part = keys[k:k + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(part)), pa.array(part.view(np.int64)), pa.array(n[k:k + (1 << 16)])],
                    ["lang", "gram", "n"])

    counts = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    return counts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_model(languages: Sequence[str], place: np.ndarray, grams: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Interpolated Kneser-Ney models from the highest-order counts.

    ``place`` is each count's language by position.  Lower orders count the
    distinct characters before an n-gram instead of its occurrences.
    """
    width = len(languages)
    keys = [np.unique(grams)]
    for k in range(ORDER - 1, 0, -1):
        keys.insert(0, np.unique(keys[0] & np.uint64((1 << CHARACTER_BITS * k) - 1)))
    counts = [np.zeros((len(k), width)) for k in keys]
    counts[-1][np.searchsorted(keys[-1], grams), place] = n
    for k in range(ORDER - 1, 0, -1):
        shorter = np.searchsorted(keys[k - 1], keys[k] & np.uint64((1 << CHARACTER_BITS * k) - 1))
        np.add.at(counts[k - 1], shorter, counts[k] > 0)
    floor = 1 / (len(keys[0]) + 1)
    lower, logs, contexts, backoffs = None, [], [], []
    for k in range(ORDER):
        context, inverse = np.unique(keys[k] >> np.uint64(CHARACTER_BITS), return_inverse=True)
        total, kinds = np.zeros((2, len(context), width))
        np.add.at(total, inverse, counts[k])
        np.add.at(kinds, inverse, counts[k] > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        below = floor if lower is None else lower[np.searchsorted(keys[k - 1], keys[k] & np.uint64((1 << CHARACTER_BITS * k) - 1))]
        lower = np.maximum(counts[k] - DISCOUNT, 0) / np.maximum(total, 1)[inverse] + weight[inverse] * below
        logs.append(np.log(lower).astype(np.float32))
        contexts.append(context)
        backoffs.append(np.log(weight).astype(np.float32))
    return LanguageModel(tuple(languages), tuple(keys), tuple(logs), tuple(contexts), tuple(backoffs), float(np.log(floor)))


def _suffix(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << CHARACTER_BITS * order) - 1))


def store_model(languages: Sequence[str], counts: DataFrame) -> StoredLanguageModel:
    """The models of :func:`build_model` as Spark aggregates, for any number of n-grams."""
    def by_language(value: Callable[[int], Column]) -> Column:
        return F.array(*[F.sum(value(i)) for i in range(len(languages))])

    def seen(i: int) -> Column:
        return (F.col("n")[i] > 0).cast("long")

    own = by_language(lambda i: F.when(F.col("lang") == languages[i], F.col("n")).otherwise(0))
    grams = [counts.groupBy("gram").agg(own.alias("n")).checkpoint()]
    for k in range(ORDER - 1, 0, -1):
        grams.insert(0, grams[0].groupBy(_suffix(k).alias("gram")).agg(by_language(seen).alias("n")).checkpoint())
    contexts = [table.groupBy(F.shiftrightunsigned("gram", CHARACTER_BITS).alias("context")).agg(
        by_language(lambda i: F.col("n")[i]).alias("total"), by_language(seen).alias("kinds")).checkpoint() for table in grams]
    floor = float(np.log(1 / (grams[0].count() + 1)))
    return StoredLanguageModel(LanguageModel(tuple(languages), (), (), (), (), floor), tuple(grams), tuple(contexts))


def _stored_probabilities(wanted: DataFrame, stored: StoredLanguageModel, order: int = ORDER) -> DataFrame:
    """``gram`` and the probabilities ``p`` of its last character by language, for distinct n-grams."""
    rows = wanted.select("gram", F.shiftrightunsigned("gram", CHARACTER_BITS).alias("context"), _suffix(order - 1).alias("shorter"))
    rows = rows.join(stored.grams[order - 1], "gram", "left").join(stored.contexts[order - 1], "context", "left")
    if order == 1:
        rows = rows.withColumn("below", F.array_repeat(F.lit(float(np.exp(stored.model.floor))), len(stored.model.languages)))
    else:
        lower = _stored_probabilities(wanted.select(_suffix(order - 1).alias("gram")).distinct(), stored, order - 1)
        rows = rows.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")

    def interpolated(below: Column, i: Column) -> Column:
        n, total = F.coalesce(F.col("n")[i], F.lit(0)), F.coalesce(F.col("total")[i], F.lit(0))
        weight = F.when(total > 0, DISCOUNT * F.col("kinds")[i] / total).otherwise(1.0)
        return F.greatest(n - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1)) + weight * below

    return rows.select("gram", F.transform("below", interpolated).alias("p"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _log_probabilities(grams: np.ndarray, model: LanguageModel, order: int = ORDER) -> np.ndarray:
    """Log-probability of each n-gram's last character, by language."""
    if order == 0:
        return np.full((len(grams), len(model.languages)), model.floor, np.float32)
    at, known = _find(model.keys[order - 1], grams)
    logs = model.logs[order - 1][at]
    unknown = np.flatnonzero(~known)
    if len(unknown):
        rest = grams[unknown]
        lower = _log_probabilities(rest & np.uint64((1 << CHARACTER_BITS * (order - 1)) - 1), model, order - 1)
        at, seen = _find(model.contexts[order - 1], rest >> np.uint64(CHARACTER_BITS))
        logs[unknown] = lower + np.where(seen[:, None], model.backoffs[order - 1][at], 0)
    return logs


def _entropies(texts: Sequence[str], width: int, score: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character by text and language, and the number of characters; 0 without a letter.

    ``score`` gives the log-probabilities of n-grams by language; those between two texts do not count.
    """
    codes, starts, ends = _characters(texts)
    grams = _grams(codes)
    sums = np.zeros((len(texts), width))
    block = 1 << 17
    bounds = np.column_stack([starts, ends]).ravel()
    for low in range(0, len(grams), block):
        part = score(grams[low:low + block])
        running = np.vstack([np.zeros((1, part.shape[1])), np.cumsum(part, axis=0, dtype=np.float64)])
        cut = np.clip(bounds - low, 0, len(part)).reshape(-1, 2)
        sums -= running[cut[:, 1]] - running[cut[:, 0]]
    letters = np.append(0, np.cumsum(codes != 32))
    size = np.where(letters[ends] > letters[starts], ends - starts, 0)
    return sums / np.maximum(size, 1)[:, None], size


def _margin(entropies: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How clearly the best language leads, growing with the length of the text."""
    if entropies.shape[1] < 2:
        return np.full(len(entropies), 10.0)
    two = np.partition(entropies, 1, axis=1)
    return np.minimum((two[:, 1] - two[:, 0]) * np.sqrt(sizes), 50.0)


def fit_languages(documents: DataFrame, shared_cells: int = 1 << 23,
                  calibration_rows: int = 4000) -> LanguageModel | StoredLanguageModel:
    """Count the n-grams of every row with a ``text`` and a ``lang``, and build the models.

    With more than ``shared_cells`` distinct n-grams times languages the models
    stay in Spark tables instead of being sent to every executor; they are the
    same.  The rejection limits come from at most ``calibration_rows`` rows,
    chosen by hash.  Without any such row the model has no languages.
    """
    checkpoint_root(documents.sparkSession)
    counts = count_grams(documents).checkpoint()
    languages = sorted(row["lang"] for row in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModel((), (), (), (), (), 0.0)
    if counts.select("gram").distinct().count() * len(languages) > shared_cells:
        model = store_model(languages, counts)
    else:
        table = counts.toArrow()
        names = table["lang"].combine_chunks().dictionary_encode()
        place = np.array([languages.index(x) for x in names.dictionary.to_pylist()])[np.asarray(names.indices)]
        model = build_model(languages, place, np.asarray(table["gram"]).view(np.uint64), np.asarray(table["n"]))
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(calibration_rows)
    rows = known.join(F.broadcast(chosen), "doc_id", "left_semi")
    scored = identify_languages(rows, model, keep=("lang",)).where("entropy is not null").toArrow()
    right = np.array(scored["lang"].to_pylist(), object) == np.array(scored["lang_pred"].to_pylist(), object)
    entropy, margin = np.asarray(scored["entropy"]), np.asarray(scored["margin"])
    predicted = np.array(scored["lang_pred"].to_pylist(), object)
    limits = np.array([np.quantile(entropy[right & (predicted == x)], 0.999) if (right & (predicted == x)).any() else np.inf
                       for x in languages])
    slope, intercept = fit_logistic(margin, right.astype(float)) if len(right) else (1.0, 0.0)
    fitted = {"limits": limits, "slope": max(slope, 0.0), "intercept": intercept}
    if isinstance(model, StoredLanguageModel):
        return replace(model, model=replace(model.model, **fitted))
    return replace(model, **fitted)


def _identified(part: pa.RecordBatch, names: Sequence[str], model: LanguageModel,
                score: Callable[[np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """The result columns for rows of id, text and further columns."""
    entropies, sizes = _entropies([t or "" for t in part.column(1).to_pylist()], len(model.languages), score)
    best, margin = entropies.argmin(axis=1), _margin(entropies, sizes)
    entropy, empty = entropies.min(axis=1), sizes == 0
    languages = np.array([*model.languages, UNKNOWN], object)
    sure = np.where(empty, 0, 1 / (1 + np.exp(-np.clip(model.slope * margin + model.intercept, -50, 50))))
    fits = ~empty if model.limits is None else ~empty & (entropy <= model.limits[best])
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(languages[np.where(empty, len(languages) - 1, best)], pa.string()), pa.array(sure),
         pa.array(entropy, mask=empty), pa.array(margin, mask=empty), pa.array(fits), *part.columns[2:]], names)


def identify_languages(documents: DataFrame, model: LanguageModel | StoredLanguageModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``entropy``, ``margin`` and ``accepted``, then the ``keep`` columns.

    ``score`` is the calibrated probability that the prediction is right.
    ``accepted`` is false where the text fits its best language worse than
    99.9% of the calibration texts.  A null text, or one without a letter, is
    ``und`` with score 0 and null entropy.  Equal cross-entropies go to the
    language that sorts first.  A model without languages finds every text
    ``und``.
    """
    kinds = dict(documents.dtypes)
    fields = ["doc_id", "lang_pred", "score", "entropy", "margin", "accepted"]
    schema = ", ".join([f"doc_id {kinds['doc_id']}, lang_pred string, score double, entropy double, margin double, "
                        "accepted boolean", *[f"`{c}` {kinds[c]}" for c in keep]])

    names = [*fields, *keep]
    rows = documents.select("doc_id", "text", *keep)
    if isinstance(model, StoredLanguageModel):
        return _identify_in_blocks(rows, model, names, schema)
    if not model.languages:
        nothing = F.lit(None).cast("double")
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("entropy"),
                           nothing.alias("margin"), F.lit(False).alias("accepted"), *keep)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            _, bounds = text_buffers(batch.column(1))
            for i, j in chunks(bounds):
                yield _identified(batch.slice(i, j - i), names, fitted, lambda grams: _log_probabilities(grams, fitted))

    return rows.mapInArrow(identify, schema)


def _identify_in_blocks(rows: DataFrame, stored: StoredLanguageModel, names: Sequence[str], schema: str) -> DataFrame:
    """Deal the texts into blocks by hash and bring each block the probabilities of its own n-grams."""
    checkpoint_root(rows.sparkSession)
    model, width = stored.model, len(stored.model.languages)
    characters = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    columns = [f"c{i}" for i in range(len(rows.columns))]
    block = F.pmod(F.xxhash64("c0", "c1"), F.lit(characters * width // BLOCK_CELLS + 1)).alias("block")
    dealt = rows.toDF(*columns).select("*", block).repartition("block")

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = text_buffers(batch.column(0))
            for i, j in chunks(bounds):
                blocks = np.asarray(batch.column(1))[i:j]
                texts = np.array([t or "" for t in batch.column(0).slice(i, j - i).to_pylist()], object)
                for own in np.unique(blocks):
                    codes, starts, ends = _characters(texts[blocks == own].tolist())
                    grams = np.unique(_grams(codes)[_within(len(codes), starts, ends)]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), own)), pa.array(grams)], ["block", "gram"])

    held = dealt.select("c1", "block").mapInArrow(list_grams, "block long, gram long").distinct().checkpoint()
    logs = _stored_probabilities(held.select("gram").distinct(), stored).select(
        "gram", F.transform("p", lambda p: F.ln(p).cast("float")).alias("logs"))

    def identify(texts: pa.Table, table: pa.Table) -> pa.Table:
        grams = np.asarray(table["gram"]).view(np.uint64)
        order = np.argsort(grams)
        keys = grams[order]
        values = np.asarray(table["logs"].combine_chunks().flatten()).reshape(-1, width)[order]

        def score(wanted: np.ndarray) -> np.ndarray:
            if not len(keys):
                return np.zeros((len(wanted), width), np.float32)
            return values[_find(keys, wanted)[0]]

        found = []
        for batch in texts.select(columns).to_batches():
            _, bounds = text_buffers(batch.column(1))
            found += [_identified(batch.slice(i, j - i), names, model, score) for i, j in chunks(bounds)]
        return pa.Table.from_batches(found)

    return dealt.groupBy("block").cogroup(held.join(logs, "gram").groupBy("block")).applyInArrow(identify, schema)
