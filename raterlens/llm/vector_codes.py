"""Compress vectors to one byte per part, with exact integer codebooks.

A vector is cut into equal parts, and the nearest entry of a part's codebook
stands for the part.  Components are whole numbers, of which a dimension holds
few distinct ones.  Each dimension therefore gets a dictionary of its values and
a table of their squared differences to all entries; a part's distances are sums
of the table rows that its dictionary codes point to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.llm.vector_blocks import matrix

#: Rows whose distances are summed at a time; their sums stay in the processor's cache.
BLOCK_ROWS = 512
#: Components up to this size have distances and sums that fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(column: pa.Array, scale: int, width: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``, filled up with zeros to ``width``."""
    scaled = np.floor(matrix(pa.chunked_array([column]), np.float64, width) * scale)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST // scale} have no exact code")
    return scaled.astype(np.int64)


def nearest_entries(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the lower one of equally near ones, and its squared distance.

    ``rows`` has a row per vector; ``books`` is indexed by part, entry and
    position within the part.
    """
    parts, entries, width = books.shape
    codes, far = np.zeros((len(rows), parts), np.int64), np.zeros((len(rows), parts), np.int64)
    reach = max(int(np.abs(rows).max(initial=0)), int(np.abs(books).max(initial=0)))
    kind = np.int32 if width * (2 * reach) ** 2 < 1 << 31 else np.int64
    picked = np.empty((BLOCK_ROWS, entries), kind)
    for part in range(parts):
        columns = []
        for place in range(width):
            values, places = np.unique(rows[:, part * width + place], return_inverse=True)
            columns.append((((values[:, None] - books[part, :, place]) ** 2).astype(kind), places))
        for first in range(0, len(rows), BLOCK_ROWS):
            last = min(first + BLOCK_ROWS, len(rows))
            total = np.zeros((last - first, entries), kind)
            for table, places in columns:
                total += np.take(table, places[first:last], axis=0, out=picked[:last - first], mode="clip")
            best = total.argmin(axis=1)
            codes[first:last, part] = best
            far[first:last, part] = total[np.arange(last - first), best]
    return codes, far


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is neither null nor holds a null or non-finite component."""
    return vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def _part_sums(kept: DataFrame, books: np.ndarray, scale: int) -> list:
    """How many parts chose each entry, and the sums of their components."""
    parts, entries, width = books.shape
    shared = kept.sparkSession.sparkContext.broadcast(books)
    sums = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(parts * entries, np.int64)
        totals = np.zeros((width, parts * entries), np.int64)
        for batch in batches:
            rows = whole_vectors(batch.column(0), scale, parts * width)
            codes, _ = nearest_entries(rows, shared.value)
            chosen = (codes + np.arange(parts) * entries).ravel()
            counts += np.bincount(chosen, minlength=parts * entries)
            for place in range(width):
                # Doubles hold the sums of one batch exactly.
                totals[place] += np.bincount(chosen, rows[:, place::width].ravel(), parts * entries).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (used // entries, used % entries, counts[used], *totals[:, used])], ["part", "entry", "n", *sums])

    schema = "part long, entry long, n long, " + ", ".join(f"{s} long" for s in sums)
    return kept.select("embedding").mapInArrow(add, schema).groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(s).alias(s) for s in sums]).collect()


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks for ``encode_vectors``, indexed by part, entry and position within the part.

    They start as the parts of the vectors with the smallest ``vec_id``.  Each
    round assigns every part in the table to its nearest entry and moves the
    entries to the floored means of their parts; unused entries stay.  Every
    round reads the whole table once, and only ``parts * entries`` sums reach
    the driver.

    Rows that :func:`usable_vectors` leaves out take no part.  Repeated rows
    count as often as they occur; null ids come last.  A shorter vector is
    filled up with zeros.  With fewer vectors than ``entries`` the codebooks are
    shorter, and empty without any.
    """
    kept = usable_vectors(vectors.select("vec_id", "embedding"))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // parts)
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    first = whole_vectors(start["embedding"].combine_chunks(), scale, parts * width)
    books = first.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if books.size else 0):
        for row in _part_sums(kept, books, scale):
            books[row["part"], row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (binary, a byte per part) and ``error`` of every usable vector.

    ``error`` is the squared distance between the whole-number vector and its
    codebook entries.  There is one row for each row that
    :func:`usable_vectors` keeps; other columns are left out.
    """
    kept = usable_vectors(vectors.select("vec_id", "label", "embedding"))
    types = dict(kept.dtypes)
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a part's code is one byte: use at most 256 entries")
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, far = nearest_entries(whole_vectors(batch.column(2), scale, parts * width), shared.value)
                packed = pa.Array.from_buffers(pa.binary(parts), len(codes), [None, pa.py_buffer(codes.astype(np.uint8).tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), packed.cast(pa.binary()), pa.array(far.sum(axis=1))],
                    ["vec_id", "label", "code", "error"])

    return kept.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")
