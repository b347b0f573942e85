"""NumPy views of Arrow text columns: words and hashes without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text that is worked on at a time; a task's arrays take some hundred times as much memory.
CHUNK_BYTES = 1 << 18
SPACES = np.frombuffer(b"\x20\x09\x0a\x0b\x0c\x0d", np.uint8)
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values and the offsets between them; a null is an empty value."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]] if len(column) else raw[:0], bounds - (bounds[0] if len(bounds) else 0)


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text stands alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def small_batches(batches: Iterable[pa.RecordBatch], text: int = 1, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text."""
    for batch in batches:
        for i, j in chunks(text_buffers(batch.column(text))[1], limit):
            yield batch.slice(i, j - i)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection), so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size + 1, base, np.uint64)
        table[0] = 1
        both.append(np.multiply.accumulate(table))
    return both[0], both[1]


@lru_cache(maxsize=4)
def _letter_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def word_bounds(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without separators; a run never crosses two texts.

    ``separators`` is a table of 256 booleans.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    change = inside[1:] != inside[:-1]
    starts = change & inside[1:]
    ends = change & inside[:-1]
    joined = inner[inside[inner] & inside[inner + 1]]
    starts[joined] = True
    ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def space_table() -> np.ndarray:
    table = np.zeros(256, bool)
    table[SPACES] = True
    return table


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over the whole chunk."""
    size = 1 << max(18, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    running = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_letter_codes(fold_case)[data], powers[:len(data)], out=running[1:])
    np.cumsum(running, out=running)
    sums = (running[ends] - running[starts]) * inverses[starts]
    return mix(sums + (ends - starts).astype(np.uint64))


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` lower-cased words.

    A text with fewer words has one hash, of all its words; one without words
    has none.
    """
    starts, ends = word_bounds(data, bounds, space_table())
    hashes = hash_spans(data, starts, ends)
    first = np.searchsorted(starts, bounds)
    count = len(hashes) - words + 1
    rolled = np.zeros(max(count, 0), np.uint64)
    for k in range(words):
        if count > 0:
            rolled = rolled * np.uint64(_BASE) + hashes[k:k + count]
    rolled = mix(rolled)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            run = np.sort(rolled[a:b - words + 1])
            found.append(run[np.append(True, run[1:] != run[:-1])])
        elif b > a:
            total = b - a
            for h in hashes[a:b].tolist():
                total = (total * _BASE + h) & _MASK
            found.append(mix(np.array([total], np.uint64)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
