import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from raterlens.llm import repeated_text
from raterlens.llm.repeated_text import multikey_sort, remove_repeats

SCHEMA = "doc_id long, text string"


def brute_force(rows, length):
    """Bytes, removed bytes, gaps and digest of each document, string by string."""
    seen, expected = set(), {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            piece = raw[i:i + length]
            if piece in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        gaps = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        expected[doc] = (len(raw), sum(gone), gaps, hashlib.sha256(kept).hexdigest())
    return expected


def words(rng, count):
    return " ".join(rng.choice(["ein", "über", "thé", "of", "ation", "日本", "re"]) + str(rng.randrange(50)) for _ in range(count))


@pytest.mark.parametrize("length", [100, 57])
def test_removal_equals_string_by_string_search(spark, length):
    rng = random.Random(3)
    passages = [words(rng, n) for n in (14, 18, 40, 400)]
    rows = []
    for _ in range(60):
        parts = [words(rng, rng.randrange(40)), rng.choice(passages), words(rng, rng.randrange(5)), rng.choice(passages)[rng.randrange(60):]]
        rows.append(" ".join(parts))
    rows += [rows[0], rows[0], "ab " * 200, "x" * 500, "ab " * 90, None, "", passages[0][:99], passages[2][:100], passages[2][1:101]]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    result = remove_repeats(spark.createDataFrame(rows, SCHEMA), length).drop("kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in result} == brute_force(rows, length)


def test_very_common_passage_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("raterlens.llm.repeated_text.TOGETHER", 8)
    rng = random.Random(5)
    passage = words(rng, 40)
    rows = [(i, f"{words(rng, 12)} {passage} {words(rng, 12)}") for i in range(80)]
    result = remove_repeats(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in result} == brute_force(rows, 100)


@pytest.mark.parametrize("most_common", [100_000, 2])
@pytest.mark.parametrize("sketch_bits", [27, 4])
def test_common_line_before_different_texts_never_meets_in_one_group(spark, monkeypatch, most_common, sketch_bits):
    monkeypatch.setattr(repeated_text, "TOGETHER", 8)
    monkeypatch.setattr(repeated_text, "MOST_COMMON", most_common)
    monkeypatch.setattr(repeated_text, "SKETCH_BITS", sketch_bits)
    largest, repeats = [], repeated_text._repeats

    def watched(suffixes, length):
        groups = suffixes.groupBy(F.substring("suffix", 1, repeated_text.GRAM)).agg((F.count("*") / F.max("parts")).alias("n"))
        largest.append(groups.agg(F.max("n")).first()[0])
        return repeats(suffixes, length)

    monkeypatch.setattr(repeated_text, "_repeats", watched)
    rng = random.Random(7)
    line = words(rng, 30).encode()[:90].decode(errors="ignore")
    rows = [(i, f"{words(rng, 30)} {line} {rng.choice('abc') * 12} {words(rng, 30)}") for i in range(200)]
    rows.append((1000, " ".join(f"{line} {words(rng, 20)}" for _ in range(50))))
    result = remove_repeats(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in result} == brute_force(rows, 100)
    assert max(largest) <= 8


def test_text_longer_than_a_segment(spark, monkeypatch):
    monkeypatch.setattr("raterlens.llm.repeated_text.SEGMENT", 1000)
    rng = random.Random(6)
    long = words(rng, 900)
    rows = [(1, long), (2, long[1500:4000] + words(rng, 300)), (3, words(rng, 200) + long[37:])]
    result = remove_repeats(spark.createDataFrame(rows, SCHEMA).coalesce(1)).drop("kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in result} == brute_force(rows, 100)


def test_empty_table_and_other_columns(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    row = remove_repeats(spark.createDataFrame([(1, "a", "b"), (None, "a", "b")], SCHEMA + ", start string")).first()
    assert bytes(row["kept"]) == b"a"


def test_multikey_sort_orders_rows_and_finds_equal_ones():
    rng = np.random.default_rng(0)
    table, group = rng.integers(0, 3, (500, 4)).astype(np.uint64), rng.integers(0, 3, 500)
    order, equal = multikey_sort(table, group)
    rows = [(int(group[i]), *table[i].tolist(), i) for i in order]
    assert rows == sorted(rows)
    assert equal.tolist() == [False] + [a[:-1] == b[:-1] for a, b in zip(rows, rows[1:], strict=False)]
