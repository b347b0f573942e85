import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from raterlens.llm import near_duplicates
from raterlens.llm.components import connected_components
from raterlens.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def brute_force(rows, words, percent):
    """Shingle count, smallest reachable id and number of links of each document, from all pairs."""
    sets = {i: shingles(text, words) for i, text in rows}
    lowest, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    linked = [(a, b) for a, b in combinations(sorted(sets), 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in linked:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in linked:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i], links[i]) for i in sets}


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_join_equals_all_pairs(spark, words, percent):
    rng = random.Random(7)
    rows, passage = [], [f"shared{i}" for i in range(30)]
    for base in range(12):
        source = [f"b{base}x{rng.randrange(400)}" for _ in range(rng.randrange(20, 160))] + passage * (base % 2)
        for _ in range(rng.randrange(1, 9)):
            rows.append(edited(source, rng, rng.randrange(0, 5)))
    rows += [None, "", "   ", "one two", "ONE two", "two one", "one", rows[0], rows[0].upper(), "a b c d " * 300]
    rows = list(enumerate(rows, 100))
    rng.shuffle(rows)
    table, expected = spark.createDataFrame(rows, SCHEMA), brute_force(rows, words, percent)
    counted = near_duplicate_groups(table, words, percent, count_links=True).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in counted} == expected
    assert {r["doc_id"]: tuple(r)[1:] for r in near_duplicate_groups(table, words, percent).collect()} == {
        doc: found[:2] for doc, found in expected.items()}


@pytest.mark.parametrize("shingles", [1 << 20, 500])
def test_near_copies_and_chains_in_many_blocks(spark, monkeypatch, shingles):
    """Many near copies of one text, and a chain in which only neighbours are similar."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    rng = random.Random(3)
    text = [f"t{i}" for i in range(60)]
    rows = [(i, edited(text, rng, 1)) for i in range(60)]
    rows += [(100 + i, " ".join(f"c{j}" for j in range(i * 4, i * 4 + 60))) for i in range(30)]
    rng.shuffle(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 5, 80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        doc: v[:2] for doc, v in brute_force(rows, 5, 80).items()}


def test_comparing_near_copies_takes_one_look_at_each():
    """Twice as many near copies need about twice as many comparisons, not four times as many."""
    looks = []
    for copies in (1000, 2000):
        rng = np.random.default_rng(1)
        lists = [np.unique(np.append(np.arange(100), 1000 + rng.integers(0, 10**6, 3))) for _ in range(copies)]
        rows = pa.table({
            "doc_id": np.arange(copies), "size": [len(x) for x in lists], "unshared": np.zeros(copies, np.int64), "matches": np.full(copies, 3),
            "copies": np.ones(copies, np.int64), "block": np.zeros(copies, np.int32), "first": np.zeros(copies, np.int32),
            "second": np.zeros(copies, np.int32), "shingles": pa.array([x.tolist() for x in lists])})
        seen, plain = [], near_duplicates._spans
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(near_duplicates, "_spans", lambda a, b: seen.append(int((b - a).sum())) or plain(a, b))
            links = near_duplicates._spanning_links(80, rows)
        assert len(links) == copies - 1
        looks.append(sum(seen))
    assert looks[1] < 2.5 * looks[0]


def test_empty_table_null_ids_and_other_columns(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b", 1, "x"), (3, "a b", 2, None)], SCHEMA + ", size int, low string")
    assert [tuple(r) for r in near_duplicate_groups(rows).collect()] == [(3, 1, 3)]
    assert [tuple(r) for r in near_duplicate_groups(rows, count_links=True).collect()] == [(3, 1, 3, 0)]


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(99, i) for i in range(40, 60)] + [(5, 5), (70, 71), (71, 70)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(10, 31)}, **{i: 40 for i in [*range(40, 60), 99]}, 70: 70, 71: 70}
