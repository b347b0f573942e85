"""Cleaning, likely true emotions and community profiles on small tables made up for the tests."""

from pathlib import Path
from random import Random

import pytest

from raterlens.operators import cleaning
from raterlens.operators import truth as tru
from raterlens.session import checkpoint_root
from raterlens.sources.tables import RATINGS_SCHEMA
from raterlens.taxonomy import EMOTIONS
from rows import rating


def table(spark, rows):
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def test_cleaning_keeps_one_row_per_item_and_rater(spark):
    rows = [
        rating("a", "Cats", 1, ["joy"]), rating("a", "Cats", 1, ["joy"]), rating("a", "cats", 1, ["love"], nulls=["fear"]),
        rating("a", None, 2, unclear=True, text="x"), rating("a", "Dogs", 3, ["neutral"], text="x"),
        rating("b", "CATS", 1), rating("b", "Cats", 2, text=None), rating("c", None, 1, text=None), rating("d", "dogs", 1), rating("d", "Dogs", 1),
    ]
    broken = list(rating("a", "Cats", 9, ["joy"]))
    broken[-1] = 7
    usable, unusable = cleaning.split_usable(table(spark, [*rows, tuple(broken)]).repartition(3))
    assert [r["rater_id"] for r in unusable.collect()] == [9]
    clean = cleaning.clean_ratings(usable)
    found = {(r["id"], r["rater_id"]): r for r in clean.collect()}
    assert clean.columns == usable.columns and len(found) == clean.count() == 7
    assert {n for n in EMOTIONS if found["a", 1][n]} == {"joy", "love"}
    assert (found["a", 2]["example_very_unclear"], found["a", 1]["example_very_unclear"], found["a", 1]["fear"]) == (True, False, 0)
    assert {key: (r["subreddit"], r["text"]) for key, r in found.items()} == {
        ("a", 1): ("Cats", "made-up text"), ("a", 2): ("Cats", "made-up text"), ("a", 3): ("Cats", "made-up text"),
        ("b", 1): ("Cats", "made-up text"), ("b", 2): ("Cats", "made-up text"), ("c", 1): (None, None), ("d", 1): ("Dogs", "made-up text")}
    again = cleaning.clean_ratings(clean)
    assert sorted(map(str, again.collect())) == sorted(map(str, found.values()))
    assert cleaning.clean_ratings(usable.limit(0)).count() == 0


def plain_estimate(votes, rounds):
    """Dawid and Skene's model for one emotion; ``votes`` maps an item to whether each of its raters chose it."""
    def ratio(a, b):
        return a / b if b else 0.0

    t = {i: sum(v.values()) / len(v) for i, v in votes.items()}
    for _ in range(rounds):
        p, rates = sum(t.values()) / len(t), []
        for weight in (t, {i: 1 - x for i, x in t.items()}):
            rows = [(r, hit, weight[i]) for i, v in votes.items() for r, hit in v.items()]
            first = ratio(sum(w for _, hit, w in rows if hit), sum(w for *_, w in rows))
            rates.append({r: (first + sum(w for q, hit, w in rows if q == r and hit)) / (1 + sum(w for q, _, w in rows if q == r))
                          for r in {r for r, *_ in rows}})
        for i, v in votes.items():
            a = b = 1.0
            for r, hit in v.items():
                a *= rates[0][r] if hit else 1 - rates[0][r]
                b *= rates[1][r] if hit else 1 - rates[1][r]
            t[i] = ratio(p * a, p * a + (1 - p) * b)
    return t


def test_estimates_equal_a_plain_version(spark):
    rng = Random(2)
    rows = []
    for i in range(30):
        real = rng.sample(EMOTIONS[:4], rng.randint(0, 2))
        for r in rng.sample(range(6), rng.randint(1, 5)):
            rows.append(rating(f"i{i}", "g", r, rng.sample(EMOTIONS[:4], 2) if r == 0 else [n for n in real if rng.random() < 0.8]))
    rows += rows[:9]
    found = tru.estimate_true_emotions(table(spark, rows).withColumnRenamed("id", "comment_id"), rounds=4).collect()
    expected = {}
    for name in EMOTIONS[:4]:
        votes = {}
        for r in rows:
            own = votes.setdefault(r[1], {})
            own[r[7]] = own.get(r[7], False) or r[9 + EMOTIONS.index(name)] == 1
        estimate = plain_estimate(votes, 4)
        expected |= {(i, name): (len(v), sum(v.values()), pytest.approx(estimate[i], abs=1e-9)) for i, v in votes.items() if any(v.values())}
    assert {(r["comment_id"], r["label"]): (r["n_raters"], r["n_chose"], r["probability"]) for r in found} == expected
    assert tru.estimate_true_emotions(table(spark, []).withColumnRenamed("id", "comment_id")).count() == 0


def test_more_rounds_store_no_more(spark):
    stored = Path(checkpoint_root(spark).removeprefix("file:"))
    ratings = table(spark, [rating(f"i{i % 7}", "g", i % 3, ["joy"] if i % 2 else []) for i in range(20)]).withColumnRenamed("id", "comment_id")
    files = [len(list(stored.rglob("part-*"))) if stored.exists() else 0]
    for rounds in (1, 3):
        assert tru.estimate_true_emotions(ratings, rounds=rounds).count() > 0
        files.append(len(list(stored.rglob("part-*"))))
    assert files[2] - files[1] == files[1] - files[0] > 0
