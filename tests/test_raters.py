"""Agreement between raters, on small tables made up for the tests, against counts over all pairs of raters."""

from itertools import combinations, permutations
from random import Random

import pytest

from raterlens.operators import raters as rat
from raterlens.taxonomy import EMOTIONS
from rows import rating, ratings_frame


def choices(rows):
    """Labels by item and rater."""
    found = {}
    for row in rows:
        values = dict(zip(EMOTIONS, row[9:], strict=False))
        found.setdefault(row[1], {}).setdefault(row[7], set()).update(n for n, v in values.items() if v == 1)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    made = [rating(f"i{i}", "g", r, rng.sample(EMOTIONS[:6], rng.randint(0, 3)), unclear=rng.random() < 0.2)
            for i in range(40) for r in rng.sample(range(9), rng.randint(1, 6))]
    made += made[:20]  # repeated rows
    made += [rating("i0", "other group", 3, ["joy"]), rating("i1", None, 4, nulls=["anger"]), rating("alone", "g", 77, ["joy", "love"])]
    return made


def test_agreement_equals_counting_pairs(spark, rows):
    shared = {i: r for i, r in choices(rows).items() if len(r) > 1}
    result = {r["label"]: r for r in rat.emotion_agreement(ratings_frame(spark, rows), ).collect()}
    assert set(result) == set(EMOTIONS)
    for name, row in result.items():
        ratings = [name in labels for r in shared.values() for labels in r.values()]
        share = sum(ratings) / len(ratings)
        agreeing = []
        for raters in shared.values():
            pairs = list(combinations(raters.values(), 2))
            agreeing.append(sum((name in a) == (name in b) for a, b in pairs) / len(pairs))
        observed, expected = sum(agreeing) / len(agreeing), share ** 2 + (1 - share) ** 2
        assert (row["n_items"], row["n_ratings"]) == (len(shared), len(ratings))
        assert (row["chosen_share"], row["observed"], row["expected"]) == pytest.approx((share, observed, expected))
        assert row["kappa"] == (None if share == 0 else pytest.approx((observed - expected) / (1 - expected)))


def test_agreement_without_shared_items(spark):
    for rows in ([], [rating("a", "g", 1, ["joy"]), rating("a", "g", 1, ["love"])]):
        result = rat.emotion_agreement(ratings_frame(spark, rows)).collect()
        assert len(result) == 27
        assert {(r["n_items"], r["n_ratings"], r["chosen_share"], r["observed"], r["expected"], r["kappa"]) for r in result} == {(0, 0, *[None] * 4)}


@pytest.mark.parametrize("sets_per_task", [1000, 2])
def test_profiles_equal_comparing_all_pairs(spark, rows, monkeypatch, sets_per_task):
    monkeypatch.setattr(rat, "SETS_PER_TASK", sets_per_task)
    items = choices(rows)
    result = {r["rater_id"]: r for r in rat.rater_profiles(ratings_frame(spark, rows)).collect()}
    assert set(result) == {row[7] for row in rows}
    for rater, row in result.items():
        own = [r for r in rows if r[7] == rater]
        rated = [labels[rater] for labels in items.values() if rater in labels]
        overlaps = [len(a & b) / len(a | b) if a | b else 1.0
                    for labels in items.values() if rater in labels
                    for a, b in [(labels[rater], other) for r, other in labels.items() if r != rater]]
        assert (row["n_rows"], row["n_items"], row["n_pairs"]) == (len(own), len(rated), len(overlaps))
        assert row["unclear_fraction"] == pytest.approx(sum(r[8] for r in own) / len(own))
        assert row["labels_per_item"] == pytest.approx(sum(map(len, rated)) / len(rated))
        assert row["agreement"] == (pytest.approx(sum(overlaps) / len(overlaps)) if overlaps else None)


def test_confusions_equal_comparing_all_pairs(spark, rows):
    both, confused = {}, {}
    for labels in choices(rows).values():
        for pair in combinations(sorted(set().union(*labels.values())), 2):
            both[pair] = both.get(pair, 0) + 1
            a, b = pair
            swapped = any(a in x and b not in x and b in y and a not in y for x, y in permutations(labels.values(), 2))
            confused[pair] = confused.get(pair, 0) + swapped
    result = rat.emotion_confusions(ratings_frame(spark, rows)).collect()
    assert {(r["emotion_a"], r["emotion_b"]): (r["n_both"], r["n_confused"]) for r in result} == {p: (both[p], confused[p]) for p in both}
    assert all(r["confused_share"] == r["n_confused"] / r["n_both"] for r in result)
    assert 0 < sum(confused.values()) < sum(both.values())


def test_no_ratings(spark):
    none = ratings_frame(spark, [])
    assert rat.rater_profiles(none).count() == 0
    assert rat.emotion_confusions(none).count() == 0
