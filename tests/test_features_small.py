"""Item features on small hand-made items with known answers."""

import math
import re

import pytest
from pyspark.sql import functions as F

from raterlens.functions.text import word_len
from raterlens.operators import features as feat
from raterlens.operators import inspection as insp
from raterlens.operators.clustering import group_vectors
from raterlens.taxonomy import Taxonomy
from rows import rating, ratings_frame

ROWS = [
    rating("c1", "a", 1, ["joy"]), rating("c1", "a", 2, ["joy"]), rating("c1", "a", 3, ["joy"]),
    rating("c2", "a", 1, ["joy"]), rating("c2", "a", 2, ["anger"]), rating("c2", "a", 3, ["desire"]),
    rating("c3", "a", 1, ["neutral"]), rating("c3", "a", 2, ["neutral"]), rating("c3", "a", 3, [], unclear=True),
    rating("c4", "b", 1, ["joy", "love"]), rating("c4", "b", 2, ["joy", "sadness"]),
    rating("c5", "b", 1, ["fear", "grief"]),
    rating("c6", "z", 1, ["joy"]), rating("c6", "z", 2, ["joy"]), rating("c6", "z", 3, ["joy"]),
    rating("c6", "z", 4, ["neutral"]), rating("c6", "z", 5, ["pride"]),
    # Odd rows: a repeated row, a null indicator, a second spelling of the group and a null group.
    rating("c7", "Q", 1, ["joy"]), rating("c7", "Q", 1, ["joy"]),
    rating("c7", "q", 2, ["joy"], nulls=("joy",)), rating("c7", None, 3, ["joy", "anger"]),
]

L3 = 1.5849625


@pytest.fixture(scope="module")
def features(spark):
    return {(r["comment_id"], r["subreddit"]): r for r in feat.item_features(ratings_frame(spark, ROWS)).collect()}


@pytest.mark.parametrize("item,group,count,entropy,valence,disagree,unclear", [
    ("c1", "a", 1, 0.0, 0.0, 0, 0.0),
    ("c2", "a", 3, L3, L3, 3, 0.0),
    ("c3", "a", 0, 0.0, 0.0, 0, 1 / 3),
    ("c4", "b", 3, L3, 0.9182958, 2, 0.0),
    ("c5", "b", 2, 1.0, 0.0, 0, 0.0),
    ("c6", "z", 2, 1.0, 0.0, 2, 0.0),
])
def test_known_items(features, item, group, count, entropy, valence, disagree, unclear):
    r = features[(item, group)]
    assert r["multi_label_count"] == count
    assert r["emotional_entropy"] == pytest.approx(entropy, abs=1e-12)
    assert r["valence_mixing"] == pytest.approx(valence, abs=1e-12)
    assert r["annotator_disagreement_score"] == pytest.approx(disagree / 27)
    assert r["unclear_fraction"] == pytest.approx(unclear)
    assert r["example_very_unclear"] == (unclear > 0)


def test_odd_item_has_one_row_per_group_spelling_with_equal_features(features):
    rows = [r for (item, _), r in features.items() if item == "c7"]
    assert sorted((r["subreddit"] is None, r["subreddit"] or "") for r in rows) == [(False, "Q"), (False, "q"), (True, "")]
    assert len({(r["multi_label_count"], r["annotator_disagreement_score"]) for r in rows}) == 1
    # joy chosen on 3 of 4 rows (the null counts as not chosen), anger on 1: union 2, intersection 0.
    assert rows[0]["multi_label_count"] == 2
    assert rows[0]["annotator_disagreement_score"] == pytest.approx(2 / 27)


def test_valence_never_exceeds_entropy_or_log2_3(features):
    for r in features.values():
        assert 0 <= r["valence_mixing"] <= min(r["emotional_entropy"], math.log2(3)) + 1e-7
        assert math.copysign(1.0, r["valence_mixing"]) > 0


def test_union_and_intersection(spark):
    ann = ratings_frame(spark, ROWS)
    union = {r["comment_id"]: r for r in feat.label_union(ann).collect()}
    inter = {r["comment_id"]: r for r in feat.label_intersection(ann).collect()}
    assert union["c4"]["joy"] == union["c4"]["love"] == union["c4"]["sadness"] == 1
    assert inter["c4"]["joy"] == 1 and inter["c4"]["love"] == 0
    assert inter["c7"]["joy"] == 0 and union["c7"]["joy"] == 1
    assert inter["c5"]["fear"] == 1


def test_label_strings_and_slots(spark):
    ann = ratings_frame(spark, ROWS)
    strings = {(r["comment_id"], r["rater_id"]): r["emotions"] for r in insp.label_strings(ann).collect()}
    assert strings[("c4", 1)] == "joy, love"
    assert strings[("c3", 1)] == "(none)"
    slots = {r["comment_id"]: r for r in insp.annotator_slots(ann).collect()}
    assert (slots["c5"]["annotator_1_emotions"], slots["c5"]["annotator_2_emotions"]) == ("fear, grief", "")
    assert [slots["c6"][f"annotator_{i}_emotions"] for i in (1, 2, 3)] == ["joy"] * 3
    agree = {r["comment_id"]: r for r in insp.raters_agree(ann).collect()}
    assert agree["c1"]["all_agree"] and agree["c5"]["all_agree"] and not agree["c5"]["slots_agree"]
    assert agree["c6"]["slots_agree"] and not agree["c6"]["all_agree"]


def test_group_vectors_of_label_count(spark):
    feats = feat.item_features(ratings_frame(spark, [r for r in ROWS if r[1] != "c7"]))
    got = {r["subreddit"]: r for r in group_vectors(feats).collect()}
    a, b, z = got["a"], got["b"], got["z"]
    assert (a["multi_label_count_mean"], a["multi_label_count_median"]) == (pytest.approx(4 / 3), 1.0)
    assert a["multi_label_count_std"] == pytest.approx(1.5275252, abs=1e-7)
    assert (b["multi_label_count_median"], b["multi_label_count_std"]) == (2.5, pytest.approx(0.7071068, abs=1e-7))
    assert z["multi_label_count_std"] is None and z["comment_count"] == 1


def test_features_ignore_partitioning(spark):
    ann = ratings_frame(spark, ROWS)
    one = sorted(map(tuple, feat.item_features(ann.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, feat.item_features(ann.repartition(7)).collect()), key=str)
    assert one == many


def test_more_labels_than_one_number_has_bits(spark):
    """150 labels made up for the test: item x has one rater for 0-99 and one for 50-149, item y one for all."""
    labels = tuple(f"label{i}" for i in range(150))
    taxonomy = Taxonomy(labels, {"positive": labels[:60], "negative": labels[60:130], "ambiguous": labels[130:]}, "")
    rows = [("x", "g", False, *[int(i < 100) for i in range(150)]), ("x", "g", True, *[int(i >= 50) for i in range(150)]), ("y", "g", False, *[1] * 150)]
    found = {r["comment_id"]: r for r in feat.item_features(spark.createDataFrame(rows, ["comment_id", "subreddit", "example_very_unclear", *labels]), taxonomy).collect()}
    assert [found[i]["multi_label_count"] for i in "xy"] == [150, 150]
    assert [found[i]["annotator_disagreement_score"] for i in "xy"] == [pytest.approx(100 / 150), 0]
    shares = [60 / 150, 70 / 150, 20 / 150]
    assert found["x"]["valence_mixing"] == pytest.approx(-sum(p * math.log2(p) for p in shares), abs=1e-6)
    assert (found["x"]["unclear_fraction"], found["y"]["unclear_fraction"]) == (0.5, 0)


def test_item_features_move_few_columns(spark):
    """Sums for each label would move with every item."""
    plan = feat.item_features(ratings_frame(spark, ROWS))._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("_v_|sum.*joy", plan)
    window = next(line for line in plan.splitlines() if "Window" in line)
    assert window.count("windowspecdefinition") <= 4


def test_item_features_plan_is_jvm_only(spark):
    ann = ratings_frame(spark, ROWS)
    plan = feat.item_features(ann)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ObjectHashAggregate" not in plan


def test_separators_and_unicode_spaces_end_words(spark):
    texts = {"a\u001cb": 2, "a\u001d\u001e\u001fb c": 3, "a\u00a0b\u3000c\u2028": 3, "a\u200bb": 1, " \n": 0, "": 0, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["n"] for r in df.select("text", word_len(F.col("text")).alias("n")).collect()} == texts
