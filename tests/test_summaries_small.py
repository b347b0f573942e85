"""Summary jobs on small hand-made tables with known answers."""

import pytest

from raterlens.operators import features as feat
from raterlens.operators import profiling as prof
from rows import rating, ratings_frame

ROWS = [
    # Made-up items: one with three raters, one under two communities, one without a community.
    rating("c1", "a", 1, ["joy"], text="one two"), rating("c1", "a", 2, ["joy", "love"], text="one two"),
    rating("c1", "a", 3, [], unclear=True, text="one two"),
    rating("c2", "a", 1, ["anger"], text="three"), rating("c2", "A", 1, ["anger"], text="three"),
    rating("c3", None, 2, ["neutral"], text="a b c d"),
]


def test_describe_annotations(spark):
    rows = {r["measure"]: r for r in prof.describe_annotations(ratings_frame(spark, ROWS)).collect()}
    assert set(rows) == {"char_len", "word_len", "n_labels", "raters"}
    raters = rows["raters"]
    assert (raters["count"], raters["min"], raters["median"], raters["max"]) == (3, 1, 1, 3)
    assert raters["mean"] == pytest.approx(5 / 3) and raters["q75"] == 2
    assert rows["word_len"]["mean"] == pytest.approx(12 / 6)
    assert rows["n_labels"]["max"] == 2


def test_feature_summary_counts_every_item_once(spark):
    items = feat.item_features(ratings_frame(spark, ROWS)).dropDuplicates(["comment_id"])
    rows = {r["feature"]: r for r in prof.feature_summary(items, feat.FEATURE_COLUMNS).collect()}
    assert set(rows) == set(feat.FEATURE_COLUMNS) and {r["count"] for r in rows.values()} == {3}
    counts = rows["multi_label_count"]
    assert [counts[c] for c in ("mean", "std", "min", "q25", "median", "q75", "max")] == [1, 1, 0, 0.5, 1, 1.5, 2]
    assert rows["example_very_unclear"]["mean"] == pytest.approx(1 / 3)
