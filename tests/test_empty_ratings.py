"""Jobs on a ratings table without rows."""

import pytest

from raterlens.plans import catalog
from raterlens.sources.tables import RATINGS_SCHEMA

EMPTY = ("item_features", "group_vectors", "rater_profiles", "logistic_regression", "random_forest", "boosted_trees_leafwise",
         "cross_validate", "model_persistence", "classification_experiment", "model_comparison", "place_new_communities",
         "predict_unseen_communities")


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_ratings")
    for name in ("group_clusters", "emotion_buckets"):
        spark.read.parquet(str(data_dir / "odd" / f"{name}.parquet")).write.parquet(str(folder / f"{name}.parquet"))
    spark.createDataFrame([], RATINGS_SCHEMA).write.parquet(str(folder / "ratings.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", EMPTY)
def test_no_rows_give_no_rows(spark, tables, name):
    assert catalog.jobs()[name](spark, tables).count() == 0


def test_counts_are_zero(spark, tables):
    jobs = catalog.jobs()
    summary = jobs["annotation_summary"](spark, tables).first().asDict()
    assert {n for n, v in summary.items() if v is None} == {"mean_rows_per_item", "unclear_pct"}
    assert sum(v or 0 for v in summary.values()) == 0
    assert {r["n_missing"] for r in jobs["null_counts"](spark, tables).collect()} == {0}
    assert {r["votes"] for r in jobs["label_frequency"](spark, tables).collect()} == {0}
    assert {r["n"] for r in jobs["ratings_quality_report"](spark, tables).collect()} == {0}
