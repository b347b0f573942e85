"""Clusterings stored as one packed list of labels per k."""

import pytest

from raterlens.sources.packed_clusterings import PACKED, read_packed_clusterings, unpack_clusterings

NAMES = ["a, b", '"quoted"', "[x]", " é\n"]


def test_labels_and_names_are_paired_by_position(spark, tmp_path):
    records = [(2, "[1, 0, 0, 1]", NAMES), (3, " [ 2,\n0 ,1,\t0]", NAMES[::-1]), (4, "[]", [])]
    spark.createDataFrame(records, PACKED).write.parquet(str(tmp_path / "packed"))
    found = read_packed_clusterings(spark, str(tmp_path / "packed"))
    assert found.columns == ["k", "subreddit", "cluster"]
    expected = [(2, n, c) for n, c in zip(NAMES, (1, 0, 0, 1))] + [(3, n, c) for n, c in zip(NAMES[::-1], (2, 0, 1, 0))]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize(("labels", "message"), [
    ("[1, 0, 0]", "k = 2 has 3 cluster labels for 4 names"),
    ("[1, 0, 0, 1, 1]", "k = 2 has 5 cluster labels for 4 names"),
    ("[1, 0.5, 0, 1]", "no list of cluster numbers"),
    ("[1, null, 0, 1]", "no list of cluster numbers"),
    ("1 0 0 1", "no list of cluster numbers"),
])
def test_unusable_records_are_errors(spark, labels, message):
    packed = spark.createDataFrame([(2, labels, NAMES)], PACKED)
    with pytest.raises(Exception, match=message):
        unpack_clusterings(packed).collect()
