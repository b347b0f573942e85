"""Exact quotas, split and folds on rows whose result is worked out here."""

import hashlib

from raterlens.operators import sampling as smp

SIZES = {0: 10, 1: 6, 2: 5}


def test_quotas_of_any_share(spark):
    counts = spark.createDataFrame([(3, c, n) for c, n in SIZES.items()], "k int, cluster int, n long")
    # 75% of 10, 6 and 5 rows: 7.5, 4.5 and 3.75; of all 21 rows: 15.75.
    assert {r["cluster"]: r["quota"] for r in smp.class_quotas(counts, 0.75).collect()} == {0: 7, 1: 4, 2: 4}
    # 90%: 9, 5.4 and 4.5; of all: 18.9.
    assert {r["cluster"]: r["quota"] for r in smp.class_quotas(counts).collect()} == {0: 9, 1: 5, 2: 4}
    assert {r["cluster"]: r["quota"] for r in smp.class_quotas(counts, 1.0).collect()} == SIZES


def test_split_and_folds_follow_the_hash_order(spark):
    items = {c: [f"item{c}-{i}" for i in range(n)] for c, n in SIZES.items()}
    rows = [(3, item, "g", c) for c, own in items.items() for item in own]
    matrix = spark.createDataFrame(rows, "k int, comment_id string, subreddit string, cluster int")
    split = smp.stratified_split(matrix, 0.75)
    quotas, expected, folds, before = {0: 7, 1: 4, 2: 4}, {}, {}, 0
    for c, own in items.items():
        own.sort(key=lambda item: hashlib.md5(f"42:{item}".encode()).hexdigest())
        for rank, item in enumerate(own):
            expected[item] = "train" if rank < quotas[c] else "test"
            if rank < quotas[c]:
                folds[item] = (before + rank) % 5
        before += quotas[c]
    assert {r["comment_id"]: r["split"] for r in split.collect()} == expected
    assert {r["comment_id"]: r["fold"] for r in smp.stratified_folds(split).collect()} == folds
    together = smp.split_with_folds(matrix, 0.75).collect()  # one ranking for both
    assert {r["comment_id"]: (r["split"], r["fold"]) for r in together} == {item: (part, folds.get(item)) for item, part in expected.items()}
