"""Checked readers, the CSV round trip and the streaming job's restart behaviour."""

import pytest
from pyspark.sql import functions as F

from raterlens.operators.features import item_features
from raterlens.sources.stage_io import read_csv_table, write_table
from raterlens.sources.tables import RATINGS_SCHEMA, SchemaMismatch, read_annotations
from raterlens.streaming.item_features_stream import read_item_features_table, start_item_features_stream
from raterlens.taxonomy import DEFAULT_TAXONOMY
from rows import rating


def test_missing_or_mistyped_column_fails(spark, tmp_path):
    rows = [rating("c1", "a", 1, ["joy"])]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    df.drop("joy").write.parquet(str(tmp_path / "missing"))
    df.withColumn("rater_id", F.col("rater_id").cast("string")).write.parquet(str(tmp_path / "mistyped"))
    for name in ("missing", "mistyped"):
        with pytest.raises(SchemaMismatch):
            read_annotations(spark, str(tmp_path / name))


def test_csv_round_trip_keeps_every_string(spark, tmp_path):
    # Made-up strings covering CSV edge cases.
    values = [None, "", "a,b", 'say "hi"', "two\nlines", "  padded  ", "\\N", "日本語 😀", "\r\nx", '""', "NULL"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    write_table(df, str(tmp_path / "csv"), fmt="csv")
    back = {r["i"]: r["s"] for r in read_csv_table(spark, str(tmp_path / "csv"), df.schema).collect()}
    assert [back[i] for i in range(len(values))] == values


def test_stream_with_late_rows_and_restart_equals_batch(spark, tmp_path):
    early = [rating("s1", "a", 1, ["joy"]), rating("s2", "b", 1, ["anger"]), rating("s3", "a", 1, [], unclear=True)]
    middle = [rating("s2", "b", 2, ["anger", "fear"]), rating("s4", "B", 1, ["love"])]
    late = [rating("s1", "A", 2, ["sadness"]), rating("s1", "a", 1, ["joy"])]
    source = tmp_path / "source"
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def land(rows, name):
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.parquet(str(source / name))

    land(early, "part0")
    land(middle, "part1")
    q = start_item_features_stream(spark, str(source) + "/*", table, checkpoint, DEFAULT_TAXONOMY, max_files_per_trigger=1)
    q.awaitTermination()
    land(late, "part2")
    q = start_item_features_stream(spark, str(source) + "/*", table, checkpoint, DEFAULT_TAXONOMY)
    q.awaitTermination()
    q = start_item_features_stream(spark, str(source) + "/*", table, checkpoint, DEFAULT_TAXONOMY)
    q.awaitTermination()
    streamed = sorted(map(tuple, read_item_features_table(spark, table).collect()), key=str)
    batch_input = spark.createDataFrame(early + middle + late, RATINGS_SCHEMA).withColumnRenamed("id", "comment_id")
    batch = sorted(map(tuple, item_features(batch_input).collect()), key=str)
    assert streamed == batch
