"""Item features maintained by Structured Streaming while annotation rows arrive.

Every item feature is a function of a few sums per item (rows, flagged
rows, votes per label) and of the item's set of groups.  Those are kept as
streaming aggregation state keyed by item, with no watermark, so a late
row for an item seen long ago updates the same state instead of opening a
second item.  Sums do not depend on arrival order or batch boundaries.

Each micro-batch emits the items whose state changed (``update`` mode).
``foreachBatch`` turns them into feature rows and writes them under
``epoch=<batch id>``, overwriting that folder, so a batch replayed after a
failure replaces its own output instead of adding to it.  The result
table is the latest epoch of every item.  Offsets and state live in the
checkpoint folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raterlens.operators.features import GROUP, ITEM, features_from_votes, vote_aggregates
from raterlens.session import stage_dir
from raterlens.sources.tables import RATINGS_SCHEMA, TableSet
from raterlens.taxonomy import Taxonomy

FEATURE_OUTPUT = (
    ITEM, GROUP, "emotional_entropy", "valence_mixing", "multi_label_count",
    "example_very_unclear", "unclear_fraction", "annotator_disagreement_score",
)

#: Every batch adds a folder to the result table, so a backlog is read in few, large ones.
FILES_PER_BATCH = 1000


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_source(spark: SparkSession, path: str):
    """A file-stream reader over ``path``: a folder or glob of Parquet files, or one file.

    A single file is streamed as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if any(ch in path for ch in "*?[{") or _is_directory(spark, path):
        return reader, path
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name), folder


def start_item_features_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, taxonomy: Taxonomy,
    max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True,
):
    """Start the streaming job over Parquet files arriving under ``source``."""
    reader, folder = stream_source(spark, source)
    rows = (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
        .withColumnRenamed("id", ITEM)
    )
    state = rows.groupBy(ITEM).agg(
        *vote_aggregates(taxonomy), F.collect_set(F.struct(F.col(GROUP))).alias("_groups")
    )
    features = features_from_votes(taxonomy)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        out = batch.select(ITEM, F.inline("_groups"), *features).select(*FEATURE_OUTPUT)
        out.write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"item_features_{abs(hash(table)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_item_features_table(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table: each item's rows from the latest epoch that touched it."""
    schema = (
        "comment_id string, subreddit string, emotional_entropy double, valence_mixing double, "
        "multi_label_count long, example_very_unclear boolean, unclear_fraction double, "
        "annotator_disagreement_score double, epoch long"
    )
    rows = spark.read.schema(schema).parquet(table)
    latest = F.max("epoch").over(Window.partitionBy(ITEM))
    return rows.withColumn("_latest", latest).filter(F.col("epoch") == F.col("_latest")).select(*FEATURE_OUTPUT)


def run_item_features_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, taxonomy: Taxonomy,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process everything available under ``source`` and return the maintained table."""
    query = start_item_features_stream(spark, source, table, checkpoint, taxonomy, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_item_features_table(spark, table)


def streaming_item_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the annotation table into the maintained item feature table."""
    tables = TableSet(spark, root)
    out = out_dir or stage_dir(spark, "streaming_item_features")
    return run_item_features_stream(
        spark, tables.path("ratings"), f"{out}/table", f"{out}/checkpoint", tables.taxonomy()
    )
