"""Spark session defaults and the shared folder for stage tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (one entry per item) lives in RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "raterlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and pass ``spark.checkpoint.dir``
    pointing at a shared folder; stage tables and checkpoints go there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes sure ``DataFrame.checkpoint`` writes there.  When the session
    names no such folder, a folder under ``spark.sql.warehouse.dir`` is used;
    jobs never pick a machine-local temporary folder themselves.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # No checkpoint folder named: use the warehouse folder, the other
    # location a deployment shares between driver and executors.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/raterlens-checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def stage_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one stage's output."""
    return f"{checkpoint_root(spark)}/raterlens/{name}-{uuid.uuid4().hex[:12]}"
