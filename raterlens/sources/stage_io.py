"""Writing and reading stage tables.

Stage tables go to a folder given by the caller or, by default, to a new
folder under the shared ``spark.checkpoint.dir`` root.  Writing a stage and
reading it back also cuts the lineage of everything before it, so a lost
executor only recomputes from the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from raterlens.session import stage_dir

# A null marker no text carries: a lone NUL character.  With every field
# quoted, an empty string is written as "" and a null as this marker.
CSV_NULL = "\u0000"

# CSV options that make a header CSV an exact round trip of string data:
# RFC 4180 doubled quotes, distinct empty strings and nulls, embedded
# newlines, and no trimming of leading or trailing spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> str:
    """Write a stage table (Parquet by default, or header CSV)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV stage table with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def store(
    df: DataFrame,
    spark: SparkSession,
    name: str,
    out_dir: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet (to ``out_dir`` or a new shared stage folder) and read it back."""
    path = out_dir or stage_dir(spark, name)
    write_table(df, path, partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
