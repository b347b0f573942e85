"""Prepare a training corpus: five stages from raw documents to token ids.

Every stage takes (spark, documents, tables folder).  All but the last return
the columns of ``documents``; :func:`run` stores each result before the next
stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.llm.near_duplicates import BROADCAST_IDS, near_duplicate_groups
from raterlens.llm.piece_tokenizer import encode_documents, load_pieces
from raterlens.llm.secret_scan import scan_secrets
from raterlens.llm.source_mix import mix_sources
from raterlens.llm.toxicity import find_toxic_passages, fit_toxicity
from raterlens.sources.stage_io import store


def packed(documents: DataFrame, *columns: str) -> DataFrame:
    """The columns that a stage works on, and all but the text as ``row``, whatever their names."""
    return documents.select(*columns, F.struct(*[c for c in documents.columns if c != "text"]).alias("row"))


def unpacked(rows: DataFrame, documents: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``documents`` from their ``row`` and the column ``text``."""
    return rows.select(*[F.col(text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not.

    Null and empty texts stay; repeated rows get the same decision.
    """
    model = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = find_toxic_passages(packed(documents, "doc_id", "text"), model, keep=("text", "row"))
    return unpacked(scored.where(F.col("score") < 0.5), documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words belong to no group and stay, as do rows without an
    id.  Rows that repeat an id stay or go together.
    """
    copies = near_duplicate_groups(documents).where("doc_id <> component_id").select("doc_id").checkpoint()
    # Stored first, the ids of the copies tell how many they are: a short list spares the texts a shuffle.
    short = copies.count() <= BROADCAST_IDS
    return documents.join(F.broadcast(copies) if short else copies, "doc_id", "left_anti").select(*documents.columns)


def mask_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every row stays, and a null text stays null."""
    scanned = scan_secrets(packed(documents, "doc_id", "text"), keep=("row",))
    return unpacked(scanned, documents, text="masked")


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's budget says; one taken twice gives two rows.

    Null sources form one source.  Repeated rows are taken together.
    """
    mixed = mix_sources(packed(documents, "doc_id", "text", "source"), keep=("text", "row"))
    return unpacked(mixed.select("text", "row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), documents)


def tokenize(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with its source and language; a null or empty text has none."""
    return encode_documents(documents, load_pieces(), keep=("source", "lang")).drop("round_trip")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_to_weights),
    ("pieces", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = store(stage(spark, documents, folder), spark, name)
    return documents
