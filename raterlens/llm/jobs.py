"""Jobs on the corpus tables; each takes (spark, tables folder) and returns a table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raterlens.llm import address_rules, chat_format, filter_audit, secret_scan
from raterlens.llm.inner_product_search import top_inner_products
from raterlens.llm.language_id import fit_languages, identify_languages
from raterlens.llm.near_duplicates import near_duplicate_groups
from raterlens.llm.piece_tokenizer import encode_documents, load_pieces
from raterlens.llm.repeated_text import remove_repeats
from raterlens.llm.source_mix import mix_sources
from raterlens.llm.toxicity import find_toxic_passages, fit_toxicity
from raterlens.llm.vector_codes import encode_vectors, fit_codebooks
from raterlens.llm.vector_graph import nearest_neighbours
from raterlens.session import checkpoint_root

BASE_KINDS = ("assign", "access", "hex")

#: Which web sites to take or leave.
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A stable fold of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to at least 85%."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=85)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, by kind, and a digest of the plain patterns' spans."""
    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = of_kind(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones outside the held-out fold."""
    documents, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return find_toxic_passages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the same text."""
    encoded = encode_documents(_table(spark, folder, "documents"), load_pieces())
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "round_trip", "ids")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the result."""
    chats = chat_format.read_chats(chat_format.format_chats(conversations))
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    lost = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape(s["text"])))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length(lost).cast("long").alias("loss_chars"), F.sha2(lost, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the documents outside the held-out fold."""
    documents, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occur earlier."""
    return remove_repeats(_table(spark, folder, "documents")).drop("kept")


def inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as four bytes, with its error, that of its label, and a digest of the codebooks."""
    vectors = _table(spark, folder, "embeddings")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    checkpoint_root(spark)
    encoded = encode_vectors(vectors, books).checkpoint()
    by_label = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at each step of every order, per language."""
    marked = filter_audit.mark_documents(_table(spark, folder, "documents"))
    return filter_audit.audit_orders(marked, _table(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed: by the rule for its site, else by the words in it."""
    rules = address_rules.site_rules(spark, SITES).union(address_rules.word_rules(spark))
    winner = F.col("winner")
    return address_rules.judge_addresses(_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", F.when(winner["level"] == 1, winner["rule"]).alias("rule"),
        F.coalesce(winner["verdict"], F.lit("allow")).alias("verdict"), F.when(winner["level"] == 0, winner["rule"]).alias("word"))
