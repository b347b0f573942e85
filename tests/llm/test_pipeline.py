"""Every stage of the corpus pipeline on odd rows, and the whole pipeline on small tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Columns with names that the operators use themselves.
EXTRA = ("score", "words", "evidence", "passages", "spans", "masked", "size", "copies", "target", "place", "whole", "row", "component_id")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
TEXT = " ".join(f"word{i}" for i in range(40))
#: Made-up documents; the credentials are invented.
ROWS = [
    (1, TEXT, "en", "web", 1), (2, TEXT + " end", "en", "web", 1), (2, TEXT + " end", "en", "web", 1), (3, None, None, None, None),
    (4, "", "en", "web", 0), (None, TEXT, "en", "web", 1), (5, "my password: hunter2hunter2 ok", "de", "mail", 3), (6, "é" * 50_000, "fr", None, 9),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(1, 1, 0), (5, 0, 0), (77, 0, 1), (None, 1, 1), (4, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, *[f"{c}{i}" for c in EXTRA]) for i, r in enumerate(ROWS)], SCHEMA)


def after(spark, documents, folder, name):
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, folder)
    if name != "pieces":
        assert result.dtypes == documents.dtypes
    assert dict(corpus_pipeline.STAGES)[name](spark, documents.limit(0), folder).count() == 0
    return sorted(result.collect(), key=str)


def test_clean_documents_pass_the_toxicity_stage_unchanged(spark, documents, folder):
    assert after(spark, documents, folder, "toxicity") == sorted(documents.collect(), key=str)


def test_one_document_of_each_group_stays(spark, documents, folder):
    assert after(spark, documents, folder, "near_duplicates") == sorted(documents.where("doc_id is null or doc_id <> 2").collect(), key=str)


def test_secrets_are_masked_and_nothing_else_changes(spark, documents, folder):
    expected = documents.withColumn("text", F.replace("text", F.lit("password: hunter2hunter2"), F.lit("[assign]")))
    assert after(spark, documents, folder, "secrets") == sorted(expected.collect(), key=str)


def test_mixed_rows_are_whole_copies(spark, documents, folder):
    rows = after(spark, documents, folder, "source_mix")
    assert rows and set(map(str, rows)) <= set(map(str, documents.collect()))


def test_every_document_is_tokenized(spark, documents, folder):
    rows = after(spark, documents, folder, "pieces")
    assert len(rows) == len(ROWS)
    assert {r["doc_id"]: len(r["ids"]) > 0 for r in rows if r["doc_id"] in (1, 3, 4)} == {1: True, 3: False, 4: False}


def test_the_whole_pipeline_drops_toxic_texts_and_copies(spark, data_dir):
    root = str(data_dir / "sf0.01")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    rows = corpus_pipeline.run(spark, root).collect()
    kept = {r["doc_id"] for r in rows}
    assert 0 < len(kept) < documents.count()
    assert kept <= {r["doc_id"] for r in documents.select("doc_id").collect()}
    same = documents.where("text <> ''").groupBy("text").agg(F.collect_set("doc_id").alias("ids")).where("size(ids) > 1").collect()
    assert same and all(len(kept & set(r["ids"])) <= 1 for r in same)
