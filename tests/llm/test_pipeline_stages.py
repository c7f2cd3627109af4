"""The corpus pipeline from end to end, and its last stages on tables whose own columns have clashing names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridledger.llm import mixing, packing

HELPERS = ["mix_size", "mix_id", "mix_source", "mix_copy", "mix_copies", "n_tokens", "batch", "place", "one", "earlier", "here",
           "before", "bin", "total", "of_bin", "same_group", "_bin", "_here", "_place", "_one", "_earlier"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents with one very long text, a repeated row, and a null and an empty text.
    rows = [(i, f"s{i % 3}", " ".join(f"word{i}x{k}" for k in range(i % 40 + 1))) for i in range(300)]
    rows += [(300, "s0", "long " * 200_000), (301, None, None), (302, None, ""), (5, "s2", rows[5][2])]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_columns_with_clashing_names_stay(spark, docs):
    crowded = docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in HELPERS])
    for stage in (mixing.mix_documents, packing.pack_documents):
        got, plain = stage(spark, crowded, ""), stage(spark, docs, "")
        assert got.count() == plain.count() > 0
        assert got.columns[:len(crowded.columns)] == crowded.columns
        assert got.where(" or ".join(f"`{c}` <> concat('{c}', doc_id)" for c in HELPERS)).count() == 0


def test_words_taken_come_near_their_targets(docs):
    got = mixing.mix(docs).groupBy("source").agg(
        F.sum(F.col("mix_size") * F.col("mix_copies")).alias("taken"), F.first("mix_target").alias("target"),
        F.max(F.when(F.col("mix_size") > 0, F.col("mix_size"))).alias("longest")).collect()
    assert len(got) == 4 and all(abs(r.taken - r.target) <= (r.longest or 0) / 2 + 1 for r in got)


def test_batches_hold_their_budget_and_every_row(spark, docs):
    got = packing.pack_documents(spark, docs, "").groupBy("bucket_length", "batch").agg(
        F.count("*").alias("n"), F.max("n_tokens").alias("longest")).collect()
    assert sum(r.n for r in got) == docs.count()
    assert all(r.longest <= r.bucket_length and (r.n == 1 or r.n * r.bucket_length <= packing.TOKEN_BUDGET) for r in got)


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, sf0001):
    source = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.columns == [*source.columns, "n_tokens", "bucket_length", "batch"]
    kept, toxic = packed.select("doc_id").distinct(), spark.read.parquet(os.path.join(sf0001, "labels.parquet")).where("toxic = 1")
    assert 0.5 * source.count() < kept.count() <= source.count()
    assert kept.join(toxic, "doc_id").count() <= 0.3 * toxic.count()
