"""Packing texts into batches with little padding, by length buckets chosen from all lengths.

A dynamic program over the histogram of all lengths finds the bucket boundaries that pad the
fewest tokens in total. Inside a bucket, texts are dealt in random order to batches that hold
as many texts, each padded to the bucket's length, as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.running import bin_of, with_total_before
from gridledger.llm.tables import WORD, cut, free_name, read

BUCKETS = 16
TOKEN_BUDGET = 65_536
# Lengths are counted one by one up to this; longer ones share a step of at most 1/512 of their size.
EXACT_LENGTHS = 1_024


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket lengths, at most ``buckets`` of them, that minimise padded tokens in total.

    ``lengths`` are distinct and rising. A text is padded to the least boundary not below its
    length. Fewest buckets win ties.
    """
    n = len(lengths)
    before = np.concatenate([[0.0], np.cumsum(counts)])
    cost = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    choices, costs = [], []
    for _ in range(min(buckets, n)):
        new, pick = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            total = cost[:j] + (before[j] - before[:j]) * lengths[j - 1]
            pick[j] = total.argmin()
            new[j] = total[pick[j]]
        choices.append(pick)
        costs.append(new[n])
        cost = new
    if not costs:
        return lengths[:0]
    k, j, ends = int(np.argmin(costs)), n, []
    while j > 0:
        ends.append(j - 1)
        j, k = choices[k][j], k - 1
    return lengths[ends[::-1]]


def pack(docs: DataFrame, length: Column, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
         id_col: str = "doc_id") -> DataFrame:
    """The rows with ``n_tokens``, ``bucket_length`` and ``batch``, which is unique within its bucket length.

    No row is split, cut or left out: a text longer than the budget is a batch of its own.
    Texts of length 0 (null ``length`` included) go to the first bucket. Rows of equal id may
    repeat and count one by one. Column names that are taken get a leading underscore.
    """
    n_tokens, bucket, batch, place, one, earlier = (
        free_name(docs, x) for x in ("n_tokens", "bucket_length", "batch", "place", "one", "earlier"))
    # Exploding one value keeps the optimizer from repeating the costly length in every expression that uses it.
    measured = F.explode(F.array(F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long")))
    rows = docs.withColumn(n_tokens, measured).withColumn(
        place, F.expr(f"pmod(xxhash64(`{id_col}`, 11), 9007199254740992) / 9007199254740992D"))
    step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(F.greatest(n_tokens, F.lit(1)))) - 9, F.lit(0)))
    level = F.when(F.col(n_tokens) <= EXACT_LENGTHS, F.col(n_tokens)).otherwise(
        (F.ceil(F.col(n_tokens) / step) * step).cast("long"))
    seen = cut(rows.groupBy(level.alias("level"), bin_of(F.col(place)).alias("bin")).agg(
        F.count("*").alias("total"), F.max(n_tokens).alias("longest")))
    lengths = seen.groupBy("level").agg(F.sum("total").alias("n"), F.max("longest").alias("longest")).toPandas()
    lengths = lengths.sort_values("longest")
    ends = [int(x) for x in best_boundaries(lengths["longest"].to_numpy(np.int64), lengths["n"].to_numpy(float), buckets)]

    def bucket_of(column: str) -> Column:
        return F.element_at(F.filter(F.array(*[F.lit(e).cast("long") for e in ends or [0]]),
                                     lambda e: e >= F.col(column)), 1)

    totals = seen.groupBy(bucket_of("longest").alias(bucket), "bin").agg(F.sum("total").alias("total"))
    placed = with_total_before(rows.withColumn(bucket, bucket_of(n_tokens)).withColumn(one, F.lit(1)),
                               totals, bucket, place, [id_col, n_tokens], one, earlier)
    fits = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(bucket, F.lit(1))))
    return placed.withColumn(batch, F.floor(F.col(earlier) / fits)).select(*docs.columns, n_tokens, bucket, batch)


def word_count() -> Column:
    """The length measure of the standard packing: words of the column ``text``."""
    return F.regexp_count("text", F.lit(WORD))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The batch of every document under the standard packing."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pack(docs, word_count()).drop("text")


def pack_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their batches under the standard packing."""
    return pack(docs, word_count())
