"""Vector searches, mixing and packing against brute force on small made-up input."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm import bit_codes, knn_join, mixing, packing
from gridledger.llm.vectors import usable


@pytest.fixture()
def vectors(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.standard_normal((700, 12)) * 9)
    x[::7] = x[0]  # many equal vectors, so scores tie
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(5000, None), (5010, [1.0, None]), (5020, [float("nan")] * 12), (5030, [float("inf")] * 12), (0, rows[0][1])]
    table = usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    return table, x


def best(x, i, k):
    scores = x @ x[i]
    return [(j, scores[j]) for j in np.lexsort((np.arange(len(x)), -scores)) if j != i][:k]


def test_exact_search_with_ties_and_several_pivots(vectors, monkeypatch):
    table, x = vectors
    for name, value in (("QUERIES_PER_PIVOT", 10), ("QUERY_BLOCK", 16), ("DATA_PART", 300)):
        monkeypatch.setattr(knn_join, name, value)
    got = knn_join.nearest_by_inner_product(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    for i, rows in itertools.groupby(got, lambda r: r.query_id):
        assert [(r.vec_id, r.score) for r in rows] == best(x, i, 5)
    assert len(got) == 70 * 5


def test_fewer_candidates_than_asked_for(spark):
    three = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [])], "vec_id long, vec array<double>")
    for search in (knn_join.nearest_by_inner_product, bit_codes.nearest_by_codes):
        got = search(three, F.col("vec_id") == 0, 5).collect()
        assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 2), (2, 2, 0)]
        assert search(three.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_recall_of_bit_codes(vectors):
    table, x = vectors
    got = bit_codes.nearest_by_codes(table, F.col("vec_id") % 10 == 0, 10).toPandas()
    # Among equal scores any vector is as near, so scores are compared.
    hits = [np.isclose(sorted(g.score, reverse=True), [s for _, s in best(x, i, 10)]).mean()
            for i, g in got.groupby("query_id")]
    assert len(hits) == 70 and np.mean(hits) >= 0.9


def test_targets_reshare_what_full_sources_cannot_take():
    assert mixing.share_out({"a": 10, "b": 100, "c": 0}, {"a": 5, "b": 2, "c": 1}, 165) == {"a": 20.0, "c": 0.0, "b": 145.0}


def test_mix_meets_targets_with_whole_passes_first(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, null, concat('s', id % 3)) as source", "repeat('w ', 1 + id % 9) as text")
    docs = docs.union(spark.createDataFrame([(9001, "s1", None), (9001, "s1", "")], docs.schema))
    rows = mixing.mix(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    for source in ("s1", "s2", None):
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.mix_copies * r.mix_size for r in mine) - mine[0].mix_target) <= 9
        assert max(r.mix_copies for r in mine) - min(r.mix_copies for r in mine if r.mix_size) <= 1
    assert len(rows) == 3002 and mixing.mix(docs.limit(0)).count() == 0


def test_boundaries_are_optimal():
    lengths, counts = np.array([1, 4, 5, 9, 20, 21]), np.array([7.0, 1, 3, 2, 5, 1])

    def padded(ends):
        return sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))

    for k in (1, 2, 3, 6, 9):
        least = min(padded(c) for m in range(1, min(k, 6) + 1) for c in itertools.combinations(lengths, m) if 21 in c)
        assert padded(packing.best_boundaries(lengths, counts, k)) == least


def test_batches_hold_every_row_within_the_budget(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('w ', int(id % 50 * (id % 7))) as text", "1 as batch")
    docs = docs.union(docs.limit(20)).union(spark.createDataFrame([(None, None, 1)], "doc_id long, text string, batch int"))
    got = packing.pack(docs, packing.word_count(), buckets=4, token_budget=600).toPandas()
    assert len(got) == 521 and (got.n_tokens <= got.bucket_length).all()
    sizes = got.groupby(["bucket_length", "_batch"]).size().reset_index(name="n")
    assert (sizes.n * sizes.bucket_length <= 600).all()
    # Only the last batch of a bucket may have room left.
    assert ((sizes.n + 1) * sizes.bucket_length <= 600).groupby(sizes.bucket_length).sum().max() <= 1
    assert packing.pack(docs.limit(0), packing.word_count()).count() == 0
