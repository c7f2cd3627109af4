"""Approximate nearest neighbours by inner product with randomly rotated one-bit codes.

A vector's offset from the centre is rotated at random and only the signs are kept, packed
into bits, with its length and how well the signs fit its direction. From these alone follow
an estimate of the inner product with any query and a bound on the estimate's error. Only
vectors whose bound reaches the best scores known so far are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tables import cut, read
from gridledger.llm.vectors import DATA_PART, QUERY_BLOCK, best_per_query, matrix, spread, usable

# The centre is the mean of about this many vectors at most; it affects speed, hardly recall.
CENTRE_SAMPLE = 20_000
# Width of the error bound in standard deviations: a true neighbour is missed about once in 100 draws.
BOUND = 2.4


def rotation(width: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(seed)).standard_normal((width, width)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, offset length and fit of the signs for each vector."""
    offset = (vectors - centre) @ turn
    length = np.linalg.norm(offset, axis=1)
    fit = np.abs(offset).sum(1) / (np.sqrt(vectors.shape[1]) * np.where(length > 0, length, 1))
    return np.packbits(offset > 0, axis=1), length, np.where(length > 0, fit, 1.0)


def estimate(codes: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray, centre: np.ndarray,
             turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries by vectors) and their error bounds."""
    width = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    factor = length / (fit * np.sqrt(width))
    around = (queries @ turn).astype(np.float32) @ signs.T * factor.astype(np.float32)
    spread_ = length * np.sqrt(np.maximum(1 - fit ** 2, 0)) / (fit * np.sqrt(max(width - 1, 1)))
    return around + (queries @ centre)[:, None], BOUND * np.linalg.norm(queries, axis=1)[:, None] * spread_


def search(queries: pa.Table, data: pa.Table, width: int, k: int, centre: np.ndarray, turn: np.ndarray) -> pa.Table:
    """The ``k`` best vectors of one part for each query of one block, with exact scores."""
    q, ids = matrix(queries.column("vec"), width), queries.column("vec_id").to_numpy()
    x, others = matrix(data.column("vec"), width), data.column("vec_id").to_numpy()
    found = []
    if len(others):
        codes = np.frombuffer(b"".join(data.column("code").to_pylist()), np.uint8).reshape(len(others), -1)
        length, fit = data.column("length").to_numpy(), data.column("fit").to_numpy()
        for start in range(0, len(ids), 64):
            guess, error = estimate(codes, length, fit, q[start:start + 64], centre, turn)
            for i, (row, slack) in enumerate(zip(guess, error), start):
                row[others == ids[i]] = -np.inf
                first = np.argpartition(-row, min(k, len(row) - 1))[:k]
                # The k-th score of the best guesses is a floor for the true k-th score.
                floor = (x[first] @ q[i])[row[first] > -np.inf].min(initial=np.inf) if len(row) > k else -np.inf
                near = np.flatnonzero((row + slack >= floor - 1e-9) & (row > -np.inf))
                near = np.union1d(near, first[row[first] > -np.inf])
                scores = (x[near] * q[i]).sum(1)
                best = np.lexsort((others[near], -scores))[:k]
                found.append((np.full(len(best), ids[i]), others[near][best], scores[best]))
    columns = ([np.concatenate(c) for c in zip(*found)] if found
               else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)])
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_by_codes(vectors: DataFrame, is_query: Column, k: int, seed: int = 17) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest found, by exact inner product.

    ``vectors`` holds distinct ``vec_id`` and ``vec``; shorter vectors count as filled up with
    zeros. Every row is indexed and is a candidate for all queries but itself.
    """
    facts = vectors.agg(F.count("*"), F.sum(is_query.cast("long")), F.max(F.size("vec"))).first()
    count, asked, width = facts[0], facts[1] or 0, max(1, facts[2] or 0)
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, CENTRE_SAMPLE / count)
    means = (vectors.where(f"pmod(xxhash64(vec_id, 9), 1000000) <= {int(share * 1_000_000)}")
             .select(F.posexplode("vec").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x")).collect())
    centre, turn = np.zeros(width), rotation(width, seed)
    for r in means:
        centre[r["at"]] = r["x"]

    def index(batches):
        for batch in batches:
            codes, length, fit = encode(matrix(batch.column(1), width), centre, turn)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(fit)],
                ["vec_id", "vec", "code", "length", "fit"])

    indexed = cut(vectors.mapInArrow(index, "vec_id long, vec array<double>, code binary, length double, fit double"))
    blocks, parts = -(-asked // QUERY_BLOCK), -(-count // DATA_PART)

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = indexed.select(every(blocks).alias("block"), spread("vec_id", parts, 6).alias("part"), *indexed.columns)
    queries = indexed.where(is_query).select(spread("vec_id", blocks, 7).alias("block"), every(parts).alias("part"),
                                             F.col("vec_id").alias("vec_id"), F.col("vec").alias("vec"))
    found = queries.groupBy("block", "part").cogroup(data.groupBy("block", "part")).applyInArrow(
        lambda q, x: search(q, x, width, k, centre, turn), "query_id long, vec_id long, score double")
    return best_per_query(found, k)


def approximate_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest found of every twentieth embedding among all others, by inner product."""
    vectors = usable(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_by_codes(vectors.where(F.exists("vec", lambda x: x != 0)), F.col("vec_id") % 20 == 0, 20)
