"""Exact top-k search by inner product as a Voronoi-partitioned nearest-neighbour join.

A further coordinate turns the largest inner product into the least distance. Queries and data
are assigned to their nearest pivots. From each cell's radius and the least distances to its
pivot follows how far the k-th neighbour of any query of a cell can be, and data that is
farther than that is not sent to the cell. Cells are then solved exactly on their own; large
ones are split into blocks of queries and parts of data whose results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tables import cut, read
from gridledger.llm.vectors import DATA_PART, QUERY_BLOCK, best_per_query, matrix, spread, usable, whole_products

MOST_PIVOTS = 512
QUERIES_PER_PIVOT = 256


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Data vectors with the coordinate that gives them all the same length."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]])


def targets_of_cells(pivots: np.ndarray, query_radius: np.ndarray, near: list[np.ndarray], k: int) -> np.ndarray:
    """For each cell, the distance from its pivot within which data may hold a k-th neighbour.

    ``near`` has each data cell's least distances to its own pivot. By the triangle inequality
    those points bound the k-th neighbour of every query of a cell. Cells without queries get -1.
    """
    between = _distances(pivots, pivots)
    reach = np.full(len(pivots), -1.0)
    for i, radius in enumerate(query_radius):
        if radius >= 0:
            far = np.sort(np.concatenate([radius + between[i, j] + d for j, d in enumerate(near)]))
            bound = far[k - 1] if len(far) >= k else np.inf
            reach[i] = bound + radius
    return reach


def top_scores(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """The best ``k`` integer inner products of every query with the data, its own id left out."""
    q, ids = matrix(queries.column("vec"), width), queries.column("vec_id").to_numpy()
    order = np.argsort(data.column("vec_id").to_numpy())
    x, others = matrix(data.column("vec"), width)[order], data.column("vec_id").to_numpy()[order]
    best = []
    for start in range(0, len(others), 8192):
        part, part_ids = x[start:start + 8192], others[start:start + 8192]
        scores = whole_products(q, part)
        itself, least = ids[:, None] == part_ids, np.iinfo(np.int64).min
        scores[itself] = least
        # All that reach the k-th highest score, then the first k of them in the order of ids.
        top = min(k, len(part_ids))
        bar = np.partition(scores, len(part_ids) - top, axis=1)[:, len(part_ids) - top]
        row, col = np.nonzero((scores >= bar[:, None]) & ~itself)
        found = scores[row, col]
        ranked = np.lexsort((col, -found, row))
        row, col, found = row[ranked], col[ranked], found[ranked]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        best.append((ids[row[kept]], part_ids[col[kept]], found[kept]))
    columns = [np.concatenate(c) for c in zip(*best)] if best else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products.

    ``vectors`` holds distinct ``vec_id`` and ``vec`` of whole numbers (as doubles); shorter
    vectors count as filled up with zeros. ``is_query`` marks the queries; every other row is a
    candidate, and a query finds all of them if they are fewer than ``k``.
    """
    marked = vectors.withColumn("is_query", is_query)
    facts = marked.agg(F.count("*"), F.sum(F.col("is_query").cast("long")), F.max(F.size("vec")), F.max(F.sqrt(
        F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)))).first()
    count, asked, width, longest = facts[0], facts[1] or 0, facts[2] or 0, (facts[3] or 0.0) * (1 + 1e-9)
    wanted = int(min(MOST_PIVOTS, max(1, asked // QUERIES_PER_PIVOT)))
    chosen = marked.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(wanted).select("vec").toArrow()
    pivots = _lifted(matrix(chosen.column("vec"), width), longest)

    def assign(batches):
        for batch in batches:
            x = matrix(batch.column(1), width)
            data = _distances(_lifted(x, longest), pivots)
            query = _distances(np.hstack([x, np.zeros((len(x), 1))]), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(data.argmin(1).astype(np.int32)), pa.array(data.min(1)),
                 pa.array(query.argmin(1).astype(np.int32)), pa.array(query.min(1))], names)

    names = ["vec_id", "vec", "is_query", "cell", "distance", "query_cell", "query_distance"]
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed = cut(marked.mapInArrow(assign, "vec_id long, vec array<double>, is_query boolean, cell int, distance double, "
                                           "query_cell int, query_distance double"))
    radius, blocks = np.full(len(pivots), -1.0), np.ones(len(pivots), int)
    for r in placed.where("is_query").groupBy("query_cell").agg(
            F.max("query_distance").alias("far"), F.count("*").alias("n")).collect():
        radius[r.query_cell], blocks[r.query_cell] = r.far, -(-r.n // QUERY_BLOCK)
    # One more than k, as a query is not its own neighbour. Equal distances need one entry each.
    near = [np.zeros(0)] * len(pivots)
    least = placed.groupBy("cell", spread("vec_id", 64, 5).alias("part")).agg(
        F.slice(F.sort_array(F.collect_list("distance")), 1, k + 1).alias("least"))
    for r in least.groupBy("cell").agg(F.flatten(F.collect_list("least")).alias("least")).collect():
        near[r.cell] = np.sort(np.array(r.least))[:k + 1]
    reach = targets_of_cells(pivots, radius, near, k + 1) * (1 + 1e-9) + 1e-6
    between, parts = _distances(pivots, pivots), max(1, -(-count // DATA_PART))

    # Data of cell j goes to cell i unless even the nearest it can be is out of reach.
    routes = vectors.sparkSession.createDataFrame(
        [(j, i, float(between[i, j] - reach[i]), b) for j in range(len(pivots)) for i in range(len(pivots))
         if radius[i] >= 0 for b in range(blocks[i])], "cell int, to int, least_distance double, block int")
    sent = placed.select("vec_id", "vec", "cell", "distance").join(routes, "cell").where(
        "distance >= least_distance").select("to", "block", spread("vec_id", parts, 6).alias("part"), "vec_id", "vec")
    block_count = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("query_cell") + 1)
    queries = placed.where("is_query").select(
        F.col("query_cell").alias("to"), spread("vec_id", block_count, 7).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.col("vec_id").alias("vec_id"), F.col("vec").alias("vec"))
    keys = ["to", "block", "part"]
    found = queries.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(
        lambda q, x: top_scores(q, x, width, k), "query_id long, vec_id long, score long")
    return best_per_query(found, k)


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 5 nearest of every fiftieth embedding among all others, by inner product in 1/256 steps."""
    vectors = usable(read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    steps = vectors.withColumn("vec", F.transform("vec", lambda x: F.floor(x * 256).cast("double")))
    return nearest_by_inner_product(steps, F.col("vec_id") % 50 == 0, 5)
