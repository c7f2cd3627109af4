"""Hard negatives: vectors of other labels that score almost as high as an anchor's own positives.

Candidates get one more coordinate that makes them all equally long, so the angle to an anchor
decides its inner product. A cover tree over them holds nested groups, each with a covering radius;
a group's radius bounds the inner products of all its members. For each anchor, groups whose
bounds miss the wanted windows are skipped, the others are opened from the highest bound down, and their
members are scored exactly, in whole numbers.

The first level of the tree divides the table among tasks: an anchor is sent only to groups that may hold
results, and large groups are split into parts with trees of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.tables import small
from gridledger.llm.vectors import best_per_query, matrix, spread, usable, whole_products
from gridledger.session import run_dir

# Components are scored in steps of 1/256, so equal scores are exactly equal.
STEPS = 256
POSITIVES = NEGATIVES = 5
# A negative scores at least this many fifths of the positive's score, and not more than it.
LEAST_FIFTHS = 4

MOST_CELLS = 256
# A task gets at most about this many candidates and this many anchors at once.
CANDIDATES, ANCHORS = 65_536, 4_096
FANOUT, LEAF = 24, 48


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of length ``longest`` with the given first coordinates."""
    return np.hstack([x, np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(1), 0))[:, None]])


def bounds(anchors: np.ndarray, centres: np.ndarray, angles: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each anchor with vectors within an angle of each lifted centre."""
    size = np.sqrt((anchors ** 2).sum(1))[:, None] * longest
    cosine = anchors @ centres[:, :-1].T / np.maximum(size, 1e-300)
    angle = np.arccos(np.clip(cosine, -1, 1))
    slack = size * 1e-7 + 1e-6
    return (size * np.cos(np.minimum(angle + angles, np.pi)) - slack, size * np.cos(np.maximum(angle - angles, 0)) + slack)


def covering_angle(distance, longest: float):
    """The angle that a distance between two vectors of length ``longest`` spans."""
    return 2 * np.arcsin(np.clip(distance / max(2 * longest, 1e-300), 0, 1))


class CoverTree:
    """Nested groups of lifted vectors, level by level, with the radius that covers each group.

    A group's centres are taken farthest first, so they stay apart, and every member joins the
    nearest one. ``order`` lists the vectors so that each group is a range of it.
    """

    def __init__(self, points: np.ndarray, longest: float):
        self.order, self.levels, self.longest = np.arange(len(points)), [], longest
        groups = [(0, len(points), -1)]
        while groups:
            level, below = [], []
            for lo, hi, parent in groups:
                members = points[self.order[lo:hi]]
                chosen, near, nearest = [0], np.zeros(hi - lo, int), np.linalg.norm(members - members[0], axis=1)
                while len(chosen) < FANOUT and nearest.max() > 0:
                    chosen.append(int(nearest.argmax()))
                    distance = np.linalg.norm(members - members[chosen[-1]], axis=1)
                    near[distance < nearest] = len(chosen) - 1
                    nearest = np.minimum(nearest, distance)
                ranked = np.argsort(near, kind="stable")
                self.order[lo:hi] = self.order[lo:hi][ranked]
                ends = np.searchsorted(near[ranked], np.arange(len(chosen) + 1)) + lo
                for c, (a, b) in enumerate(zip(ends, ends[1:])):
                    leaf = b - a <= LEAF or len(chosen) == 1
                    if not leaf:
                        below.append((a, b, len(level)))
                    level.append((a, b, parent, nearest[near == c].max(), leaf, *members[chosen[c]]))
            table = np.array(level)
            self.levels.append((table[:, :3].astype(int), covering_angle(table[:, 3], longest), table[:, 4] > 0, table[:, 5:]))
            groups = below

    def leaves(self, anchors: np.ndarray, least: np.ndarray, most: np.ndarray):
        """For each anchor, the ranges of leaves that may hold scores from ``least`` to ``most``, highest bound first."""
        ranges, uppers, before = [], [], None
        for places, angles, leaf, centres in self.levels:
            low, high = bounds(anchors, centres, angles, self.longest)
            high[(high < least[:, None]) | (low > most[:, None])] = -np.inf
            if before is not None:
                high[before[:, places[:, 2]] == -np.inf] = -np.inf
            ranges.append(places[leaf, :2])
            uppers.append(high[:, leaf])
            before = high
        ranges, uppers = np.concatenate(ranges), np.hstack(uppers)
        for upper in uppers:
            open_ = np.flatnonzero(upper > -np.inf)
            best_first = open_[np.argsort(-upper[open_], kind="stable")]
            yield ranges[best_first], upper[best_first]


def search(tree: CoverTree, x: np.ndarray, ids: np.ndarray, anchors: np.ndarray, windows: list, allowed, k: int):
    """The first ``k`` candidates of each window of each anchor, by falling score and rising id.

    ``windows`` has a list of ``(least, most)`` per anchor. ``allowed(anchor, rows)`` tells which candidates
    count. Yields the anchor's and the window's number with the ids and scores found.
    """
    least = np.array([min(w[0] for w in ws) for ws in windows], float)
    most = np.array([max(w[1] for w in ws) for ws in windows], float)
    for a, (ranges, upper) in enumerate(tree.leaves(anchors, least, most)):
        found, scores, at, step = np.zeros(0, int), np.zeros(0, np.int64), 0, 8
        best, open_ = [([], [])] * len(windows[a]), set(range(len(windows[a])))
        while open_ and at < len(ranges):
            rows = np.concatenate([tree.order[lo:hi] for lo, hi in ranges[at:at + step]])
            rows = rows[allowed(a, rows)]
            found = np.concatenate([found, rows])
            scores = np.concatenate([scores, whole_products(x[rows], anchors[a][None])[:, 0]])
            at, step = at + step, step * 2
            rest = upper[at] if at < len(upper) else -np.inf
            for w in list(open_):
                low, high = windows[a][w]
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                top = inside[np.lexsort((ids[found[inside]], -scores[inside]))[:k]]
                best[w] = ids[found[top]], scores[top]
                # Unopened leaves can't matter below the window or below k results.
                if rest < low or len(top) == k and scores[top[-1]] > rest:
                    open_.discard(w)
        for w, (names, values) in enumerate(best):
            if len(names):
                yield a, w, names, values


def _pieces(anchors: DataFrame, candidates: DataFrame, key: str):
    """Both sides grouped by ``key`` and, where it is large, by blocks of anchors and parts of candidates."""
    candidates = candidates.select(*[F.col(c).alias(c) for c in candidates.columns])  # both sides may read one table
    sizes = candidates.groupBy(key).agg(F.ceil(F.count("*") / CANDIDATES).alias("parts")).join(
        anchors.groupBy(key).agg(F.ceil(F.count("*") / ANCHORS).alias("blocks")), key)
    sizes = small(sizes)
    keys = [key, "part", "block"]
    asked = anchors.join(sizes, key).withColumn("block", spread("vec_id", F.col("blocks"), 8)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    dealt = candidates.join(sizes, key).withColumn("part", spread("vec_id", F.col("parts"), 9)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    return (asked.drop("parts", "blocks").groupBy(*keys), dealt.drop("parts", "blocks").groupBy(*keys))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``embeddings`` has ``vec_id``, a vector column and ``label``; other columns are ignored. ``is_anchor`` is a
    condition on ``vec_id``. Rows with a null in one of them or with a component that isn't finite take no
    part, repeated ids count once, and shorter vectors count as filled up with zeros. An anchor's positives are the
    POSITIVES rows of its label with the highest inner products. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go to the smaller id.
    """
    spark = embeddings.sparkSession
    table = usable(embeddings.where("label is not null"), "vec_id", vector_col, "label").withColumn(
        "vec", F.transform("vec", lambda v: F.floor(v * STEPS).cast("double"))).select(
        "vec_id", "vec", F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"))
    path = run_dir(spark, "labelled-vectors")
    table.write.parquet(path)
    table = spark.read.parquet(path)
    count, width, longest = table.agg(F.count("*"), F.max(F.size("vec")), F.max(F.sqrt(F.aggregate(
        "vec", F.lit(0.0), lambda s, v: s + v * v)))).first()
    width, longest = width or 0, (longest or 0.0) * (1 + 1e-9)
    anchors = table.where("is_anchor").drop("is_anchor")

    def nearest_of_label(asked: pa.Table, data: pa.Table) -> pa.Table:
        q, x = matrix(asked.column("vec"), width), matrix(data.column("vec"), width)
        names, ids = asked.column("vec_id").to_numpy(), data.column("vec_id").to_numpy()
        hits = search(CoverTree(lifted(x, longest), longest), x, ids, q, [[(-np.inf, np.inf)]] * len(q),
                      lambda a, rows: ids[rows] != names[a], POSITIVES) if len(q) and len(x) else []
        rows = [(np.full(len(found), names[a]), found, scores) for a, _, found, scores in hits]
        return pa.table([np.concatenate(c) for c in zip(*rows)] or [np.zeros(0, np.int64)] * 3, ["query_id", "vec_id", "score"])

    asked, dealt = _pieces(anchors, table.select("vec_id", "vec", "label"), "label")
    positives = best_per_query(asked.cogroup(dealt).applyInArrow(
        nearest_of_label, "query_id long, vec_id long, score long"), POSITIVES)
    wanted = positives.groupBy("query_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    path = run_dir(spark, "anchors")
    anchors.join(wanted.withColumnRenamed("query_id", "vec_id"), "vec_id").write.parquet(path)

    # The first level of the tree: every vector belongs to the nearest of a few centres.
    cells = min(MOST_CELLS, max(1, 4 * count // CANDIDATES))
    chosen = table.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(cells).select("vec").toArrow()
    centres = lifted(matrix(chosen.column("vec"), width), longest)

    def to_cells(batches):
        for batch in batches:
            points = lifted(matrix(batch.column("vec"), width), longest)
            squares = longest ** 2 * 2 - 2 * points @ centres.T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(squares.argmin(1).astype(np.int32)),
                                              pa.array(np.sqrt(np.maximum(squares.min(1), 0)))],
                                             [*batch.schema.names, "cell", "distance"])

    folder = run_dir(spark, "vector-cells")
    table.drop("is_anchor").mapInArrow(to_cells, f"{_VECTOR}, cell int, distance double").write.parquet(folder)
    placed, reach = spark.read.parquet(folder), np.full(len(centres), -1.0)
    for cell, far in placed.groupBy("cell").agg(F.max("distance")).collect():
        reach[cell] = far + longest * 1e-6
    angles = covering_angle(np.maximum(reach, 0), longest)

    def to_visit(batches):
        for batch in batches:
            low, high = bounds(matrix(batch.column("vec"), width), centres, angles, longest)
            windows = [windows_below(p["score"] for p in row) for row in batch.column("positives").to_pylist()]
            routes = [[c for c in range(len(centres)) if reach[c] >= 0 and
                       any(high[a, c] >= least and low[a, c] <= most for least, most in ws)] for a, ws in enumerate(windows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(routes, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "cells"])

    def negatives(asked: pa.Table, data: pa.Table) -> pa.Table:
        q, x = matrix(asked.column("vec"), width), matrix(data.column("vec"), width)
        labels, others = asked.column("label").to_numpy(), data.column("label").to_numpy()
        ids, positives = data.column("vec_id").to_numpy(), asked.column("positives").to_pylist()
        hits = search(CoverTree(lifted(x, longest), longest), x, ids, q, [windows_below(p["score"] for p in row) for row in positives],
                      lambda a, rows: others[rows] != labels[a], NEGATIVES) if len(q) and len(x) else []
        names = asked.column("vec_id").to_pylist()
        rows = [(names[a], positives[a][w]["vec_id"], int(n), positives[a][w]["score"], int(s))
                for a, w, found, scores in hits for n, s in zip(found, scores)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], _FOUND)

    asked = spark.read.parquet(path).mapInArrow(
        to_visit, f"{_VECTOR}, positives array<struct<vec_id: long, score: long>>, cells array<int>").withColumn(
        "cell", F.explode("cells")).drop("cells")
    asked, dealt = _pieces(asked, placed.drop("distance"), "cell")
    found = asked.cogroup(dealt).applyInArrow(negatives, ", ".join(f"{c} long" for c in _FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


_VECTOR = "vec_id long, vec array<double>, label long"
_FOUND = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]


def windows_below(scores) -> list[tuple[int, int]]:
    """For each positive's score, the least and greatest score of its negatives; the least is greater if there can be none."""
    return [(-(-LEAST_FIFTHS * score // 5), score) for score in scores]
