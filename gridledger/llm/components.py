"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tables import cut


def _point_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node it can see.

    ``larger`` moves only the neighbours above the node (large star); otherwise the node and
    its neighbours below it move (small star). The least neighbour is found by an
    aggregation that combines before the shuffle, so no node's links meet in one task whole.
    """
    if larger:
        near = links.union(links.select("b", "a"))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def least_reachable(links: DataFrame) -> DataFrame:
    """``(id, least)`` for every id in a link: the smallest id reachable from it.

    ``links`` holds two id columns. Each round at least halves long chains, and its links
    are written to the shared folder, so rounds grow with the logarithm of the chain length.
    Nulls and self-links are ignored.
    """
    a, b = links.columns[:2]
    now = cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
              .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = _state(now)
    while state[0]:
        now = cut(_point_to_least(_point_to_least(now, True), False))
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("least"))


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the link table, to see when a round changes nothing."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]
