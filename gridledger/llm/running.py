"""Running totals over groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.tables import free_name, small

# Each group's order is cut into this many even bins, which are summed first and then added up.
BINS = 4096


def bin_of(place):
    """The bin of a place in the order, a number from 0 to 1."""
    return F.least(F.greatest(F.floor(place * BINS), F.lit(0)), F.lit(BINS - 1)).cast("int")


def with_total_before(rows: DataFrame, totals: DataFrame, group: str, place: str, ties: list, value: str,
                      out: str) -> DataFrame:
    """The rows with the sum of ``value`` over the rows of the same group that come earlier.

    The order is by ``place`` (evenly spread from 0 to 1), then by ``ties``. ``totals`` holds
    ``group``, ``bin`` and ``total``, the sums of ``value`` by bin; ``group`` is never null.
    """
    same, bin_, here, before = (free_name(rows, x) for x in ("same_group", "of_bin", "here", "before"))
    ordered = Window.partitionBy(group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(F.col(group).alias(same), F.col("bin").alias(bin_),
                            F.coalesce(F.sum("total").over(ordered), F.lit(0)).alias(before))
    inside = Window.partitionBy(group, bin_).orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn(here, bin_of(F.col(place)))
    joined = marked.join(small(earlier), (marked[group] == earlier[same]) & (marked[here] == earlier[bin_]))
    return (joined.withColumn(out, F.col(before) + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop(same, bin_, here, before))
