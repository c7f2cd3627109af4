"""Vectors in tasks: reading them as matrices and dealing query blocks and data parts to tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A task gets at most about this many queries and this many other vectors at once.
QUERY_BLOCK = 1_024
DATA_PART = 32_768


def usable(table: DataFrame, id_col: str, vector_col: str, *also: str) -> DataFrame:
    """``(vec_id, vec)`` of the rows with an id and a vector of finite numbers; repeated rows count once.

    Columns named in ``also`` are kept.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vec"),
                    *also)
            .dropDuplicates(["vec_id"]))


def matrix(column, width: int) -> np.ndarray:
    """An Arrow column of number lists as rows of ``width``; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers as 64-bit integers, exact also beyond what doubles hold."""
    if a.shape[-1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def spread(key: str, parts: Column | int, seed: int) -> Column:
    """One of ``parts`` numbers from 0, even over the values of a column."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), parts).cast("int")


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
