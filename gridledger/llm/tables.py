"""Reading text tables, cutting lineage in the shared folder, and joins that broadcast only small sides."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.session import shared_dir

# A side of a join is broadcast only when its counted rows stay under this bound.
BROADCAST_ROWS = 500_000

# Words are runs of characters other than space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of a data folder, ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def cut(df: DataFrame) -> DataFrame:
    """The frame computed once and kept in the cluster's shared checkpoint folder.

    Later steps and retried tasks read the stored rows, so a lost executor costs no
    recomputation of what came before.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """The frame, marked for broadcasting if its row count (counted here unless given) is within the bound."""
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
