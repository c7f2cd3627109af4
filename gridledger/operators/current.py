"""Choosing one row per key: the current version of a job or task, and the newest copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.times import parse_text_time


def latest_rows(df: DataFrame, key: str | list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right, nulls lowest).

    Written as a ``max_by`` aggregation so that each task reduces its rows before the
    shuffle; rows equal in the order are expected to be identical copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = F.max_by(F.struct(*values), ordering).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def current_jobs(jobs: DataFrame) -> DataFrame:
    """The current version of each job: greatest parsed ``statechangetime``, then ``modificationtime``.

    Select only the columns a report needs before calling, so the scan stays narrow.
    """
    order = [parse_text_time("statechangetime"), parse_text_time("modificationtime")]
    return latest_rows(jobs, "job_id", order)


def latest_snapshots(tasks: DataFrame) -> DataFrame:
    """The latest snapshot of each task by epoch-millisecond ``modificationtime``."""
    return latest_rows(tasks, "task_id", ["modificationtime"])


def latest_copy(archive: DataFrame, key: str = "job_id") -> DataFrame:
    """One row per key when several archive partitions hold it: the greatest ``ind`` wins."""
    return latest_rows(archive, key, ["ind"])
