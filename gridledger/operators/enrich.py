"""Matching batches to archive rows: retries, formats, key ranges, lookups and batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.formats import format_list
from gridledger.operators.current import latest_copy
from gridledger.session import LISTED_KEYS


def only_retries(links: DataFrame) -> DataFrame:
    """Links whose relation is exactly ``retry``, without the relation column."""
    return links.where(F.col("relation_type") == F.lit("retry")).drop("relation_type")


def not_finished(jobs: DataFrame) -> DataFrame:
    """Jobs whose status is not ``finished``; a missing status is kept."""
    return jobs.where(~F.col("jobstatus").eqNullSafe(F.lit("finished")))


def key_bounds(batch: DataFrame, key: str) -> tuple:
    """Minimum and maximum key of a batch; only these two values reach the Spark driver."""
    row = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def scan_key_range(archive: DataFrame, batch: DataFrame, key: str, archive_key: str | None = None) -> DataFrame:
    """Archive rows whose key lies between the batch's smallest and largest key (inclusive).

    The bounds become a pushed-down range filter, so Parquet skips row groups whose key
    statistics fall outside it.
    """
    lo, hi = key_bounds(batch, key)
    if lo is None:
        return archive.limit(0)
    return archive.where(F.col(archive_key or key).between(F.lit(lo), F.lit(hi)))


def scan_keys(archive: DataFrame, batch: DataFrame, key: str, stats: dict) -> DataFrame:
    """Archive rows that may hold a key of the batch, whose :func:`slice_stats` are given.

    A batch of few keys is looked up key by key: the archive's Bloom filters then skip row groups that lack
    them, even inside the key range. A larger one is looked up by its key range.
    """
    if not 0 < stats["keys_read"] <= LISTED_KEYS:
        return key_range(archive, key, stats)
    keys = [r[0] for r in batch.select(key).where(F.col(key).isNotNull()).distinct().collect()]
    return archive.where(F.col(key).isin(keys))


def slice_stats(batch: DataFrame, key: str) -> dict:
    """Rows, distinct keys and the key range of a batch, in one aggregation."""
    row = batch.agg(F.count(F.lit(1)).alias("rows_read"), F.countDistinct(key).alias("keys_read"),
                    F.min(key).alias("min_key"), F.max(key).alias("max_key")).first()
    return row.asDict()


def key_range(archive: DataFrame, key: str, stats: dict) -> DataFrame:
    """Archive rows with a key inside the ``min_key``..``max_key`` bounds of :func:`slice_stats`."""
    if stats["min_key"] is None:
        return archive.limit(0)
    return archive.where(F.col(key).between(F.lit(stats["min_key"]), F.lit(stats["max_key"])))


def jobs_in_batch(archive: DataFrame, batch: DataFrame, key: str = "job_id") -> DataFrame:
    """Archive rows whose key appears in the batch."""
    return archive.join(batch.select(key).distinct(), key, "left_semi")


def unmatched_keys(batch: DataFrame, archive: DataFrame, key: str, archive_key: str | None = None) -> DataFrame:
    """Batch rows with no archive row of the same key."""
    other = archive.select(F.col(archive_key or key).alias(key)).distinct()
    return batch.join(other, key, "left_anti")


def locate_targets(batch_keys: DataFrame, archive: DataFrame, key: str = "job_id") -> DataFrame:
    """For each batch key held by the archive: its newest copy (greatest ``ind``)."""
    return latest_copy(jobs_in_batch(archive, batch_keys, key), key)


def child_ids(links: DataFrame, parent: str = "old_job_id", child: str = "new_job_id") -> DataFrame:
    """Per parent, its children ascending, repeated links repeated."""
    return links.groupBy(parent).agg(F.sort_array(F.collect_list(child)).alias("child_ids"))


def match_retries(targets: DataFrame, links: DataFrame, key: str = "job_id") -> DataFrame:
    """``(ind, key, child_ids)`` for target jobs with retry links in the batch."""
    per_parent = child_ids(links).withColumnRenamed("old_job_id", key)
    return targets.select("ind", key).join(per_parent, key, "inner")


def match_formats(tasks: DataFrame, formats: DataFrame, key: str = "task_id") -> DataFrame:
    """Archived tasks with a format row in the batch, with the row's list and its stamp, ``formats_tstamp``."""
    lists = formats.where(F.col("output_formats").isNotNull()).select(
        key, format_list("output_formats").alias("output_formats"), F.col("tstamp").alias("formats_tstamp"))
    return tasks.join(lists, key, "inner")


def floor_task(tasks: DataFrame, batch_min, key: str = "task_id", year: str = "year") -> DataFrame:
    """The task with the greatest id in ``(0, batch_min]`` and its year (zero or one row)."""
    if batch_min is None:
        return tasks.select(key, year).limit(0)
    cand = tasks.where((F.col(key) > 0) & (F.col(key) <= F.lit(batch_min)))
    return cand.agg(F.max_by(F.struct(key, year), F.struct(key, year)).alias("f")).where(
        F.col("f").isNotNull()).select("f.*")


def partitions_from_floor(all_years: DataFrame, floor_year: str | None, year: str = "year") -> DataFrame:
    """The partitions at or after the floor's, or all of them when there is no floor."""
    years = all_years.select(year).distinct()
    return years if floor_year is None else years.where(F.col(year) >= F.lit(floor_year))


def from_floor_year(archive: DataFrame, batch: DataFrame, key: str = "task_id") -> DataFrame:
    """Archive rows in the year partitions that a batch can touch, or all if it has no floor task.

    The floor task is the archived one with the greatest id not above the batch's smallest.
    Its year becomes a literal filter on ``ind``, so earlier partitions are never opened.
    """
    smallest, _ = key_bounds(batch, key)
    if smallest is None:
        return archive.limit(0)
    below = archive.where((F.col(key) > 0) & (F.col(key) <= F.lit(smallest)))
    floor = below.agg(F.min(F.struct((-F.col(key)).alias("nearest"), "ind")).alias("f")).select("f.ind").first()
    return archive if floor["ind"] is None else archive.where(F.col("ind") >= F.lit(floor["ind"]))
