"""The task archive: ingest of task snapshots by year of creation and output-format enrichment.

The archive is Parquet partitioned by ``ind``, the four-digit UTC creation year of a task,
with one row per ``(ind, task_id)`` holding the 79-column task record of the task's latest
snapshot, its ``output_formats`` list and ``formats_tstamp``, the stamp of the row that set it.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from gridledger.functions.times import creation_year
from gridledger.operators.current import latest_rows
from gridledger.operators.enrich import (floor_task, from_floor_year, match_formats, partitions_from_floor,
                                         unmatched_keys)
from gridledger.operators.records import task_records as build_task_records
from gridledger.plans.params import midpoint_day, time_bounds
from gridledger.schemas import TASK_MILLIS_COLUMNS, schema_of
from gridledger.session import run_dir
from gridledger.sinks.archive import layer_field, patch, read_archive, upsert
from gridledger.sources.tables import extract_task_formats, extract_tasks, load

log = logging.getLogger(__name__)

FORMAT_FIELDS = ["output_formats", "formats_tstamp"]

_SCHEMA: list[StructType] = []


def task_archive_schema(spark: SparkSession) -> StructType:
    """Task record columns, then the output formats with their stamp, and the partition column."""
    if not _SCHEMA:
        record = build_task_records(spark.createDataFrame([], schema_of("task_snapshots"))).schema
        _SCHEMA.append(StructType([*record.fields, layer_field("output_formats", ArrayType(StringType()), "formats"),
                                   layer_field("formats_tstamp", TimestampType(), "formats"), StructField("ind", StringType())]))
    return _SCHEMA[0]


def archive_rows(tasks: DataFrame) -> DataFrame:
    """Task records labelled with their creation-year partition, latest snapshot per key."""
    recs = build_task_records(tasks).withColumn("ind", F.col("indexName"))
    return latest_rows(recs, ["ind", "task_id"], ["modificationtime"])


def ingest_tasks(spark: SparkSession, tasks: DataFrame, archive: str, start, end,
                 keep_enrichment: bool = False) -> dict:
    """Upsert the task snapshots modified in ``[start, end)`` into the task archive.

    Each snapshot is routed to its creation-year partition; a stored row is replaced whole
    by a snapshot that is not older. Only touched year partitions are rewritten.
    """
    rows = archive_rows(extract_tasks(tasks, start, end, closed="left"))
    keep = FORMAT_FIELDS if keep_enrichment else None
    stats = upsert(spark, archive, rows, "task_id", ["modificationtime"], task_archive_schema(spark), keep_fields=keep)
    log.info("task ingest %s..%s: %s", start, end, stats)
    return stats


def _millis_bounds(tasks: DataFrame):
    row = tasks.agg(F.min("modificationtime").alias("lo"), F.max("modificationtime").alias("hi")).first()
    return row["lo"], row["hi"]


def build_task_archive(spark: SparkSession, data_dir: str) -> str:
    """A fresh task archive from every task snapshot, in a new folder under the shared folder."""
    archive = run_dir(spark, "task-archive")
    tasks = load(spark, data_dir, "task_snapshots")
    lo, hi = _millis_bounds(tasks)
    if lo is not None:
        ingest_tasks(spark, tasks, archive, lo, hi + 1)
    return archive


def _archive(spark, archive) -> DataFrame:
    return read_archive(spark, archive, task_archive_schema(spark))


def _record_view(df: DataFrame) -> DataFrame:
    return df.select("ind", "task_id", *TASK_MILLIS_COLUMNS, "indexName")


def backfill_tasks_range(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The task archive after re-ingesting every snapshot modified in ``[start, end)``
    (epoch milliseconds or instants; default: all snapshots) into an empty archive."""
    archive = run_dir(spark, "task-archive")
    tasks = load(spark, data_dir, "task_snapshots")
    if start is None:
        lo, hi = _millis_bounds(tasks)
        start, end = lo, (hi + 1 if hi is not None else None)
    if start is not None:
        ingest_tasks(spark, tasks, archive, start, end)
    return _record_view(_archive(spark, archive))


def ingest_tasks_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task archive after hourly ingest of every hour holding a snapshot, into an empty archive.

    All settled hours are processed in one catch-up run. A snapshot's partition does not
    depend on its hour and the upsert keeps the newest snapshot per key, so this equals
    running the hours one by one in order.
    """
    archive = run_dir(spark, "task-archive")
    tasks = load(spark, data_dir, "task_snapshots")
    lo, hi = _millis_bounds(tasks)
    if lo is not None:
        hour = 3_600_000
        ingest_tasks(spark, tasks, archive, lo // hour * hour, (hi // hour + 1) * hour)
    return _record_view(_archive(spark, archive))


def enrich_formats(spark: SparkSession, formats: DataFrame, archive: str, since, until=None,
                   closed: str = "neither", use_floor: bool = False) -> dict:
    """Set ``output_formats`` on archived tasks from format rows stamped after ``since``.

    Rows with null formats are ignored; the split list (order, repeats and empty items
    kept) replaces any earlier one. With ``use_floor`` only the year partitions from the
    floor task's year onward are scanned. Rows naming no archived task are counted.
    """
    batch = extract_task_formats(formats, since, until, closed=closed)
    return apply_formats(spark, batch, archive, use_floor)


def apply_formats(spark: SparkSession, batch: DataFrame, archive: str, use_floor: bool = False,
                  keep_newer: bool = False) -> dict:
    """Apply a batch of format rows to the task archive; per task the newest row of the batch wins.

    With ``keep_newer`` a stored list set by a row with a later stamp stays, so the order in
    which batches arrive does not matter.
    """
    batch = latest_rows(batch.where(F.col("output_formats").isNotNull()), "task_id", ["tstamp"])
    tasks = _archive(spark, archive).select("ind", "task_id", F.col("formats_tstamp").alias("stored_tstamp"))
    if use_floor:
        tasks = from_floor_year(tasks, batch)
    unmatched = unmatched_keys(batch, tasks, "task_id").count()
    patches = match_formats(tasks, batch)
    if keep_newer:
        patches = patches.where(F.col("stored_tstamp").isNull() | (F.col("formats_tstamp") >= F.col("stored_tstamp")))
    done = patch(spark, archive, patches, "task_id", FORMAT_FIELDS, task_archive_schema(spark), write_nulls=True)
    stats = {"tasks_patched": done["rows"], "rows_unmatched": unmatched, "partitions": done["partitions"]}
    log.info("format enrichment: %s", stats)
    return stats


def _formats_view(spark, archive) -> DataFrame:
    return _archive(spark, archive).select("ind", "task_id", "output_formats")


def enrich_output_formats(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Tasks whose output formats changed after ``since`` get them as a list in the task archive.

    ``since`` defaults to the start of the day in the middle of the format rows' time range.
    Returns ``(ind, task_id, output_formats)`` for every patched task.
    """
    archive = build_task_archive(spark, data_dir)
    formats = load(spark, data_dir, "task_output_formats")
    since = since if since is not None else midpoint_day(formats, "tstamp")
    if since is None:
        return _formats_view(spark, archive).limit(0)
    enrich_formats(spark, formats, archive, since)
    batch = extract_task_formats(formats, since).select("task_id")
    return _formats_view(spark, archive).join(batch, "task_id", "left_semi").select("ind", "task_id", "output_formats")


def backfill_output_formats(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """All format rows stamped in ``[start, end)`` re-applied to the task archive (default: all)."""
    archive = build_task_archive(spark, data_dir)
    formats = load(spark, data_dir, "task_output_formats")
    if start is None:
        lo, hi = time_bounds(formats, "tstamp")
        if lo is None:
            return _formats_view(spark, archive).limit(0)
        start, end = lo, hi + timedelta(microseconds=1)
    enrich_formats(spark, formats, archive, start, end, closed="left")
    batch = extract_task_formats(formats, start, end, closed="left").select("task_id")
    return _formats_view(spark, archive).join(batch, "task_id", "left_semi").select("ind", "task_id", "output_formats")


def enriched_task_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task archive after task ingest and output-format enrichment over all data."""
    archive = build_task_archive(spark, data_dir)
    formats = load(spark, data_dir, "task_output_formats")
    lo, hi = time_bounds(formats, "tstamp")
    if lo is not None:
        enrich_formats(spark, formats, archive, lo, hi + timedelta(microseconds=1), closed="left")
    return _archive(spark, archive).select("ind", "task_id", "modificationtime", "output_formats")


def floor_task_partitions(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """The year partitions a format batch can touch: from the floor task's year onward.

    The floor task is the greatest task id not above the batch's smallest id; without one,
    every year. ``since`` defaults as in :func:`enrich_output_formats`.
    """
    formats = load(spark, data_dir, "task_output_formats")
    since = since if since is not None else midpoint_day(formats, "tstamp")
    batch = extract_task_formats(formats, since) if since is not None else formats.limit(0)
    m = batch.agg(F.min("task_id")).first()[0]
    years = (load(spark, data_dir, "task_snapshots")
             .select("task_id", creation_year("creationdate").alias("year")).distinct())
    f = floor_task(years, m).first()
    floor_id, floor_year = (f["task_id"], f["year"]) if f else (None, None)
    listed = partitions_from_floor(years, floor_year).agg(F.array_sort(F.collect_list("year")).alias("years"))
    return listed.select(F.lit(floor_id).cast("bigint").alias("floor_task_id"),
                         F.lit(floor_year).cast("string").alias("floor_year"), "years")


def unmatched_format_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format rows (with formats set) that name a task with no snapshot."""
    formats = load(spark, data_dir, "task_output_formats").where(F.col("output_formats").isNotNull())
    return unmatched_keys(formats, load(spark, data_dir, "task_snapshots"), "task_id")


def task_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and status: seconds until the next snapshot, summed, and how many such snapshots."""
    snaps = load(spark, data_dir, "task_snapshots").select("task_id", "modificationtime", "status").distinct()
    w = Window.partitionBy("task_id").orderBy("modificationtime", "status")
    iv = snaps.withColumn("next_ms", F.lead("modificationtime").over(w)).where(F.col("next_ms").isNotNull())
    return (iv.groupBy("task_id", "status")
              .agg((F.sum(F.col("next_ms") - F.col("modificationtime")) / F.lit(1000.0)).alias("seconds"),
                   F.count(F.lit(1)).cast("int").alias("visits")))


TASK_STATUS_DURATIONS_SQL = """
WITH s AS (SELECT DISTINCT task_id, modificationtime, status FROM task_snapshots),
iv AS (SELECT *, LEAD(modificationtime) OVER (PARTITION BY task_id ORDER BY modificationtime, status) AS nxt FROM s)
SELECT task_id, status, SUM(nxt - modificationtime) / 1000.0 AS seconds, CAST(COUNT(*) AS INTEGER) AS visits
FROM iv WHERE nxt IS NOT NULL GROUP BY task_id, status
"""

UNMATCHED_FORMAT_TASKS_SQL = """
SELECT task_id, output_formats, tstamp FROM task_output_formats
WHERE output_formats IS NOT NULL AND task_id NOT IN (SELECT task_id FROM task_snapshots)
"""
