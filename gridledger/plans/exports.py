"""Bulk actions that load jobs and tasks, and later changes to them, into a search index.

Whole records go out as ``index`` actions and single fields as ``update`` actions. Both name
their target by partition and id, so loading a file twice leaves the same index. Every job
writes newline-delimited bulk text to ``out`` (default: a new folder under the shared
folder) and returns the actions as rows ``(op, index, id, doc)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import creation_year, iso_text, parse_text_time
from gridledger.operators.current import latest_copy, latest_rows
from gridledger.operators.enrich import from_floor_year, match_formats, match_retries, not_finished, only_retries
from gridledger.operators.records import JOB_RECORD_FIELDS, job_record_columns
from gridledger.plans.job_archive import archive_rows
from gridledger.plans.task_archive import build_task_archive, task_archive_schema
from gridledger.schemas import JOB_TIME_COLUMNS
from gridledger.session import run_dir
from gridledger.sinks.archive import bulk_actions, read_archive, stage, write_bulk_file
from gridledger.sources.tables import extract_task_formats, load


def _write(spark: SparkSession, actions: DataFrame, out: str | None) -> DataFrame:
    """Compute the actions once, write them as bulk text and return them."""
    actions = stage(spark, actions, "actions", None)
    write_bulk_file(actions, out or run_dir(spark, "bulk"))
    return actions


def job_documents(jobs: DataFrame) -> DataFrame:
    """``ind`` and the 117-field record of each archived job, its times as ISO text.

    The text keeps each time's fraction as the extract wrote it; a time that cannot be read
    is null.
    """
    changed = parse_text_time("statechangetime")
    rows = jobs.where(changed.isNotNull()).withColumn("ind", F.date_format(changed, "yyyy-MM-dd"))
    rows = latest_rows(rows, ["ind", "job_id"], [changed, parse_text_time("modificationtime")])
    fields = job_record_columns()
    fields.update({c: F.when(parse_text_time(c).isNotNull(), iso_text(c)).alias(c) for c in JOB_TIME_COLUMNS})
    return rows.select("ind", *[fields.get(f, F.col(f)) for f in JOB_RECORD_FIELDS])


def export_job_documents(spark: SparkSession, data_dir: str, prefix: str = "jobs_archive_",
                         out: str | None = None) -> DataFrame:
    """One ``index`` action with the full record per archived job and day."""
    docs = job_documents(load(spark, data_dir, "archived_jobs"))
    return _write(spark, bulk_actions(docs, "job_id", prefix, "index", JOB_RECORD_FIELDS), out)


def export_task_documents(spark: SparkSession, data_dir: str, prefix: str = "tasks_archive_",
                          out: str | None = None) -> DataFrame:
    """One ``index`` action with the latest snapshot per archived task; times stay epoch milliseconds."""
    tasks = load(spark, data_dir, "task_snapshots").withColumn("indexName", creation_year("creationdate"))
    fields = tasks.columns
    docs = latest_rows(tasks.withColumn("ind", F.col("indexName")), ["ind", "task_id"], ["modificationtime"])
    return _write(spark, bulk_actions(docs, "task_id", prefix, "index", fields), out)


def export_retry_patches(spark: SparkSession, data_dir: str, prefix: str = "jobs_archive_",
                         out: str | None = None) -> DataFrame:
    """One ``update`` action per retried job that did not finish, with the jobs that retried it."""
    newest = latest_copy(archive_rows(load(spark, data_dir, "archived_jobs"), ["jobstatus"]))
    patches = match_retries(not_finished(newest), only_retries(load(spark, data_dir, "job_retry_links")))
    return _write(spark, bulk_actions(patches, "job_id", prefix, fields=["child_ids"]), out)


def export_format_patches(spark: SparkSession, data_dir: str, since=None, prefix: str = "tasks_archive_",
                          out: str | None = None) -> DataFrame:
    """``update`` actions that set tasks' output formats, for format rows stamped after ``since``
    (default: all). Only the year partitions that the batch can touch are searched."""
    formats = load(spark, data_dir, "task_output_formats")
    batch = extract_task_formats(formats, since) if since is not None else formats
    batch = latest_rows(batch.where(F.col("output_formats").isNotNull()), "task_id", ["tstamp"])
    archive = read_archive(spark, build_task_archive(spark, data_dir), task_archive_schema(spark))
    patches = match_formats(from_floor_year(archive.select("ind", "task_id"), batch), batch)
    return _write(spark, bulk_actions(patches, "task_id", prefix, fields=["output_formats"]), out)
