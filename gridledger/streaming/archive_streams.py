"""Streams of raw extracts applied to the archives with ``foreachBatch``.

Each stream reads a table as appended Parquet files with its declared schema and keeps
its progress in a checkpoint folder, so a stopped query resumes where it left off. Every
micro-batch is applied with an idempotent write (upsert by order, set union, or recompute
from stored events), so a micro-batch replayed after a failure changes nothing. No
watermark is set: late rows are applied, never dropped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gridledger.functions.times import parse_text_time
from gridledger.operators import lifecycle as lc
from gridledger.operators.enrich import key_range, locate_targets, slice_stats, unmatched_keys
from gridledger.plans import job_archive as ja
from gridledger.plans import task_archive as ta
from gridledger.schemas import SUMMARY_COLUMNS, schema_of
from gridledger.session import run_dir
from gridledger.sinks.archive import read_archive, upsert
from gridledger.sources.tables import stream_table, table_path

log = logging.getLogger(__name__)


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# -- jobs and tasks ---------------------------------------------------------------------

def job_stream_handler(archive: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert(spark, archive, ja.archive_rows(batch), "job_id", ja.JOB_ORDER, ja.job_archive_schema(spark))
    return handle


def task_stream_handler(archive: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert(spark, archive, ta.archive_rows(batch), "task_id", ["modificationtime"], ta.task_archive_schema(spark))
    return handle


def stream_jobs(spark: SparkSession, source: str, archive: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the job archive current from a folder of archived-job extract files."""
    run_until_caught_up(stream_table(spark, source, "archived_jobs", max_files), job_stream_handler(archive),
                        checkpoint, "jobs_to_archive")


def stream_tasks(spark: SparkSession, source: str, archive: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the task archive current from a folder of task snapshot files."""
    run_until_caught_up(stream_table(spark, source, "task_snapshots", max_files), task_stream_handler(archive),
                        checkpoint, "tasks_to_archive")


def stream_jobs_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job archive kept by a stream of the archived-job table, read back once caught up."""
    archive = run_dir(spark, "job-archive")
    stream_jobs(spark, table_path(data_dir, "archived_jobs"), archive, run_dir(spark, "ckpt-jobs"))
    return ja._record_view(read_archive(spark, archive, ja.job_archive_schema(spark)))


def stream_tasks_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task archive kept by a stream of the task snapshot table, read back once caught up."""
    archive = run_dir(spark, "task-archive")
    stream_tasks(spark, table_path(data_dir, "task_snapshots"), archive, run_dir(spark, "ckpt-tasks"))
    return ta._record_view(read_archive(spark, archive, ta.task_archive_schema(spark)))


# -- status summaries -------------------------------------------------------------------

# Job ids per partition of the event store. Ids rise with time, so a batch touches few partitions.
IDS_PER_PARTITION = 1_000_000


def event_store_schema():
    """The status log columns plus the job-id range and the micro-batch that delivered each row."""
    return schema_of("job_status_log").add("id_range", LongType()).add("batch_id", LongType())


def status_stream_handler(archive: str, event_store: str):
    """Store each batch's events by job-id range, then bring the touched jobs up to date.

    Writing a batch's events replaces that batch's folders, so a replay stores them once.
    Events that follow all earlier ones of a job are merged into its stored summary. Jobs
    with late or replayed events, or without a summary, are summarised again from their
    stored events, for which only the partitions of their id ranges are read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        id_range = F.floor(F.col("job_id") / F.lit(IDS_PER_PARTITION))
        (batch.withColumn("id_range", id_range).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .sortWithinPartitions("id_range", "job_id")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("id_range", "batch_id").parquet(event_store))

        def stored_events(jobs: DataFrame) -> DataFrame:
            ranges = [r[0] for r in jobs.select(id_range).distinct().collect()]
            stored = spark.read.schema(event_store_schema()).parquet(event_store)
            return lc.status_events(stored.where(F.col("id_range").isin(ranges)).drop("id_range", "batch_id"))

        events = lc.status_events(batch)
        touched = events.select("job_id").distinct()
        bounds = slice_stats(touched, "job_id")
        stored = key_range(ja._archive_columns(spark, archive, *SUMMARY_COLUMNS), "job_id", bounds)
        unknown = unmatched_keys(touched, stored, "job_id").count()
        done = ja.merge_status(spark, archive, events, locate_targets(touched, stored), stored_events, trust_missing=False)
        log.info("status batch %d: %d jobs patched, %d unknown jobs", batch_id, done["rows"], unknown)
    return handle


def stream_status(spark: SparkSession, source: str, archive: str, event_store: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Keep each archived job's state summary current from a stream of status log files."""
    run_until_caught_up(stream_table(spark, source, "job_status_log", max_files),
                        status_stream_handler(archive, event_store), checkpoint, "status_summaries")


def stream_status_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """State fields of archived jobs kept current by a stream of the status log."""
    archive, _ = ja.build_job_archive(spark, data_dir)
    stream_status(spark, table_path(data_dir, "job_status_log"), archive, run_dir(spark, "status-events"),
                  run_dir(spark, "ckpt-status"))
    return ja._summaries_of(spark, archive)


# -- retry links and output formats -----------------------------------------------------

def retry_stream_handler(archive: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ja.apply_retry_links(batch.sparkSession, batch, archive, accumulate=True)
    return handle


def format_stream_handler(archive: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ta.apply_formats(batch.sparkSession, batch, archive, keep_newer=True)
    return handle


def stream_retries(spark: SparkSession, source: str, archive: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge retry links into the archive's ``child_ids`` as they arrive (sorted set union)."""
    run_until_caught_up(stream_table(spark, source, "job_retry_links", max_files), retry_stream_handler(archive),
                        checkpoint, "retry_children")


def stream_formats(spark: SparkSession, source: str, archive: str, checkpoint: str, max_files: int | None = None) -> None:
    """Apply output-format rows to the task archive as they arrive."""
    run_until_caught_up(stream_table(spark, source, "task_output_formats", max_files), format_stream_handler(archive),
                        checkpoint, "output_formats")


def stream_retry_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry lists accumulated by a stream of the retry links, once caught up."""
    archive, _ = ja.build_job_archive(spark, data_dir)
    stream_retries(spark, table_path(data_dir, "job_retry_links"), archive, run_dir(spark, "ckpt-retries"))
    return ja._child_lists_of(spark, archive)


def stream_output_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output-format lists applied by a stream of the format rows, once caught up."""
    archive = ta.build_task_archive(spark, data_dir)
    stream_formats(spark, table_path(data_dir, "task_output_formats"), archive, run_dir(spark, "ckpt-formats"))
    return ta._formats_view(spark, archive).where(F.col("output_formats").isNotNull())


# -- live counts ------------------------------------------------------------------------

COUNTS_SCHEMA = "window_start timestamp, computingsite string, jobstatus string, events bigint, ind string"


def site_state_counts(stream: DataFrame) -> DataFrame:
    """Hourly event counts per computing site and state, as a stateful streaming aggregation."""
    events = stream.withColumn("event_time", parse_text_time("modiftime_extended")).where(
        F.col("event_time").isNotNull())
    return (events.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "computingsite", "jobstatus")
                  .agg(F.count(F.lit(1)).alias("events")))


def counts_handler(table: str):
    """Write updated counts by key; update mode carries whole counts, so replays are harmless."""
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(COUNTS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("ind", F.date_format("window_start", "yyyy-MM-dd"))
        upsert(batch.sparkSession, table, rows, ["window_start", "computingsite", "jobstatus"], [], schema)
    return handle


def stream_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Maintain hourly site/state counts from a stream of status log files; late rows update
    their window because no watermark is set."""
    counts = site_state_counts(stream_table(spark, source, "job_status_log", max_files))
    query = (counts.writeStream.outputMode("update").queryName("site_state_counts").foreachBatch(counts_handler(table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_site_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of status events per site and state kept by a stream, once caught up."""
    from pyspark.sql.types import StructType
    table = run_dir(spark, "site-state-counts")
    stream_counts(spark, table_path(data_dir, "job_status_log"), table, run_dir(spark, "ckpt-counts"))
    return read_archive(spark, table, StructType.fromDDL(COUNTS_SCHEMA)).drop("ind")
