"""Batches handed over as files: job extracts as Avro, status summaries as CSV, and documents from a search index.

Job extracts and summaries are staged as one batch per day; staging a day again replaces its batch. Archives are
rebuilt from the files alone, whatever columns the extract had when they were written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from gridledger.functions.times import parse_text_time
from gridledger.operators import lifecycle as lc
from gridledger.operators.current import latest_rows
from gridledger.operators.records import conform
from gridledger.plans import job_archive, task_archive
from gridledger.schemas import SUMMARY_COLUMNS, schema_of
from gridledger.sinks.archive import stage, upsert
from gridledger.sources.files import read_avro, read_csv, stage_avro, stage_csv

log = logging.getLogger(__name__)


def stage_job_batches(jobs: DataFrame, folder: str) -> None:
    """Stage archived jobs as one Avro batch per UTC date of their last state change; jobs without one are left out."""
    day = F.to_date(parse_text_time("statechangetime"))
    stage_avro(jobs.withColumn("day", day).where(F.col("day").isNotNull()), folder, "day")


def rebuild_job_archive(spark: SparkSession, folder: str, archive: str) -> dict:
    """Build or complete a job archive from staged batches, read under the present columns of the extract.

    Columns that an older batch lacks are null.
    """
    rows = job_archive.archive_rows(read_avro(spark, folder, schema_of("archived_jobs")))
    return upsert(spark, archive, rows, "job_id", job_archive.JOB_ORDER, job_archive.job_archive_schema(spark))


def daily_summaries(events: DataFrame) -> DataFrame:
    """Per day and job, the status summary of that day's events alone."""
    parts = events.withColumn("part", F.struct(F.to_date("event_time").alias("day"), "job_id"))
    return lc.status_summary(parts, "part").select("part.*", *SUMMARY_COLUMNS)


def stage_summaries(summaries: DataFrame, folder: str) -> None:
    """Stage daily summaries as one headerless CSV batch per day, with 21 fields a record."""
    stage_csv(summaries.select("day", "job_id", *SUMMARY_COLUMNS), folder, "day")


def load_summaries(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """The readable records of staged daily summaries; the others go to ``rejects``.

    A record is readable if it has 21 fields and each is empty or fits its type. ``rejects`` gets ``day``,
    ``job_id`` (null if that can't be read either) and ``bad_line``, the record as it stands in the file.
    """
    types = {f.name: f.dataType for f in job_archive.job_archive_schema(spark).fields}
    schema = StructType([*[StructField(c, types[c]) for c in ("job_id", *SUMMARY_COLUMNS)],
                         StructField("bad_line", StringType()), StructField("day", DateType())])
    records = stage(spark, read_csv(spark, folder, schema, "bad_line"), "summary-records", None)
    bad = F.col("bad_line").isNotNull()
    records.where(bad).select("day", "job_id", "bad_line").write.mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(rejects)
    return records.where(~bad).select("day", "job_id", *SUMMARY_COLUMNS)


def restore_tasks(spark: SparkSession, docs: DataFrame, archive: str) -> tuple[DataFrame, dict]:
    """Write the task archive from documents (JSON text in ``doc``), each field typed as the archive declares it.

    Returns the restored keys with ``failed_fields``, the fields whose value did not fit and became null, and the
    number of such failures per field. Documents without a readable id or creation year can't be stored and only count.
    """
    schema = task_archive.task_archive_schema(spark)
    fields = F.from_json("doc", "map<string,string>")
    texts = docs.select(fields.alias("f")).select(*[F.try_element_at("f", F.lit(c)).alias(c) for c in schema.fieldNames()])
    typed = stage(spark, conform(texts.withColumn("ind", F.col("indexName")), schema, "failed_fields"), "typed-tasks", None)
    failures = {r["field"]: r["count"] for r in typed.select(F.explode("failed_fields").alias("field")).groupBy("field").count().collect()}
    kept = latest_rows(typed.where("ind IS NOT NULL AND task_id IS NOT NULL"), ["ind", "task_id"], ["modificationtime"])
    upsert(spark, archive, kept, "task_id", ["modificationtime"], schema)
    log.info("tasks restored, values that did not fit by field: %s", failures)
    return kept.select("ind", "task_id", "failed_fields"), failures
