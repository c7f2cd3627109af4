"""Per-row jobs on the raw job and task extracts: records, parsed text fields and time forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.durations import duration_columns, duration_columns_from_millis
from gridledger.functions.formats import format_list
from gridledger.functions.jobtext import (job_metrics_columns, job_metrics_is_valid, pilot_timing_columns,
                                          pilot_timing_is_valid)
from gridledger.functions.times import (millis_as_iso_seconds, parse_text_time, text_as_millis_seconds,
                                        timestamp_to_millis)
from gridledger.operators.records import job_records as build_job_records
from gridledger.operators.records import task_records as build_task_records
from gridledger.schemas import FINAL_JOB_STATES, TASK_MILLIS_COLUMNS
from gridledger.session import run_dir
from gridledger.sources.tables import load

JOB_RECORD_SUMMARY = ["job_id", "creationtime", "modificationtime", "starttime", "endtime", "statechangetime",
                      "cpuconsumptiontime", "gShare", "timeGetJob", "timeStageIn", "timeExe", "timeStageOut",
                      "timeSetup", "dbTime", "dbData", "workDirSize", "jobmetrics", "wall_time", "cpu_eff",
                      "queue_time"]


def job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived-job row as a job record (its main derived fields are returned)."""
    return build_job_records(load(spark, data_dir, "archived_jobs")).select(*JOB_RECORD_SUMMARY)


def task_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task snapshot as a task record with its creation year (its times are returned)."""
    return build_task_records(load(spark, data_dir, "task_snapshots")).select(
        "task_id", *TASK_MILLIS_COLUMNS, "indexName")


def pilot_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pilot timing text split into get-job, stage-in, execution, stage-out and setup seconds."""
    jobs = load(spark, data_dir, "archived_jobs")
    return jobs.select("job_id", "pilottiming", *pilot_timing_columns("pilottiming"))


def job_metrics_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database time and volume and work-directory size lifted out of the metrics text."""
    jobs = load(spark, data_dir, "archived_jobs")
    return jobs.select("job_id", *job_metrics_columns("jobmetrics"))


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time, CPU efficiency and queue time per job row."""
    jobs = load(spark, data_dir, "archived_jobs")
    return jobs.select("job_id", *duration_columns())


def job_durations_from_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same durations computed from epoch-millisecond times.

    The job extract carries text times, so they are first converted to epoch milliseconds
    (fraction kept); the durations then floor each to whole seconds.
    """
    jobs = load(spark, data_dir, "archived_jobs")
    ms = jobs.select("job_id", "cpuconsumptiontime",
                     *[timestamp_to_millis(parse_text_time(c)).alias(f"{c}_ms")
                       for c in ("creationtime", "starttime", "endtime")])
    return ms.select("job_id", *duration_columns_from_millis("creationtime_ms", "starttime_ms", "endtime_ms"))


def epoch_millis_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task start times as ISO text in whole seconds; a missing time is ``'0'``."""
    tasks = load(spark, data_dir, "task_snapshots")
    return tasks.select("task_id", "starttime", millis_as_iso_seconds("starttime").alias("starttime_iso"))


def text_as_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job start times as epoch milliseconds of the whole second; missing or bad text is 0."""
    jobs = load(spark, data_dir, "archived_jobs")
    return jobs.select("job_id", "starttime", text_as_millis_seconds("starttime").alias("starttime_ms"))


def output_format_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task, its output formats as a list split on the literal dot."""
    formats = load(spark, data_dir, "task_output_formats").where(F.col("output_formats").isNotNull())
    return formats.select("task_id", format_list("output_formats").alias("output_formats")).withColumn(
        "n_formats", F.size("output_formats"))


def latest_job_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: its current version's status and times, and how many rows and versions exist."""
    jobs = load(spark, data_dir, "archived_jobs").select("job_id", "jobstatus", "statechangetime", "modificationtime")
    order = F.struct(parse_text_time("statechangetime").alias("s"), parse_text_time("modificationtime").alias("m"))
    current = F.max_by(F.struct("jobstatus", "statechangetime", "modificationtime"), order)
    # A null modification text counts as one version of its own.
    version = F.coalesce(F.col("modificationtime"), F.lit("\u0000null"))
    g = jobs.groupBy("job_id").agg(current.alias("c"), F.count(F.lit(1)).alias("n_rows"),
                                   F.countDistinct(version).alias("n_versions"))
    return g.select("job_id", F.col("c.jobstatus").alias("jobstatus"),
                    parse_text_time(F.col("c.statechangetime")).alias("statechangetime"),
                    parse_text_time(F.col("c.modificationtime")).alias("modificationtime"), "n_rows", "n_versions")


def job_row_problem(df: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failed check of a job row, or null for a clean row."""
    def bad_required(c):
        return parse_text_time(c).isNull()

    def bad_optional(c):
        return F.col(c).isNotNull() & parse_text_time(c).isNull()

    bad_time = (bad_required("creationtime") | bad_required("modificationtime") | bad_required("statechangetime")
                | bad_optional("starttime") | bad_optional("endtime"))
    bad_status = F.col("jobstatus").isNull() | ~F.col("jobstatus").isin(FINAL_JOB_STATES)
    reason = (F.when(bad_time, "bad_time").when(bad_status, "bad_status")
               .when(~pilot_timing_is_valid("pilottiming"), "bad_timing")
               .when(~job_metrics_is_valid("jobmetrics"), "bad_metrics"))
    return df.withColumn("reason", reason)


def quarantine_malformed_jobs(spark: SparkSession, data_dir: str, quarantine: str | None = None,
                              clean: str | None = None) -> DataFrame:
    """Job rows that fail validation, with the first failing reason.

    The failing rows are written with their reason to the table ``quarantine`` and read
    back. The others are written to ``clean`` in the form of the extract, as input for the
    next step. Both are new folders, by default under the shared folder.
    """
    path = quarantine or run_dir(spark, "quarantine")
    split_valid_jobs(load(spark, data_dir, "archived_jobs"), path).write.parquet(clean or run_dir(spark, "clean-jobs"))
    stored = spark.read.schema(job_row_problem(load(spark, data_dir, "archived_jobs")).schema).parquet(path)
    return stored.select("job_id", "modificationtime", "reason")


def split_valid_jobs(jobs: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rows failing validation with their reason to the new table ``quarantine_path``
    and return the clean rows."""
    checked = job_row_problem(jobs)
    checked.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
    return checked.where(F.col("reason").isNull()).drop("reason")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the jobs above on the same tables.

_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"


def _ts(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_TIME_RE}') THEN CAST({c} AS TIMESTAMP) END)"


def _secs(c: str) -> str:
    return f"CAST(floor(epoch({_ts(c)})) AS BIGINT)"


_ANY_NULL = (f"({_secs('creationtime')} IS NULL OR {_secs('starttime')} IS NULL OR {_secs('endtime')} IS NULL "
             f"OR cpuconsumptiontime IS NULL)")

JOB_DURATIONS_SQL = f"""
SELECT job_id,
  CASE WHEN {_ANY_NULL} THEN 0 ELSE CAST({_secs('endtime')} - {_secs('starttime')} AS INTEGER) END AS wall_time,
  CASE WHEN {_ANY_NULL} THEN 0.0 WHEN {_secs('endtime')} - {_secs('starttime')} > 0
       THEN cpuconsumptiontime / ({_secs('endtime')} - {_secs('starttime')}) ELSE 0.0 END AS cpu_eff,
  CASE WHEN {_ANY_NULL} THEN 0 ELSE CAST({_secs('starttime')} - {_secs('creationtime')} AS INTEGER) END AS queue_time
FROM archived_jobs
"""

JOB_DURATIONS_FROM_MILLIS_SQL = JOB_DURATIONS_SQL

TEXT_AS_EPOCH_MILLIS_SQL = f"""
SELECT job_id, starttime, COALESCE({_secs('starttime')} * 1000, 0) AS starttime_ms FROM archived_jobs
"""

EPOCH_MILLIS_AS_TEXT_SQL = """
SELECT task_id, starttime,
  COALESCE(strftime(make_timestamp(starttime * 1000), '%Y-%m-%dT%H:%M:%S'), '0') AS starttime_iso
FROM task_snapshots
"""

OUTPUT_FORMAT_LISTS_SQL = """
SELECT task_id, string_split(output_formats, '.') AS output_formats,
  CAST(len(string_split(output_formats, '.')) AS INTEGER) AS n_formats
FROM task_output_formats WHERE output_formats IS NOT NULL
"""

LATEST_JOB_VERSIONS_SQL = f"""
WITH j AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY {_ts('statechangetime')} DESC NULLS LAST,
                                        {_ts('modificationtime')} DESC NULLS LAST) AS rn FROM archived_jobs)
SELECT job_id, arg_min_null(jobstatus, rn) AS jobstatus, {_ts('arg_min(statechangetime, rn)')} AS statechangetime,
  {_ts('arg_min(modificationtime, rn)')} AS modificationtime, COUNT(*) AS n_rows,
  COUNT(DISTINCT COALESCE(modificationtime, '<null>')) AS n_versions
FROM j GROUP BY job_id
"""

TASK_RECORDS_SQL = """
SELECT task_id, {times}, strftime(make_timestamp(creationdate * 1000), '%Y') AS indexName FROM task_snapshots
""".replace("{times}", ", ".join(f"make_timestamp({c} * 1000) AS {c}" for c in TASK_MILLIS_COLUMNS))

PILOT_TIMING_SQL = r"""
WITH p AS (SELECT job_id, pilottiming, string_split(pilottiming, '|') AS parts FROM archived_jobs)
SELECT job_id, pilottiming, {cols} FROM p
""".replace("{cols}", ", ".join(
    (f"CASE WHEN pilottiming IS NULL THEN 0 " + (f"WHEN len(parts) = 4 THEN 0 " if i == 5 else "")
     + f"WHEN regexp_full_match(parts[{i}], '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') "
     f"THEN TRY_CAST(trunc(CAST(trim(parts[{i}]) AS DOUBLE)) AS INTEGER) END AS {name}")
    for i, name in enumerate(["timeGetJob", "timeStageIn", "timeExe", "timeStageOut", "timeSetup"], start=1)))
