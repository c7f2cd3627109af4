"""Late status events: which days of the log have grown since they were read, and their repair.

The scheduled enrichment reads each day of the status log once, a few days later. A ledger, itself a small
archive by day, keeps how many events it read. A repair compares the ledger with the log and
summarises again only jobs with events on days that have grown.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from gridledger.functions.times import parse_text_time
from gridledger.operators import lifecycle as lc
from gridledger.operators.enrich import locate_targets, scan_key_range
from gridledger.plans import job_archive as ja
from gridledger.plans.monitoring import DAYS_UNTIL_READ
from gridledger.schemas import SUMMARY_COLUMNS
from gridledger.session import run_dir
from gridledger.sinks.archive import read_archive, stage, upsert
from gridledger.sources.tables import load

log = logging.getLogger(__name__)

LEDGER = StructType([StructField("day", DateType()), StructField("n_events", LongType()), StructField("ind", StringType())])


def arrived_late(days: int = DAYS_UNTIL_READ):
    """Whether an event arrived at or after the start of the day ``days`` after its own; false if its arrival is unknown."""
    due = F.date_add(F.to_date("event_time"), days).cast("timestamp")
    return F.coalesce(parse_text_time("modificationtime") >= due, F.lit(False))


def day_counts(events: DataFrame) -> DataFrame:
    """Events per day, as rows of the ledger."""
    days = events.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("n_events"))
    return days.withColumn("ind", F.date_format("day", "yyyy"))


def read_days(spark: SparkSession, events: DataFrame, archive: str, ledger: str) -> dict:
    """Merge new whole days of status events into the job archive and note in the ledger what was read of each."""
    events = stage(spark, events.select(*lc.EVENT_COLUMNS), "events", None)
    stored = scan_key_range(ja._archive_columns(spark, archive, *SUMMARY_COLUMNS), events, "job_id")
    done = ja.merge_status(spark, archive, events, locate_targets(events.select("job_id"), stored), lambda _: events)
    upsert(spark, ledger, day_counts(events), "day", [], LEDGER)
    return done


def repair_days(spark: SparkSession, status_log: DataFrame, archive: str, ledger: str) -> dict:
    """Summarise again, from their whole logs, the archived jobs with events on days that the log holds more of
    than was read, and note the new counts. Run again, it finds nothing to do."""
    events = stage(spark, lc.status_events(status_log).select(*lc.EVENT_COLUMNS), "events", None)
    read = read_archive(spark, ledger, LEDGER).select("day", F.col("n_events").alias("n_read"))
    grown = stage(spark, day_counts(events).join(read, "day", "left").where(
        F.col("n_events") > F.coalesce("n_read", F.lit(0))), "grown-days", None)
    days = [r["day"] for r in grown.select("day").orderBy("day").collect()]
    if not days:
        return {"days": [], "rows": 0}
    touched = stage(spark, events.where(F.to_date("event_time").isin(days)).select("job_id").distinct(), "touched-jobs", None)
    done = ja.summarise_again(spark, archive, touched, events)
    upsert(spark, ledger, grown.drop("n_read"), "day", [], LEDGER)
    log.info("status repair: %d days, %d jobs", len(days), done["rows"])
    return {"days": days, "rows": done["rows"]}


def repair_status_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived jobs that the scheduled enrichment knew only in part, with their state path before and after the repair.

    The schedule is run first, over each day's events that had arrived when it was due.
    """
    archive, _ = ja.build_job_archive(spark, data_dir)
    ledger = run_dir(spark, "days-read")
    status_log = load(spark, data_dir, "job_status_log")
    events = lc.status_events(status_log)
    read_days(spark, events.where(~arrived_late()), archive, ledger)
    missed = events.where(arrived_late()).groupBy("job_id").agg(F.count(F.lit(1)).alias("n_missed"))
    before = stage(spark, missed.join(ja._summaries_of(spark, archive).select(
        "job_id", F.col("js_path").alias("path_before")), "job_id", "left"), "paths-before", None)
    repair_days(spark, status_log, archive, ledger)
    return ja._summaries_of(spark, archive).join(before, "job_id").select(
        "ind", "job_id", "n_missed", "path_before", "js_path", "js_end")


def _repair_status_archive_sql() -> str:
    late = (f"coalesce({ja._ts('modificationtime')} >= CAST(CAST({ja._ts('modiftime_extended')} AS DATE) + {DAYS_UNTIL_READ}"
            " AS TIMESTAMP), false)")
    summary = ja.JOB_STATUS_SUMMARY_SQL.strip()
    in_time = summary.replace("FROM job_status_log", f"FROM (SELECT * FROM job_status_log WHERE NOT {late})", 1)
    return f"""
WITH {ja._SQL_ARCHIVE[1:]},
whole AS ({summary}),
known AS ({in_time}),
missed AS (SELECT job_id, COUNT(*) AS n_missed FROM job_status_log
           WHERE {ja._ts('modiftime_extended')} IS NOT NULL AND {late} GROUP BY job_id)
SELECT l.ind, l.job_id, n_missed, k.js_path AS path_before, w.js_path, w.js_end
FROM missed JOIN latest l USING (job_id) JOIN whole w USING (job_id) LEFT JOIN known k USING (job_id)
"""


REPAIR_STATUS_ARCHIVE_SQL = _repair_status_archive_sql()
