"""The job archive: hourly ingest, backfills, status and retry enrichment, and exports.

The archive is Parquet partitioned by ``ind``, the UTC date of a job's ``statechangetime``,
with one row per ``(ind, job_id)`` holding the full 117-field job record, the 20 ``js_*``
state-summary fields and ``child_ids``. Enrichment always targets a job's newest copy
(greatest ``ind``). Every update rewrites only the partitions it touches, and enrichment only its own
narrow layer of the archive.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from gridledger.functions.times import parse_text_time
from gridledger.operators import lifecycle as lc
from gridledger.operators.current import latest_copy, latest_rows
from gridledger.operators.enrich import (child_ids, jobs_in_batch, locate_targets, not_finished, only_retries,
                                         scan_key_range, scan_keys, slice_stats, unmatched_keys)
from gridledger.operators.records import job_records as build_job_records
from gridledger.plans.params import day_range, time_bounds
from gridledger.plans.records import JOB_RECORD_SUMMARY
from gridledger.plans.status import JOB_STATUS_SUMMARY_SQL
from gridledger.schemas import DURATION_COLUMNS, SUMMARY_COLUMNS, schema_of
from gridledger.session import run_dir
from gridledger.operators.lifecycle import merged_summary_exprs
from gridledger.sinks.archive import bulk_actions, layer_field, patch, read_archive, stage, upsert, write_bulk_file
from gridledger.sources.tables import (as_datetime, extract_jobs, extract_retry_links, extract_status_log, load,
                                       ts_lit)

log = logging.getLogger(__name__)

JOB_ORDER = ["statechangetime", "modificationtime"]
_SUMMARY_TYPES = {"js_start": StringType(), "js_end": StringType(), "js_path": StringType(),
                  "js_first_state_time": TimestampType(), "js_last_state_time": TimestampType(),
                  **{c: DoubleType() for c in DURATION_COLUMNS}}
ENRICHMENT_FIELDS = [*SUMMARY_COLUMNS, "child_ids"]


_SCHEMA: list[StructType] = []


def job_archive_schema(spark: SparkSession) -> StructType:
    """Job record fields, then the state summary, ``child_ids`` and the partition column."""
    if not _SCHEMA:
        record = build_job_records(spark.createDataFrame([], schema_of("archived_jobs"))).schema
        _SCHEMA.append(StructType([*record.fields, *[layer_field(c, t, "status") for c, t in _SUMMARY_TYPES.items()],
                                   layer_field("child_ids", ArrayType(LongType()), "retries"), StructField("ind", StringType())]))
    return _SCHEMA[0]


def labelled_records(jobs: DataFrame) -> DataFrame:
    """Job records with their partition ``ind``: the UTC date of the hourly window holding ``statechangetime``."""
    recs = build_job_records(jobs).where(F.col("statechangetime").isNotNull())
    return recs.withColumn("ind", F.date_format(F.window("statechangetime", "1 hour").start, "yyyy-MM-dd"))


def archive_rows(jobs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Job records labelled with their partition, one per ``(ind, job_id)``.

    Per key the row with the greatest ``(statechangetime, modificationtime)`` wins. With ``fields``, only
    those and the keys are read and returned.
    """
    recs = labelled_records(jobs)
    if fields is None:
        return latest_rows(recs, ["ind", "job_id"], JOB_ORDER)
    narrow = recs.select("ind", *dict.fromkeys(["job_id", *JOB_ORDER, *fields]))
    return latest_rows(narrow, ["ind", "job_id"], JOB_ORDER).select("ind", "job_id", *fields)


def ingest_jobs(spark: SparkSession, jobs: DataFrame, archive: str, start, end, keep_enrichment: bool = False
                ) -> dict:
    """Ingest the archived jobs of ``[start, end)`` (whole hours) into the job archive.

    The window is read on the raw ``statechangetime`` (pushed to the scan), staged as a
    replaceable batch, turned into job records and upserted by ``(ind, job_id)``. A run
    over several hours labels each row with its own hourly window, which gives the same
    archive as running the hours one by one in order. Returns counts and partitions.
    """
    seen = Observation()
    batch = extract_jobs(jobs, start, end, closed="left").observe(seen, F.count(F.lit(1)).alias("rows"))
    rows = labelled_records(stage(spark, batch, "jobs", None))
    keep = ENRICHMENT_FIELDS if keep_enrichment else None
    written = upsert(spark, archive, rows, "job_id", JOB_ORDER, job_archive_schema(spark), keep_fields=keep)
    stats = {"rows_read": seen.get["rows"], "rows_written": written["rows"], "partitions": written["partitions"]}
    log.info("job ingest %s..%s: %s", start, end, stats)
    return stats


def backfill_jobs(spark: SparkSession, jobs: DataFrame, archive: str, first_day, end_day,
                  keep_enrichment: bool = False) -> dict:
    """Re-ingest all archived jobs whose ``statechangetime`` falls in ``[first_day, end_day)``.

    Only partitions in the range are rewritten; others keep their files. Running it twice
    changes nothing.
    """
    rows = labelled_records(extract_jobs(jobs, first_day, end_day, closed="left"))
    keep = ENRICHMENT_FIELDS if keep_enrichment else None
    return upsert(spark, archive, rows, "job_id", JOB_ORDER, job_archive_schema(spark), keep_fields=keep)


def _days(d1, d2) -> list[datetime]:
    out, d = [], as_datetime(d1)
    while d < as_datetime(d2):
        out.append(d)
        d += timedelta(days=1)
    return out


def _job_day_range(jobs: DataFrame):
    return day_range(jobs.select(parse_text_time("statechangetime").alias("t")), "t")


def build_job_archive(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """A fresh job archive from every archived job, in a new folder under the shared folder."""
    archive = run_dir(spark, "job-archive")
    jobs = load(spark, data_dir, "archived_jobs")
    d1, d2 = _job_day_range(jobs)
    if d1 is not None:
        backfill_jobs(spark, jobs, archive, d1, d2)
    return archive, jobs


def _archive_columns(spark, archive, *cols) -> DataFrame:
    return read_archive(spark, archive, job_archive_schema(spark), columns=["ind", "job_id", *cols])


# -- status enrichment ------------------------------------------------------------------

def enrich_status_day(spark: SparkSession, status_log: DataFrame, archive: str, day,
                      credit_gap: bool = True) -> dict:
    """Summarise one day of status events and merge them into the newest copy of each job.

    A job with no stored summary takes the day's summary; one whose stored summary ends
    before the day's first event gets the two merged (crediting the gap); any other job
    is recomputed from its whole log up to the end of the day, so replays and late events
    never double count. Durations are written with nulls, clearing stale values. Jobs
    missing from the archive are skipped and counted.
    """
    d0 = as_datetime(day)
    d1 = d0 + timedelta(days=1)
    day_events = stage(spark, lc.status_events(extract_status_log(status_log, d0, d1, closed="left")).select(
        *lc.EVENT_COLUMNS), "day-events", None)
    read = slice_stats(day_events, "job_id")
    if not read["rows_read"]:
        return {**read, "keys_matched": 0, "keys_unmatched": 0, "partitions": []}
    stored = scan_keys(_archive_columns(spark, archive, *SUMMARY_COLUMNS), day_events, "job_id", read)
    targets = locate_targets(day_events.select("job_id"), stored)
    done = merge_status(spark, archive, day_events, targets,
                        lambda _: lc.slice_events(lc.status_events(status_log), end=ts_lit(d1)), credit_gap)
    stats = {**read, "keys_matched": done["rows"], "keys_unmatched": read["keys_read"] - done["rows"],
             "partitions": done["partitions"]}
    log.info("status enrichment %s: %s", d0.date(), stats)
    return stats


def merge_status(spark: SparkSession, archive: str, events: DataFrame, targets: DataFrame, history,
                 credit_gap: bool = True, trust_missing: bool = True) -> dict:
    """Bring the stored summaries of ``targets`` up to date with a batch of their events.

    Events after all that a job's summary covers are merged into it. Jobs with earlier or
    repeated events are summarised again from ``history(jobs)``, a function that gives their
    events so far. A job without a summary takes that of the batch, or, unless
    ``trust_missing``, is summarised again too.
    """
    fresh = lc.status_summary(events)
    # One row per touched archived job with its stored (o_) and new (n_) summary side by side.
    pairs = stage(spark, targets.selectExpr("ind", "job_id", *[f"{c} AS o_{c}" for c in SUMMARY_COLUMNS]).join(
        fresh.selectExpr("job_id", *[f"{c} AS n_{c}" for c in SUMMARY_COLUMNS]), "job_id"), "status-pairs", None)
    in_order = "coalesce(o_js_last_state_time < n_js_first_state_time, false)"
    redo = f"o_js_start IS NOT NULL AND NOT {in_order}" if trust_missing else f"NOT {in_order}"
    patches = pairs.where(f"NOT ({redo})").selectExpr("ind", "job_id", *merged_summary_exprs(credit_gap))
    redo_ids = pairs.where(redo).select("ind", "job_id")
    if redo_ids.limit(1).count():
        redone = lc.status_summary(jobs_in_batch(history(redo_ids), redo_ids.select("job_id")))
        patches = patches.unionByName(redone.join(redo_ids, "job_id").select("ind", "job_id", *SUMMARY_COLUMNS))
    return patch(spark, archive, patches, "job_id", SUMMARY_COLUMNS, job_archive_schema(spark), write_nulls=True)


def backfill_status(spark: SparkSession, status_log: DataFrame, archive: str, first_day, end_day) -> dict:
    """Recompute the summary of every archived job with an event in ``[first_day, end_day)``
    from its full log up to ``end_day``, replacing stored fields (nulls included)."""
    d1, d2 = as_datetime(first_day), as_datetime(end_day)
    touched = lc.status_events(extract_status_log(status_log, d1, d2, closed="left")).select("job_id").distinct()
    return summarise_again(spark, archive, touched, lc.slice_events(lc.status_events(status_log), end=ts_lit(d2)))


def summarise_again(spark: SparkSession, archive: str, touched: DataFrame, history: DataFrame) -> dict:
    """Replace the stored summary of every archived job among ``touched`` by that of all its events in ``history``."""
    targets = locate_targets(touched, scan_key_range(_archive_columns(spark, archive), touched, "job_id"))
    summaries = lc.status_summary(jobs_in_batch(history, targets.select("job_id")))
    patches = summaries.join(targets.select("ind", "job_id"), "job_id")
    return patch(spark, archive, patches, "job_id", SUMMARY_COLUMNS, job_archive_schema(spark), write_nulls=True)


def _event_days(events: DataFrame) -> list[datetime]:
    rows = events.select(F.date_format("event_time", "yyyy-MM-dd").alias("d")).distinct().collect()
    return [datetime.fromisoformat(r["d"]) for r in sorted(rows, key=lambda r: r["d"])]


def _summaries_of(spark, archive) -> DataFrame:
    return _archive_columns(spark, archive, *SUMMARY_COLUMNS).where(F.col("js_start").isNotNull())


def log_in_time_order(spark: SparkSession, status_log: DataFrame) -> DataFrame:
    """A copy of the status log sorted by event time, of which reading one day opens only that day's row groups."""
    rows = status_log.select("job_id", "jobstatus", "computingsite", "modiftime_extended").where(
        F.col("modiftime_extended").isNotNull())
    return stage(spark, rows.repartitionByRange("modiftime_extended").sortWithinPartitions("modiftime_extended"), "log", None)


def enrich_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily status enrichment run for every day of the log, in order, over a fresh archive.

    Returns the state fields of every archived job that received events.
    """
    archive, _ = build_job_archive(spark, data_dir)
    status_log = log_in_time_order(spark, load(spark, data_dir, "job_status_log"))
    for day in _event_days(lc.status_events(status_log)):
        enrich_status_day(spark, status_log, archive, day)
    return _summaries_of(spark, archive)


def backfill_status_range(spark: SparkSession, data_dir: str, first_day=None, end_day=None) -> DataFrame:
    """State fields recomputed from the full log for jobs with events in the range (default: all days)."""
    archive, _ = build_job_archive(spark, data_dir)
    status_log = load(spark, data_dir, "job_status_log")
    if first_day is None:
        first_day, end_day = day_range(lc.status_events(status_log), "event_time")
    if first_day is not None:
        backfill_status(spark, status_log, archive, first_day, end_day)
    touched = lc.status_events(extract_status_log(status_log, first_day, end_day, closed="left")).select("job_id").distinct()
    return _summaries_of(spark, archive).join(touched, "job_id", "left_semi").select("ind", "job_id", *SUMMARY_COLUMNS)


# -- retry enrichment -------------------------------------------------------------------

def enrich_retries(spark: SparkSession, links: DataFrame, archive: str, start, end,
                   accumulate: bool = False) -> dict:
    """Give each retried job of ``[start, end)`` the list of jobs that retried it.

    Only ``retry`` links count. The target is the newest copy of the parent, if its status
    is not ``finished``. The list is ascending with repeats and replaces the stored one;
    ``accumulate`` instead keeps the sorted set union with the stored list.
    """
    return apply_retry_links(spark, extract_retry_links(links, start, end, closed="left"), archive, accumulate)


def apply_retry_links(spark: SparkSession, links: DataFrame, archive: str, accumulate: bool = False) -> dict:
    """Apply a batch of links ``(old_job_id, new_job_id, relation_type)`` to the job archive."""
    batch = only_retries(links).select("old_job_id", "new_job_id")
    read = slice_stats(batch, "old_job_id")
    if not read["rows_read"]:
        return {**read, "parents_patched": 0, "parents_unmatched": 0, "partitions": []}
    parents = batch.select(F.col("old_job_id").alias("job_id"))
    stored = scan_keys(_archive_columns(spark, archive, "jobstatus", "child_ids"), parents, "job_id", read)
    targets = not_finished(locate_targets(parents, stored))
    lists = child_ids(batch).withColumnRenamed("old_job_id", "job_id")
    patches = targets.select("ind", "job_id", F.col("child_ids").alias("_old")).join(lists, "job_id")
    if accumulate:
        merged = F.array_sort(F.array_distinct(F.concat(F.coalesce("_old", F.array().cast("array<bigint>")),
                                                        F.col("child_ids"))))
        patches = patches.withColumn("child_ids", merged)
    unmatched = unmatched_keys(parents.distinct(), stored, "job_id").count() if read["keys_read"] else 0
    done = patch(spark, archive, patches.drop("_old"), "job_id", ["child_ids"], job_archive_schema(spark),
                 write_nulls=True)
    stats = {**read, "parents_patched": done["rows"], "parents_unmatched": unmatched,
             "partitions": done["partitions"]}
    log.info("retry enrichment: %s", stats)
    return stats


def _link_days(links: DataFrame) -> list[datetime]:
    rows = only_retries(links).select(F.date_format("ins_utc_tstamp", "yyyy-MM-dd").alias("d")).distinct().collect()
    return [datetime.fromisoformat(r["d"]) for r in sorted(rows, key=lambda r: r["d"])]


def _child_lists_of(spark, archive) -> DataFrame:
    return _archive_columns(spark, archive, "child_ids").where(F.col("child_ids").isNotNull())


def enrich_retries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily retry enrichment run for every day with retry links, in order, over a fresh archive."""
    archive, _ = build_job_archive(spark, data_dir)
    links = load(spark, data_dir, "job_retry_links")
    for day in _link_days(links):
        enrich_retries(spark, links, archive, day, day + timedelta(days=1))
    return _child_lists_of(spark, archive)


def backfill_retries_range(spark: SparkSession, data_dir: str, first_day=None, end_day=None) -> DataFrame:
    """Retry lists rebuilt in one run from all retry links of the range (default: all days)."""
    archive, _ = build_job_archive(spark, data_dir)
    links = load(spark, data_dir, "job_retry_links")
    if first_day is None:
        first_day, end_day = day_range(links, "ins_utc_tstamp")
    if first_day is not None:
        enrich_retries(spark, links, archive, first_day, end_day)
    return _child_lists_of(spark, archive)


# -- registered archive jobs ------------------------------------------------------------

def _record_view(df: DataFrame) -> DataFrame:
    return df.select("ind", *JOB_RECORD_SUMMARY)


def backfill_jobs_range(spark: SparkSession, data_dir: str, first_day=None, end_day=None) -> DataFrame:
    """The job archive partitions of ``[first_day, end_day)`` after a backfill into an empty
    archive (default: every day with a job)."""
    archive = run_dir(spark, "job-archive")
    jobs = load(spark, data_dir, "archived_jobs")
    if first_day is None:
        first_day, end_day = _job_day_range(jobs)
    if first_day is None:
        return _record_view(read_archive(spark, archive, job_archive_schema(spark)))
    backfill_jobs(spark, jobs, archive, first_day, end_day)
    inds = [d.strftime("%Y-%m-%d") for d in _days(first_day, end_day)]
    return _record_view(read_archive(spark, archive, job_archive_schema(spark), inds))


def ingest_jobs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job archive after hourly ingest of every hour holding a job, into an empty archive.

    All settled hours are processed in one catch-up run in which each row keeps its own
    hourly window and partition.
    """
    archive = run_dir(spark, "job-archive")
    jobs = load(spark, data_dir, "archived_jobs")
    lo, hi = time_bounds(jobs.select(parse_text_time("statechangetime").alias("t")), "t")
    if lo is not None:
        start = lo.replace(minute=0, second=0, microsecond=0)
        end = hi.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
        ingest_jobs(spark, jobs, archive, start, end)
    return _record_view(read_archive(spark, archive, job_archive_schema(spark)))


def enriched_job_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job archive after ingest, status enrichment and retry enrichment over all data."""
    archive, jobs = build_job_archive(spark, data_dir)
    status_log = load(spark, data_dir, "job_status_log")
    d1, d2 = day_range(lc.status_events(status_log), "event_time")
    if d1 is not None:
        backfill_status(spark, status_log, archive, d1, d2)
    links = load(spark, data_dir, "job_retry_links")
    r1, r2 = day_range(links, "ins_utc_tstamp")
    if r1 is not None:
        enrich_retries(spark, links, archive, r1, r2)
    return _archive_columns(spark, archive, *ENRICHMENT_FIELDS)


def cross_partition_job_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs held in two or more daily partitions, their partitions, statuses and current copy."""
    jobs = load(spark, data_dir, "archived_jobs")
    rows = archive_rows(jobs, ["jobstatus"])
    g = rows.groupBy("job_id").agg(F.array_sort(F.collect_list(F.struct("ind", "jobstatus"))).alias("c"))
    return (g.where(F.size("c") >= 2)
             .select("job_id", F.transform("c", lambda x: x["ind"]).alias("inds"),
                     F.element_at("c", -1)["ind"].alias("current_ind"),
                     F.transform("c", lambda x: x["jobstatus"]).alias("statuses")))


def export_status_patches(spark: SparkSession, data_dir: str, prefix: str = "jobs_archive_",
                          out: str | None = None) -> DataFrame:
    """Partial-update actions carrying each archived job's state summary, for a search index.

    The actions are also written as newline-delimited bulk text to ``out`` (default: a new
    folder under the shared folder).
    """
    jobs = load(spark, data_dir, "archived_jobs")
    copies = latest_copy(archive_rows(jobs).select("ind", "job_id"))
    summaries = lc.status_summary(lc.status_events(load(spark, data_dir, "job_status_log")))
    actions = bulk_actions(summaries.join(copies, "job_id"), "job_id", prefix, fields=SUMMARY_COLUMNS)
    write_bulk_file(actions, out or run_dir(spark, "status-actions"))
    return actions


def status_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of status events: rows and jobs read, jobs matched to the archive, id range."""
    events = lc.status_events(load(spark, data_dir, "job_status_log"))
    known = load(spark, data_dir, "archived_jobs").select("job_id").distinct().withColumn("_m", F.lit(1))
    per_job = (events.groupBy(F.to_date("event_time").alias("day"), "job_id").agg(F.count(F.lit(1)).alias("n"))
                     .join(known, "job_id", "left"))
    return per_job.groupBy("day").agg(
        F.sum("n").alias("rows_read"), F.count(F.lit(1)).alias("jobs_read"), F.count("_m").alias("jobs_matched"),
        (F.count(F.lit(1)) - F.count("_m")).alias("jobs_unmatched"), F.min("job_id").alias("min_job_id"),
        F.max("job_id").alias("max_job_id"))


def unmatched_status_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with status events but no archived record: event count and time span."""
    log_rows = load(spark, data_dir, "job_status_log").withColumn("t", parse_text_time("modiftime_extended"))
    orphans = unmatched_keys(log_rows, load(spark, data_dir, "archived_jobs"), "job_id")
    return orphans.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_events"), F.min("t").alias("first_event_time"),
                                         F.max("t").alias("last_event_time"))


def unmatched_retry_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried jobs named by retry links that have no archived record."""
    links = only_retries(load(spark, data_dir, "job_retry_links"))
    orphans = unmatched_keys(links, load(spark, data_dir, "archived_jobs"), "old_job_id", "job_id")
    return orphans.groupBy("old_job_id").agg(F.count(F.lit(1)).alias("n_links"),
                                             F.sort_array(F.collect_list("new_job_id")).alias("child_ids"))


def retry_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current job that did not finish: the jobs that directly retried it."""
    from gridledger.operators.current import current_jobs
    jobs = load(spark, data_dir, "archived_jobs").select("job_id", "statechangetime", "modificationtime", "jobstatus")
    parents = not_finished(current_jobs(jobs)).select("job_id")
    lists = child_ids(only_retries(load(spark, data_dir, "job_retry_links"))).withColumnRenamed("old_job_id", "job_id")
    return lists.join(parents, "job_id", "left_semi").withColumn("n_children", F.size("child_ids"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the jobs above on the same tables.

_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"


def _ts(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_TIME_RE}') THEN CAST({c} AS TIMESTAMP) END)"


# Archive rows: one per (ind, job_id), ind the date of statechangetime, latest version wins;
# "latest" is each job's greatest-ind row.
_SQL_ARCHIVE = f"""
arch AS (
  SELECT * FROM (
    SELECT *, strftime({_ts('statechangetime')}, '%Y-%m-%d') AS ind,
      ROW_NUMBER() OVER (PARTITION BY job_id, strftime({_ts('statechangetime')}, '%Y-%m-%d')
                         ORDER BY {_ts('statechangetime')} DESC, {_ts('modificationtime')} DESC) AS rn
    FROM archived_jobs WHERE {_ts('statechangetime')} IS NOT NULL) WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rk) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY ind DESC) AS rk FROM arch)
  WHERE rk = 1
)"""

CROSS_PARTITION_JOB_COPIES_SQL = f"""
WITH {_SQL_ARCHIVE}
SELECT job_id, list(ind ORDER BY ind) AS inds, MAX(ind) AS current_ind, list(jobstatus ORDER BY ind) AS statuses
FROM arch GROUP BY job_id HAVING COUNT(*) >= 2
"""

BACKFILL_RETRIES_RANGE_SQL = f"""
WITH {_SQL_ARCHIVE}
SELECT l.ind, l.job_id, list(r.new_job_id ORDER BY r.new_job_id) AS child_ids
FROM latest l JOIN job_retry_links r ON r.old_job_id = l.job_id
WHERE r.relation_type = 'retry' AND l.jobstatus IS DISTINCT FROM 'finished'
GROUP BY l.ind, l.job_id
"""

ENRICH_RETRIES_DAILY_SQL = f"""
WITH {_SQL_ARCHIVE},
r AS (SELECT *, CAST(ins_utc_tstamp AS DATE) AS d FROM job_retry_links WHERE relation_type = 'retry'),
last_day AS (SELECT old_job_id, MAX(d) AS d FROM r GROUP BY old_job_id)
SELECT l.ind, l.job_id, list(r.new_job_id ORDER BY r.new_job_id) AS child_ids
FROM latest l JOIN last_day ld ON ld.old_job_id = l.job_id
JOIN r ON r.old_job_id = ld.old_job_id AND r.d = ld.d
WHERE l.jobstatus IS DISTINCT FROM 'finished'
GROUP BY l.ind, l.job_id
"""

STREAM_RETRY_CHILDREN_SQL = f"""
WITH {_SQL_ARCHIVE}
SELECT l.ind, l.job_id, list(DISTINCT r.new_job_id ORDER BY r.new_job_id) AS child_ids
FROM latest l JOIN job_retry_links r ON r.old_job_id = l.job_id
WHERE r.relation_type = 'retry' AND l.jobstatus IS DISTINCT FROM 'finished'
GROUP BY l.ind, l.job_id
"""

RETRY_CHILDREN_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY {_ts('statechangetime')} DESC NULLS LAST,
                                              {_ts('modificationtime')} DESC NULLS LAST) AS rn FROM archived_jobs)
  WHERE rn = 1)
SELECT old_job_id AS job_id, list(new_job_id ORDER BY new_job_id) AS child_ids, CAST(COUNT(*) AS INTEGER) AS n_children
FROM job_retry_links WHERE relation_type = 'retry'
  AND old_job_id IN (SELECT job_id FROM cur WHERE jobstatus IS DISTINCT FROM 'finished')
GROUP BY old_job_id
"""

UNMATCHED_RETRY_PARENTS_SQL = """
SELECT old_job_id, COUNT(*) AS n_links, list(new_job_id ORDER BY new_job_id) AS child_ids
FROM job_retry_links WHERE relation_type = 'retry' AND old_job_id NOT IN (SELECT job_id FROM archived_jobs)
GROUP BY old_job_id
"""

UNMATCHED_STATUS_JOBS_SQL = f"""
SELECT job_id, COUNT(*) AS n_events, MIN({_ts('modiftime_extended')}) AS first_event_time,
  MAX({_ts('modiftime_extended')}) AS last_event_time
FROM job_status_log WHERE job_id NOT IN (SELECT job_id FROM archived_jobs) GROUP BY job_id
"""

STATUS_BATCH_STATS_SQL = f"""
WITH e AS (SELECT job_id, CAST({_ts('modiftime_extended')} AS DATE) AS day FROM job_status_log
           WHERE {_ts('modiftime_extended')} IS NOT NULL AND job_id IS NOT NULL)
SELECT day, COUNT(*) AS rows_read, COUNT(DISTINCT job_id) AS jobs_read,
  COUNT(DISTINCT job_id) FILTER (WHERE job_id IN (SELECT job_id FROM archived_jobs)) AS jobs_matched,
  COUNT(DISTINCT job_id) - COUNT(DISTINCT job_id) FILTER (WHERE job_id IN (SELECT job_id FROM archived_jobs)) AS jobs_unmatched,
  MIN(job_id) AS min_job_id, MAX(job_id) AS max_job_id
FROM e GROUP BY day
"""


def _summary_on_latest_sql() -> str:
    summary = JOB_STATUS_SUMMARY_SQL.strip()
    return f"""
WITH {_SQL_ARCHIVE[1:]},
s AS ({summary})
SELECT l.ind, s.* FROM s JOIN latest l USING (job_id)
"""


ENRICH_STATUS_DAILY_SQL = _summary_on_latest_sql()
BACKFILL_STATUS_RANGE_SQL = ENRICH_STATUS_DAILY_SQL
STREAM_STATUS_SUMMARIES_SQL = ENRICH_STATUS_DAILY_SQL
