"""Watching the grid and its feeds: late events, disagreeing states, errors, failures and stragglers.

As in the reports, "current" jobs are the newest version of each job, and every job reads
only the columns it needs. Rows are reduced per site, task or pattern before a shuffle, so
a site or task holding much of the data is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.times import parse_text_time, seconds_between
from gridledger.operators import lifecycle as lc
from gridledger.operators.current import latest_snapshots
from gridledger.plans.reports import _SQL_CURRENT, _current, _sum0, _ts
from gridledger.sources.tables import load

# Days between a day of status events and the one scheduled run that reads it, its own day included.
DAYS_UNTIL_READ = 4

ERROR_SOURCES = ["pilot", "exe", "sup", "ddm", "brokerage", "jobdispatcher", "taskbuffer"]

_WEEK_SECONDS = 168 * 3600


def status_days_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the status log with events that arrived after the scheduled run had read the day.

    Such a day needs its status enrichment run again; the counts say how much was missed.
    """
    log = load(spark, data_dir, "job_status_log").select(
        "job_id", parse_text_time("modiftime_extended").alias("event_time"),
        parse_text_time("modificationtime").alias("arrival"))
    log = log.where(F.col("event_time").isNotNull() & F.col("arrival").isNotNull())
    day = F.to_date("event_time")
    missed = F.col("arrival") >= F.date_add(day, DAYS_UNTIL_READ).cast("timestamp")
    per_job = log.groupBy(day.alias("day"), "job_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missed).alias("m"), F.max(F.when(missed, F.col("arrival"))).alias("last"))
    return (per_job.groupBy("day")
                   .agg(F.sum("n").alias("n_events"), F.sum("m").alias("n_missed"),
                        F.count_if((F.col("m") > 0) & F.col("job_id").isNotNull()).alias("n_jobs_missed"),
                        F.max("last").alias("last_arrival"))
                   .where(F.col("n_missed") > 0))


def status_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current jobs whose archived status is none of the last states that the status log gives them.

    Several events can share a job's last instant, so ``last_states`` is a list. The lag is
    negative where the log goes on after the job was archived.
    """
    events = lc.status_events(load(spark, data_dir, "job_status_log").select("job_id", "jobstatus", "modiftime_extended"))
    per_state = events.groupBy("job_id", "jobstatus").agg(F.max("event_time").alias("t"))
    last = per_state.groupBy("job_id").agg(F.max("t").alias("last_event_time"),
                                           F.collect_list(F.struct("t", "jobstatus")).alias("states"))
    at_end = F.filter("states", lambda s: s["t"] == F.col("last_event_time"))
    last = last.select("job_id", "last_event_time",
                       F.array_sort(F.transform(at_end, lambda s: s["jobstatus"])).alias("last_states"))
    jobs = _current(spark, data_dir, "computingsite", "jobstatus").withColumn(
        "archived_at", parse_text_time("statechangetime"))
    agrees = F.coalesce(F.array_contains("last_states", F.col("jobstatus")), F.lit(False))
    return jobs.join(last, "job_id").where(~agrees).select(
        "job_id", "computingsite", "jobstatus", "last_states", "last_event_time", "archived_at",
        seconds_between("last_event_time", "archived_at").alias("lag_seconds"))


def job_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of current jobs by source, code and message pattern (each run of digits as ``#``).

    A job gives one error for each source whose code is set and not 0, whatever its status.
    """
    fields = [f"{s}error{part}" for s in ERROR_SOURCES for part in ("code", "diag")]
    jobs = _current(spark, data_dir, "computingsite", *fields)
    errors = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"{s}errorcode").cast("int").alias("code"),
                                F.col(f"{s}errordiag").alias("diag")) for s in ERROR_SOURCES])
    seen = jobs.select("computingsite", parse_text_time("statechangetime").alias("t"),
                       F.explode(F.filter(errors, lambda e: e["code"] != 0)).alias("e"))
    pattern = F.regexp_replace("e.diag", "[0-9]+", "#")
    per_site = seen.groupBy(F.col("e.source").alias("source"), F.col("e.code").alias("code"), pattern.alias("pattern"),
                            "computingsite").agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"))
    return per_site.groupBy("source", "code", "pattern").agg(
        F.sum("n").alias("n_jobs"), F.count("computingsite").alias("n_sites"), F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"))


def site_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site and hour: the failure rate, and the site's rate over the 168 hours before.

    The week is measured in time, so hours without jobs count towards it.
    """
    jobs = _current(spark, data_dir, "computingsite", "jobstatus").withColumn("t", parse_text_time("statechangetime"))
    hourly = (jobs.where(F.col("jobstatus").isin("finished", "failed") & F.col("t").isNotNull())
                  .groupBy("computingsite", F.date_trunc("hour", "t").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n_jobs"), F.count_if(F.col("jobstatus") == "failed").alias("n_failed")))
    week = (Window.partitionBy("computingsite").orderBy(F.unix_seconds("hour")).rangeBetween(-_WEEK_SECONDS, -1))
    return hourly.select("computingsite", "hour", "n_jobs", "n_failed",
                         (F.col("n_failed") / F.col("n_jobs")).alias("failure_rate"),
                         F.coalesce(F.sum("n_jobs").over(week), F.lit(0)).alias("week_jobs"),
                         (F.sum("n_failed").over(week) / F.sum("n_jobs").over(week)).alias("week_failure_rate"))


def task_completion_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: when half, nine tenths and all of its finished jobs had ended, and the tail between.

    Hourly counts first show which hour holds each of the two ranks; only jobs of those
    hours are then put in order, so no task's jobs are ever sorted as one group.
    """
    jobs = _current(spark, data_dir, "task_id", "jobstatus", "creationtime", "endtime").select(
        "task_id", "jobstatus", parse_text_time("creationtime").alias("created"), parse_text_time("endtime").alias("ended"))
    done = (jobs.where((F.col("jobstatus") == "finished") & F.col("ended").isNotNull())
                .withColumn("hour", F.date_trunc("hour", "ended")))
    hours = done.groupBy("task_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.min("created").alias("created"),
                                                F.max("ended").alias("ended"))
    task = Window.partitionBy("task_id")
    hours = hours.select("*", F.sum("n").over(task).alias("n_finished"), F.min("created").over(task).alias("first_created"),
                         F.max("ended").over(task).alias("all_done"),
                         (F.sum("n").over(task.orderBy("hour")) - F.col("n")).alias("before"))
    # Places inside the hour of the job that completes one half, and of the one that completes nine tenths.
    marked = (hours.withColumn("half", F.expr("(n_finished + 1) div 2 - before"))
                   .withColumn("most", F.expr("(9 * n_finished + 9) div 10 - before"))
                   .where("half BETWEEN 1 AND n OR most BETWEEN 1 AND n")
                   .select(F.col("task_id").alias("task"), F.col("hour").alias("at"), "n_finished", "first_created",
                           "all_done", "half", "most"))
    near = done.select("task_id", "hour", "ended").join(
        marked, F.col("task_id").eqNullSafe(F.col("task")) & (F.col("hour") == F.col("at")))
    place = F.row_number().over(Window.partitionBy("task_id", "hour").orderBy("ended"))
    return (near.withColumn("place", place).where("place = half OR place = most")
                .groupBy("task_id", "n_finished", "first_created", "all_done")
                .agg(F.max(F.when(F.col("place") == F.col("half"), F.col("ended"))).alias("half_done"),
                     F.max(F.when(F.col("place") == F.col("most"), F.col("ended"))).alias("most_done"))
                .select("task_id", "n_finished", "first_created", "half_done", "most_done", "all_done",
                        seconds_between("most_done", "all_done").alias("tail_seconds")))


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, jobs, events and compute per campaign and processing type, per campaign, and in all.

    ``level`` is 2, 1 and 0 for these, which tells a subtotal from a group whose campaign or
    type is null. Jobs without a task on record count under null for both.
    """
    tasks = latest_snapshots(load(spark, data_dir, "task_snapshots").select(
        "task_id", "modificationtime", "campaign", "processingtype")).withColumn("known", F.lit(1))
    finished = F.col("jobstatus") == "finished"
    jobs = _current(spark, data_dir, "task_id", "jobstatus", "nevents", "hs06sec").groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.count_if(finished).alias("n_finished"),
        F.sum(F.when(finished, F.col("nevents"))).alias("events"), F.sum("hs06sec").alias("hs06sec"))
    rows = tasks.join(jobs, "task_id", "full")
    return (rows.rollup("campaign", "processingtype")
                .agg(F.grouping_id().alias("g"), _sum0("known").alias("n_tasks"), _sum0("n_jobs").alias("n_jobs"),
                     _sum0("n_finished").alias("n_finished"), _sum0("events").alias("events"),
                     _sum0("hs06sec").alias("hs06sec"))
                .select(F.when(F.col("g") == 0, 2).when(F.col("g") == 1, 1).otherwise(0).alias("level"), "campaign",
                        "processingtype", "n_tasks", "n_jobs", "n_finished", "events", "hs06sec"))


def site_state_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site and tracked state: approximate median and 95th percentile of the
    seconds that jobs spend there (ranks are right to a thousandth of the jobs)."""
    dwell = lc.state_durations(lc.status_events(load(spark, data_dir, "job_status_log").select(
        "job_id", "jobstatus", "modiftime_extended")))
    sites = _current(spark, data_dir, "computingsite").select("job_id", "computingsite")
    return (dwell.join(sites, "job_id").groupBy("computingsite", "state")
                 .agg(F.count(F.lit(1)).alias("n_jobs"), F.percentile_approx("seconds", [0.5, 0.95], 1000).alias("p"))
                 .select("computingsite", "state", "n_jobs", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the jobs above on the same tables.

STATUS_DAYS_TO_REPAIR_SQL = f"""
WITH e AS (SELECT job_id, {_ts('modiftime_extended')} AS t, {_ts('modificationtime')} AS a FROM job_status_log),
d AS (SELECT *, a >= date_trunc('day', t) + INTERVAL 4 DAY AS missed FROM e WHERE t IS NOT NULL AND a IS NOT NULL)
SELECT CAST(t AS DATE) AS day, COUNT(*) AS n_events, COUNT(*) FILTER (WHERE missed) AS n_missed,
  COUNT(DISTINCT job_id) FILTER (WHERE missed) AS n_jobs_missed, MAX(a) FILTER (WHERE missed) AS last_arrival
FROM d GROUP BY 1 HAVING COUNT(*) FILTER (WHERE missed) > 0
"""

STATUS_DISAGREEMENTS_SQL = f"""
WITH {_SQL_CURRENT},
e AS (SELECT job_id, jobstatus, {_ts('modiftime_extended')} AS t FROM job_status_log),
m AS (SELECT job_id, MAX(t) AS t FROM e GROUP BY job_id HAVING MAX(t) IS NOT NULL),
l AS (SELECT e.job_id, e.t, list(DISTINCT e.jobstatus ORDER BY e.jobstatus) AS states FROM e JOIN m USING (job_id, t)
      GROUP BY e.job_id, e.t)
SELECT c.job_id, c.computingsite, c.jobstatus, l.states AS last_states, l.t AS last_event_time,
  {_ts('c.statechangetime')} AS archived_at, (epoch_us({_ts('c.statechangetime')}) - epoch_us(l.t)) / 1e6 AS lag_seconds
FROM cur c JOIN l USING (job_id) WHERE c.jobstatus IS NULL OR NOT list_contains(l.states, c.jobstatus)
"""

JOB_ERROR_PATTERNS_SQL = f"""
WITH {_SQL_CURRENT},
e AS ({' UNION ALL '.join(f"SELECT '{s}' AS source, {s}errorcode AS code, {s}errordiag AS diag, computingsite, statechangetime FROM cur"
                          for s in ERROR_SOURCES)})
SELECT source, code, regexp_replace(diag, '[0-9]+', '#', 'g') AS pattern, COUNT(*) AS n_jobs,
  COUNT(DISTINCT computingsite) AS n_sites, MIN({_ts('statechangetime')}) AS first_seen, MAX({_ts('statechangetime')}) AS last_seen
FROM e WHERE code <> 0 GROUP BY 1, 2, 3
"""

SITE_FAILURE_TREND_SQL = f"""
WITH {_SQL_CURRENT},
h AS (SELECT computingsite, date_trunc('hour', {_ts('statechangetime')}) AS hour, COUNT(*) AS n_jobs,
        COUNT(*) FILTER (WHERE jobstatus = 'failed') AS n_failed
      FROM cur WHERE jobstatus IN ('finished', 'failed') AND {_ts('statechangetime')} IS NOT NULL GROUP BY 1, 2)
SELECT a.computingsite, a.hour, a.n_jobs, a.n_failed, a.n_failed / a.n_jobs AS failure_rate,
  COALESCE(SUM(b.n_jobs), 0) AS week_jobs, SUM(b.n_failed) / SUM(b.n_jobs) AS week_failure_rate
FROM h a LEFT JOIN h b ON a.computingsite IS NOT DISTINCT FROM b.computingsite AND b.hour < a.hour
  AND b.hour >= a.hour - INTERVAL 168 HOUR
GROUP BY 1, 2, 3, 4
"""

TASK_COMPLETION_TAIL_SQL = f"""
WITH {_SQL_CURRENT},
d AS (SELECT task_id, {_ts('creationtime')} AS c, {_ts('endtime')} AS e FROM cur
      WHERE jobstatus = 'finished' AND {_ts('endtime')} IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY task_id ORDER BY e) AS k, COUNT(*) OVER (PARTITION BY task_id) AS n FROM d)
SELECT task_id, COUNT(*) AS n_finished, MIN(c) AS first_created, MIN(e) FILTER (WHERE 2 * k >= n) AS half_done,
  MIN(e) FILTER (WHERE 10 * k >= 9 * n) AS most_done, MAX(e) AS all_done,
  (epoch_us(MAX(e)) - epoch_us(MIN(e) FILTER (WHERE 10 * k >= 9 * n))) / 1e6 AS tail_seconds
FROM r GROUP BY task_id
"""

CAMPAIGN_TOTALS_SQL = f"""
WITH {_SQL_CURRENT},
t AS (SELECT task_id, arg_max_null(campaign, modificationtime) AS campaign,
        arg_max_null(processingtype, modificationtime) AS processingtype FROM task_snapshots GROUP BY task_id),
x AS (SELECT campaign, processingtype, 1 AS nt, 0 AS nj, 0 AS nf, 0 AS ev, 0 AS hs FROM t
      UNION ALL
      SELECT t.campaign, t.processingtype, 0, 1, CASE WHEN c.jobstatus = 'finished' THEN 1 ELSE 0 END,
        CASE WHEN c.jobstatus = 'finished' THEN COALESCE(c.nevents, 0) ELSE 0 END, COALESCE(c.hs06sec, 0)
      FROM cur c LEFT JOIN t USING (task_id))
SELECT 2 - GROUPING(campaign) - GROUPING(processingtype) AS level, campaign, processingtype, SUM(nt) AS n_tasks,
  SUM(nj) AS n_jobs, SUM(nf) AS n_finished, SUM(ev) AS events, SUM(hs) AS hs06sec
FROM x GROUP BY ROLLUP (campaign, processingtype)
"""
