"""Operational reports over the current version of each job, task and status history.

"Current" means, per job, the row with the greatest parsed ``statechangetime`` and then
``modificationtime``. Each report projects the few columns it needs before picking the
current rows, so scans stay narrow, and aggregates with partial (map-side) aggregation,
which keeps hot sites, users and shares from concentrating raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.durations import duration_columns
from gridledger.functions.times import parse_text_time
from gridledger.operators import lifecycle as lc
from gridledger.operators.current import current_jobs, latest_snapshots
from gridledger.plans.status import STATUS_EVENTS_CTE
from gridledger.schemas import TRACKED_STATES
from gridledger.sources.tables import load


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    jobs = load(spark, data_dir, "archived_jobs")
    need = ["job_id", "statechangetime", "modificationtime", *[c for c in columns if c not in
                                                                ("job_id", "statechangetime", "modificationtime")]]
    return current_jobs(jobs.select(*need))


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def io_volume_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site and day: jobs and characters and bytes read and written."""
    cur = _current(spark, data_dir, "computingsite", "totrchar", "totwchar", "totrbytes", "totwbytes",
                   "inputfilebytes", "outputfilebytes")
    return (cur.groupBy("computingsite", F.to_date(parse_text_time("statechangetime")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_jobs"), _sum0("totrchar").alias("chars_read"),
                    _sum0("totwchar").alias("chars_written"), _sum0("totrbytes").alias("bytes_read"),
                    _sum0("totwbytes").alias("bytes_written"), _sum0("inputfilebytes").alias("input_bytes"),
                    _sum0("outputfilebytes").alias("output_bytes")))


def failure_rate_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per software release and platform: completed jobs, failed jobs and the failure rate."""
    cur = _current(spark, data_dir, "swrelease", "cmtconfig", "jobstatus")
    done = cur.where(F.col("jobstatus").isin("finished", "failed"))
    return (done.groupBy("swrelease", "cmtconfig")
                .agg(F.count(F.lit(1)).alias("n_jobs"),
                     F.count(F.when(F.col("jobstatus") == "failed", 1)).alias("n_failed"))
                .withColumn("failure_rate", F.col("n_failed") / F.col("n_jobs")))


def events_per_task_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and end day: finished jobs, events produced, and the task's running total."""
    cur = _current(spark, data_dir, "task_id", "jobstatus", "endtime", "nevents")
    end = parse_text_time("endtime")
    daily = (cur.where((F.col("jobstatus") == "finished") & end.isNotNull())
                .groupBy("task_id", F.to_date(end).alias("day"))
                .agg(F.count(F.lit(1)).alias("n_jobs"), _sum0("nevents").alias("events")))
    w = Window.partitionBy("task_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_events", F.sum("events").over(w))


def memory_over_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose peak proportional memory (kB) exceeded the requested memory (MB)."""
    cur = _current(spark, data_dir, "computingsite", "jobstatus", "maxpss", "minramcount")
    req_kb = F.col("minramcount") * F.lit(1024)
    return (cur.where(F.col("maxpss").isNotNull() & (F.col("minramcount") > 0) & (F.col("maxpss") > req_kb))
               .select("job_id", "computingsite", "jobstatus", "maxpss", "minramcount",
                       (F.col("maxpss") / req_kb).alias("ratio")))


def _with_durations(df: DataFrame) -> DataFrame:
    return df.select("*", *duration_columns())


def cpu_eff_by_transformation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transformation and core count: finished jobs, mean CPU efficiency and per core."""
    cur = _with_durations(_current(spark, data_dir, "transformation", "corecount", "jobstatus", "creationtime",
                                   "starttime", "endtime", "cpuconsumptiontime"))
    done = cur.where((F.col("jobstatus") == "finished") & (F.col("wall_time") > 0))
    per_core = F.when(F.col("corecount") > 0, F.col("cpu_eff") / F.col("corecount"))
    return (done.groupBy("transformation", "corecount")
                .agg(F.count(F.lit(1)).alias("n_jobs"), F.avg("cpu_eff").alias("avg_cpu_eff"),
                     F.avg(per_core).alias("avg_cpu_eff_per_core")))


def approx_queue_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site: approximate median, 90th and 99th percentile of queue time.

    ``percentile_approx`` keeps a bounded sketch per site, so a hot site costs no more memory
    than a small one; its rank error is at most n/10000.
    """
    cur = _current(spark, data_dir, "computingsite", "creationtime", "starttime")
    q = F.unix_seconds(parse_text_time("starttime")) - F.unix_seconds(parse_text_time("creationtime"))
    pct = F.percentile_approx(q, [0.5, 0.9, 0.99], 10000)
    return (cur.where(q.isNotNull()).groupBy("computingsite")
               .agg(F.count(F.lit(1)).alias("n_jobs"), pct.alias("p"))
               .select("computingsite", "n_jobs", F.col("p")[0].cast("double").alias("p50"),
                       F.col("p")[1].cast("double").alias("p90"), F.col("p")[2].cast("double").alias("p99")))


def approx_distinct_users_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site and day: jobs, and a HyperLogLog estimate of distinct users."""
    cur = _current(spark, data_dir, "computingsite", "produsername")
    return (cur.groupBy("computingsite", F.to_date(parse_text_time("statechangetime")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_jobs"),
                    F.approx_count_distinct("produsername", 0.01).cast("double").alias("approx_users")))


def approx_cpu_eff_median_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: finished jobs with positive wall time and their approximate median CPU efficiency."""
    cur = _with_durations(_current(spark, data_dir, "task_id", "jobstatus", "creationtime", "starttime",
                                   "endtime", "cpuconsumptiontime"))
    done = cur.where((F.col("jobstatus") == "finished") & (F.col("wall_time") > 0))
    return done.groupBy("task_id").agg(F.count(F.lit(1)).alias("n_jobs"),
                                       F.percentile_approx("cpu_eff", 0.5, 10000).alias("median_cpu_eff"))


def site_daily_job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site and day: jobs by final status, wall and CPU time, mean efficiency."""
    cur = _with_durations(_current(spark, data_dir, "computingsite", "jobstatus", "creationtime", "starttime",
                                   "endtime", "cpuconsumptiontime"))
    st = F.col("jobstatus")
    eff = F.when((st == "finished") & (F.col("wall_time") > 0), F.col("cpu_eff"))
    return (cur.groupBy("computingsite", F.to_date(parse_text_time("statechangetime")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_jobs"),
                    *[F.count(F.when(st == s, 1)).alias(f"n_{s}") for s in ("finished", "failed", "cancelled", "closed")],
                    F.sum("wall_time").cast("bigint").alias("sum_wall_time"), _sum0("cpuconsumptiontime").alias("sum_cpu"),
                    F.avg(eff).alias("avg_cpu_eff")))


def task_job_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task of a current job: the task's latest name and status with its jobs' totals."""
    cur = _current(spark, data_dir, "task_id", "jobstatus", "nevents", "hs06sec", "creationtime", "endtime")
    st = F.col("jobstatus")
    per_task = (cur.groupBy("task_id")
                   .agg(F.count(F.lit(1)).alias("n_jobs"), F.count(F.when(st == "finished", 1)).alias("n_finished"),
                        F.count(F.when(st == "failed", 1)).alias("n_failed"),
                        F.coalesce(F.sum(F.when(st == "finished", F.col("nevents"))), F.lit(0)).cast("bigint").alias("events_done"),
                        _sum0("hs06sec").alias("hs06sec"),
                        F.min(parse_text_time("creationtime")).alias("first_created"),
                        F.max(parse_text_time("endtime")).alias("last_end")))
    tasks = latest_snapshots(load(spark, data_dir, "task_snapshots").select("task_id", "modificationtime", "taskname", "status"))
    return (per_task.join(tasks.select("task_id", "taskname", F.col("status").alias("task_status")), "task_id", "left")
                    .select("task_id", "taskname", "task_status", "n_jobs", "n_finished", "n_failed", "events_done",
                            "hs06sec", "first_created", "last_end"))


def site_state_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site and tracked state: jobs that spent time there, total and mean seconds.

    Per-job durations (one row per job and state with time) are joined to the job's current
    site; jobs with no archived record are left out.
    """
    events = lc.status_events(load(spark, data_dir, "job_status_log"))
    dur = lc.state_durations(events)
    sites = _current(spark, data_dir, "computingsite").select("job_id", "computingsite")
    j = dur.join(sites, "job_id", "inner")
    return (j.groupBy("computingsite", "state")
             .agg(F.count(F.lit(1)).alias("n_jobs"), F.sum("seconds").alias("total_seconds"))
             .withColumn("avg_seconds", F.col("total_seconds") / F.col("n_jobs")))


def top_pilot_errors_per_site(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per computing site: the ``top`` most frequent pilot error codes of failed jobs.

    Codes are counted per (site, code) first; the ranking window then sees one row per
    code, never the raw jobs.
    """
    cur = _current(spark, data_dir, "computingsite", "jobstatus", "piloterrorcode")
    failed = cur.where((F.col("jobstatus") == "failed") & F.col("piloterrorcode").isNotNull()
                       & (F.col("piloterrorcode") != 0))
    counts = failed.groupBy("computingsite", "piloterrorcode").agg(F.count(F.lit(1)).alias("n_jobs"))
    w = Window.partitionBy("computingsite")
    ranked = (counts.withColumn("rank", F.row_number().over(w.orderBy(F.desc("n_jobs"), F.asc("piloterrorcode"))))
                    .withColumn("site_jobs", F.sum("n_jobs").over(w)))
    return ranked.where(F.col("rank") <= top).select(
        "computingsite", "rank", "piloterrorcode", "n_jobs", (F.col("n_jobs") / F.col("site_jobs")).alias("share"))


def wasted_walltime_from_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: jobs that were retried and the wall and core time that went into them."""
    cur = _with_durations(_current(spark, data_dir, "task_id", "corecount", "creationtime", "starttime", "endtime",
                                   "cpuconsumptiontime"))
    retried = (load(spark, data_dir, "job_retry_links").where(F.col("relation_type") == "retry")
                                                       .select(F.col("old_job_id").alias("job_id")))
    hit = cur.join(retried, "job_id", "left_semi")
    cores = F.coalesce(F.col("corecount"), F.lit(1))
    return (hit.groupBy("task_id")
               .agg(F.count(F.lit(1)).alias("n_retried"), F.sum("wall_time").cast("bigint").alias("wasted_wall_time"),
                    F.sum(F.col("wall_time").cast("bigint") * cores).cast("bigint").alias("wasted_core_seconds")))


def queue_time_by_site_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per computing site and hour of start: jobs started and their mean and longest queue time."""
    cur = _current(spark, data_dir, "computingsite", "creationtime", "starttime")
    start = parse_text_time("starttime")
    q = F.unix_seconds(start) - F.unix_seconds(parse_text_time("creationtime"))
    return (cur.where(q.isNotNull())
               .groupBy("computingsite", F.date_trunc("hour", start).alias("hour"))
               .agg(F.count(F.lit(1)).alias("n_jobs"), F.avg(q).alias("avg_queue_time"),
                    F.max(q).cast("bigint").alias("max_queue_time")))


def user_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitting user and end day: jobs, HS06 seconds, CPU seconds and core seconds."""
    cur = _with_durations(_current(spark, data_dir, "produsername", "hs06sec", "cpuconsumptiontime", "corecount",
                                   "creationtime", "starttime", "endtime"))
    end = parse_text_time("endtime")
    cores = F.coalesce(F.col("corecount"), F.lit(1))
    return (cur.where(end.isNotNull())
               .groupBy("produsername", F.to_date(end).alias("day"))
               .agg(F.count(F.lit(1)).alias("n_jobs"), _sum0("hs06sec").alias("hs06sec"),
                    _sum0("cpuconsumptiontime").alias("cpu_seconds"),
                    F.coalesce(F.sum(F.col("wall_time").cast("bigint") * cores), F.lit(0)).cast("bigint").alias("core_seconds")))


def gshare_hourly_busy_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per global share and UTC hour: average cores busy, splitting each run across hours.

    Each job is expanded to the hours its run overlaps (one row per hour), then summed per
    (share, hour) with partial aggregation.
    """
    cur = _current(spark, data_dir, "gshare", "corecount", "starttime", "endtime")
    start, end = parse_text_time("starttime"), parse_text_time("endtime")
    runs = cur.select("gshare", F.coalesce(F.col("corecount"), F.lit(1)).alias("cores"),
                      start.alias("s"), end.alias("e")).where(F.col("s").isNotNull() & F.col("e").isNotNull()
                                                               & (F.col("e") > F.col("s")))
    last_hour = F.date_trunc("hour", F.col("e") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = runs.select("*", F.explode(F.sequence(F.date_trunc("hour", "s"), last_hour,
                                                  F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    hour_end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    overlap_us = (F.unix_micros(F.least(F.col("e"), hour_end)) - F.unix_micros(F.greatest(F.col("s"), F.col("hour"))))
    return (hours.withColumn("busy", F.col("cores") * overlap_us / F.lit(3_600_000_000.0))
                 .groupBy("gshare", "hour")
                 .agg(F.sum("busy").alias("busy_cores"), F.count(F.lit(1)).alias("n_jobs"))
                 .where(F.col("busy_cores") > 0))



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the reports above on the same tables.

_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?"


def _ts(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_TIME_RE}') THEN CAST({c} AS TIMESTAMP) END)"


def _secs(c: str) -> str:
    return f"CAST(floor(epoch({_ts(c)})) AS BIGINT)"


_SQL_CURRENT = f"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY {_ts('statechangetime')} DESC NULLS LAST,
                                 {_ts('modificationtime')} DESC NULLS LAST) AS rn
    FROM archived_jobs) WHERE rn = 1
),
curd AS (
  SELECT *,
    CASE WHEN {_secs('creationtime')} IS NULL OR {_secs('starttime')} IS NULL OR {_secs('endtime')} IS NULL
              OR cpuconsumptiontime IS NULL THEN 0 ELSE {_secs('endtime')} - {_secs('starttime')} END AS wall_time,
    CASE WHEN {_secs('creationtime')} IS NULL OR {_secs('starttime')} IS NULL OR {_secs('endtime')} IS NULL
              OR cpuconsumptiontime IS NULL THEN 0 ELSE {_secs('starttime')} - {_secs('creationtime')} END AS queue_time,
    CASE WHEN {_secs('creationtime')} IS NULL OR {_secs('starttime')} IS NULL OR {_secs('endtime')} IS NULL
              OR cpuconsumptiontime IS NULL THEN 0.0
         WHEN {_secs('endtime')} - {_secs('starttime')} > 0
         THEN cpuconsumptiontime / ({_secs('endtime')} - {_secs('starttime')}) ELSE 0.0 END AS cpu_eff
  FROM cur
)"""

IO_VOLUME_BY_SITE_DAY_SQL = f"""
WITH {_SQL_CURRENT}
SELECT computingsite, CAST({_ts('statechangetime')} AS DATE) AS day, COUNT(*) AS n_jobs,
  COALESCE(SUM(totrchar), 0) AS chars_read, COALESCE(SUM(totwchar), 0) AS chars_written,
  COALESCE(SUM(totrbytes), 0) AS bytes_read, COALESCE(SUM(totwbytes), 0) AS bytes_written,
  COALESCE(SUM(inputfilebytes), 0) AS input_bytes, COALESCE(SUM(outputfilebytes), 0) AS output_bytes
FROM cur GROUP BY 1, 2
"""

FAILURE_RATE_BY_RELEASE_SQL = f"""
WITH {_SQL_CURRENT}
SELECT swrelease, cmtconfig, COUNT(*) AS n_jobs, COUNT(*) FILTER (WHERE jobstatus = 'failed') AS n_failed,
  COUNT(*) FILTER (WHERE jobstatus = 'failed') / COUNT(*) AS failure_rate
FROM cur WHERE jobstatus IN ('finished', 'failed') GROUP BY 1, 2
"""

EVENTS_PER_TASK_DAY_SQL = f"""
WITH {_SQL_CURRENT},
d AS (SELECT task_id, CAST({_ts('endtime')} AS DATE) AS day, COUNT(*) AS n_jobs, COALESCE(SUM(nevents), 0) AS events
      FROM cur WHERE jobstatus = 'finished' AND {_ts('endtime')} IS NOT NULL GROUP BY 1, 2)
SELECT *, SUM(events) OVER (PARTITION BY task_id ORDER BY day) AS cumulative_events FROM d
"""

MEMORY_OVER_REQUEST_SQL = f"""
WITH {_SQL_CURRENT}
SELECT job_id, computingsite, jobstatus, maxpss, minramcount, maxpss / (minramcount * 1024) AS ratio
FROM cur WHERE maxpss IS NOT NULL AND minramcount > 0 AND maxpss > minramcount * 1024
"""

CPU_EFF_BY_TRANSFORMATION_SQL = f"""
WITH {_SQL_CURRENT}
SELECT transformation, corecount, COUNT(*) AS n_jobs, AVG(cpu_eff) AS avg_cpu_eff,
  AVG(CASE WHEN corecount > 0 THEN cpu_eff / corecount END) AS avg_cpu_eff_per_core
FROM curd WHERE jobstatus = 'finished' AND wall_time > 0 GROUP BY 1, 2
"""

SITE_DAILY_JOB_STATS_SQL = f"""
WITH {_SQL_CURRENT}
SELECT computingsite, CAST({_ts('statechangetime')} AS DATE) AS day, COUNT(*) AS n_jobs,
  COUNT(*) FILTER (WHERE jobstatus = 'finished') AS n_finished, COUNT(*) FILTER (WHERE jobstatus = 'failed') AS n_failed,
  COUNT(*) FILTER (WHERE jobstatus = 'cancelled') AS n_cancelled, COUNT(*) FILTER (WHERE jobstatus = 'closed') AS n_closed,
  SUM(wall_time) AS sum_wall_time, COALESCE(SUM(cpuconsumptiontime), 0) AS sum_cpu,
  AVG(CASE WHEN jobstatus = 'finished' AND wall_time > 0 THEN cpu_eff END) AS avg_cpu_eff
FROM curd GROUP BY 1, 2
"""

TASK_JOB_ROLLUP_SQL = f"""
WITH {_SQL_CURRENT},
t AS (SELECT task_id, taskname, status FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY task_id ORDER BY modificationtime DESC) AS rn FROM task_snapshots)
      WHERE rn = 1)
SELECT c.task_id, t.taskname, t.status AS task_status, COUNT(*) AS n_jobs,
  COUNT(*) FILTER (WHERE jobstatus = 'finished') AS n_finished, COUNT(*) FILTER (WHERE jobstatus = 'failed') AS n_failed,
  COALESCE(SUM(nevents) FILTER (WHERE jobstatus = 'finished'), 0) AS events_done, COALESCE(SUM(hs06sec), 0) AS hs06sec,
  MIN({_ts('creationtime')}) AS first_created, MAX({_ts('endtime')}) AS last_end
FROM cur c LEFT JOIN t USING (task_id) GROUP BY c.task_id, t.taskname, t.status
"""

TOP_PILOT_ERRORS_PER_SITE_SQL = f"""
WITH {_SQL_CURRENT},
c AS (SELECT computingsite, piloterrorcode, COUNT(*) AS n_jobs FROM cur
      WHERE jobstatus = 'failed' AND piloterrorcode IS NOT NULL AND piloterrorcode <> 0 GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY computingsite ORDER BY n_jobs DESC, piloterrorcode) AS INTEGER) AS rank,
             n_jobs / SUM(n_jobs) OVER (PARTITION BY computingsite) AS share FROM c)
SELECT computingsite, rank, piloterrorcode, n_jobs, share FROM r WHERE rank <= 5
"""

WASTED_WALLTIME_FROM_RETRIES_SQL = f"""
WITH {_SQL_CURRENT}
SELECT task_id, COUNT(*) AS n_retried, SUM(wall_time) AS wasted_wall_time,
  SUM(wall_time * COALESCE(corecount, 1)) AS wasted_core_seconds
FROM curd WHERE job_id IN (SELECT old_job_id FROM job_retry_links WHERE relation_type = 'retry')
GROUP BY task_id
"""

QUEUE_TIME_BY_SITE_HOUR_SQL = f"""
WITH {_SQL_CURRENT}
SELECT computingsite, date_trunc('hour', {_ts('starttime')}) AS hour, COUNT(*) AS n_jobs,
  AVG({_secs('starttime')} - {_secs('creationtime')}) AS avg_queue_time,
  MAX({_secs('starttime')} - {_secs('creationtime')}) AS max_queue_time
FROM cur WHERE {_ts('starttime')} IS NOT NULL AND {_ts('creationtime')} IS NOT NULL GROUP BY 1, 2
"""

USER_DAILY_USAGE_SQL = f"""
WITH {_SQL_CURRENT}
SELECT produsername, CAST({_ts('endtime')} AS DATE) AS day, COUNT(*) AS n_jobs,
  COALESCE(SUM(hs06sec), 0) AS hs06sec, COALESCE(SUM(cpuconsumptiontime), 0) AS cpu_seconds,
  COALESCE(SUM(wall_time * COALESCE(corecount, 1)), 0) AS core_seconds
FROM curd WHERE {_ts('endtime')} IS NOT NULL GROUP BY 1, 2
"""

GSHARE_HOURLY_BUSY_CORES_SQL = f"""
WITH {_SQL_CURRENT},
r AS (SELECT gshare, COALESCE(corecount, 1) AS cores, {_ts('starttime')} AS s, {_ts('endtime')} AS e FROM cur),
h AS (SELECT gshare, cores, s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND,
                                                         INTERVAL 1 HOUR)) AS hour
      FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
o AS (SELECT gshare, hour, cores * (epoch_us(least(e, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour))) / 3600000000.0 AS busy FROM h)
SELECT gshare, hour, SUM(busy) AS busy_cores, COUNT(*) AS n_jobs FROM o GROUP BY 1, 2 HAVING SUM(busy) > 0
"""

SITE_STATE_DWELL_SQL = f"""
WITH {STATUS_EVENTS_CTE}, {_SQL_CURRENT},
d AS (SELECT job_id, jobstatus AS state, SUM(us) AS us FROM iv
      WHERE nxt IS NOT NULL AND jobstatus IN ({", ".join(f"'{s}'" for s in TRACKED_STATES)})
      GROUP BY 1, 2 HAVING SUM(us) > 0)
SELECT c.computingsite, d.state, COUNT(*) AS n_jobs, SUM(d.us / 1e6) AS total_seconds,
  SUM(d.us / 1e6) / COUNT(*) AS avg_seconds
FROM d JOIN cur c USING (job_id) GROUP BY 1, 2
"""
