"""What failures, retries, outages and slow sites cost, and what a chain of tasks took.

"Current" jobs are the newest version of each job. Rows are reduced per task, site or hour before a
shuffle brings a group together, so a site or task holding much of the jobs is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.times import parse_text_time
from gridledger.operators import lineage as ln
from gridledger.operators.enrich import only_retries
from gridledger.plans.monitoring import ERROR_SOURCES
from gridledger.plans.reports import _SQL_CURRENT, _current, _sum0, _ts, _with_durations
from gridledger.sources.tables import load

_DURATION_INPUTS = ["creationtime", "starttime", "endtime", "cpuconsumptiontime"]


def production_chain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain of tasks that build on one another: tasks, jobs, compute, failures and the time from first to last."""
    tasks = load(spark, data_dir, "task_snapshots")
    created = tasks.groupBy("task_id").agg(F.min("creationdate").alias("created"))
    chains = ln.task_lineage(spark, tasks).select("task_id", "root_task_id", "depth").join(created, "task_id")
    jobs = _current(spark, data_dir, "task_id", "jobstatus", "hs06sec", "outputfilebytes", "endtime")
    failed, finished = F.col("jobstatus") == "failed", F.col("jobstatus") == "finished"
    per_task = jobs.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.count_if(failed).alias("n_failed"), F.sum("hs06sec").alias("hs06sec"),
        F.sum(F.when(failed, F.col("hs06sec"))).alias("failed_hs06sec"),
        F.sum(F.when(finished, F.col("outputfilebytes"))).alias("output_bytes"),
        F.max(parse_text_time("endtime")).alias("last_end"))
    sums = ["n_jobs", "n_failed", "hs06sec", "failed_hs06sec", "output_bytes"]
    return chains.join(per_task, "task_id", "left").groupBy("root_task_id").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.max("depth").alias("max_depth"), *[_sum0(c).alias(c) for c in sums],
        F.timestamp_millis(F.min("created")).alias("first_created"), F.max("last_end").alias("last_end"))


def retry_success_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error of failed jobs: how many were retried directly, how many of these recovered, and the retries' wall time.

    A job counts under each error it reports, or under ``('none', 0)``.
    """
    codes = [f"{s}errorcode" for s in ERROR_SOURCES]
    jobs = _with_durations(_current(spark, data_dir, "jobstatus", *codes, *_DURATION_INPUTS))
    reported = F.filter(F.array(*[F.struct(F.lit(s).alias("source"), F.col(c).cast("int").alias("code"))
                                  for s, c in zip(ERROR_SOURCES, codes)]), lambda e: e["code"] != 0)
    none = F.array(F.struct(F.lit("none").alias("source"), F.lit(0).alias("code")))
    errors = jobs.where(F.col("jobstatus") == "failed").select(
        "job_id", F.inline(F.when(F.size(reported) > 0, reported).otherwise(none)))
    links = only_retries(load(spark, data_dir, "job_retry_links")).where("new_job_id > old_job_id")
    ends = jobs.select(F.col("job_id").alias("new_job_id"), "wall_time", (F.col("jobstatus") == "finished").alias("worked"))
    retries = links.select(F.col("old_job_id").alias("job_id"), "new_job_id").distinct().join(ends, "new_job_id", "left")
    outcome = retries.groupBy("job_id").agg(F.coalesce(F.max("worked"), F.lit(False)).alias("recovered"))
    counts = errors.join(outcome, "job_id", "left").groupBy("source", "code").agg(
        F.count(F.lit(1)).alias("n_failed"), F.count("recovered").alias("n_retried"), F.count_if("recovered").alias("n_recovered"))
    # A retry of two jobs with the same error is paid once.
    walls = errors.join(retries, "job_id").select("source", "code", "new_job_id", "wall_time").distinct().groupBy(
        "source", "code").agg(F.sum("wall_time").alias("wall"))
    return counts.join(walls, ["source", "code"], "left").select(
        "source", "code", "n_failed", "n_retried", "n_recovered",
        F.try_divide("n_recovered", "n_retried").alias("recovery_rate"),
        F.coalesce("wall", F.lit(0)).cast("bigint").alias("retry_wall_time"))


def site_outages(spark: SparkSession, data_dir: str, min_jobs: int = 3) -> DataFrame:
    """Stretches of at least ``min_jobs`` jobs in which a site finished none, with their cost and the time of recovery.

    A stretch is known by the number of jobs that its site finished before it. That number comes from hourly
    totals and the order within an hour, so no task needs all jobs of a site.
    """
    jobs = _with_durations(_current(spark, data_dir, "computingsite", "jobstatus", "task_id", "corecount", *_DURATION_INPUTS))
    failed, finished = F.col("jobstatus") == "failed", F.col("jobstatus") == "finished"
    jobs = jobs.where(failed | finished).withColumn("ended", F.date_trunc("second", parse_text_time("endtime"))).where(
        "ended IS NOT NULL").withColumn("hour", F.date_trunc("hour", "ended"))
    earlier = Window.partitionBy("site").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    hours = jobs.groupBy(F.col("computingsite").alias("site"), F.col("hour").alias("at")).agg(F.count_if(finished).alias("n")).select(
        "site", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("computingsite", "hour").orderBy("ended", "job_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = jobs.withColumn("within", F.coalesce(F.count_if(finished).over(inside), F.lit(0))).join(
        hours, F.col("computingsite").eqNullSafe(F.col("site")) & (F.col("hour") == F.col("at"))).withColumn(
        "run", F.col("before") + F.col("within"))
    cost = F.col("wall_time").cast("bigint") * F.coalesce("corecount", F.lit(1))
    per_task = runs.groupBy("computingsite", "run", "task_id").agg(
        F.count_if(failed).alias("n"), F.min(F.when(failed, F.struct("ended", "job_id"))).alias("first"),
        F.max(F.when(failed, F.col("ended"))).alias("last"), F.min(F.when(finished, F.col("ended"))).alias("recovered"),
        F.sum(F.when(failed, cost)).alias("cost"))
    return per_task.groupBy("computingsite", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last_failure"), F.min("recovered").alias("recovered_at"),
        F.sum("n").alias("n_jobs"), F.count_if((F.col("n") > 0) & F.col("task_id").isNotNull()).alias("n_tasks"),
        F.sum("cost").alias("lost_core_seconds")).where(F.col("n_jobs") >= F.greatest(F.lit(min_jobs), F.lit(1))).select(
        "computingsite", F.col("first.job_id").alias("first_job_id"), F.col("first.ended").alias("first_failure"),
        "last_failure", "recovered_at", "n_jobs", "n_tasks", "lost_core_seconds")


def site_speed_on_same_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: wall time of its finished jobs against the mean of the same tasks at all sites."""
    jobs = _with_durations(_current(spark, data_dir, "computingsite", "jobstatus", "task_id", *_DURATION_INPUTS))
    jobs = jobs.where((F.col("jobstatus") == "finished") & F.col("task_id").isNotNull() & (F.col("wall_time") > 0))
    parts = jobs.groupBy("task_id", "computingsite").agg(F.count(F.lit(1)).alias("n"), F.sum("wall_time").alias("wall"))
    task = Window.partitionBy("task_id")
    expected = F.col("n") * F.sum("wall").over(task) / F.sum("n").over(task)
    return parts.withColumn("expected", expected).groupBy("computingsite").agg(
        F.sum("n").alias("n_jobs"), F.count(F.lit(1)).alias("n_tasks"), F.sum("wall").alias("wall_time"),
        F.sum("expected").alias("expected_wall_time")).withColumn("slowness", F.col("wall_time") / F.col("expected_wall_time"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the jobs above on the same tables.

_SQL_ERRORS = " UNION ALL ".join(
    f"SELECT job_id, '{s}' AS source, {s}errorcode AS code FROM curd WHERE jobstatus = 'failed' AND {s}errorcode <> 0"
    for s in ERROR_SOURCES)

RETRY_SUCCESS_BY_ERROR_SQL = f"""
WITH {_SQL_CURRENT},
coded AS ({_SQL_ERRORS}),
errors AS (SELECT * FROM coded UNION ALL
           SELECT job_id, 'none', 0 FROM curd WHERE jobstatus = 'failed' AND job_id NOT IN (SELECT job_id FROM coded)),
r AS (SELECT DISTINCT old_job_id, new_job_id FROM job_retry_links WHERE relation_type = 'retry' AND new_job_id > old_job_id),
paid AS (SELECT source, code, SUM(wall_time) AS wall FROM (
           SELECT DISTINCT source, code, new_job_id FROM errors e JOIN r ON r.old_job_id = e.job_id) d
         JOIN curd ON curd.job_id = d.new_job_id GROUP BY ALL)
SELECT e.source, e.code, COUNT(DISTINCT e.job_id) AS n_failed, COUNT(DISTINCT r.old_job_id) AS n_retried,
  COUNT(DISTINCT e.job_id) FILTER (WHERE c.jobstatus = 'finished') AS n_recovered,
  COUNT(DISTINCT e.job_id) FILTER (WHERE c.jobstatus = 'finished') / NULLIF(COUNT(DISTINCT r.old_job_id), 0) AS recovery_rate,
  COALESCE(ANY_VALUE(p.wall), 0) AS retry_wall_time
FROM errors e LEFT JOIN r ON r.old_job_id = e.job_id LEFT JOIN curd c ON c.job_id = r.new_job_id
LEFT JOIN paid p ON p.source = e.source AND p.code = e.code
GROUP BY e.source, e.code
"""

SITE_OUTAGES_SQL = f"""
WITH {_SQL_CURRENT},
j AS (SELECT *, date_trunc('second', {_ts('endtime')}) AS ended FROM curd
      WHERE jobstatus IN ('finished', 'failed') AND {_ts('endtime')} IS NOT NULL),
o AS (SELECT *, COUNT(*) FILTER (WHERE jobstatus = 'finished') OVER (PARTITION BY computingsite ORDER BY ended, job_id) AS run FROM j),
f AS (SELECT computingsite, run, arg_min(job_id, (ended, job_id)) AS first_job_id, MIN(ended) AS first_failure,
             MAX(ended) AS last_failure, COUNT(*) AS n_jobs, COUNT(DISTINCT task_id) AS n_tasks,
             SUM(wall_time * COALESCE(corecount, 1)) AS lost_core_seconds
      FROM o WHERE jobstatus = 'failed' GROUP BY computingsite, run HAVING COUNT(*) >= 3)
SELECT f.computingsite, first_job_id, first_failure, last_failure, o.ended AS recovered_at, n_jobs, n_tasks, lost_core_seconds
FROM f LEFT JOIN o ON o.computingsite IS NOT DISTINCT FROM f.computingsite AND o.run = f.run + 1 AND o.jobstatus = 'finished'
"""

SITE_SPEED_ON_SAME_TASKS_SQL = f"""
WITH {_SQL_CURRENT},
j AS (SELECT *, AVG(wall_time) OVER (PARTITION BY task_id) AS expected FROM curd
      WHERE jobstatus = 'finished' AND task_id IS NOT NULL AND wall_time > 0)
SELECT computingsite, COUNT(*) AS n_jobs, COUNT(DISTINCT task_id) AS n_tasks, SUM(wall_time) AS wall_time,
  SUM(expected) AS expected_wall_time, SUM(wall_time) / SUM(expected) AS slowness
FROM j GROUP BY computingsite
"""
