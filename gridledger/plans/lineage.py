"""Jobs over retry chains and task parent chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators import lineage as ln
from gridledger.operators.current import current_jobs
from gridledger.sources.tables import load


def retry_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every retry job: the original job at the start of its chain, depth and full chain."""
    return ln.retry_lineage(spark, load(spark, data_dir, "job_retry_links"))


def retry_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original job that was retried: attempts, deepest retry and how it ended."""
    chains = ln.retry_lineage(spark, load(spark, data_dir, "job_retry_links"))
    per_root = chains.groupBy("root_job_id").agg(
        (F.count(F.lit(1)) + 1).cast("int").alias("attempts"), F.max("depth").alias("max_depth"),
        F.max_by("job_id", F.struct("depth", "job_id")).alias("last_job_id"))
    jobs = load(spark, data_dir, "archived_jobs").select("job_id", "statechangetime", "modificationtime", "jobstatus")
    status = current_jobs(jobs).select(F.col("job_id").alias("last_job_id"), F.col("jobstatus").alias("last_status"))
    return (per_root.join(status, "last_job_id", "left")
                    .select("root_job_id", "attempts", "max_depth", "last_job_id", "last_status",
                            F.coalesce(F.col("last_status") == "finished", F.lit(False)).alias("succeeded")))


def task_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every task: the root of its parent chain, its distance and whether the root's parent is missing."""
    return ln.task_lineage(spark, load(spark, data_dir, "task_snapshots"))


RETRY_LINEAGE_SQL = """
WITH RECURSIVE e AS (
  SELECT new_job_id AS node, MIN(old_job_id) AS parent FROM (
    SELECT DISTINCT old_job_id, new_job_id FROM job_retry_links
    WHERE relation_type = 'retry' AND new_job_id > old_job_id) GROUP BY new_job_id
), r AS (
  SELECT DISTINCT parent AS node, parent AS root, 0 AS depth, [parent] AS chain FROM e
  WHERE parent NOT IN (SELECT node FROM e)
  UNION ALL
  SELECT e.node, r.root, r.depth + 1, list_append(r.chain, e.node) FROM e JOIN r ON e.parent = r.node
)
SELECT node AS job_id, root AS root_job_id, CAST(depth AS INTEGER) AS depth, chain FROM r WHERE depth > 0
"""


def retry_chain_wall_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original job that was retried: wall and core seconds spent over all its attempts.

    Attempts are the root and every job under it in the retry chains; each contributes the
    wall time of its current archived row (0 when absent), times its cores (null as 1).
    """
    from gridledger.functions.durations import duration_columns
    chains = ln.retry_lineage(spark, load(spark, data_dir, "job_retry_links"))
    attempts = chains.select("job_id", "root_job_id").unionByName(
        chains.select(F.col("root_job_id").alias("job_id"), "root_job_id").distinct())
    jobs = load(spark, data_dir, "archived_jobs").select(
        "job_id", "statechangetime", "modificationtime", "corecount", "creationtime", "starttime", "endtime",
        "cpuconsumptiontime")
    cur = current_jobs(jobs).select("job_id", "corecount", *duration_columns())
    j = attempts.join(cur, "job_id", "left")
    wall = F.coalesce(F.col("wall_time"), F.lit(0)).cast("bigint")
    return j.groupBy("root_job_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.count("wall_time").cast("int").alias("archived_attempts"),
        F.sum(wall).alias("total_wall_time"),
        F.sum(wall * F.coalesce(F.col("corecount"), F.lit(1))).cast("bigint").alias("total_core_seconds"))


def _retry_chain_wall_time_sql() -> str:
    from gridledger.plans.reports import _SQL_CURRENT
    lineage = RETRY_LINEAGE_SQL.strip().removeprefix("WITH RECURSIVE").rsplit("SELECT node AS job_id", 1)[0].rstrip()
    return f"""
WITH RECURSIVE {lineage.strip()}, {_SQL_CURRENT.strip()},
att AS (SELECT node AS job_id, root AS root_job_id FROM r)
SELECT a.root_job_id, CAST(COUNT(*) AS INTEGER) AS attempts, CAST(COUNT(c.job_id) AS INTEGER) AS archived_attempts,
  SUM(COALESCE(c.wall_time, 0)) AS total_wall_time, SUM(COALESCE(c.wall_time, 0) * COALESCE(c.corecount, 1)) AS total_core_seconds
FROM att a LEFT JOIN curd c USING (job_id)
WHERE a.root_job_id IN (SELECT root FROM r WHERE depth > 0)
GROUP BY a.root_job_id
"""


RETRY_CHAIN_WALL_TIME_SQL = _retry_chain_wall_time_sql()
