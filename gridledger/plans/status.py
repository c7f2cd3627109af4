"""Jobs over the status log: per-job summaries, paths, intervals, merges and log analytics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.states import state_code
from gridledger.functions.times import parse_text_time
from gridledger.operators import lifecycle as lc
from gridledger.plans.params import midpoint_day, time_bounds
from gridledger.schemas import FINAL_JOB_STATES, STATE_CODES, TRACKED_STATES
from gridledger.sources.tables import extract_status_log, load, ts_lit


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.status_events(load(spark, data_dir, "job_status_log"))


def job_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: seconds in each of the 15 states, the state path and first/last state and time."""
    return lc.status_summary(events_of(spark, data_dir))


def segmented_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary, for logs in which one job holds much of the events: each day of a job is
    summarised apart, so that no task needs all events of one job."""
    return lc.segmented_summary(events_of(spark, data_dir))


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and tracked state: total seconds there (repeat visits add up) and visits."""
    return lc.state_durations(events_of(spark, data_dir))


def state_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: one letter per event in order, and the number of events."""
    return lc.state_path(events_of(spark, data_dir))


def state_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: first and last state as written and the first and last event times."""
    return lc.state_endpoints(events_of(spark, data_dir))


def state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the job's next event time and the seconds until it."""
    return lc.state_intervals(events_of(spark, data_dir)).select(
        "job_id", "event_time", "jobstatus", "next_time", "seconds")


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: its events as one list of (ts, state) in time order."""
    return lc.ordered_history(events_of(spark, data_dir))


def _cut(events: DataFrame, cut):
    return cut if cut is not None else midpoint_day(events, "event_time")


def merge_status_summaries(spark: SparkSession, data_dir: str, cut=None, credit_gap: bool = True
                           ) -> DataFrame:
    """Summaries of the log before and from ``cut`` merged per job, crediting the gap.

    ``cut`` defaults to the start of the day in the middle of the log's time range. The
    result equals the one-pass summary for any cut.
    """
    events = events_of(spark, data_dir)
    c = ts_lit(_cut(events, cut))
    old = lc.status_summary(lc.slice_events(events, end=c))
    new = lc.status_summary(lc.slice_events(events, start=c))
    return lc.merge_summaries(old, new, credit_gap=credit_gap)


def merge_status_summaries_no_gap(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """The same two-slice merge with the time between the slices credited to no state."""
    return merge_status_summaries(spark, data_dir, cut=cut, credit_gap=False)


def boundary_gaps(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """For jobs with events on both sides of ``cut``: last state before it and the gap in seconds."""
    events = events_of(spark, data_dir)
    return lc.boundary_gaps(events, ts_lit(_cut(events, cut)))


def merge_overlapping_summaries(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Summaries of two slices sharing one boundary event, merged so that event counts once."""
    events = events_of(spark, data_dir)
    return lc.merge_overlapping_summaries(lc.overlapping_parts(events, ts_lit(_cut(events, cut))))


def hourly_state_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each UTC hour of the log's range: jobs per computing site in each non-final state.

    An event holds its state for the hours in ``[event_time, next_time)``; a job's last
    event holds it until the end of the range. Each event adds a job at its first hour mark
    and takes it away after its last one; a running total of these changes gives the counts,
    so the work does not grow with the time that jobs stay in a state.
    """
    events = events_of(spark, data_dir)
    lo, hi = time_bounds(events, "event_time")
    if lo is None:
        return spark.createDataFrame([], "hour timestamp, computingsite string, state string, jobs bigint")
    last_hour = ts_lit(hi.replace(minute=0, second=0, microsecond=0))
    iv = lc.state_intervals(events).where(~F.col("jobstatus").isin(FINAL_JOB_STATES))
    first_mark = F.date_trunc("hour", F.col("event_time"))
    first_mark = F.when(first_mark == F.col("event_time"), first_mark).otherwise(
        first_mark + F.expr("INTERVAL 1 HOUR"))
    nxt_floor = F.date_trunc("hour", F.col("next_time"))
    last_mark = F.when(F.col("next_time").isNull(), last_hour).otherwise(
        F.when(nxt_floor == F.col("next_time"), nxt_floor - F.expr("INTERVAL 1 HOUR")).otherwise(nxt_floor))
    last_mark = F.least(last_mark, last_hour)
    hour = F.expr("INTERVAL 1 HOUR")
    spans = (iv.select("computingsite", F.col("jobstatus").alias("state"), first_mark.alias("h0"), last_mark.alias("h1"))
               .where(F.col("h0") <= F.col("h1")))
    ends = F.array(F.struct(F.col("h0").alias("hour"), F.lit(1).alias("change")),
                   F.struct((F.col("h1") + hour).alias("hour"), F.lit(-1).alias("change")))
    changes = (spans.select("computingsite", "state", F.inline(ends)).groupBy("computingsite", "state", "hour")
                    .agg(F.sum("change").alias("change")))
    w = Window.partitionBy("computingsite", "state").orderBy("hour")
    levels = changes.select("computingsite", "state", "hour", F.sum("change").over(w).alias("jobs"),
                            F.lead("hour").over(w).alias("until")).where(F.col("jobs") > 0)
    return levels.select(F.explode(F.sequence("hour", F.col("until") - hour, hour)).alias("hour"), "computingsite",
                         "state", "jobs")


def rare_state_paths(spark: SparkSession, data_dir: str, threshold: float = 0.001) -> DataFrame:
    """How many jobs follow each state path; paths under ``threshold`` of all jobs are rare."""
    paths = lc.state_path(events_of(spark, data_dir))
    counts = paths.groupBy("js_path").agg(F.count(F.lit(1)).alias("n_jobs"), F.min("job_id").alias("example_job_id"))
    total = counts.select(F.sum("n_jobs")).scalar()
    share = F.col("n_jobs") / total
    return counts.select("js_path", "n_jobs", share.alias("share"), (share < F.lit(threshold)).alias("rare"),
                         "example_job_id")


def stuck_jobs_at_cutoff(spark: SparkSession, data_dir: str, cutoff=None, min_hours: float = 24.0
                         ) -> DataFrame:
    """Jobs whose last status before ``cutoff`` is not final and is at least a day old.

    ``cutoff`` defaults to the start of the day in the middle of the log's range.
    """
    events = events_of(spark, data_dir)
    c = ts_lit(_cut(events, cutoff))
    last = (events.where(F.col("event_time") < c).groupBy("job_id")
                  .agg(F.max(F.struct("event_time", "jobstatus", "computingsite")).alias("e")))
    hours = (F.unix_micros(c) - F.unix_micros(F.col("e.event_time"))) / F.lit(3_600_000_000.0)
    return (last.select("job_id", F.col("e.jobstatus").alias("last_state"), F.col("e.event_time").alias("last_time"),
                        hours.alias("hours_in_state"), F.col("e.computingsite").alias("computingsite"))
                .where(~F.col("last_state").isin(FINAL_JOB_STATES) & (F.col("hours_in_state") >= F.lit(min_hours))))


def state_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often jobs move from each state to each next one, and the mean time before the move."""
    events = events_of(spark, data_dir)
    w = Window.partitionBy("job_id").orderBy("event_time", "jobstatus")
    pairs = (events.select("job_id", "event_time", "jobstatus",
                           F.lead("event_time").over(w).alias("next_time"),
                           F.lead("jobstatus").over(w).alias("to_state"))
                   .where(F.col("next_time").isNotNull()))
    micros = F.unix_micros("next_time") - F.unix_micros("event_time")
    return (pairs.groupBy(F.col("jobstatus").alias("from_state"), "to_state")
                 .agg(F.count(F.lit(1)).alias("n"), (F.avg(micros) / F.lit(1_000_000.0)).alias("avg_seconds"),
                      F.countDistinct("job_id").alias("n_jobs")))


def settled_window_rows(spark: SparkSession, data_dir: str, now=None, size: str = "day", lag: int = 3
                        ) -> DataFrame:
    """Status rows of the newest tumbling window that is ``lag`` sizes old, with its bounds.

    ``now`` defaults to the latest event time in the log, as if the job ran right after it.
    """
    from gridledger.plans.windows import settled_bounds, settled_window
    log = load(spark, data_dir, "job_status_log")
    if now is None:
        now = time_bounds(lc.status_events(log), "event_time")[1]
    log = extract_status_log(log, *settled_bounds(now, size, lag), closed="left")
    return settled_window(log, parse_text_time("modiftime_extended"), now, size=size, lag=lag)


def status_log_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, repeated rows, untracked states, missing event times, late rows.

    Identical rows are grouped first (a partially aggregated group-by on all columns), and
    the day totals are summed from those groups.
    """
    log = load(spark, data_dir, "job_status_log")
    cols = log.columns
    groups = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    arrival = parse_text_time("modificationtime")
    event = parse_text_time("modiftime_extended")
    late = (F.unix_micros(arrival) - F.unix_micros(event)) > F.lit(3_600_000_000)
    n = F.col("n")
    return (groups.select(F.to_date(arrival).alias("day"), n,
                          F.when(~F.col("jobstatus").isin(TRACKED_STATES) | F.col("jobstatus").isNull(), n).otherwise(0).alias("u"),
                          F.when(event.isNull(), n).otherwise(0).alias("b"),
                          F.when(late, n).otherwise(0).alias("l"))
                  .groupBy("day")
                  .agg(F.sum("n").alias("rows"), F.sum(n - 1).alias("repeated_rows"),
                       F.sum("u").cast("bigint").alias("untracked_state"), F.sum("b").cast("bigint").alias("bad_event_time"),
                       F.sum("l").cast("bigint").alias("late_rows")))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the jobs above on the same tables.

STATUS_EVENTS_CTE = r"""
ev AS (
  SELECT job_id, jobstatus, computingsite, CAST(modiftime_extended AS TIMESTAMP) AS ts
  FROM job_status_log
  WHERE regexp_full_match(modiftime_extended, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
    AND job_id IS NOT NULL
),
iv AS (
  SELECT *, LEAD(ts) OVER w AS nxt, ROW_NUMBER() OVER w AS rn,
         epoch_us(LEAD(ts) OVER w) - epoch_us(ts) AS us,
         CASE jobstatus {codes} ELSE '?' END AS code
  FROM ev WINDOW w AS (PARTITION BY job_id ORDER BY ts, jobstatus, computingsite NULLS FIRST)
)""".replace("{codes}", " ".join(f"WHEN '{s}' THEN '{c}'" for s, c in STATE_CODES.items()))

_SQL_DURATIONS = ",\n  ".join(
    f"NULLIF(SUM(CASE WHEN jobstatus = '{s}' THEN us END), 0) / 1e6 AS js_{s}" for s in TRACKED_STATES)

JOB_STATUS_SUMMARY_SQL = f"""
WITH {STATUS_EVENTS_CTE}
SELECT job_id,
  arg_min(jobstatus, rn) AS js_start, arg_max(jobstatus, rn) AS js_end,
  string_agg(code, '' ORDER BY rn) AS js_path,
  MIN(ts) AS js_first_state_time, MAX(ts) AS js_last_state_time,
  {_SQL_DURATIONS}
FROM iv GROUP BY job_id
"""

SEGMENTED_STATUS_SUMMARY_SQL = JOB_STATUS_SUMMARY_SQL

STATE_DURATIONS_SQL = f"""
WITH {STATUS_EVENTS_CTE}
SELECT job_id, jobstatus AS state, SUM(us) / 1e6 AS seconds, CAST(COUNT(*) AS INTEGER) AS visits
FROM iv WHERE nxt IS NOT NULL AND jobstatus IN ({", ".join(f"'{s}'" for s in TRACKED_STATES)})
GROUP BY job_id, jobstatus HAVING SUM(us) > 0
"""

STATE_PATH_SQL = f"""
WITH {STATUS_EVENTS_CTE}
SELECT job_id, string_agg(code, '' ORDER BY rn) AS js_path, CAST(COUNT(*) AS INTEGER) AS n_events
FROM iv GROUP BY job_id
"""

STATE_ENDPOINTS_SQL = f"""
WITH {STATUS_EVENTS_CTE}
SELECT job_id, arg_min(jobstatus, rn) AS js_start, arg_max(jobstatus, rn) AS js_end,
  MIN(ts) AS js_first_state_time, MAX(ts) AS js_last_state_time
FROM iv GROUP BY job_id
"""

STATE_INTERVALS_SQL = f"""
WITH {STATUS_EVENTS_CTE}
SELECT job_id, ts AS event_time, jobstatus, nxt AS next_time, us / 1e6 AS seconds FROM iv
"""

STATE_TRANSITION_COUNTS_SQL = f"""
WITH {STATUS_EVENTS_CTE},
pairs AS (SELECT job_id, jobstatus AS from_state, LEAD(jobstatus) OVER (PARTITION BY job_id ORDER BY ts, jobstatus) AS to_state, us FROM iv)
SELECT from_state, to_state, COUNT(*) AS n, AVG(us) / 1e6 AS avg_seconds, COUNT(DISTINCT job_id) AS n_jobs
FROM pairs WHERE us IS NOT NULL GROUP BY from_state, to_state
"""

RARE_STATE_PATHS_SQL = f"""
WITH {STATUS_EVENTS_CTE},
p AS (SELECT job_id, string_agg(code, '' ORDER BY rn) AS js_path FROM iv GROUP BY job_id),
c AS (SELECT js_path, COUNT(*) AS n_jobs, MIN(job_id) AS example_job_id FROM p GROUP BY js_path)
SELECT js_path, n_jobs, n_jobs / SUM(n_jobs) OVER () AS share, n_jobs / SUM(n_jobs) OVER () < 0.001 AS rare,
  example_job_id FROM c
"""

STATUS_LOG_DAILY_QUALITY_SQL = r"""
WITH g AS (
  SELECT job_id, modificationtime, jobstatus, prodsourcelabel, cloud, computingsite, modiftime_extended,
         COUNT(*) AS n FROM job_status_log GROUP BY ALL
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(modificationtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
         THEN CAST(modificationtime AS TIMESTAMP) END AS arr,
    CASE WHEN regexp_full_match(modiftime_extended, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
         THEN CAST(modiftime_extended AS TIMESTAMP) END AS evt
  FROM g
)
SELECT CAST(arr AS DATE) AS day, SUM(n) AS rows, SUM(n - 1) AS repeated_rows,
  SUM(CASE WHEN jobstatus IS NULL OR jobstatus NOT IN ({tracked}) THEN n ELSE 0 END) AS untracked_state,
  SUM(CASE WHEN evt IS NULL THEN n ELSE 0 END) AS bad_event_time,
  SUM(CASE WHEN epoch_us(arr) - epoch_us(evt) > 3600000000 THEN n ELSE 0 END) AS late_rows
FROM t GROUP BY 1
""".replace("{tracked}", ", ".join(f"'{s}'" for s in TRACKED_STATES))

ORDERED_HISTORY_SQL = f"""
WITH {STATUS_EVENTS_CTE}
SELECT job_id, list({{'ts': ts, 'state': jobstatus}} ORDER BY rn) AS history, CAST(COUNT(*) AS INTEGER) AS n_events
FROM iv GROUP BY job_id
"""

# Both merges equal the one-pass summary for any cut.
MERGE_STATUS_SUMMARIES_SQL = JOB_STATUS_SUMMARY_SQL
MERGE_OVERLAPPING_SUMMARIES_SQL = JOB_STATUS_SUMMARY_SQL

# The default cut: start of the day holding the middle of the event-time range.
_SQL_CUT = """cut AS (
  SELECT date_trunc('day', make_timestamp(CAST((epoch_us(MIN(ts)) + epoch_us(MAX(ts))) // 2 AS BIGINT))) AS c FROM ev
)"""

BOUNDARY_GAPS_SQL = f"""
WITH {STATUS_EVENTS_CTE}, {_SQL_CUT},
b AS (SELECT job_id, arg_max(jobstatus, rn) AS state, MAX(ts) AS last_before FROM iv, cut WHERE ts < c GROUP BY job_id),
a AS (SELECT job_id, MIN(ts) AS first_after FROM iv, cut WHERE ts >= c GROUP BY job_id)
SELECT job_id, state, last_before, first_after, (epoch_us(first_after) - epoch_us(last_before)) / 1e6 AS gap_seconds
FROM b JOIN a USING (job_id)
"""

_SQL_NO_GAP_DURATIONS = ",\n  ".join(
    f"NULLIF(COALESCE(SUM(CASE WHEN jobstatus = '{s}' THEN us END), 0)"
    f" - CASE WHEN ANY_VALUE(g.state) = '{s}' THEN COALESCE(ANY_VALUE(g.gap_us), 0) ELSE 0 END, 0) / 1e6 AS js_{s}"
    for s in TRACKED_STATES)

MERGE_STATUS_SUMMARIES_NO_GAP_SQL = f"""
WITH {STATUS_EVENTS_CTE}, {_SQL_CUT},
b AS (SELECT job_id, arg_max(jobstatus, rn) AS state, MAX(ts) AS lb FROM iv, cut WHERE ts < c GROUP BY job_id),
a AS (SELECT job_id, MIN(ts) AS fa FROM iv, cut WHERE ts >= c GROUP BY job_id),
g AS (SELECT job_id, state, epoch_us(fa) - epoch_us(lb) AS gap_us FROM b JOIN a USING (job_id))
SELECT iv.job_id,
  arg_min(jobstatus, rn) AS js_start, arg_max(jobstatus, rn) AS js_end,
  string_agg(code, '' ORDER BY rn) AS js_path,
  MIN(ts) AS js_first_state_time, MAX(ts) AS js_last_state_time,
  {_SQL_NO_GAP_DURATIONS}
FROM iv LEFT JOIN g USING (job_id) GROUP BY iv.job_id
"""

STUCK_JOBS_AT_CUTOFF_SQL = f"""
WITH {STATUS_EVENTS_CTE}, {_SQL_CUT},
l AS (SELECT job_id, arg_max(jobstatus, rn) AS last_state, MAX(ts) AS last_time,
             arg_max_null(computingsite, rn) AS computingsite FROM iv, cut WHERE ts < c GROUP BY job_id)
SELECT job_id, last_state, last_time, (epoch_us(c) - epoch_us(last_time)) / 3.6e9 AS hours_in_state, computingsite
FROM l, cut
WHERE last_state NOT IN ('finished', 'failed', 'cancelled', 'closed') AND epoch_us(c) - epoch_us(last_time) >= 86400000000
"""

HOURLY_STATE_OCCUPANCY_SQL = f"""
WITH {STATUS_EVENTS_CTE},
bounds AS (SELECT date_trunc('hour', MAX(ts)) AS last_hour FROM ev),
m AS (
  SELECT computingsite, jobstatus AS state,
    CASE WHEN date_trunc('hour', ts) = ts THEN ts ELSE date_trunc('hour', ts) + INTERVAL 1 HOUR END AS h0,
    least(last_hour, CASE WHEN nxt IS NULL THEN last_hour
                          WHEN date_trunc('hour', nxt) = nxt THEN nxt - INTERVAL 1 HOUR
                          ELSE date_trunc('hour', nxt) END) AS h1
  FROM iv, bounds WHERE jobstatus NOT IN ('finished', 'failed', 'cancelled', 'closed')
),
x AS (SELECT computingsite, state, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM m WHERE h0 <= h1)
SELECT hour, computingsite, state, COUNT(*) AS jobs FROM x GROUP BY 1, 2, 3
"""

SETTLED_WINDOW_ROWS_SQL = f"""
WITH {STATUS_EVENTS_CTE},
w AS (SELECT date_trunc('day', MAX(ts) - INTERVAL 3 DAY) AS window_end FROM ev)
SELECT l.job_id, l.modificationtime, l.jobstatus, l.prodsourcelabel, l.cloud, l.computingsite, l.modiftime_extended,
  w.window_end - INTERVAL 1 DAY AS window_start, w.window_end
FROM job_status_log l, w
WHERE regexp_full_match(l.modiftime_extended, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?')
  AND CAST(l.modiftime_extended AS TIMESTAMP) >= w.window_end - INTERVAL 1 DAY
  AND CAST(l.modiftime_extended AS TIMESTAMP) < w.window_end
"""
