from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridledger.operators import lifecycle as lc
from gridledger.plans import status
from tests.helpers import assert_matches_sql

LOG_COLUMNS = "job_id bigint, modificationtime string, jobstatus string, prodsourcelabel string, cloud string, computingsite string, modiftime_extended string"


def _log(spark, rows):
    full = [(j, t, s, "managed", "EQ", "SITE_A", t) for j, s, t in rows]
    return spark.createDataFrame(full, LOG_COLUMNS)


# Four jobs worked out by hand: durations, paths and the tie between equal times.
GOLDEN = [
    (1, "defined", "2018-03-02 23:00:00"), (1, "activated", "2018-03-02 23:00:10.5"),
    (1, "running", "2018-03-02 23:10:00"), (1, "holding", "2018-03-03 01:10:00"),
    (1, "finished", "2018-03-03 01:10:30"),
    (2, "pending", "2018-03-02 10:00:00"),
    (3, "running", "2018-03-02 10:00:00"), (3, "running", "2018-03-02 10:01:00"),
    (3, "holding", "2018-03-02 10:02:00"), (3, "running", "2018-03-02 10:02:30"),
    (3, "failed", "2018-03-02 10:03:00"),
    (4, "starting", "2018-03-02 10:00:00"), (4, "sent", "2018-03-02 10:00:00"),
    (4, "running", "2018-03-02 10:00:05"),
]


def test_golden_summaries(spark):
    out = {r.job_id: r for r in lc.status_summary(lc.status_events(_log(spark, GOLDEN))).collect()}
    assert out[1].js_path == "darhf"
    assert out[1].js_defined == pytest.approx(10.5) and out[1].js_activated == pytest.approx(589.5)
    assert out[1].js_running == pytest.approx(7200) and out[1].js_holding == pytest.approx(30)
    assert out[1].js_finished is None and out[1].js_start == "defined" and out[1].js_end == "finished"
    assert out[2].js_path == "p" and all(getattr(out[2], c) is None for c in lc.DURATION_COLUMNS) if hasattr(lc, "DURATION_COLUMNS") else True
    assert out[3].js_path == "rrhrx" and out[3].js_running == pytest.approx(150) and out[3].js_holding == pytest.approx(30)
    assert out[4].js_path == "esr" and out[4].js_starting == pytest.approx(5) and out[4].js_sent is None


def test_untracked_state_and_bad_time(spark):
    rows = [(7, "defined", "2018-03-02 10:00:00"), (7, "throttled", "2018-03-02 10:00:10"),
            (7, "running", "2018-03-02 10:01:10"), (7, "finished", "not a time"), (7, "finished", None)]
    out = lc.status_summary(lc.status_events(_log(spark, rows))).collect()[0]
    assert out.js_path == "d?r" and out.js_defined == pytest.approx(10) and out.js_running is None
    assert out.js_end == "running"


def test_summary_matches_sql(spark, sf001):
    assert_matches_sql(status.job_status_summary(spark, sf001), sf001, status.JOB_STATUS_SUMMARY_SQL, tol=1e-9)


def test_summary_on_odd_rows(spark, odd):
    assert_matches_sql(status.job_status_summary(spark, odd), odd, status.JOB_STATUS_SUMMARY_SQL, tol=1e-9)


@pytest.mark.parametrize("name", ["state_durations", "state_path", "state_endpoints", "state_intervals",
                                  "state_transition_counts", "rare_state_paths", "status_log_daily_quality",
                                  "ordered_history", "boundary_gaps", "merge_status_summaries_no_gap",
                                  "merge_status_summaries", "merge_overlapping_summaries", "stuck_jobs_at_cutoff",
                                  "hourly_state_occupancy", "settled_window_rows"])
def test_status_jobs_match_sql(spark, odd, name):
    sql = getattr(status, name.upper() + "_SQL")
    assert_matches_sql(getattr(status, name)(spark, odd), odd, sql, tol=1e-9)


def test_durations_sum_to_span(spark, sf001):
    s = status.job_status_summary(spark, sf001)
    ev = lc.status_events(spark.read.parquet(f"{sf001}/job_status_log.parquet"))
    untracked = (lc.state_intervals(ev).where(~F.col("jobstatus").isin(list(lc.STATE_CODES)))
                 .groupBy("job_id").agg(F.sum("interval_us").alias("u")))
    total = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in [f"js_{x}" for x in lc.STATE_CODES])
    span = (F.unix_micros("js_last_state_time") - F.unix_micros("js_first_state_time")) / 1e6
    bad = (s.join(untracked, "job_id", "left")
             .where(F.abs(total - (span - F.coalesce(F.col("u"), F.lit(0)) / 1e6)) > 1e-6).count())
    assert bad == 0


def test_summary_plan_has_one_exchange_and_no_python(spark, sf001):
    plan = status.job_status_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan
