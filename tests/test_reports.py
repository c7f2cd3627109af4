import pytest

from gridledger.plans import reports
from tests.helpers import assert_matches_sql

WITH_SQL = ["io_volume_by_site_day", "failure_rate_by_release", "events_per_task_day", "memory_over_request",
            "cpu_eff_by_transformation", "site_daily_job_stats", "task_job_rollup", "top_pilot_errors_per_site",
            "wasted_walltime_from_retries", "queue_time_by_site_hour", "user_daily_usage",
            "gshare_hourly_busy_cores", "site_state_dwell"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(reports, name)(spark, odd), odd, getattr(reports, name.upper() + "_SQL"), tol=1e-9)


@pytest.mark.parametrize("name", ["site_daily_job_stats", "gshare_hourly_busy_cores"])
def test_report_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(reports, name)(spark, sf001), sf001, getattr(reports, name.upper() + "_SQL"), tol=1e-9)
