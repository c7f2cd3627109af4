"""Monitoring jobs against reference SQL, and quantiles against exact ranks."""

import bisect

import pytest
from pyspark.sql import functions as F

from gridledger.operators import lifecycle as lc
from gridledger.plans import monitoring
from gridledger.sources.tables import load
from tests.helpers import assert_matches_sql

CASES = ["status_days_to_repair", "status_disagreements", "job_error_patterns", "site_failure_trend",
         "task_completion_tail", "campaign_totals"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_job_matches_sql(spark, data_root, table_set, name):
    folder = f"{data_root}/{table_set}"
    assert_matches_sql(getattr(monitoring, name)(spark, folder), folder, getattr(monitoring, name.upper() + "_SQL"))


def test_dwell_quantiles_are_near_their_ranks(spark, sf001):
    got = monitoring.site_state_dwell_quantiles(spark, sf001).collect()
    dwell = lc.state_durations(lc.status_events(load(spark, sf001, "job_status_log")))
    sites = monitoring._current(spark, sf001, "computingsite").select("job_id", "computingsite")
    values = {(r.computingsite, r.state): r.v for r in dwell.join(sites, "job_id").groupBy("computingsite", "state")
              .agg(F.sort_array(F.collect_list("seconds")).alias("v")).collect()}
    assert len(got) == len(values) > 0
    for r in got:
        v = values[(r.computingsite, r.state)]
        assert r.n_jobs == len(v)
        for share, found in ((0.5, r.p50), (0.95, r.p95)):
            slack = max(1, 0.01 * len(v))
            assert found in v
            assert bisect.bisect_left(v, found) + 1 - slack <= share * len(v) <= bisect.bisect_right(v, found) + slack
