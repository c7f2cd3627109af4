"""Approximate reports against exact values of the same current jobs."""

import pandas as pd
import pytest

from gridledger.plans import reports


def _jobs(spark, folder):
    """The current jobs with parsed times, as a local frame."""
    jobs = reports._current(spark, folder, "computingsite", "creationtime", "starttime", "produsername").toPandas()
    for c in ("creationtime", "starttime", "statechangetime"):
        jobs[c] = pd.to_datetime(jobs[c], errors="coerce")
    return jobs


def _has_rank(values, guess, share):
    """Whether ``guess`` is one of the values and stands where the share of them ends, give or take one."""
    slack = 1 / len(values) + 1e-4
    return (values == guess).any() and (values < guess).mean() - slack <= share <= (values <= guess).mean() + slack


@pytest.fixture()
def jobs(spark, sf0001):
    return _jobs(spark, sf0001)


def test_queue_time_quantiles_have_the_right_ranks(spark, sf0001, jobs):
    jobs["queue"] = (jobs.starttime - jobs.creationtime).dt.total_seconds()
    exact = {site: g.queue for site, g in jobs.dropna(subset=["queue"]).groupby("computingsite")}
    got = [r for r in reports.approx_queue_time_quantiles(spark, sf0001).collect() if r.computingsite is not None]
    assert {r.computingsite: r.n_jobs for r in got} == {site: len(v) for site, v in exact.items()}
    for r in got:
        for guess, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _has_rank(exact[r.computingsite], guess, share)


def test_distinct_users_are_near_the_exact_count(spark, sf0001, jobs):
    exact = jobs.groupby(["computingsite", jobs.statechangetime.dt.date]).agg(
        n=("produsername", "size"), users=("produsername", "nunique"))
    got = [r for r in reports.approx_distinct_users_site_day(spark, sf0001).collect() if r.computingsite and r.day]
    assert len(got) == len(exact) > 0
    for r in got:
        n, users = exact.loc[(r.computingsite, r.day)]
        assert r.n_jobs == n and abs(r.approx_users - users) <= max(0.5, 0.05 * users)


def test_median_efficiency_has_the_right_rank(spark, sf0001):
    jobs = reports._with_durations(reports._current(
        spark, sf0001, "task_id", "jobstatus", "creationtime", "starttime", "endtime", "cpuconsumptiontime")).toPandas()
    done = jobs[(jobs.jobstatus == "finished") & (jobs.wall_time > 0)]
    exact = {task: g.cpu_eff for task, g in done.groupby("task_id")}
    got = [r for r in reports.approx_cpu_eff_median_by_task(spark, sf0001).collect() if r.task_id is not None]
    assert {r.task_id: r.n_jobs for r in got} == {task: len(v) for task, v in exact.items()}
    for r in got:
        known = exact[r.task_id].dropna()
        assert r.median_cpu_eff is None if known.empty else _has_rank(known, r.median_cpu_eff, 0.5)
