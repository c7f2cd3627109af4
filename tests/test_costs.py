"""Costs of failures, retries, outages and slow sites: against reference SQL and cases worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from gridledger.plans import costs, lineage
from gridledger.schemas import schema_of
from gridledger.sources.tables import load
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("name", ["retry_success_by_error", "site_outages", "site_speed_on_same_tasks"])
@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_job_matches_sql(spark, data_root, table_set, name):
    folder = f"{data_root}/{table_set}"
    assert_matches_sql(getattr(costs, name)(spark, folder), folder, getattr(costs, name.upper() + "_SQL"))


def _write_jobs(spark, folder, rows):
    """Made-up jobs ``(id, site, status, start, end)`` of one day as an extract table; tasks are numbered by hundreds of ids."""
    have = spark.createDataFrame(rows, "job_id bigint, computingsite string, jobstatus string, starttime string, endtime string")
    have = have.select("job_id", "computingsite", "jobstatus", *[F.concat(F.lit("2024-03-01 "), F.col(c)).alias(c) for c in ("starttime", "endtime")],
                       (F.col("job_id") / 100).cast("bigint").alias("task_id"), F.lit(10).cast("bigint").alias("cpuconsumptiontime"))
    known = set(have.columns)
    full = have.select(*[F.col(f.name) if f.name in known else
                         F.lit("2024-03-01 00:00:00" if f.name in ("creationtime", "statechangetime", "modificationtime") else None)
                         .cast(f.dataType).alias(f.name) for f in schema_of("archived_jobs").fields])
    full.write.parquet(os.path.join(folder, "archived_jobs.parquet"))


def test_outages_by_hand(spark, scratch):
    _write_jobs(spark, scratch, [
        (101, "A", "finished", "01:00:00", "01:30:00"), (102, "A", "failed", "01:00:00", "01:59:00"),
        (103, "A", "failed", "02:00:00", "02:00:10"), (201, "A", "failed", "02:00:00", "05:00:00.9"),
        (202, "A", "finished", "04:00:00", "05:00:01"), (203, "A", "failed", "05:00:00", "06:00:00"),
        (301, None, "failed", "01:00:00", "01:00:01"), (302, None, "failed", "01:00:00", "01:00:01"), (303, None, "closed", "01:00:00", "01:00:01")])
    got = {r.first_job_id: r for r in costs.site_outages(spark, scratch).collect()}
    assert list(got) == [102]
    r = got[102]
    assert (r.n_jobs, r.n_tasks, r.lost_core_seconds) == (3, 2, 3540 + 10 + 10800)
    assert (r.recovered_at - r.first_failure).total_seconds() == 3 * 3600 + 61
    singles = costs.site_outages(spark, scratch, min_jobs=1).collect()
    assert sorted((r.first_job_id, r.n_jobs, r.recovered_at is None) for r in singles) == [(102, 3, False), (203, 1, True), (301, 2, True)]


def test_slowness_by_hand(spark, scratch):
    _write_jobs(spark, scratch, [(101, "A", "finished", "01:00:00", "01:01:40"), (102, "B", "finished", "01:00:00", "01:05:00"),
                                 (201, "C", "finished", "01:00:00", "02:00:00"), (202, "C", "failed", "01:00:00", "09:00:00")])
    assert {r.computingsite: r.slowness for r in costs.site_speed_on_same_tasks(spark, scratch).collect()} == {"A": 0.5, "B": 1.5, "C": 1.0}


def test_chain_totals_add_up(spark, sf001):
    got = {r.root_task_id: r for r in costs.production_chain_totals(spark, sf001).collect()}
    roots = {r.task_id: (r.root_task_id, r.depth) for r in lineage.task_lineage(spark, sf001).collect()}
    assert sum(r.n_tasks for r in got.values()) == len(roots) == load(spark, sf001, "task_snapshots").select("task_id").distinct().count()
    jobs = costs._current(spark, sf001, "task_id", "jobstatus", "hs06sec", "outputfilebytes").collect()
    want = {root: [0, 0, 0, 0, 0] for root, _ in roots.values()}
    for j in jobs:
        if j.task_id in roots:
            sums = want[roots[j.task_id][0]]
            failed, work = j.jobstatus == "failed", j.hs06sec or 0
            for i, v in enumerate((1, failed, work, work * failed, (j.outputfilebytes or 0) * (j.jobstatus == "finished"))):
                sums[i] += v
    assert {k: [r.n_jobs, r.n_failed, r.hs06sec, r.failed_hs06sec, r.output_bytes] for k, r in got.items()} == want
    assert all(r.max_depth == max(d for root, d in roots.values() if root == k) for k, r in got.items())
