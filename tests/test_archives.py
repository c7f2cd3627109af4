"""Archive jobs: upserts, patches, enrichment laws and partition isolation."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridledger.operators import lifecycle as lc
from gridledger.plans import job_archive as ja
from gridledger.plans import status
from gridledger.plans import task_archive as ta
from gridledger.sinks.archive import read_archive
from gridledger.sources.tables import load
from tests.helpers import assert_same_rows, duck


def _archive(spark, path):
    return read_archive(spark, path, ja.job_archive_schema(spark))


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                out[os.path.join(root, n)] = os.path.getmtime(os.path.join(root, n))
    return out


def test_hourly_runs_equal_backfill_and_rerun_changes_nothing(spark, sf001, scratch):
    jobs = load(spark, sf001, "archived_jobs")
    start = datetime(2024, 3, 1)
    hourly = os.path.join(scratch, "hourly")
    for h in range(6):
        ja.ingest_jobs(spark, jobs, hourly, start + timedelta(hours=h), start + timedelta(hours=h + 1))
    once = os.path.join(scratch, "once")
    ja.ingest_jobs(spark, jobs, once, start, start + timedelta(hours=6))
    cols = ["ind", "job_id", "modificationtime", "statechangetime", "wall_time", "cpu_eff", "dbData"]
    a = _archive(spark, hourly).select(*cols).toPandas()
    assert len(a) > 0
    assert_same_rows(a, _archive(spark, once).select(*cols).toPandas())
    ja.ingest_jobs(spark, jobs, hourly, start + timedelta(hours=2), start + timedelta(hours=3))
    assert_same_rows(_archive(spark, hourly).select(*cols).toPandas(), a)


def test_backfill_rewrites_only_its_partitions(spark, sf001, scratch):
    jobs = load(spark, sf001, "archived_jobs")
    path = os.path.join(scratch, "a")
    ja.backfill_jobs(spark, jobs, path, datetime(2024, 3, 1), datetime(2024, 3, 4))
    before = _files(path)
    ja.backfill_jobs(spark, jobs, path, datetime(2024, 3, 3), datetime(2024, 3, 4))
    after = _files(path)
    untouched = {f: t for f, t in before.items() if "ind=2024-03-03" not in f}
    assert all(after.get(f) == t for f, t in untouched.items())
    assert {r.ind for r in _archive(spark, path).select("ind").distinct().collect()} == {
        "2024-03-01", "2024-03-02", "2024-03-03"}


def test_archive_rows_keep_full_record_and_latest_version(spark, odd):
    rows = ja.archive_rows(load(spark, odd, "archived_jobs"))
    assert len(rows.columns) == 118
    assert rows.groupBy("ind", "job_id").count().where("count > 1").count() == 0
    expected = duck(odd, """
        SELECT count(*) AS n FROM (SELECT DISTINCT strftime(CAST(statechangetime AS TIMESTAMP), '%Y-%m-%d'), job_id
        FROM archived_jobs)""")
    assert rows.count() == expected["n"][0]


def test_status_daily_equals_one_pass_and_leaves_other_columns(spark, sf0001):
    out = ja.enrich_status_daily(spark, sf0001).drop("ind")
    ref = status.job_status_summary(spark, sf0001).join(out.select("job_id"), "job_id", "left_semi")
    assert out.count() == ref.count() > 0
    assert_same_rows(out.toPandas(), ref.toPandas(), tol=1e-9)


def test_merge_laws(spark, sf001):
    one = status.job_status_summary(spark, sf001).toPandas()
    for cut in ("2024-03-05", "2024-03-14 12:00:00"):
        assert_same_rows(status.merge_status_summaries(spark, sf001, cut=cut).toPandas(), one, tol=1e-9)
        assert_same_rows(status.merge_overlapping_summaries(spark, sf001, cut=cut).toPandas(), one, tol=1e-9)


def test_merge_without_gap_loses_exactly_the_gap(spark, sf001):
    cut = "2024-03-10"
    gaps = status.boundary_gaps(spark, sf001, cut=cut)
    merged = status.merge_status_summaries_no_gap(spark, sf001, cut=cut)
    one = status.job_status_summary(spark, sf001)
    rows = (gaps.where(F.col("state") == "running").join(merged.select("job_id", F.col("js_running").alias("m")), "job_id")
                .join(one.select("job_id", F.col("js_running").alias("o")), "job_id").collect())
    assert rows
    for r in rows:
        assert (r.m or 0.0) == pytest.approx(r.o - r.gap_seconds, abs=1e-6)


def test_retry_children_golden(spark, scratch):
    # Made-up archive rows and links: parent 10 failed, 20 finished, 30 without status.
    jobs = spark.createDataFrame(
        [(10, "failed"), (20, "finished"), (30, None)], "job_id bigint, jobstatus string").selectExpr(
        "job_id", "jobstatus", "'2024-03-01 10:00:00.0' AS statechangetime", "'2024-03-01 10:00:00.0' AS modificationtime")
    schema = ja.job_archive_schema(spark)
    from gridledger.sinks.archive import align
    path = os.path.join(scratch, "golden")
    align(jobs.withColumn("ind", F.lit("2024-03-01")).withColumn("statechangetime", F.col("statechangetime").cast("timestamp"))
          .withColumn("modificationtime", F.col("modificationtime").cast("timestamp")), schema) \
        .write.partitionBy("ind").parquet(path)
    links = spark.createDataFrame(
        [(10, 12, "retry"), (10, 11, "retry"), (10, 13, "merge"), (20, 21, "retry"), (30, 31, "retry"),
         (30, 31, "retry"), (40, 41, "retry")], "old_job_id bigint, new_job_id bigint, relation_type string"
    ).withColumn("ins_utc_tstamp", F.lit("2024-03-02 01:00:00").cast("timestamp"))
    stats = ja.enrich_retries(spark, links, path, datetime(2024, 3, 2), datetime(2024, 3, 3))
    got = {r.job_id: r.child_ids for r in _archive(spark, path).collect()}
    assert got == {10: [11, 12], 20: None, 30: [31, 31]}
    assert stats["parents_unmatched"] == 1


def test_task_hourly_runs_equal_backfill(spark, sf001, scratch):
    tasks = load(spark, sf001, "task_snapshots")
    lo = tasks.agg(F.min("modificationtime")).first()[0] // 3_600_000 * 3_600_000
    hourly, once = os.path.join(scratch, "h"), os.path.join(scratch, "o")
    for h in range(0, 48):
        start = lo + h * 3_600_000
        if tasks.where(F.col("modificationtime").between(start, start + 3_599_999)).limit(1).count():
            ta.ingest_tasks(spark, tasks, hourly, start, start + 3_600_000)
    ta.ingest_tasks(spark, tasks, once, lo, lo + 48 * 3_600_000)
    schema = ta.task_archive_schema(spark)
    a = read_archive(spark, hourly, schema).select("ind", "task_id", "modificationtime", "status").toPandas()
    assert len(a) > 0
    assert_same_rows(a, read_archive(spark, once, schema).select("ind", "task_id", "modificationtime", "status").toPandas())


def test_format_enrichment_excludes_since_and_keeps_other_fields(spark, sf001):
    out = ta.enriched_task_archive(spark, sf001)
    expected = duck(sf001, """
        WITH t AS (SELECT task_id, modificationtime, strftime(make_timestamp(creationdate * 1000), '%Y') AS ind,
                          ROW_NUMBER() OVER (PARTITION BY task_id, strftime(make_timestamp(creationdate * 1000), '%Y')
                                             ORDER BY modificationtime DESC) AS rn FROM task_snapshots)
        SELECT t.ind, t.task_id, make_timestamp(t.modificationtime * 1000) AS modificationtime,
               CASE WHEN f.output_formats IS NOT NULL THEN string_split(f.output_formats, '.') END AS output_formats
        FROM t LEFT JOIN task_output_formats f USING (task_id) WHERE rn = 1""")
    assert_same_rows(out.toPandas(), expected)
