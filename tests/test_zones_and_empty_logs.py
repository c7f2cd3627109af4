"""Jobs give the same result in any session time zone, and no rows for an empty log."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridledger.plans import job_archive, records, reports, status
from gridledger.schemas import schema_of
from gridledger.sinks.archive import read_archive
from gridledger.sources.tables import load


@pytest.mark.parametrize("job", [records.text_as_epoch_millis, reports.site_daily_job_stats])
def test_results_do_not_depend_on_the_session_zone(spark, sf0001, job):
    expected = sorted(map(str, job(spark, sf0001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(str, job(spark, sf0001).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_log_gives_no_rows(spark, sf0001, scratch):
    spark.createDataFrame([], schema_of("job_status_log")).write.parquet(os.path.join(scratch, "job_status_log.parquet"))
    load(spark, sf0001, "archived_jobs").write.parquet(os.path.join(scratch, "archived_jobs.parquet"))
    for job in (job_archive.backfill_status_range, status.settled_window_rows, status.stuck_jobs_at_cutoff,
                status.boundary_gaps, status.merge_status_summaries, status.merge_status_summaries_no_gap,
                status.merge_overlapping_summaries):
        assert job(spark, scratch).count() == 0


def test_jobs_without_cores_still_count(spark, sf0001, scratch):
    jobs = load(spark, sf0001, "archived_jobs").where("endtime > starttime").limit(1)
    times = {"starttime": F.lit("2024-03-01 10:00:00.0"), "endtime": F.lit("2024-03-01 10:30:00.0"), "gshare": F.lit("g")}
    pair = jobs.withColumns(times | {"job_id": F.lit(1).cast("long"), "corecount": F.lit(0)}).union(
        jobs.withColumns(times | {"job_id": F.lit(2).cast("long"), "corecount": F.lit(4)}))
    pair.write.parquet(os.path.join(scratch, "archived_jobs.parquet"))
    row = reports.gshare_hourly_busy_cores(spark, scratch).first()
    assert (row.busy_cores, row.n_jobs) == (2.0, 2)


def test_only_a_missing_archive_reads_as_empty(spark, scratch):
    schema = schema_of("job_retry_links")
    assert read_archive(spark, os.path.join(scratch, "none"), schema).count() == 0
    spark.range(1).write.parquet(os.path.join(scratch, "there"))
    twice = StructType([StructField("a", LongType()), StructField("a", LongType())])
    with pytest.raises(AnalysisException):
        read_archive(spark, os.path.join(scratch, "there"), twice)


def test_copies_across_partitions_read_few_columns(spark, sf0001):
    plan = job_archive.cross_partition_job_copies(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "jobmetrics" not in plan and "pilottiming" not in plan
