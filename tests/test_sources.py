import os

from pyspark.sql import functions as F

from gridledger.sources import files
from gridledger.sources.tables import extract_jobs, extract_task_formats, load
from tests.helpers import assert_same_rows


def test_avro_and_csv_round_trips(spark, odd, scratch):
    log = load(spark, odd, "job_status_log")
    files.stage_avro(log, os.path.join(scratch, "avro"))
    back = files.read_avro(spark, os.path.join(scratch, "avro"))
    assert_same_rows(back.toPandas(), log.toPandas())
    files.stage_csv(log, os.path.join(scratch, "csv"))
    back = files.read_csv(spark, os.path.join(scratch, "csv"), log.schema)
    assert back.count() == log.count()
    assert back.where(F.col("jobstatus").isNull()).count() == log.where(F.col("jobstatus").isNull()).count()


def test_extract_window_ends_and_pushdown(spark):
    rows = [(1, "2024-03-01 10:00:00.0"), (2, "2024-03-01 11:00:00.0"), (3, "2024-03-01 10:59:59.9"), (4, None)]
    jobs = spark.createDataFrame(rows, "job_id bigint, statechangetime string")
    both = {r.job_id for r in extract_jobs(jobs, "2024-03-01 10:00:00", "2024-03-01 11:00:00").collect()}
    left = {r.job_id for r in extract_jobs(jobs, "2024-03-01 10:00:00", "2024-03-01 11:00:00", closed="left").collect()}
    assert both == {1, 2, 3} and left == {1, 3}
    fmts = spark.createDataFrame([(1, "AOD", "2024-03-01 10:00:00"), (2, "AOD", "2024-03-01 10:00:01"),
                                  (3, None, "2024-03-02 00:00:00")], "task_id bigint, output_formats string, t string"
                                 ).withColumn("tstamp", F.col("t").cast("timestamp"))
    assert {r.task_id for r in extract_task_formats(fmts, "2024-03-01 10:00:00").collect()} == {2}


def test_filters_reach_the_parquet_scan(spark, sf001):
    jobs = load(spark, sf001, "archived_jobs")
    plan = extract_jobs(jobs, "2024-03-01", "2024-03-02").select("job_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(statechangetime), GreaterThanOrEqual(statechangetime" in plan
    assert "ReadSchema: struct<job_id:bigint,statechangetime:string>" in plan


def test_archive_lookup_prunes_partitions_and_pushes_key_range(spark, sf0001, scratch):
    from gridledger.operators.enrich import key_range
    from gridledger.plans import job_archive as ja
    from gridledger.sinks.archive import read_archive
    archive = os.path.join(scratch, "a")
    ja.backfill_jobs(spark, load(spark, sf0001, "archived_jobs"), archive, "2024-03-01", "2024-03-03")
    stored = read_archive(spark, archive, ja.job_archive_schema(spark), ["2024-03-01"]).select("ind", "job_id", "js_start")
    plan = key_range(stored, "job_id", {"min_key": 10, "max_key": 20})._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ind" in plan or "PartitionFilters: [ind" in plan
    assert "GreaterThanOrEqual(job_id,10)" in plan and "LessThanOrEqual(job_id,20)" in plan
    assert "ReadSchema: struct<job_id:bigint,js_start:string>" in plan
