"""Late events and very long jobs: the ledger of days read, repairs, and summaries by time segment."""

import os
from datetime import date

from pyspark.sql import functions as F

from gridledger.operators import lifecycle as lc
from gridledger.plans import status, status_repair
from gridledger.plans.job_archive import build_job_archive, job_archive_schema
from gridledger.schemas import SUMMARY_COLUMNS
from gridledger.session import prepare
from gridledger.sinks.archive import read_archive, upsert
from gridledger.sources.tables import load
from tests.helpers import assert_matches_sql, assert_same_rows


def test_repair_matches_sql(spark, odd):
    assert_matches_sql(status_repair.repair_status_archive(spark, odd), odd, status_repair.REPAIR_STATUS_ARCHIVE_SQL)


def test_repairs_touch_only_grown_days_and_end_as_if_nothing_was_late(spark, sf0001, scratch):
    archive, _ = build_job_archive(spark, sf0001)
    log, ledger = load(spark, sf0001, "job_status_log"), os.path.join(scratch, "ledger")
    events = lc.status_events(log)
    held_back = (F.to_date("event_time") == date(2024, 3, 5)) & (F.col("job_id") % 2 == 0)
    status_repair.read_days(spark, events.where(~held_back), archive, ledger)
    done = status_repair.repair_days(spark, log, archive, ledger)
    assert done["days"] == [date(2024, 3, 5)] and done["rows"] > 0
    assert status_repair.repair_days(spark, log, archive, ledger) == {"days": [], "rows": 0}
    stored = read_archive(spark, archive, job_archive_schema(spark), columns=["job_id", *SUMMARY_COLUMNS]).where("js_start IS NOT NULL")
    whole = lc.status_summary(events).join(stored.select("job_id"), "job_id", "left_semi")
    assert_same_rows(stored.toPandas(), whole.toPandas())


def test_summaries_sort_the_events_once(spark):
    log = spark.range(100).selectExpr("id % 9 AS job_id", "'running' AS jobstatus", "'SITE_A' AS computingsite",
                                      "timestamp_seconds(1709251200 + id) AS event_time")
    prepare(spark)
    text = lc.status_summary(log)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in text and text.count("Sort [") == 1, text


def test_segments_match_sql(spark, odd):
    assert_matches_sql(status.segmented_status_summary(spark, odd), odd, status.SEGMENTED_STATUS_SUMMARY_SQL)


def test_one_long_job_is_spread_over_tasks(spark):
    states = F.element_at(F.array(*[F.lit(s) for s in ("running", "holding", "lost", "sent")]), (F.col("id") % 4 + 1).cast("int"))
    events = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("job_id"), states.alias("jobstatus"),
        F.timestamp_micros(F.lit(1_709_251_200_000_000) + F.col("id") * 400_000_123).alias("event_time"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        parts = lc.segment_summaries(events).where("job_id = 1").select("segment", F.spark_partition_id().alias("task")).collect()
        assert len(parts) == 28 and len({r.task for r in parts}) > 4
    finally:
        for k in settings:
            spark.conf.set(k, "true")
    assert_same_rows(lc.segmented_summary(events).toPandas(), lc.status_summary(events).toPandas())
    assert_same_rows(lc.segmented_summary(events, "1 hour").toPandas(), lc.status_summary(events).toPandas())


def test_lookups_skip_row_groups_that_lack_the_keys(spark, scratch):
    from gridledger.operators.enrich import scan_keys, slice_stats
    schema = spark.createDataFrame([], "id bigint, note string, ind string").schema
    rows = spark.range(40_000).select("id", F.lit("x").alias("note"), F.concat(F.lit("day-"), F.col("id") % 20).alias("ind"))
    path = os.path.join(scratch, "a")
    upsert(spark, path, rows, "id", [], schema)
    spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", "256")
    batch = spark.createDataFrame([(20_003,), (39_983,), (23,), (99_999,)], "id bigint")
    found = scan_keys(read_archive(spark, path, schema), batch, "id", slice_stats(batch, "id"))
    plan = found._jdf.queryExecution().executedPlan()
    assert sorted(r.id for r in spark.createDataFrame(found.collect(), schema).collect()) == [23, 20_003, 39_983]
    jdf = found._jdf
    jdf.collectToPython()
    read = jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    # The keys lie in one of 20 partitions, all of which span them; a few false positives are allowed.
    assert 0 < read <= 8_000, plan


def test_one_day_of_an_ordered_log_is_read_alone(spark):
    from gridledger.plans.job_archive import log_in_time_order
    from gridledger.sources.tables import extract_status_log
    # Made-up events of 40 days, in no order of time.
    log = spark.range(4000).selectExpr(
        "id AS job_id", "'running' AS jobstatus", "'SITE_A' AS computingsite",
        "date_format(timestamp_seconds(1709251200 + (id * 7919) % 4000 * 864), 'yyyy-MM-dd HH:mm:ss.SSSSSS') AS modiftime_extended")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = log_in_time_order(spark, log)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    day = extract_status_log(ordered, date(2024, 3, 10), date(2024, 3, 11), closed="left")
    jdf = day._jdf
    jdf.collectToPython()
    read = jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert day.count() == 100 and ordered.count() == 4000 and read <= 2000
