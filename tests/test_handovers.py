"""Batches handed over as files: faithful round trips, replaced days, older columns and values that do not fit."""

import json
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from gridledger.plans import handovers, job_archive, task_archive
from gridledger.sinks.archive import read_archive
from gridledger.sources.tables import load
from tests.helpers import assert_same_rows

# Made-up state names that a careless CSV reader would change.
NAMES = ["running", " padded ", "a,b", 'say "hi"', "two\nlines", "carriage\r\nreturn", "back\\slash", 'end\\"', "", "#x", "é"]


def _events(spark, rows):
    return spark.createDataFrame(rows, "job_id bigint, jobstatus string, event_time timestamp")


def test_summaries_come_back_character_by_character(spark, scratch):
    rows = [(i, s, datetime(2024, 3, 1, 10, 0, 0, 123456)) for i, s in enumerate(NAMES)]
    rows += [(i, "finished", datetime(2024, 3, 1, 11, 0, 0, 123457)) for i in range(len(NAMES))]
    rows += [(1, "running", datetime(2024, 3, 2, 1)), (1, "finished", datetime(2024, 3, 2, 1, 0, 1))]
    summaries = handovers.daily_summaries(_events(spark, rows))
    files, rejects = os.path.join(scratch, "files"), os.path.join(scratch, "rejects")
    handovers.stage_summaries(summaries, files)
    assert_same_rows(handovers.load_summaries(spark, files, rejects).toPandas(), summaries.toPandas())
    assert spark.read.parquet(rejects).count() == 0
    # Staging one day again replaces that day alone.
    handovers.stage_summaries(summaries.where("day = '2024-03-02'"), files)
    assert handovers.load_summaries(spark, files, rejects).count() == len(NAMES) + 1


def test_unreadable_records_are_set_aside_as_written(spark, scratch):
    folder = os.path.join(scratch, "files", "day=2024-03-01")
    os.makedirs(folder)
    good = "7,running,running,r,2024-03-01 10:00:00.000001,2024-03-01 10:00:00.000001" + "," * 15
    bad = ["8,running", good + ",", good.replace("7,", "seven,", 1), good.replace("10:00:00.000001", "noon", 1), good[:-1] + "many"]
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("\n".join([good, *bad]) + "\n")
    rejects = os.path.join(scratch, "rejects")
    kept = handovers.load_summaries(spark, os.path.join(scratch, "files"), rejects).collect()
    assert [(r.day, r.job_id, r.js_path, r.js_running) for r in kept] == [(date(2024, 3, 1), 7, "r", None)]
    assert sorted(r.bad_line for r in spark.read.parquet(rejects).collect()) == sorted(bad)


def test_archive_from_batches_equals_a_backfill(spark, sf0001, scratch):
    jobs = load(spark, sf0001, "archived_jobs")
    batches, rebuilt = os.path.join(scratch, "batches"), os.path.join(scratch, "rebuilt")
    handovers.stage_job_batches(jobs, batches)
    handovers.stage_job_batches(jobs.where("statechangetime >= '2024-03-10'").drop("gshare"), batches)
    handovers.rebuild_job_archive(spark, batches, rebuilt)
    direct, _ = job_archive.build_job_archive(spark, sf0001)
    schema = job_archive.job_archive_schema(spark)
    want = read_archive(spark, direct, schema).withColumn("gShare", F.when(F.col("ind") < "2024-03-10", F.col("gShare")))
    assert_same_rows(read_archive(spark, rebuilt, schema).toPandas(), want.toPandas())


def test_documents_get_declared_types(spark, scratch):
    docs = [{"task_id": 1, "indexName": "2024", "progress": 5, "starttime": 1709251200123, "taskname": "", "goal": 2 ** 31,
             "output_formats": ["AOD", "ESD"], "walltime": 1.5, "campaign": 7, "site": None},
            {"task_id": "2", "indexName": "2023", "endtime": 2 ** 63, "frozentime": 2 ** 63 - 1, "output_formats": "AOD"},
            {"task_id": "x", "indexName": "2023"}]
    frame = spark.createDataFrame([(json.dumps(d),) for d in docs] + [("no json",), (None,)], "doc string")
    archive = os.path.join(scratch, "tasks")
    failed, counts = handovers.restore_tasks(spark, frame, archive)
    assert {r.task_id: r.failed_fields for r in failed.collect()} == {1: ["goal", "walltime"], 2: ["endtime", "frozentime"]}
    assert counts == {"goal": 1, "walltime": 1, "endtime": 1, "frozentime": 1, "task_id": 1}
    rows = {r.task_id: r for r in read_archive(spark, archive, task_archive.task_archive_schema(spark)).withColumn(
        "start", F.date_format("starttime", "yyyy-MM-dd HH:mm:ss.SSS")).collect()}
    one = rows[1]
    assert (one.ind, one.progress, one.start, one.taskname, one.campaign, one.site) == ("2024", 5, "2024-03-01 00:00:00.123", "", "7", None)
    assert one.output_formats == ["AOD", "ESD"] and rows[2].output_formats == ["AOD"]
