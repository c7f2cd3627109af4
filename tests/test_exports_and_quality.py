import json
import os

from pyspark.sql import functions as F

from gridledger.plans import exports, job_archive, records, status
from gridledger.plans.records import job_row_problem
from gridledger.schemas import SUMMARY_COLUMNS


def test_status_patches_carry_non_null_fields(spark, sf0001, scratch):
    out = os.path.join(scratch, "actions")
    actions = job_archive.export_status_patches(spark, sf0001, prefix="jobs_", out=out)
    summary = {r.job_id: r for r in status.job_status_summary(spark, sf0001).collect()}
    rows = actions.collect()
    assert rows and len(rows) <= len(summary)
    for a in rows:
        assert a["op"] == "update" and a["index"].startswith("jobs_20")
        doc = json.loads(a.doc)
        s = summary[a.id]
        assert set(doc) == {c for c in SUMMARY_COLUMNS if getattr(s, c) is not None}
        assert doc["js_first_state_time"] == s.js_first_state_time.strftime("%Y-%m-%dT%H:%M:%S.%f")
        for c in doc:
            if c.startswith("js_") and isinstance(doc[c], float):
                assert abs(doc[c] - getattr(s, c)) < 1e-9
    lines = spark.read.text(out).collect()
    bulk = "\n".join(r.value for r in lines).splitlines()
    assert len(bulk) == 2 * len(rows)
    assert json.loads(bulk[0])["update"]["_index"].startswith("jobs_")


def test_quarantine_reasons_in_order(spark):
    # Made-up malformed job rows, one per check, plus one clean row.
    good = ("2024-03-01 10:00:00.0", "2024-03-01 10:05:00.0", "2024-03-01 11:00:00.0", "finished", "1|2|3|4|5",
            "dbData=5 workDirSize=7")
    rows = [
        (1, *good),
        (2, "bad", *good[1:]),
        (3, *good[:3], "running", *good[4:]),
        (4, *good[:4], "1|2", good[5]),
        (5, *good[:5], "dbData=1.5"),
        (6, *good[:5], "a=b=c"),
        (7, "bad", good[1], good[2], None, "x", "a=b=c"),
    ]
    df = spark.createDataFrame(rows, "job_id bigint, creationtime string, starttime string, statechangetime string, "
                                     "jobstatus string, pilottiming string, jobmetrics string")
    df = df.withColumn("modificationtime", F.col("statechangetime")).withColumn("endtime", F.col("statechangetime"))
    got = {r.job_id: r.reason for r in job_row_problem(df).collect()}
    assert got == {1: None, 2: "bad_time", 3: "bad_status", 4: "bad_timing", 5: "bad_metrics", 6: "bad_metrics",
                   7: "bad_time"}


def test_quarantine_job_writes_and_reads_back(spark, odd):
    out = records.quarantine_malformed_jobs(spark, odd)
    assert out.count() > 0 and set(r.reason for r in out.collect()) <= {"bad_time", "bad_status", "bad_timing",
                                                                          "bad_metrics"}


def _bulk_lines(spark, folder):
    return [json.loads(line) for r in spark.read.text(folder).collect() for line in r.value.splitlines()]


def test_job_documents_hold_the_whole_record(spark, odd, scratch):
    out = os.path.join(scratch, "jobs")
    actions = exports.export_job_documents(spark, odd, prefix="jobs_", out=out).collect()
    stored = {(f"jobs_{r.ind}", r.job_id): r for r in job_archive.backfill_jobs_range(spark, odd).collect()}
    assert len(actions) == len(stored) > 0
    for a in actions:
        doc, row = json.loads(a.doc), stored[(a["index"], a.id)]
        assert a.op == "index" and doc["wall_time"] == row.wall_time and doc.get("jobmetrics") == row.jobmetrics
        assert doc["statechangetime"][:19] == row.statechangetime.strftime("%Y-%m-%dT%H:%M:%S")
    lines = _bulk_lines(spark, out)
    assert len(lines) == 2 * len(actions) and "index" in lines[0] and "doc" not in lines[1]


def test_task_documents_keep_times_as_stored(spark, odd):
    actions = exports.export_task_documents(spark, odd).collect()
    assert actions and len({(a["index"], a.id) for a in actions}) == len(actions)
    for a in actions:
        doc = json.loads(a.doc)
        assert a["index"] == "tasks_archive_" + doc["indexName"] and isinstance(doc["creationdate"], int)


def test_retry_patches_equal_the_archived_lists(spark, odd, scratch):
    out = os.path.join(scratch, "retries")
    actions = exports.export_retry_patches(spark, odd, out=out).collect()
    lists = {(f"jobs_archive_{r.ind}", r.job_id): r.child_ids for r in job_archive.backfill_retries_range(spark, odd).collect()}
    assert {(a["index"], a.id): json.loads(a.doc)["child_ids"] for a in actions} == lists and lists
    lines = _bulk_lines(spark, out)
    assert list(lines[1]) == ["doc"]


def test_format_patches_search_from_the_floor_year(spark):
    from gridledger.operators.enrich import from_floor_year
    # Made-up archive: task 70 is filed under an earlier year than its id suggests.
    archive = spark.createDataFrame([("2016", 5), ("2017", 50), ("2018", 50), ("2018", 90), ("2015", 70)],
                                    "ind string, task_id bigint")
    def found(*ids):
        batch = spark.createDataFrame([(i,) for i in ids], "task_id bigint")
        return sorted((r.ind, r.task_id) for r in from_floor_year(archive, batch).collect())
    assert found(60, 90) == [("2017", 50), ("2018", 50), ("2018", 90)]
    assert len(found(3)) == 5 and found() == []


def test_format_patches_split_the_text(spark, odd):
    actions = exports.export_format_patches(spark, odd).collect()
    assert actions and all(isinstance(json.loads(a.doc)["output_formats"], list) for a in actions)


def test_clean_rows_are_passed_on(spark, odd, scratch):
    from gridledger.sources.tables import load, read_table
    clean = os.path.join(scratch, "archived_jobs.parquet")
    bad = records.quarantine_malformed_jobs(spark, odd, clean=clean)
    kept = read_table(spark, clean, "archived_jobs")
    assert kept.count() + bad.count() == load(spark, odd, "archived_jobs").count() and kept.count() > 0
    assert job_row_problem(kept).where(F.col("reason").isNotNull()).count() == 0
    assert job_archive.backfill_jobs_range(spark, scratch).count() > 0
