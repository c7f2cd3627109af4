"""Streams equal batch results after a stop, a restart with new files and a replayed micro-batch."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridledger.plans import job_archive as ja
from gridledger.plans import status
from gridledger.plans import task_archive as ta
from gridledger.sinks.archive import read_archive
from gridledger.sources.tables import load
from gridledger.streaming import archive_streams as st
from tests.helpers import assert_same_rows


def _split(table_file, folder, parts):
    """Write a table as ``parts`` files in stored order; returns their paths."""
    t = pq.read_table(table_file)
    step = -(-t.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        out.append(path)
    return out


def _feed(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(source, os.path.basename(p)))


def _replay_last_batch(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_with_restart_and_replay(run, table_file, scratch, parts=4):
    files = _split(table_file, os.path.join(scratch, "all"), parts)
    source, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    _feed(files[:2], source)
    run(source, ckpt)
    _feed(files[2:], source)
    run(source, ckpt)
    _replay_last_batch(ckpt)
    run(source, ckpt)


def test_status_stream_equals_batch(spark, sf001, scratch):
    archive, _ = ja.build_job_archive(spark, sf001)
    store = os.path.join(scratch, "events")
    _run_with_restart_and_replay(
        lambda src, ck: st.stream_status(spark, src, archive, store, ck, max_files=1),
        os.path.join(sf001, "job_status_log.parquet"), scratch)
    got = ja._summaries_of(spark, archive).drop("ind")
    ref = status.job_status_summary(spark, sf001).join(got.select("job_id"), "job_id", "left_semi")
    assert got.count() == ref.count() > 0
    assert_same_rows(got.toPandas(), ref.toPandas(), tol=1e-9)


def test_counts_stream_equals_batch(spark, sf001, scratch):
    from pyspark.sql.types import StructType
    table = os.path.join(scratch, "counts")
    _run_with_restart_and_replay(lambda src, ck: st.stream_counts(spark, src, table, ck, max_files=1),
                                 os.path.join(sf001, "job_status_log.parquet"), scratch)
    got = read_archive(spark, table, StructType.fromDDL(st.COUNTS_SCHEMA)).drop("ind")
    batch = st.site_state_counts(spark.read.parquet(os.path.join(sf001, "job_status_log.parquet")))
    assert_same_rows(got.toPandas(), batch.toPandas())


def test_job_stream_equals_backfill(spark, sf001, scratch):
    archive = os.path.join(scratch, "archive")
    _run_with_restart_and_replay(lambda src, ck: st.stream_jobs(spark, src, archive, ck, max_files=1),
                                 os.path.join(sf001, "archived_jobs.parquet"), scratch)
    cols = ["ind", "job_id", "modificationtime", "statechangetime", "jobstatus", "wall_time"]
    got = read_archive(spark, archive, ja.job_archive_schema(spark)).select(*cols)
    ref = ja.backfill_jobs_range(spark, sf001)
    ref_full = ref.select("ind", "job_id", "modificationtime", "statechangetime", "wall_time")
    assert_same_rows(got.drop("jobstatus").toPandas(), ref_full.toPandas())


def test_retry_stream_accumulates_distinct_children(spark, sf001, scratch):
    archive, _ = ja.build_job_archive(spark, sf001)
    _run_with_restart_and_replay(lambda src, ck: st.stream_retries(spark, src, archive, ck, max_files=1),
                                 os.path.join(sf001, "job_retry_links.parquet"), scratch)
    got = ja._child_lists_of(spark, archive)
    ref = (ja.backfill_retries_range(spark, sf001)
           .select("ind", "job_id", F.array_sort(F.array_distinct("child_ids")).alias("child_ids")))
    assert_same_rows(got.toPandas(), ref.toPandas())


def test_older_format_rows_do_not_replace_newer_ones(spark, sf0001):
    from datetime import datetime
    archive = ta.build_task_archive(spark, sf0001)
    task = ta._archive(spark, archive).select("task_id").first().task_id
    handle = st.format_stream_handler(archive)
    # Made-up rows: the newer one arrives first, and one with an equal stamp last.
    found = []
    for formats, day in (("NEW.A", 9), ("OLD", 3), ("EQUAL", 9)):
        handle(spark.createDataFrame([(task, formats, datetime(2024, 3, day))],
                                     "task_id bigint, output_formats string, tstamp timestamp"), len(found))
        found.append(ta._formats_view(spark, archive).where(F.col("task_id") == task).first().output_formats)
    assert found == [["NEW", "A"], ["NEW", "A"], ["EQUAL"]]


def test_task_stream_equals_backfill(spark, odd):
    assert_same_rows(st.stream_tasks_to_archive(spark, odd).toPandas(), ta.backfill_tasks_range(spark, odd).toPandas())


def test_format_backfill_sets_the_list_of_every_archived_task(spark, odd):
    tasks = {r.task_id for r in ta.backfill_tasks_range(spark, odd).collect()}
    # A row without formats leaves the task as it is.
    rows = load(spark, odd, "task_output_formats").dropna().collect()
    known = {}
    for r in rows:
        known.setdefault(r.task_id, []).append((r.tstamp, r.output_formats))
    got = {r.task_id: r.output_formats for r in ta.backfill_output_formats(spark, odd).collect()}
    assert got.keys() == known.keys() & tasks and got
    for task, formats in got.items():
        newest = max(t for t, _ in known[task])
        assert formats in [f.split(".") for t, f in known[task] if t == newest]
