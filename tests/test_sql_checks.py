"""Each job compared with its reference SQL on the table copy with nulls and repeats."""

import pytest

from gridledger.plans import job_archive, records, task_archive
from gridledger.streaming import archive_streams
from tests.helpers import assert_matches_sql

CASES = [
    (records, "job_durations"), (records, "job_durations_from_millis"), (records, "text_as_epoch_millis"),
    (records, "epoch_millis_as_text"), (records, "output_format_lists"), (records, "latest_job_versions"),
    (records, "task_records"), (records, "pilot_timing"),
    (job_archive, "cross_partition_job_copies"), (job_archive, "retry_children"),
    (job_archive, "unmatched_retry_parents"), (job_archive, "unmatched_status_jobs"),
    (job_archive, "status_batch_stats"), (job_archive, "backfill_retries_range"),
    (task_archive, "task_status_durations"), (task_archive, "unmatched_format_tasks"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, odd, module, name):
    assert_matches_sql(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"), tol=1e-9)


def test_retry_stream_matches_sql(spark, odd):
    assert_matches_sql(archive_streams.stream_retry_children(spark, odd), odd, job_archive.STREAM_RETRY_CHILDREN_SQL)


def test_status_backfill_matches_sql(spark, odd):
    assert_matches_sql(job_archive.backfill_status_range(spark, odd), odd, job_archive.BACKFILL_STATUS_RANGE_SQL, tol=1e-9)
