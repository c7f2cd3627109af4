"""Reading the raw tables with declared schemas, and the time-slice extracts.

A table lives at ``<data_dir>/<name>.parquet``, either one file or a folder of files. The
window filters are written on the raw column so that Parquet and JDBC sources receive them
as pushed-down predicates before any parsing.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import parse_text_time
from gridledger.schemas import schema_of
from gridledger.session import prepare


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table from Parquet with its declared schema; sets the session to UTC, as the tables' times are."""
    prepare(spark)
    return spark.read.schema(schema_of(table)).parquet(path)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw table by name from a folder of tables."""
    return read_table(spark, table_path(data_dir, table), table)


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, one file as a one-file glob."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A raw table read as a stream of appended Parquet files, with its declared schema, in UTC."""
    prepare(spark)
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def _in_window(c: Column, start, end, closed: str) -> Column:
    """``start <= c <= end`` with the ends chosen by ``closed``: both, left, right or neither."""
    lo = c >= F.lit(start) if closed in ("both", "left") else c > F.lit(start)
    if end is None:
        return lo
    hi = c <= F.lit(end) if closed in ("both", "right") else c < F.lit(end)
    return lo & hi


def as_datetime(t) -> datetime:
    """A window bound given as a datetime, a date or ISO text, as a naive UTC datetime."""
    if isinstance(t, datetime):
        return t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(t, date):
        return datetime(t.year, t.month, t.day)
    return datetime.fromisoformat(str(t))


def ts_lit(t) -> Column:
    """A timestamp literal read in the session zone (UTC), independent of the Python zone.

    None, the bound of an empty table, becomes a null that no row compares with.
    """
    if t is None:
        return F.lit(None).cast("timestamp")
    return F.lit(_text_bound(t)).cast("timestamp")


def _text_bound(t) -> str:
    """A window bound in the text form the job extracts use; such text sorts like the time."""
    d = as_datetime(t)
    text = d.strftime("%Y-%m-%d %H:%M:%S")
    return text + (f".{d.microsecond:06d}" if d.microsecond else "")


def _coarse_text_window(c: Column, start, end) -> Column:
    """A superset of the window on a text time column that Parquet can evaluate on the raw text.

    Text times sort like the instants they encode, with fractions sorting after the whole
    second, so ``[start second, end second + '~')`` covers every text inside the window.
    """
    if start is None:
        return F.lit(False)
    lo = as_datetime(start).strftime("%Y-%m-%d %H:%M:%S")
    cond = c >= F.lit(lo)
    if end is not None:
        cond = cond & (c < F.lit(as_datetime(end).strftime("%Y-%m-%d %H:%M:%S") + "~"))
    return cond


def extract_jobs(jobs: DataFrame, start, end, closed: str = "both") -> DataFrame:
    """Archived jobs whose ``statechangetime`` lies in the window (both ends included by default).

    A coarse range on the raw text is pushed to the scan; the exact test runs on the parsed
    time. Rows whose time does not parse are never selected.
    """
    c = F.col("statechangetime")
    exact = _in_window(parse_text_time(c), ts_lit(start), ts_lit(end), closed)
    return jobs.where(_coarse_text_window(c, start, end) & exact)


def extract_tasks(tasks: DataFrame, start, end, closed: str = "both") -> DataFrame:
    """Task snapshots whose epoch-millisecond ``modificationtime`` lies in the window."""
    def ms(t):
        if isinstance(t, int):
            return t
        return int(as_datetime(t).replace(tzinfo=timezone.utc).timestamp() * 1000)
    return tasks.where(_in_window(F.col("modificationtime"), ms(start), ms(end), closed))


def extract_status_log(log: DataFrame, start, end, closed: str = "both") -> DataFrame:
    """Status rows whose event time ``modiftime_extended`` lies in the window."""
    c = parse_text_time("modiftime_extended")
    coarse = _coarse_text_window(F.col("modiftime_extended"), start, end)
    return log.where(coarse & _in_window(c, ts_lit(start), ts_lit(end), closed))


def extract_retry_links(links: DataFrame, start, end, closed: str = "both") -> DataFrame:
    """Retry links recorded in the window, as ``(old_job_id, new_job_id, relation_type)``."""
    window = _in_window(F.col("ins_utc_tstamp"), ts_lit(start), ts_lit(end), closed)
    return links.where(window).select("old_job_id", "new_job_id", "relation_type")


def extract_task_formats(formats: DataFrame, since, until=None, closed: str = "neither") -> DataFrame:
    """Format rows stamped strictly after ``since`` (and before ``until`` if given) with formats set."""
    lo = ts_lit(since)
    hi = None if until is None else ts_lit(until)
    c = F.col("tstamp")
    window = c > lo if closed in ("neither", "right") else c >= lo
    if hi is not None:
        window = window & (c <= hi if closed in ("both", "right") else c < hi)
    return formats.where(window & F.col("output_formats").isNotNull())
