"""Parameters derived from the data when a caller does not give them.

Each helper runs one small aggregation and returns a Python value; only that value
reaches the Spark driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_FMT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def time_bounds(df: DataFrame, column: str) -> tuple[datetime | None, datetime | None]:
    """Minimum and maximum of a timestamp column as naive UTC datetimes.

    The values travel as text formatted in the session zone, so the Python process zone
    does not matter.
    """
    row = df.agg(F.date_format(F.min(column), _FMT).alias("lo"),
                 F.date_format(F.max(column), _FMT).alias("hi")).first()
    if row["lo"] is None:
        return None, None
    return datetime.fromisoformat(row["lo"]), datetime.fromisoformat(row["hi"])


def midpoint_day(df: DataFrame, column: str) -> datetime | None:
    """The start of the UTC day holding the midpoint of a time column's range."""
    lo, hi = time_bounds(df, column)
    if lo is None:
        return None
    mid = lo + (hi - lo) / 2
    return datetime(mid.year, mid.month, mid.day)


def day_range(df: DataFrame, column: str) -> tuple[datetime | None, datetime | None]:
    """The first day and the day after the last day of a time column (a half-open range)."""
    lo, hi = time_bounds(df, column)
    if lo is None:
        return None, None
    return datetime(lo.year, lo.month, lo.day), datetime(hi.year, hi.month, hi.day) + timedelta(days=1)
