"""Tumbling windows that are old enough to be complete."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.sources.tables import as_datetime, ts_lit

_SIZES = {"hour": timedelta(hours=1), "day": timedelta(days=1)}


def settled_bounds(now, size: str = "day", lag: int = 3) -> tuple[datetime | None, datetime | None]:
    """``(start, end)`` of the newest ``size`` window ending ``lag`` sizes before ``now``.

    The end is ``now - lag * size`` truncated down to the size unit (UTC hour or day). Without
    a ``now``, as for an empty log, there is no window.
    """
    if now is None:
        return None, None
    step = _SIZES[size]
    t = as_datetime(now) - lag * step
    end = t.replace(minute=0, second=0, microsecond=0)
    if size == "day":
        end = end.replace(hour=0)
    return end - step, end


def settled_window(df: DataFrame, ts: Column, now, size: str = "day", lag: int = 3) -> DataFrame:
    """Rows whose time lies in the settled window ``[start, end)``, labelled with its bounds."""
    start, end = settled_bounds(now, size, lag)
    lo, hi = ts_lit(start), ts_lit(end)
    return (df.where((ts >= lo) & (ts < hi))
              .withColumn("window_start", lo).withColumn("window_end", hi))
