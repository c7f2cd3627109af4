"""Wall time, queue time and CPU efficiency of a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.times import parse_text_time

DURATION_FIELDS = ["wall_time", "cpu_eff", "queue_time"]


def _durations(created_s: Column, start_s: Column, end_s: Column, cpu: Column) -> list[Column]:
    """Durations from whole-second epoch values; any null input gives 0, 0.0, 0."""
    any_null = created_s.isNull() | start_s.isNull() | end_s.isNull() | cpu.isNull()
    wall = end_s - start_s
    queue = start_s - created_s
    eff = F.when(wall > 0, cpu.cast("double") / wall).otherwise(F.lit(0.0))
    return [
        F.when(any_null, F.lit(0)).otherwise(wall.try_cast("int")).alias("wall_time"),
        F.when(any_null, F.lit(0.0)).otherwise(eff).alias("cpu_eff"),
        F.when(any_null, F.lit(0)).otherwise(queue.try_cast("int")).alias("queue_time"),
    ]


def duration_columns(created="creationtime", start="starttime", end="endtime",
                     cpu="cpuconsumptiontime") -> list[Column]:
    """From text times: each time is cut to whole seconds before subtracting.

    ``cpu_eff`` is CPU seconds over wall seconds when the wall time is positive, else 0; it
    is not divided by the core count, so it can exceed 1. Negative differences are kept.
    """
    def secs(c):
        return F.unix_seconds(parse_text_time(c))

    cpu_col = F.col(cpu) if isinstance(cpu, str) else cpu
    return _durations(secs(created), secs(start), secs(end), cpu_col)


def duration_columns_from_millis(created, start, end, cpu="cpuconsumptiontime") -> list[Column]:
    """The same from epoch-millisecond inputs, each floored to whole seconds first."""
    def secs(c):
        c = F.col(c) if isinstance(c, str) else c
        return F.floor(c / F.lit(1000)).cast("bigint")

    cpu_col = F.col(cpu) if isinstance(cpu, str) else cpu
    return _durations(secs(created), secs(start), secs(end), cpu_col)
