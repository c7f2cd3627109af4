"""Job lifecycles from the status log: intervals, paths, endpoints and per-state durations.

A job's events are ordered by ``(event_time, jobstatus)``. Each event is charged the time
until the job's next event; the last event gets none. Durations are summed in integer
microseconds and divided once, so that results do not depend on summation order.

All per-job work shares one hash partitioning on ``job_id``: the window that finds each
event's successor and the aggregation that follows it run in the same stage after a
single exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.states import state_code
from gridledger.functions.times import parse_text_time
from gridledger.schemas import DURATION_COLUMNS, STATE_CODES, SUMMARY_COLUMNS, TRACKED_STATES

KEY = "job_id"
# What summaries need of an event.
EVENT_COLUMNS = [KEY, "event_time", "jobstatus", "computingsite"]


def status_events(log: DataFrame, key: str = KEY) -> DataFrame:
    """Status rows with a parsable event time, with ``event_time`` added; repeats are kept."""
    return (log.withColumn("event_time", parse_text_time("modiftime_extended"))
               .where(F.col("event_time").isNotNull() & F.col(key).isNotNull()))


def _order(key: str, columns: list[str]) -> Window:
    """Events in time order, ties by state; equal events at one instant are further ordered
    by site (nulls first) so that "the last event" is always the same row."""
    tie = ["computingsite"] if "computingsite" in columns else []
    return Window.partitionBy(key).orderBy("event_time", "jobstatus", *tie)


def state_intervals(events: DataFrame, key: str = KEY) -> DataFrame:
    """Each event with the next event time of the same job and the seconds until it."""
    nxt = F.lead("event_time").over(_order(key, events.columns))
    micros = F.unix_micros(F.col("next_time")) - F.unix_micros(F.col("event_time"))
    return (events.withColumn("next_time", nxt)
                  .withColumn("interval_us", micros)
                  .withColumn("seconds", F.col("interval_us") / F.lit(1_000_000.0)))


def _micros_to_seconds(c: Column) -> Column:
    return c / F.lit(1_000_000.0)


def ordered_history(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per job, its events as one list of ``(ts, state)`` in time order."""
    hist = F.array_sort(F.collect_list(F.struct(F.col("event_time").alias("ts"),
                                                F.col("jobstatus").alias("state"))))
    return (events.groupBy(key).agg(hist.alias("history"))
                  .withColumn("n_events", F.size("history")))


def _path_expr() -> Column:
    """The letters of a job's events in order, from a sorted list of (ts, state, code)."""
    seq = F.array_sort(F.collect_list(F.struct("event_time", "jobstatus", "code")))
    return F.array_join(F.transform(seq, lambda e: e["code"]), "")


def _endpoint_aggs() -> list[Column]:
    order = F.struct("event_time", "jobstatus")
    return [
        F.min_by("jobstatus", order).alias("js_start"),
        F.max_by("jobstatus", order).alias("js_end"),
        F.min("event_time").alias("js_first_state_time"),
        F.max("event_time").alias("js_last_state_time"),
    ]


def _duration_aggs() -> list[Column]:
    return [F.expr(f"nullif(sum(CASE WHEN jobstatus = '{s}' THEN interval_us END), 0) / 1000000D").alias(f"js_{s}")
            for s in TRACKED_STATES]


def state_path(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per job, one letter per event in order (repeats kept) and the event count."""
    return (events.withColumn("code", state_code("jobstatus"))
                  .groupBy(key).agg(_path_expr().alias("js_path"), F.count(F.lit(1)).cast("int").alias("n_events")))


def state_endpoints(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per job, first and last state (as written) and the first and last event times."""
    return events.groupBy(key).agg(*_endpoint_aggs())


def state_durations(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per job and tracked state with time above zero: summed seconds and charged visits."""
    iv = state_intervals(events, key).where(F.col("next_time").isNotNull()
                                            & F.col("jobstatus").isin(TRACKED_STATES))
    return (iv.groupBy(key, F.col("jobstatus").alias("state"))
              .agg(F.sum("interval_us").alias("us"), F.count(F.lit(1)).cast("int").alias("visits"))
              .where(F.col("us") > 0)
              .select(key, "state", _micros_to_seconds(F.col("us")).alias("seconds"), "visits"))


def status_summary(events: DataFrame, key: str = KEY) -> DataFrame:
    """The 21-field summary per job: endpoints, path and seconds in each of the 15 states.

    A zero total is null, so a job with one event has 15 null durations. Untracked states
    show as ``?`` in the path and their time is dropped. Terminal states are not special.
    """
    iv = state_intervals(events, key).withColumn("code", state_code("jobstatus"))
    return (iv.groupBy(key)
              .agg(*_endpoint_aggs(), _path_expr().alias("js_path"), *_duration_aggs())
              .select(key, *SUMMARY_COLUMNS))


def boundary_gaps(events: DataFrame, cut, key: str = KEY) -> DataFrame:
    """For jobs with events on both sides of ``cut``: the last state before it and the gap.

    One aggregation computes both sides, so the log is shuffled once.
    """
    c = cut if isinstance(cut, Column) else F.lit(cut).cast("timestamp")
    before = F.when(F.col("event_time") < c, F.struct("event_time", "jobstatus"))
    after = F.when(F.col("event_time") >= c, F.col("event_time"))
    g = events.groupBy(key).agg(F.max(before).alias("lb"), F.min(after).alias("first_after"))
    return (g.where(F.col("lb").isNotNull() & F.col("first_after").isNotNull())
             .select(key, F.col("lb.jobstatus").alias("state"), F.col("lb.event_time").alias("last_before"),
                     "first_after",
                     ((F.unix_micros("first_after") - F.unix_micros(F.col("lb.event_time")))
                      / F.lit(1_000_000.0)).alias("gap_seconds")))


def merged_summary_exprs(credit_gap: bool = True, old: str = "o_", new: str = "n_") -> list[str]:
    """SQL expressions merging an earlier (``old``-prefixed) and a later (``new``-prefixed)
    summary held side by side in one row; either side may be absent (all null)."""
    both = f"({old}js_start IS NOT NULL AND {new}js_start IS NOT NULL)"
    gap = f"((unix_micros({new}js_first_state_time) - unix_micros({old}js_last_state_time)) / 1000000D)"
    out = [f"CASE WHEN {both} THEN {old}{c} ELSE coalesce({old}{c}, {new}{c}) END AS {c}"
           for c in ("js_start", "js_first_state_time")]
    out += [f"CASE WHEN {both} THEN {new}{c} ELSE coalesce({new}{c}, {old}{c}) END AS {c}"
            for c in ("js_end", "js_last_state_time")]
    out.insert(2, f"CASE WHEN {both} THEN concat({old}js_path, {new}js_path) "
                  f"ELSE coalesce({old}js_path, {new}js_path) END AS js_path")
    for state in TRACKED_STATES:
        c = f"js_{state}"
        total = f"coalesce({old}{c}, 0D) + coalesce({new}{c}, 0D)"
        if credit_gap:
            total += f" + CASE WHEN {old}js_end = '{state}' THEN {gap} ELSE 0D END"
        out.append(f"CASE WHEN {both} THEN nullif({total}, 0D) ELSE coalesce({old}{c}, {new}{c}) END AS {c}")
    return out


def merge_summaries(old: DataFrame, new: DataFrame, credit_gap: bool = True, key: str = KEY) -> DataFrame:
    """Merge summaries of two disjoint slices, the stored one (``old``) being earlier.

    A job in one slice keeps that summary. For a job in both, the start comes from ``old``,
    the end from ``new``, paths are concatenated whole and durations add up. With
    ``credit_gap`` the time between the slices is charged to the old last state (if tracked);
    without it that time is lost.
    """
    o = old.selectExpr(key, *[f"{c} AS o_{c}" for c in SUMMARY_COLUMNS])
    n = new.selectExpr(key, *[f"{c} AS n_{c}" for c in SUMMARY_COLUMNS])
    return o.join(n, key, "full_outer").selectExpr(key, *merged_summary_exprs(credit_gap)).select(key, *SUMMARY_COLUMNS)


def merge_overlapping_summaries(parts: DataFrame, key: str = KEY) -> DataFrame:
    """Merge any number of per-job summaries of consecutive slices that share a boundary event.

    Parts are ordered by first, then last time. The start comes from the earliest part and
    the end from the latest; each later path loses its first letter, which is the shared
    event already counted by the part before; durations add up with no gap.
    """
    part = F.struct(F.col("js_first_state_time").alias("t0"), F.col("js_last_state_time").alias("t1"),
                    *[F.col(c) for c in SUMMARY_COLUMNS])
    g = parts.groupBy(key).agg(F.array_sort(F.collect_list(part)).alias("p"))
    first = F.col("p")[0]
    last = F.element_at("p", -1)
    tail_paths = F.transform(F.slice("p", 2, 1 << 30), lambda x: F.substring(x["js_path"], 2, 1 << 30))
    cols = [F.col(key),
            first["js_start"].alias("js_start"), last["js_end"].alias("js_end"),
            F.concat(first["js_path"], F.array_join(tail_paths, "")).alias("js_path"),
            first["js_first_state_time"].alias("js_first_state_time"),
            last["js_last_state_time"].alias("js_last_state_time")]
    for c in DURATION_COLUMNS:
        total = F.aggregate("p", F.lit(0.0), lambda acc, x: acc + F.coalesce(x[c], F.lit(0.0)))
        cols.append(F.nullif(total, F.lit(0.0)).alias(c))
    return g.select(*cols)


def segment_summaries(events: DataFrame, segment: str = "1 day", key: str = KEY) -> DataFrame:
    """Per job and time segment, the summary of its events there and of the first one after them.

    Both the window and the aggregation work on ``(job, segment)``, so that a job with very many events is
    spread over many tasks.
    """
    events = events.select(key, "event_time", "jobstatus", F.window("event_time", segment)["start"].alias("segment"))
    firsts = events.groupBy(key, "segment").agg(F.min(F.struct("event_time", "jobstatus")).alias("first"))
    before = F.lag("segment").over(Window.partitionBy(key).orderBy("segment"))
    shared = firsts.select(key, "first.*", before.alias("segment")).where(F.col("segment").isNotNull())
    parts = events.unionByName(shared).withColumn("part", F.struct(key, "segment"))
    return status_summary(parts, "part").select("part.*", *SUMMARY_COLUMNS)


def segmented_summary(events: DataFrame, segment: str = "1 day", key: str = KEY) -> DataFrame:
    """As :func:`status_summary`, from summaries of time segments: for logs in which one job holds much of the events."""
    return merge_overlapping_summaries(segment_summaries(events, segment, key), key)


def slice_events(events: DataFrame, start=None, end=None) -> DataFrame:
    """Events with ``start <= event_time < end`` (either bound may be open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_time") >= (start if isinstance(start, Column) else F.lit(start).cast("timestamp")))
    if end is not None:
        cond = cond & (F.col("event_time") < (end if isinstance(end, Column) else F.lit(end).cast("timestamp")))
    return events.where(cond)


def overlapping_parts(events: DataFrame, cut, key: str = KEY) -> DataFrame:
    """Summaries of two slices that share one event: before ``cut`` plus the first event at or
    after it, and everything at or after ``cut``."""
    c = cut if isinstance(cut, Column) else F.lit(cut).cast("timestamp")
    after = slice_events(events, start=c)
    w = Window.partitionBy(key).orderBy("event_time", "jobstatus")
    first_after = after.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    part1 = slice_events(events, end=c).unionByName(first_after)
    return status_summary(part1, key).unionByName(status_summary(after, key))


__all__ = [
    "status_events", "state_intervals", "ordered_history", "state_path", "state_endpoints",
    "state_durations", "status_summary", "boundary_gaps",
    "merge_summaries", "merge_overlapping_summaries", "segment_summaries", "segmented_summary", "slice_events", "overlapping_parts", "STATE_CODES",
]
