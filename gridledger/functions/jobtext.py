"""Parsers for the free-text job fields: pilot timing and job metrics.

Malformed parts give null instead of failing the job, so one bad row cannot stop a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PILOT_TIMING_FIELDS = ["timeGetJob", "timeStageIn", "timeExe", "timeStageOut", "timeSetup"]
METRICS_FIELDS = ["dbTime", "dbData", "workDirSize", "jobmetrics"]

# Metric keys dropped from the remaining text, and keys lifted into columns.
DISCARDED_METRIC_KEYS = ["coreCount=", "nEvents="]
EXTRACTED_METRIC_KEYS = ["dbTime=", "dbData=", "workDirSize="]

_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
_INTEGER = r"^[+-]?\d+$"


def _decimal_to_int(part: Column) -> Column:
    """A decimal text truncated toward zero to int; empty, non-numeric or out-of-range gives null."""
    as_double = F.when(part.rlike(_DECIMAL), part.try_cast("double"))
    return as_double.try_cast("int")


def pilot_timing_columns(c="pilottiming") -> list[Column]:
    """Five int columns from ``getjob|stagein|exec|stageout|setup`` seconds.

    Null text gives five zeros. Exactly four parts give a setup time of 0. Parts after the
    fifth are ignored.
    """
    text = F.col(c) if isinstance(c, str) else c
    parts = F.split(text, "[|]", -1)
    out = []
    for i, name in enumerate(PILOT_TIMING_FIELDS):
        value = _decimal_to_int(F.get(parts, i))
        if name == "timeSetup":
            value = F.when(F.size(parts) == 4, F.lit(0)).otherwise(value)
        out.append(F.when(text.isNull(), F.lit(0)).otherwise(value).alias(name))
    return out


def _last_value(tokens: Column, prefix: str) -> Column:
    """Text after ``prefix`` in the last token that starts with it, or null."""
    hits = F.filter(tokens, lambda t: t.startswith(prefix))
    return F.substring(F.try_element_at(hits, F.lit(-1)), len(prefix) + 1, 1 << 30)


def job_metrics_columns(c="jobmetrics") -> list[Column]:
    """``dbTime`` (double), ``dbData`` and ``workDirSize`` (bigint) and the remaining text.

    Tokens are split on single spaces. ``coreCount=`` and ``nEvents=`` tokens are dropped, the
    three extracted keys are consumed with the last occurrence winning, and every other token
    is rejoined in order and trimmed; empty text becomes null. Null input gives 0, 0, 0, null.
    """
    text = F.col(c) if isinstance(c, str) else c
    tokens = F.split(text, " ", -1)
    db_time = _last_value(tokens, "dbTime=")
    db_data = _last_value(tokens, "dbData=")
    work_dir = _last_value(tokens, "workDirSize=")
    removed = DISCARDED_METRIC_KEYS + EXTRACTED_METRIC_KEYS

    def keep(t):
        cond = F.lit(True)
        for prefix in removed:
            cond = cond & ~t.startswith(prefix)
        return cond

    rest = F.nullif(F.trim(F.array_join(F.filter(tokens, keep), " ")), F.lit(""))
    null_in = text.isNull()
    return [
        F.when(null_in, F.lit(0.0)).otherwise(
            F.when(db_time.rlike(_DECIMAL), db_time.try_cast("double"))).alias("dbTime"),
        F.when(null_in, F.lit(0).cast("bigint")).otherwise(
            F.when(db_data.rlike(_INTEGER), db_data.try_cast("bigint"))).alias("dbData"),
        F.when(null_in, F.lit(0).cast("bigint")).otherwise(
            F.when(work_dir.rlike(_INTEGER), work_dir.try_cast("bigint"))).alias("workDirSize"),
        F.when(null_in, F.lit(None).cast("string")).otherwise(rest).alias("jobmetrics"),
    ]


def pilot_timing_is_valid(c="pilottiming") -> Column:
    """True when the text is null or has four or more parts whose first five are decimal numbers."""
    text = F.col(c) if isinstance(c, str) else c
    parts = F.split(text, "[|]", -1)
    first_five = F.slice(parts, 1, 5)
    numeric = F.forall(first_five, lambda p: p.rlike(_DECIMAL))
    return text.isNull() | ((F.size(parts) >= 4) & numeric)


def job_metrics_is_valid(c="jobmetrics") -> Column:
    """False when a token has two or more ``=`` or dbData/workDirSize values are not integers."""
    text = F.col(c) if isinstance(c, str) else c
    tokens = F.split(text, " ", -1)
    two_equals = F.exists(tokens, lambda t: F.size(F.split(t, "=", -1)) > 2)

    def bad_int(prefix):
        return F.exists(tokens, lambda t: t.startswith(prefix)
                        & ~F.substring(t, len(prefix) + 1, 1 << 30).rlike(_INTEGER))

    return text.isNull() | ~(two_equals | bad_int("dbData=") | bad_int("workDirSize="))
