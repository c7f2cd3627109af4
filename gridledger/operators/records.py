"""Typed records from raw extracts: the 117-field job record and the 79-field task record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from gridledger.functions.durations import DURATION_FIELDS, duration_columns
from gridledger.functions.jobtext import METRICS_FIELDS, PILOT_TIMING_FIELDS, job_metrics_columns, pilot_timing_columns
from gridledger.functions.times import creation_year, millis_to_timestamp, parse_text_time
from gridledger.schemas import JOB_TIME_COLUMNS, TASK_MILLIS_COLUMNS

# Source columns that the job record leaves out.
JOB_UNUSED_COLUMNS = ["maxcpuunit", "maxdiskunit", "ipconnectivity", "minramunit", "proddbupdatetime",
                      "ninputfiles", "pilottiming"]

# Source column renames in the job record.
JOB_RENAMES = {
    "gshare": "gShare", "totrchar": "IOcharRead", "totwchar": "IOcharWritten", "totrbytes": "IObytesRead",
    "totwbytes": "IObytesWritten", "raterchar": "IOcharReadRate", "ratewchar": "IOcharWriteRate",
    "raterbytes": "IObytesReadRate", "ratewbytes": "IObytesWriteRate",
}

# The most epoch milliseconds, before or after 1970, that a timestamp can hold.
MOST_MILLIS = (2 ** 63 - 1) // 1000

# Field order of the job record; derived fields sit where the record places them.
JOB_RECORD_FIELDS = [
    "job_id", "jobdefinitionid", "schedulerid", "pilotid", "creationtime", "creationhost", "modificationtime",
    "modificationhost", "swrelease", "transformation", "homepackage", "prodserieslabel", "prodsourcelabel",
    "produserid", "assignedpriority", "currentpriority", "attemptnr", "maxattempt", "jobstatus", "jobname",
    "maxcpucount", "maxdiskcount", "minramcount", "starttime", "endtime", "cpuconsumptiontime",
    "cpuconsumptionunit", "commandtopilot", "transexitcode", "piloterrorcode", "piloterrordiag", "exeerrorcode",
    "exeerrordiag", "superrorcode", "superrordiag", "ddmerrorcode", "ddmerrordiag", "brokerageerrorcode",
    "brokerageerrordiag", "jobdispatchererrorcode", "jobdispatchererrordiag", "taskbuffererrorcode",
    "taskbuffererrordiag", "computingsite", "computingelement", "proddblock", "dispatchdblock",
    "destinationdblock", "destinationse", "nevents", "grid", "cloud", "cpuconversion", "sourcesite",
    "destinationsite", "transfertype", "taskid", "cmtconfig", "statechangetime", "lockedby", "relocationflag",
    "jobexecutionid", "vo", "workinggroup", "processingtype", "produsername", "countrygroup", "batchid",
    "parentid", "specialhandling", "jobsetid", "corecount", "ninputdatafiles", "inputfiletype",
    "inputfileproject", "inputfilebytes", "noutputdatafiles", "outputfilebytes", "dbTime", "dbData",
    "workDirSize", "jobmetrics", "workqueue_id", "task_id", "jobsubstatus", "actualcorecount", "reqid",
    "maxrss", "maxvmem", "maxpss", "avgrss", "avgvmem", "avgswap", "avgpss", "maxwalltime", "wall_time",
    "cpu_eff", "queue_time", "timeGetJob", "timeStageIn", "timeExe", "timeStageOut", "timeSetup", "nucleus",
    "eventservice", "failedattempt", "hs06sec", "hs06", "gShare", "IOcharRead", "IOcharWritten",
    "IObytesRead", "IObytesWritten", "IOcharReadRate", "IOcharWriteRate", "IObytesReadRate",
    "IObytesWriteRate",
]


def _typed(value: Column, have: str, want: DataType) -> Column:
    """A value as another type, null if it does not fit. Whole numbers, also as text, become times as epoch milliseconds."""
    if isinstance(want, TimestampType) and have in ("int", "bigint", "string"):
        millis = value.try_cast("bigint")
        time = F.when(millis.between(-MOST_MILLIS, MOST_MILLIS), millis_to_timestamp(millis))
        return time if have != "string" else F.when(millis.isNull(), value.try_cast(want)).otherwise(time)
    if isinstance(want, ArrayType) and have == "string":
        return F.coalesce(F.from_json(value, want), F.array(value))
    return value.try_cast(want)


def conform(df: DataFrame, schema: StructType, failures: str | None = None) -> DataFrame:
    """Select and type columns to a target schema; a missing column becomes a typed null.

    Whole numbers become timestamps as epoch milliseconds. Values that do not fit the target
    type become null instead of failing the batch. With ``failures``, a column of that name lists
    the fields of which this happened, in ascending order.
    """
    have, types = {c.lower(): c for c in df.columns}, dict(df.dtypes)
    cols, lost = [], []
    for field in schema.fields:
        src = have.get(field.name.lower())
        value = F.lit(None).cast(field.dataType) if src is None else _typed(F.col(src), types[src], field.dataType)
        cols.append(value.alias(field.name))
        if src is not None:
            lost.append(F.when(F.col(src).isNotNull() & value.isNull(), F.lit(field.name)))
    if failures is not None:
        cols.append(F.array_sort(F.array_compact(F.array(*lost))).alias(failures))
    return df.select(*cols)


def job_record_columns() -> dict[str, Column]:
    """Expressions for every derived or renamed field of the job record."""
    out: dict[str, Column] = {}
    for c in JOB_TIME_COLUMNS:
        out[c] = parse_text_time(c).alias(c)
    out["cpuconsumptiontime"] = F.col("cpuconsumptiontime").try_cast("int").alias("cpuconsumptiontime")
    out.update(zip(PILOT_TIMING_FIELDS, pilot_timing_columns("pilottiming")))
    out.update(zip(METRICS_FIELDS, job_metrics_columns("jobmetrics")))
    out.update(zip(DURATION_FIELDS, duration_columns()))
    for src, dst in JOB_RENAMES.items():
        out[dst] = F.col(src).alias(dst)
    return out


def job_records(jobs: DataFrame) -> DataFrame:
    """The 117-field job record of each archived-job row, built in one projection.

    Times become timestamps, the CPU time is narrowed to int (null if it does not fit),
    pilot timing and metrics text are parsed into fields, durations are derived from the
    unparsed CPU time, and the I/O counters get their record names.
    """
    derived = job_record_columns()
    return jobs.select(*[derived.get(f, F.col(f)) for f in JOB_RECORD_FIELDS])


def task_records(tasks: DataFrame) -> DataFrame:
    """The 79-column task record: the snapshot with its 13 epoch-millisecond times as
    timestamps and ``indexName``, the UTC year of creation."""
    cols = [millis_to_timestamp(c).alias(c) if c in TASK_MILLIS_COLUMNS else F.col(c) for c in tasks.columns]
    return tasks.select(*cols, creation_year("creationdate").alias("indexName"))
