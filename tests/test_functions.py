import pytest
from pyspark.sql import functions as F

from gridledger.functions.durations import duration_columns, duration_columns_from_millis
from gridledger.functions.formats import format_list
from gridledger.functions.jobtext import job_metrics_columns, pilot_timing_columns
from gridledger.functions.times import (creation_year, iso_text, millis_as_iso_seconds, parse_text_time,
                                        text_as_millis_seconds, timestamp_to_millis)

PILOT_CASES = [
    ("1|2|3|4|5", (1, 2, 3, 4, 5)),
    ("1.9|2|3|-4.9", (1, 2, 3, -4, 0)),
    ("1|2|3|4|5|6", (1, 2, 3, 4, 5)),
    (None, (0, 0, 0, 0, 0)),
    ("1|2", (1, 2, None, None, None)),
    ("a|2|3|4", (None, 2, 3, 4, 0)),
    ("1|2|3|4|", (1, 2, 3, 4, None)),
    ("|||", (None, None, None, None, 0)),
    ("99999999999|1|1|1|1", (None, 1, 1, 1, 1)),
]


def test_pilot_timing(spark):
    df = spark.createDataFrame([(t,) for t, _ in PILOT_CASES], "pilottiming string")
    got = [tuple(r) for r in df.select(*pilot_timing_columns()).collect()]
    assert got == [e for _, e in PILOT_CASES]


METRIC_CASES = [
    ("coreCount=8 dbTime=1.5 dbData=5000000000 foo=1 bar", (1.5, 5000000000, None, "foo=1 bar")),
    ("nEvents=3 workDirSize=7", (None, None, 7, None)),
    ("dbData=1 dbData=2", (None, 2, None, None)),
    ("coreCount", (None, None, None, "coreCount")),
    ("", (None, None, None, None)),
    (None, (0.0, 0, 0, None)),
    ("dbData=1.5 a=b=c", (None, None, None, "a=b=c")),
    ("x  dbTime=2 y", (2.0, None, None, "x  y")),
]


def test_job_metrics(spark):
    df = spark.createDataFrame([(t,) for t, _ in METRIC_CASES], "jobmetrics string")
    got = [tuple(r) for r in df.select(*job_metrics_columns()).collect()]
    assert got == [e for _, e in METRIC_CASES]


DURATION_CASES = [
    ("10:00:00", "10:05:00", "11:05:00", 1800, (3600, 0.5, 300)),
    ("10:00:00", "10:05:00", "11:05:00", 28800, (3600, 8.0, 300)),
    ("10:00:00", "10:05:00", "11:05:00", None, (0, 0.0, 0)),
    ("10:00:00", None, "11:05:00", 1800, (0, 0.0, 0)),
    ("10:00:00", "10:05:00", "10:05:00", 10, (0, 0.0, 300)),
    ("10:00:00", "10:05:00", "10:04:00", 10, (-60, 0.0, 300)),
    ("10:00:00", "10:00:00.9", "10:00:01.1", 1, (1, 1.0, 0)),
]


def _day(t):
    return None if t is None else f"2018-03-02 {t}"


def test_durations_text_and_millis(spark):
    rows = [(_day(c), _day(s), _day(e), cpu) for c, s, e, cpu, _ in DURATION_CASES]
    df = spark.createDataFrame(rows, "creationtime string, starttime string, endtime string, cpuconsumptiontime bigint")
    got = [tuple(r) for r in df.select(*duration_columns()).collect()]
    assert got == [x[-1] for x in DURATION_CASES]
    ms = df.select("cpuconsumptiontime", *[timestamp_to_millis(parse_text_time(c)).alias(c)
                                           for c in ("creationtime", "starttime", "endtime")])
    got_ms = [tuple(r) for r in ms.select(*duration_columns_from_millis("creationtime", "starttime", "endtime")).collect()]
    assert got_ms == got


def test_time_forms(spark):
    df = spark.createDataFrame([("2018-03-02 10:00:00.0", 1519984800999, "2018-03-02 10:00:00.5", 1514764799999),
                                (None, None, None, 1514764800000),
                                ("2018-03-02", None, "garbage", 1514764800000)],
                               "t string, ms bigint, s string, created bigint")
    got = df.select(iso_text("t"), millis_as_iso_seconds("ms"), text_as_millis_seconds("s"),
                    creation_year("created"), parse_text_time("t").isNull()).collect()
    assert tuple(got[0]) == ("2018-03-02T10:00:00.0", "2018-03-02T10:00:00", 1519984800000, "2017", False)
    assert tuple(got[1]) == (None, "0", 0, "2018", True)
    assert tuple(got[2])[2:] == (0, "2018", True)


def test_format_lists(spark):
    df = spark.createDataFrame([("AOD..log.",), ("",), ("AOD",)], "f string")
    assert [r[0] for r in df.select(format_list("f")).collect()] == [["AOD", "", "log", ""], [""], ["AOD"]]


def test_conform_types_a_batch(spark):
    from pyspark.sql.types import StructType
    from gridledger.operators.records import conform
    # Made-up batch: a time in epoch milliseconds, a number as text, one that does not fit, and a missing column.
    df = spark.createDataFrame([(1709251200500, "7", "x")], "Created bigint, cores string, goal string")
    target = StructType.fromDDL("created timestamp, cores int, goal int, site string")
    row = conform(df, target).selectExpr("date_format(created, 'yyyy-MM-dd HH:mm:ss.SSS') AS t", "cores", "goal", "site").first()
    assert tuple(row) == ("2024-03-01 00:00:00.500", 7, None, None)
