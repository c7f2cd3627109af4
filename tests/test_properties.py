"""Property checks of the text parsers against plain-Python statements of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.functions.jobtext import job_metrics_columns, pilot_timing_columns

_DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")
_INT = re.compile(r"^[+-]?\d+$")


def metrics_by_hand(text):
    if text is None:
        return (0.0, 0, 0, None)
    toks = text.split(" ")
    found = {}
    rest = []
    for t in toks:
        key = next((k for k in ("dbTime=", "dbData=", "workDirSize=") if t.startswith(k)), None)
        if key:
            found[key] = t[len(key):]
        elif not (t.startswith("coreCount=") or t.startswith("nEvents=")):
            rest.append(t)
    db_time = found.get("dbTime=")
    db_data, work = found.get("dbData="), found.get("workDirSize=")

    def as_int(v):
        if v is None or not _INT.match(v):
            return None
        n = int(v)
        return n if -2**63 <= n < 2**63 else None

    joined = " ".join(rest).strip(" ")
    return (float(db_time) if db_time is not None and _DEC.match(db_time) else None, as_int(db_data), as_int(work),
            joined or None)


def timing_by_hand(text):
    if text is None:
        return (0, 0, 0, 0, 0)
    parts = text.split("|")

    def val(i):
        if i >= len(parts) or not _DEC.match(parts[i]):
            return None
        n = int(float(parts[i]))
        return n if -2**31 <= n < 2**31 else None

    out = [val(i) for i in range(5)]
    if len(parts) == 4:
        out[4] = 0
    return tuple(out)


token = st.one_of(
    st.sampled_from(["coreCount=8", "nEvents=3", "dbTime=1.5", "dbData=12", "workDirSize=7", "dbData=1.5", "a=b=c",
                     "", "bare", "dbTime=x", "workDirSize=-4", "dbTime=2"]),
    st.from_regex(r"[a-zA-Z]{1,6}=[0-9]{1,4}", fullmatch=True))
metrics = st.one_of(st.none(), st.lists(token, max_size=6).map(" ".join))
part = st.one_of(st.sampled_from(["", "a", "1.9", "-4.9", "12", ".5", "99999999999"]),
                 st.integers(-1000, 100000).map(str))
timing = st.one_of(st.none(), st.lists(part, min_size=1, max_size=7).map("|".join))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(metrics, timing), min_size=40, max_size=80))
def test_parsers_follow_their_rules(spark, rows):
    df = spark.createDataFrame(rows, "jobmetrics string, pilottiming string")
    got = df.select(*job_metrics_columns(), *pilot_timing_columns()).collect()
    for (m, t), r in zip(rows, got):
        assert tuple(r)[:4] == metrics_by_hand(m), m
        assert tuple(r)[4:] == timing_by_hand(t), t
