"""Time conversions between the text, epoch-millisecond and timestamp forms the sources use.

All functions return Column expressions and assume the session time zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text times look like 2024-02-28 00:06:47 with an optional fraction of up to 9 digits.
TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_time(c) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS[.f]`` (UTC) to a timestamp, keeping the fraction.

    Null or text of any other shape gives null; nothing raises.
    """
    c = _col(c)
    return F.when(c.rlike(TEXT_TIME_PATTERN), c.try_cast("timestamp"))


def parse_text_time_seconds(c) -> Column:
    """As :func:`parse_text_time` but with the fraction dropped (whole seconds)."""
    return F.date_trunc("second", parse_text_time(c))


def millis_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp at millisecond precision; null stays null."""
    return F.timestamp_millis(_col(c))


def timestamp_to_millis(c) -> Column:
    """A timestamp to epoch milliseconds, fraction kept to the millisecond."""
    return F.unix_millis(_col(c))


def iso_text(c) -> Column:
    """Text job time with the space replaced by ``T``, keeping any fraction as written."""
    return F.replace(_col(c), F.lit(" "), F.lit("T"))


def iso_micros(c) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff`` text (UTC, six fraction digits)."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def millis_as_iso_seconds(c) -> Column:
    """Epoch milliseconds as ``yyyy-MM-ddTHH:mm:ss`` in whole seconds; null gives ``'0'``."""
    return F.coalesce(F.date_format(F.timestamp_millis(_col(c)), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("0"))


def text_as_millis_seconds(c) -> Column:
    """Text time to epoch milliseconds of the whole second; null or unparsable gives 0."""
    return F.coalesce(F.unix_seconds(parse_text_time(c)) * F.lit(1000), F.lit(0).cast("bigint"))


def creation_year(c_millis) -> Column:
    """The four-digit UTC year of an epoch-millisecond time, as text."""
    return F.date_format(F.timestamp_millis(_col(c_millis)), "yyyy")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, exact to the microsecond, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
