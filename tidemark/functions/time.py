"""Time expressions.  All of them work on instants and ignore the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def micros(span) -> int:
    """A duration (timedelta, seconds as a number, or Spark interval text) in microseconds."""
    if isinstance(span, dt.timedelta):
        return span.days * 86_400_000_000 + span.seconds * 1_000_000 + span.microseconds
    if isinstance(span, (int, float)):
        return int(round(span * 1_000_000))
    amount, unit = str(span).split()
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
    return int(float(amount) * scale[unit.rstrip("s")])


def bin_us(ts: Column, n: int) -> Column:
    """Floor a time to a multiple of ``n`` microseconds counted from the epoch.

    ``pmod`` keeps times before 1970 in the bucket below them.
    """
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(int(n))))


def time_bin(ts: Column, span) -> Column:
    """Floor a time to a multiple of ``span`` counted from the epoch."""
    return bin_us(ts, micros(span))


def bin_index(ts: Column, span) -> Column:
    """The epoch bucket number of a time, as a long (floor division)."""
    n = micros(span)
    u = F.unix_micros(ts)
    return F.floor(u / F.lit(n)).cast("long")


def window_start(ts: Column, size) -> Column:
    return time_bin(ts, size)


def window_end(ts: Column, size) -> Column:
    return F.timestamp_micros(F.unix_micros(time_bin(ts, size)) + F.lit(micros(size)))


def shift_us(ts: Column, n: int) -> Column:
    """``ts`` moved by ``n`` (signed) microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(n)))


def shift(ts: Column, span) -> Column:
    """``ts`` moved by a duration, exactly to the microsecond."""
    return shift_us(ts, micros(span))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def local_text(ts: Column, zone: str) -> Column:
    """Write an instant as local time in ``zone``: ``dd-MM-yyyy HH:mm:ss.FFF``.

    ``FFF`` is the millisecond digits (truncated) with trailing zeros removed,
    and no dot when none remain.
    """
    wall = F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))
    text = F.date_format(wall, "dd-MM-yyyy HH:mm:ss.SSS")
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "[.]$", "")


def latest_time(*frames_and_columns: tuple[DataFrame, str]):
    """The greatest value of the given time columns: the point a log has reached.

    Used as the default ``now`` of the lookback queries.  Only one scalar per
    input comes back to the driver.
    """
    best = None
    for frame, column in frames_and_columns:
        value = frame.agg(F.max(column)).first()[0]
        if value is not None and (best is None or value > best):
            best = value
    return best
