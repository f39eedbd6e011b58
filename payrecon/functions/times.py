"""Time rendering and elapsed-time expressions (session time zone is UTC)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrecon import DEFAULT_AS_OF

ISO_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def as_of_literal(as_of: str | _dt.datetime | None = None) -> Column:
    """A point in time given as ISO text (``...Z``) or a datetime, as a timestamp column."""
    value = as_of or DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value)
    return F.lit(str(value)).cast("timestamp")


def ymd(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def hms(ts: Column) -> Column:
    return F.date_format(ts, "HHmmss")


def hhmm_12(ts: Column) -> Column:
    """12-hour clock without separator: 13:05 is '0105', 00:30 is '1230'."""
    return F.date_format(ts, "hhmm")


def hhmm_24(ts: Column) -> Column:
    return F.date_format(ts, "HHmm")


def iso_date(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def iso_ts(ts: Column) -> Column:
    """Milliseconds truncated, literal Z (times are UTC)."""
    return F.date_format(ts, ISO_TS_FORMAT)


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(60_000_000.0)


def join_date_time(date_text: Column, time_text: Column) -> Column:
    """``yyyy-MM-dd`` plus ``HH:mm:ss`` as a UTC timestamp; NULL if either is bad."""
    return F.try_to_timestamp(F.concat_ws(" ", date_text, time_text),
                              F.lit("yyyy-MM-dd HH:mm:ss"))
