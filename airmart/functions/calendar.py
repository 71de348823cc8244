"""Calendar ranges and time-zone shifts for wall-clock timestamps.

A report that asks for "a day" or "a month" filters on a half-open range
``[start, end)`` of the raw timestamp column, so Parquet can skip row groups;
it never extracts year, month and day from every row.  When the stored wall
clock belongs to another zone than the one the report speaks in, the shift is
done with ``convert_timezone`` and stays in TIMESTAMP_NTZ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"


def shift_zone(ts: str | Column, source_tz: str = UTC, report_tz: str = UTC) -> Column:
    """Wall clock of ``source_tz`` as the wall clock of ``report_tz``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if source_tz == report_tz:
        return col
    return F.convert_timezone(F.lit(source_tz), F.lit(report_tz), col)


def report_date(ts: str | Column, source_tz: str = UTC, report_tz: str = UTC) -> Column:
    """Calendar date of a timestamp, in the report's zone."""
    return F.to_date(shift_zone(ts, source_tz, report_tz))


def _ntz(value: dt.datetime) -> Column:
    """A wall-clock literal, built from text so no time zone takes part."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def within(ts: str | Column, start: dt.datetime, end: dt.datetime,
           source_tz: str = UTC, report_tz: str = UTC) -> Column:
    """``start <= ts < end``, bounds given in the report's zone."""
    shifted = shift_zone(ts, source_tz, report_tz)
    return (shifted >= _ntz(start)) & (shifted < _ntz(end))


def day_range(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def month_range(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
