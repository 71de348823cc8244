"""Durations as whole seconds, and their text form ``H:MM:SS``.

Durations are kept as BIGINT seconds: they add, subtract and average exactly,
and a sum of many flights may run past 24 hours.  Text is only for display;
hours are unbounded with at least two digits and a negative duration gets a
leading '-'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier).

    NULL when either time is NULL.  Works on TIMESTAMP_NTZ without consulting
    the session time zone.
    """
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def fractional_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` as a DOUBLE, keeping the fraction."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def duration_text(seconds: str | Column) -> Column:
    """Render seconds as ``H:MM:SS``; 90067 gives ``25:01:07``, -60 ``-00:01:00``."""
    s = _col(seconds)
    mag = F.abs(s)
    body = F.format_string("%02d:%02d:%02d", F.floor(mag / 3600), F.floor(mag % 3600 / 60),
                           mag % 60)
    return F.when(s.isNull(), F.lit(None).cast("string")) \
        .when(s < 0, F.concat(F.lit("-"), body)).otherwise(body)


def duration_seconds(text: str | Column) -> Column:
    """Read ``[days day[s] ][-]H:MM:SS`` text as seconds; also the inverse of duration_text.

    Days and clock each carry their own sign, as databases print intervals:
    ``-2 days -03:00:00`` and ``1 day -01:00:00`` are both valid.  Hours may exceed 24.
    """
    t = F.trim(_col(text))
    days = F.coalesce(F.regexp_extract(t, r"^(-?\d+) days?", 1).try_cast("bigint"), F.lit(0))
    clock = r"(-?)(\d+):(\d+):(\d+)(?:\.\d+)?$"
    hours, minutes, seconds = (F.regexp_extract(t, clock, i).try_cast("bigint") for i in (2, 3, 4))
    time = F.coalesce(hours * 3600 + minutes * 60 + seconds,
                      F.when(t.rlike(r"^-?\d+ days?$"), F.lit(0)))
    sign = F.when(F.regexp_extract(t, clock, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return days * 86400 + sign * time
