"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples: equality ignores row order only."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)
