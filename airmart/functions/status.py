"""The three status filters the reports use; they are not interchangeable.

Status values compare exactly, so a lower-case ``arrived `` is not Arrived,
and a NULL status passes none of the filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values of a flight's life cycle, as stored.
KNOWN_STATUSES = ("Scheduled", "On Time", "Delayed", "Departed", "Arrived", "Cancelled")
FLOWN_STATUSES = ("Arrived", "Departed")


def not_cancelled(status: str | Column = "status") -> Column:
    """Status known and not exactly 'Cancelled'; future flights stay."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isNotNull() & (col != F.lit("Cancelled"))


def arrived(status: str | Column = "status") -> Column:
    """Status exactly 'Arrived'."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isNotNull() & (col == F.lit("Arrived"))


def flown(status: str | Column = "status") -> Column:
    """Status exactly 'Arrived' or 'Departed'."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isNotNull() & col.isin(*FLOWN_STATUSES)


def known_status(status: str | Column = "status") -> Column:
    """Status is one of the life-cycle values above (NULL is not)."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isNotNull() & col.isin(*KNOWN_STATUSES)
