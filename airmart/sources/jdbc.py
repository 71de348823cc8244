"""Reading a relation of an operational database over JDBC.

Credentials and the connection come from the caller.  A large relation is
read in parallel by splitting a whole-number, date or timestamp column into
ranges; the bounds are asked from the database with one small aggregate query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def time_literal(value: dt.date) -> str:
    """A date or timestamp as every JDBC driver understands it."""
    if isinstance(value, dt.datetime):
        return f"{{ts '{value.isoformat(sep=' ')}'}}"
    return f"{{d '{value.isoformat()}'}}"


def time_ranges(column: str, low: dt.date, high: dt.date, n: int) -> list[str]:
    """``n`` conditions or fewer that each row meets one of, also rows outside the bounds or NULL."""
    edges = [time_literal(e) for e in sorted({low + (high - low) * i / n for i in range(1, n)} - {low})]
    if not edges:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:], strict=False)]
    return [f"({column} < {edges[0]} OR {column} IS NULL)", *between, f"{column} >= {edges[-1]}"]


def read_jdbc(spark: SparkSession, url: str, table: str, user: str | None = None,
              password: str | None = None, driver: str | None = None,
              partition_column: str | None = None, num_partitions: int | None = None,
              bounds: tuple[int, int] | tuple[dt.date, dt.date] | None = None, quote: str = '"',
              fetchsize: int = 10_000, options: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` whole; with ``partition_column`` as ``num_partitions`` range reads.

    ``bounds`` (lowest, highest value of the column) skip the bounds query;
    ``quote`` is the database's identifier quote (standard SQL: ``"``).
    """
    props = {"fetchsize": str(fetchsize), **(options or {})}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    if partition_column and num_partitions and num_partitions > 1:
        column = f"{quote}{partition_column}{quote}"
        if bounds is None:
            row = spark.read.jdbc(
                url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
                properties=props).first()
            bounds = (row[0], row[1]) if row is not None and row[0] is not None else None
        if bounds is not None and isinstance(bounds[0], dt.date):
            return spark.read.jdbc(url, table, predicates=time_ranges(column, *bounds, num_partitions),
                                   properties=props)
        if bounds is not None:
            return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds[0]),
                                   upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                                   properties=props)
    return spark.read.jdbc(url, table, properties=props)
