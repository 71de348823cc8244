"""Warehouse copies: the seats snapshot, the date-partitioned flights copy,
reading one date back, and merging a new extract into the copy.

Copies are written with an explicit ``partitionOverwriteMode`` so that the
result does not depend on the session's setting: a full copy replaces the
whole table, stale partitions included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmart.functions.calendar import report_date
from airmart.functions.durations import duration_seconds
from airmart.plans.reports.statements import with_views
from airmart.plans.views import FLIGHTS_VIEW_COLUMNS
from airmart.session import run_location, shared_dir
from airmart.sinks.tables import is_location, read_target
from airmart.sources.jdbc import read_jdbc
from airmart.sources.model import load_model
from airmart.sources.schemas import SEATS

PARTITION_COLUMN = "data_actual_departure"

FLIGHTS_COPY_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()), T.StructField("flight_no", T.StringType()),
    T.StructField("scheduled_departure", T.TimestampNTZType()),
    T.StructField("scheduled_arrival", T.TimestampNTZType()),
    T.StructField("departure_airport", T.StringType()), T.StructField("departure_city", T.StringType()),
    T.StructField("arrival_airport", T.StringType()), T.StructField("arrival_city", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("aircraft_code", T.StringType()),
    T.StructField("actual_departure", T.TimestampNTZType()),
    T.StructField("actual_arrival", T.TimestampNTZType()),
    T.StructField("scheduled_duration", T.LongType()), T.StructField("actual_duration", T.LongType()),
    T.StructField(PARTITION_COLUMN, T.DateType()),
])


def copy_table_snapshot(source: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace ``target`` with exactly the rows of ``source``: nothing filtered or changed.

    ``fmt="hive"`` writes a Hive-format catalog table (the session needs Hive
    support); any file format writes a catalog table or a storage location.
    """
    writer = source.write.mode("overwrite").format(fmt)
    if is_location(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def copy_jdbc_table(spark: SparkSession, url: str, table: str, target: str,
                    user: str | None = None, password: str | None = None,
                    driver: str | None = None, fmt: str = "parquet",
                    partition_column: str | None = None,
                    num_partitions: int | None = None) -> None:
    """Copy a relation of the operational database whole into a warehouse table."""
    source = read_jdbc(spark, url, table, user=user, password=password, driver=driver,
                       partition_column=partition_column, num_partitions=num_partitions)
    copy_table_snapshot(source, target, fmt)


def with_departure_date(flights_v: DataFrame, source_tz: str = "UTC",
                        report_tz: str = "UTC") -> DataFrame:
    """flights_view rows plus the calendar date of the actual departure (NULL if none)."""
    return flights_v.select(*FLIGHTS_VIEW_COLUMNS,
                            report_date("actual_departure", source_tz, report_tz)
                            .alias(PARTITION_COLUMN))


def write_flights_copy(rows: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace the whole partitioned copy with ``rows``.

    Rows are rebalanced on the date first: one task per date-sized chunk
    writes each partition, so a date holding a large share of the rows is
    split rather than written by one task, and small dates do not scatter
    into many small files.
    """
    writer = (rows.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").format(fmt)
              .partitionBy(PARTITION_COLUMN))
    if is_location(target):
        writer.option("partitionOverwriteMode", "static").save(target)
    else:
        # The table is created anew; it would keep the option and never overwrite by date.
        writer.saveAsTable(target)


def copy_flights_by_departure_date(flights_v: DataFrame, target: str, source_tz: str = "UTC",
                                   report_tz: str = "UTC", fmt: str = "parquet") -> None:
    """Copy flights_view into ``target`` partitioned by actual departure date."""
    write_flights_copy(with_departure_date(flights_v, source_tz, report_tz), target, fmt)


def read_flights_copy(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The flights copy with its partition column typed as DATE."""
    if is_location(target):
        return spark.read.format(fmt).schema(FLIGHTS_COPY_SCHEMA).load(target)
    return spark.table(target)


def flights_copy_for_date(spark: SparkSession, target: str, day: dt.date | str | None,
                          fmt: str = "parquet") -> DataFrame:
    """Copied flights of one actual departure date; ``None`` gives flights that never left.

    The filter is on the partition column, so only that partition is listed
    and read.
    """
    copy = read_flights_copy(spark, target, fmt)
    if day is None:
        return copy.where(F.col(PARTITION_COLUMN).isNull())
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return copy.where(F.col(PARTITION_COLUMN) == F.lit(day))


class IncompleteCopyError(RuntimeError):
    """There is data at the target, but no sign that writing it was ever finished."""


class _Files:
    """Small marker files on whatever file system a location is on."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.system = self.path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, location: str) -> bool:
        return self.system.exists(self.path(location))

    def has_content(self, location: str) -> bool:
        return self.exists(location) and len(self.system.listStatus(self.path(location))) > 0

    def mark(self, location: str) -> None:
        self.system.create(self.path(location), True).close()

    def remove_mark(self, location: str) -> None:
        self.system.delete(self.path(location), False)


def change_location(spark: SparkSession, target: str) -> str:
    """Where the upsert writes the new contents of the dates it changes, before the target."""
    if is_location(target):
        return f"{target.rstrip('/')}__change"
    return f"{shared_dir(spark)}/{target}__change"


def _clear_date(spark: SparkSession, target: str, day: dt.date | None, fmt: str) -> None:
    """Leave a partition of the copy without rows."""
    names = [n for n in FLIGHTS_COPY_SCHEMA.names if n != PARTITION_COLUMN]
    if is_location(target):
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        schema = T.StructType([FLIGHTS_COPY_SCHEMA[n] for n in names])
        (spark.createDataFrame([], schema).write.mode("overwrite").format(fmt)
         .save(f"{target.rstrip('/')}/{PARTITION_COLUMN}={folder}"))
    else:
        value = "NULL" if day is None else f"DATE'{day.isoformat()}'"
        spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({PARTITION_COLUMN} = {value}) "
                  f"SELECT {', '.join('NULL' for _ in names)} WHERE false")


def _apply_change(spark: SparkSession, target: str, fmt: str) -> None:
    """Put the committed change into the target; doing it again gives the same table."""
    change = change_location(spark, target)
    rows = read_flights_copy(spark, change, fmt)
    # A date that loses its last flight is in the change as a row without one.
    days = {r[0]: r[1] for r in rows.groupBy(PARTITION_COLUMN).agg(F.count("flight_id")).collect()}
    new = rows.where(F.col("flight_id").isNotNull()).hint("rebalance", PARTITION_COLUMN)
    if is_location(target):
        (new.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN).save(target))
    else:
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "dynamic")
        try:
            new.write.insertInto(target, overwrite=True)
        finally:
            spark.conf.set(setting, before)
    for day in (day for day, flights in days.items() if not flights):
        _clear_date(spark, target, day, fmt)
    _Files(spark, change).mark(f"{change}/_APPLIED")


def _first_load(spark: SparkSession, current: DataFrame, target: str, fmt: str) -> bool:
    """Write the extract if there is no copy yet; whether it did."""
    if not is_location(target):
        if spark.catalog.tableExists(target):
            return False
        write_flights_copy(current, target, fmt)  # in the catalog only once it is complete
        return True
    target = target.rstrip("/")
    files, loading = _Files(spark, target), f"{target}__loading"
    if files.exists(f"{target}/_SUCCESS"):
        return False
    if files.has_content(target) and not files.exists(loading):
        raise IncompleteCopyError(f"{target} holds data without a _SUCCESS marker")
    files.mark(loading)
    write_flights_copy(current, target, fmt)
    files.remove_mark(loading)
    return True


def upsert_flights_copy(spark: SparkSession, current: DataFrame, target: str,
                        fmt: str = "parquet") -> None:
    """Merge a new extract (flights_view rows plus date) into the partitioned copy at ``target``.

    ``target`` is a storage location or a catalog table; without one yet, the extract is
    written once.  Otherwise only the dates that the merge touches are written: those of
    the extract's rows and those its flights were filed under before.  To find the latter,
    the ids of the whole copy are read, but no other column of untouched dates.

    A rerun after a stop at any moment gives the same table.  The complete new contents of
    the touched dates are committed beside the target first, and a change that was committed
    but not fully applied is applied again before anything else.  Data at a location that no
    finished write left there raises :class:`IncompleteCopyError`.
    """
    shared_dir(spark)
    current = current.select(*FLIGHTS_COPY_SCHEMA.names)
    change = change_location(spark, target)
    files = _Files(spark, change)
    if files.exists(f"{change}/_SUCCESS") and not files.exists(f"{change}/_APPLIED"):
        _apply_change(spark, target, fmt)
    if _first_load(spark, current, target, fmt):
        return
    previous = read_flights_copy(spark, target, fmt)
    ids = current.select("flight_id")
    moved = previous.select("flight_id", PARTITION_COLUMN).join(ids, "flight_id", "left_semi")
    touched = (moved.select(PARTITION_COLUMN).unionByName(current.select(PARTITION_COLUMN))
               .distinct().checkpoint())
    # At most a calendar's worth of dates.
    days = [r[0] for r in touched.collect()]
    listed = F.col(PARTITION_COLUMN).isin([d for d in days if d is not None])
    if None in days:
        listed = F.coalesce(listed, F.lit(True))
    rows = current.unionByName(previous.where(listed).select(*FLIGHTS_COPY_SCHEMA.names)
                               .join(ids, "flight_id", "left_anti"))
    emptied = touched.join(rows.select(F.col(PARTITION_COLUMN).alias("filled")).distinct(),
                           F.col(PARTITION_COLUMN).eqNullSafe(F.col("filled")), "left_anti")
    write_flights_copy(rows.unionByName(emptied, allowMissingColumns=True), change, fmt)
    _apply_change(spark, target, fmt)


def utc_wall_clock(instant: str) -> F.Column:
    """A zoned time as the wall clock of UTC, whatever the session's time zone."""
    return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, "
                  f"CAST(unix_micros({instant}) AS DECIMAL(20, 0)) / 1000000)")


def from_database(flights_v: DataFrame) -> DataFrame:
    """The database's flights view in the warehouse's types: UTC wall clocks and whole seconds.

    The database delivers zoned times and durations as interval text.
    """
    times = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")
    durations = ("scheduled_duration", "actual_duration")
    return flights_v.withColumns({**{c: utc_wall_clock(c) for c in times},
                                  **{c: duration_seconds(c) for c in durations}})


def import_flights(flights_v: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace the partitioned flights copy by the database's own flights view."""
    copy_flights_by_departure_date(from_database(flights_v), target, fmt=fmt)


def import_flights_from_database(spark: SparkSession, url: str, target: str,
                                 table: str = "flights_v", user: str | None = None,
                                 password: str | None = None, driver: str | None = None,
                                 num_partitions: int = 16, fmt: str = "parquet") -> None:
    """Read the flights view over JDBC, in ranges of ``flight_id``, and copy it to ``target``."""
    import_flights(read_jdbc(spark, url, table, user=user, password=password, driver=driver,
                             partition_column="flight_id", num_partitions=num_partitions), target, fmt)


def run_copy_seats_snapshot(spark: SparkSession, source_dir: str,
                            target: str | None = None) -> DataFrame:
    """Copy the seats extract into a fresh warehouse location and return the copy."""
    target = target or run_location(spark, "seats")
    copy_table_snapshot(load_model(spark, source_dir).raw("seats"), target)
    return read_target(spark, target, schema=SEATS)


def run_copy_flights_by_departure_date(spark: SparkSession, source_dir: str,
                                       target: str | None = None) -> DataFrame:
    target = target or run_location(spark, "flights_copy")
    copy_flights_by_departure_date(load_model(spark, source_dir).flights_view, target)
    return read_flights_copy(spark, target)


def run_flights_copy_for_date(spark: SparkSession, source_dir: str,
                              day: dt.date | str | None = None) -> DataFrame:
    """Write the copy, then read back one date; by default flights that never left."""
    target = run_location(spark, "flights_copy")
    copy_flights_by_departure_date(load_model(spark, source_dir).flights_view, target)
    return flights_copy_for_date(spark, target, day)


def run_flights_copy_upsert(spark: SparkSession, source_dir: str,
                            target: str | None = None) -> DataFrame:
    """Merge the extract into the copy at ``target`` (empty when new) and return it."""
    target = target or run_location(spark, "flights_copy")
    current = with_departure_date(load_model(spark, source_dir).flights_view)
    upsert_flights_copy(spark, current, target)
    return read_flights_copy(spark, target)


COPY_SEATS_SNAPSHOT_SQL = "SELECT aircraft_code, seat_no, fare_conditions FROM seats"

COPY_FLIGHTS_BY_DEPARTURE_DATE_SQL = with_views(
    f"SELECT *, CAST(actual_departure AS DATE) AS {PARTITION_COLUMN} FROM fv")

FLIGHTS_COPY_FOR_DATE_SQL = with_views(
    f"SELECT *, CAST(actual_departure AS DATE) AS {PARTITION_COLUMN} FROM fv "
    "WHERE actual_departure IS NULL")

FLIGHTS_COPY_UPSERT_SQL = COPY_FLIGHTS_BY_DEPARTURE_DATE_SQL
