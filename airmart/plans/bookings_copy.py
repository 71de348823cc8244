"""Incremental copy of bookings, with their tickets and legs, from the operational database.

Each run adds one partition to the tables of bookings, tickets and legs: the bookings made
since shortly before the last run, as the database shows them now.  The newest version of a
booking counts, with the tickets and legs read together with it, so nothing that is stored is
ever rewritten.  A run counts once its moment stands in the table of runs, which is written
last: what a stopped run left behind is never read, and the next run starts where the last
finished one ended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.operators.groups import one_copy, spread
from airmart.sources.jdbc import read_jdbc, time_literal
from airmart.sources.schemas import TABLE_SCHEMAS

OVERLAP = dt.timedelta(hours=72)
"""How late a booking may appear in the database, or still change."""


@dataclass(frozen=True)
class CopyTables:
    """Catalog names of the copy's tables."""

    bookings: str
    tickets: str
    ticket_flights: str
    runs: str


def _moment(moment: dt.datetime) -> str:
    return f"TIMESTAMP_NTZ'{moment.isoformat(sep=' ')}'"


def _create(spark: SparkSession, tables: CopyTables) -> None:
    for name in ("bookings", "tickets", "ticket_flights"):
        columns = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in TABLE_SCHEMAS[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {getattr(tables, name)} ({columns}loaded_at TIMESTAMP_NTZ) "
                  "USING parquet PARTITIONED BY (loaded_at)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {tables.runs} (loaded_at TIMESTAMP_NTZ) USING parquet")


def _write_run(rows: DataFrame, name: str, table: str, moment: dt.datetime, key: str,
               chosen: DataFrame | None = None) -> DataFrame:
    """Replace the run's partition by one copy of each row and return it as written.

    Only rows whose ``key`` is among the ``chosen`` ones are written, if these are given.  Their
    number decides how finely the rows are spread.
    """
    keys = 0
    if chosen is not None:
        keys = chosen.count()
        rows = rows.join(spread(chosen.select(key), keys, key), key, "left_semi")
    spark = rows.sparkSession
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (loaded_at = {_moment(moment)}) "
              "SELECT * FROM {rows}", rows=one_copy(rows.select(*TABLE_SCHEMAS[name].names), key, keys))
    return spark.table(table).where(f"loaded_at = {_moment(moment)}")


def last_run(spark: SparkSession, tables: CopyTables) -> dt.datetime | None:
    """The moment up to which the copy has come; none before the first run."""
    _create(spark, tables)
    return spark.table(tables.runs).agg(F.max("loaded_at")).first()[0]


def read_since(previous: dt.datetime | None, overlap: dt.timedelta = OVERLAP) -> dt.datetime | None:
    """From which ``book_date`` on the run after ``previous`` reads bookings; none for all."""
    return None if previous is None else previous - overlap


def copy_bookings(bookings: DataFrame, tickets: DataFrame, ticket_flights: DataFrame, moment: dt.datetime,
                  tables: CopyTables, overlap: dt.timedelta = OVERLAP) -> None:
    """Add what the database shows at ``moment`` of bookings that are new or may have changed.

    Tickets and legs without such a booking are left out, so the three may be given whole.
    A run at a moment that the copy has already reached changes nothing.
    """
    spark = bookings.sparkSession
    previous = last_run(spark, tables)
    if previous is not None and moment <= previous:
        return
    since = read_since(previous, overlap)
    if since is not None:
        bookings = bookings.where(f"book_date >= {_moment(since)}")
    # Each table is chosen by what was written of the one before, so that the three agree
    # even if the database moves on while it is read.
    new = _write_run(bookings, "bookings", tables.bookings, moment, "book_ref")
    new = _write_run(tickets, "tickets", tables.tickets, moment, "book_ref", new)
    _write_run(ticket_flights, "ticket_flights", tables.ticket_flights, moment, "ticket_no", new)
    spark.sql(f"INSERT INTO {tables.runs} VALUES ({_moment(moment)})")


def copy_bookings_from_database(spark: SparkSession, url: str, moment: dt.datetime, tables: CopyTables,
                                user: str | None = None, password: str | None = None,
                                driver: str | None = None, num_partitions: int = 16,
                                overlap: dt.timedelta = OVERLAP) -> None:
    """Continue the copy from the database's own tables, read over JDBC in ranges of ``book_date``.

    The database itself selects the bookings to read and finds their tickets and legs.
    """
    since = read_since(last_run(spark, tables), overlap)
    chosen = "" if since is None else f' WHERE b."book_date" >= {time_literal(since)}'
    with_tickets = 'bookings b JOIN tickets t ON t."book_ref" = b."book_ref"'
    sources = {"bookings": ("b", "bookings b"), "tickets": ("t", with_tickets),
               "ticket_flights": ("l", with_tickets + ' JOIN ticket_flights l ON l."ticket_no" = t."ticket_no"')}

    def read(name: str) -> DataFrame:
        alias, source = sources[name]
        columns = [f'{alias}."{c}"' for c in TABLE_SCHEMAS[name].names if c != "book_date"]
        query = f'(SELECT {", ".join(columns)}, b."book_date" FROM {source}{chosen}) new_rows'
        return read_jdbc(spark, url, query, user=user, password=password, driver=driver,
                         partition_column="book_date", num_partitions=num_partitions,
                         options={"preferTimestampNTZ": "true"})

    copy_bookings(read("bookings"), read("tickets"), read("ticket_flights"), moment, tables, overlap)


def _finished(spark: SparkSession, tables: CopyTables, name: str) -> DataFrame:
    return spark.table(getattr(tables, name)).join(spark.table(tables.runs).distinct(), "loaded_at", "left_semi")


def copied_bookings(spark: SparkSession, tables: CopyTables) -> DataFrame:
    """The newest version of each booking, when it was read and when it was first seen."""
    newest = F.max_by(F.struct("book_date", "total_amount"), "loaded_at")
    rows = spark.table(tables.bookings).count()
    return (spread(_finished(spark, tables, "bookings"), rows, "book_ref").groupBy("book_ref")
            .agg(newest.alias("b"), F.max("loaded_at").alias("loaded_at"), F.min("loaded_at").alias("first_loaded"))
            .select("book_ref", "b.*", "loaded_at", "first_loaded"))


def copied_tickets(spark: SparkSession, tables: CopyTables) -> DataFrame:
    """The tickets that each booking had when it was last read."""
    current = spread(copied_bookings(spark, tables).select("book_ref", "loaded_at"),
                     spark.table(tables.bookings).count(), "book_ref", "loaded_at")
    return spark.table(tables.tickets).join(current, ["book_ref", "loaded_at"], "left_semi")


def copied_legs(spark: SparkSession, tables: CopyTables) -> DataFrame:
    """The legs that each ticket had when its booking was last read."""
    current = spread(copied_tickets(spark, tables).select("ticket_no", "loaded_at"),
                     spark.table(tables.tickets).count(), "ticket_no", "loaded_at")
    return spark.table(tables.ticket_flights).join(current, ["ticket_no", "loaded_at"], "left_semi")


def copy_summary(spark: SparkSession, tables: CopyTables) -> DataFrame:
    """One row per copied booking with its numbers of tickets and legs."""
    legs = (spread(copied_legs(spark, tables).select("ticket_no"), spark.table(tables.tickets).count(), "ticket_no")
            .groupBy("ticket_no").agg(F.count("*").alias("legs")))
    counts = (copied_tickets(spark, tables).select("book_ref", "ticket_no").join(legs, "ticket_no", "left")
              .groupBy("book_ref").agg(F.count("*").alias("tickets"), F.sum("legs").alias("legs")))
    return copied_bookings(spark, tables).join(counts, "book_ref", "left").select(
        "book_ref", "book_date", "total_amount", F.coalesce("tickets", F.lit(0).cast("long")).alias("tickets"),
        F.coalesce("legs", F.lit(0).cast("long")).alias("legs"), "first_loaded")
