"""Loading the airline model from table extracts.

``load_model`` returns an :class:`AirlineModel` whose tables are read lazily:
a report that needs three tables never touches the other four.  Every table
is read with its declared schema, and the three tables that may hold exact
repeated rows are reduced to one copy of each row, because every report
counts such a row once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airmart.operators.groups import one_copy
from airmart.sources.schemas import REPEAT_KEYS, SIDE_SCHEMAS, TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """An extract lacks a column its declared schema requires."""


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table's extract inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               strict: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``strict`` the file's own schema is checked first, so a missing
    column fails loudly instead of turning into a column of NULLs.  Only a
    file footer is read for that check.
    """
    schema = (TABLE_SCHEMAS | SIDE_SCHEMAS)[name]
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if strict:
        found = reader.load(path).columns
        missing = [f.name for f in schema.fields if f.name not in found]
        if missing:
            raise MissingColumnError(f"{name} at {path} lacks columns {missing}")
    return reader.schema(schema).load(path)


class AirlineModel:
    """The seven airline tables, read on first use.

    Attribute access returns the clean table (exact repeats removed where the
    extract may carry them); :meth:`raw` returns a table exactly as stored.
    A model can also be built from ready DataFrames with :meth:`from_frames`.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 fmt: str = "parquet", strict: bool = True,
                 frames: dict[str, DataFrame] | None = None,
                 database: str | None = None, clean_input: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.strict = strict
        self.database = database
        # Tables that were de-duplicated when loaded need no second pass.
        self.clean_input = clean_input
        self._frames = dict(frames or {})
        self._row_counts: dict[str, int] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "AirlineModel":
        return cls(spark, frames=frames)

    def raw(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.database is not None:
            return self._opened(name, self.spark.table(f"{self.database}.{name}"))
        if self.source_dir is None:
            raise KeyError(f"table {name} was neither given nor has a source folder")
        df = read_table(self.spark, table_path(self.source_dir, name, self.fmt), name,
                        self.fmt, self.strict)
        return self._opened(name, df)

    def _opened(self, name: str, df: DataFrame) -> DataFrame:
        """Remember a table and, where its files tell it without being read, its number of rows."""
        self._frames[name] = df
        if name in REPEAT_KEYS and self.fmt != "csv":
            self._row_counts[name] = df.count()
        return df

    def clean(self, name: str) -> DataFrame:
        """The table with one copy of each row."""
        return self._once(name, self.raw(name))

    def _once(self, name: str, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """One copy of each row, with the rows spread by the column of the next join.

        That is the first column of the key unless ``spread_by`` names another.  The
        shuffle that brings copies together then serves the join too.
        """
        if name not in REPEAT_KEYS or self.clean_input:
            return df
        return one_copy(df, spread_by or REPEAT_KEYS[name][0], self.row_count(name))

    def row_count(self, name: str) -> int:
        """Rows of a raw table as found when it was opened; 0 where that isn't known."""
        self.raw(name)
        return self._row_counts.get(name, 0)

    def table(self, name: str, *columns: str, spread_by: str | None = None) -> DataFrame:
        """The key and ``columns`` of a table, one copy of each row.

        Rows that agree on the key are copies, so the distinct projection has
        exactly one row per row of the clean table.  Projecting first means
        the de-duplicating shuffle carries and hashes only what the job reads
        (not the long contact texts, say), and two jobs asking for the same
        columns share one plan that Spark can reuse.
        """
        if not columns:
            return self.clean(name)
        key = REPEAT_KEYS.get(name, ())
        rows = self.raw(name).select(*dict.fromkeys([*key, *columns]))
        return self._once(name, rows, spread_by)

    def keys(self, name: str) -> DataFrame:
        """Key values of a table, repeats kept: enough for semi- and anti-joins."""
        return self.raw(name).select(*REPEAT_KEYS.get(name, ()))

    @cached_property
    def airports(self) -> DataFrame:
        return self.clean("airports")

    @cached_property
    def aircrafts(self) -> DataFrame:
        return self.clean("aircrafts")

    @cached_property
    def seats(self) -> DataFrame:
        return self.clean("seats")

    @cached_property
    def flights(self) -> DataFrame:
        return self.clean("flights")

    @cached_property
    def bookings(self) -> DataFrame:
        return self.clean("bookings")

    @cached_property
    def tickets(self) -> DataFrame:
        return self.clean("tickets")

    @cached_property
    def ticket_flights(self) -> DataFrame:
        return self.clean("ticket_flights")

    # Projections the jobs share; one object each, so plans that read the
    # same projection reuse one de-duplicating exchange.
    @cached_property
    def booking_refs(self) -> DataFrame:
        return self.keys("bookings")

    @cached_property
    def ticket_owners(self) -> DataFrame:
        return self.table("tickets", "book_ref", "passenger_id", spread_by="book_ref")

    @cached_property
    def ticket_holders(self) -> DataFrame:
        """The rows of ``ticket_owners``, spread by ticket for a join with legs."""
        return self.table("tickets", "book_ref", "passenger_id")

    @cached_property
    def ticket_people(self) -> DataFrame:
        return self.table("tickets", "passenger_id", "passenger_name", "contact_data")

    @cached_property
    def leg_keys(self) -> DataFrame:
        return self.table("ticket_flights", "ticket_no")

    @cached_property
    def leg_amounts(self) -> DataFrame:
        return self.table("ticket_flights", "amount")

    @cached_property
    def flights_view(self) -> DataFrame:
        from airmart.plans.views import flights_view
        return flights_view(self.flights, self.airports)

    @cached_property
    def routes_view(self) -> DataFrame:
        from airmart.plans.views import routes_view
        return routes_view(self.flights_view)


def load_model(spark: SparkSession, source_dir: str, fmt: str = "parquet",
               strict: bool = True) -> AirlineModel:
    """Open the airline tables stored as ``<source_dir>/<table>.<fmt>``.

    A source ``catalog:<database>`` opens clean catalog tables; see :func:`catalog_model`.
    """
    if source_dir.startswith("catalog:"):
        return catalog_model(spark, source_dir.removeprefix("catalog:"))
    return AirlineModel(spark, source_dir, fmt, strict)


def catalog_model(spark: SparkSession, database: str) -> AirlineModel:
    """Open the clean tables that ``load_into_catalog`` wrote to ``database``.

    They hold one copy of each row already, and the fact tables are bucketed
    on their join keys, so reports skip de-duplication and join tickets with
    legs without a shuffle.
    """
    return AirlineModel(spark, database=database, clean_input=True)
