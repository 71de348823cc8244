"""Every version of each flight over successive extracts, in one catalog table.

The table only grows: each extract adds a partition with the flights that are new, have
changed or are gone since the extract before.  When a version ended is the moment of the
next one, so no stored row is ever rewritten, and loading an extract again replaces its
own partition with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.sources.schemas import FLIGHTS

COLUMNS = tuple(FLIGHTS.names)


def _latest(versions: DataFrame) -> DataFrame:
    """The newest version of each flight: its columns as ``old`` and whether it is gone."""
    newest = F.max_by(F.struct(F.struct(*COLUMNS).alias("old"), "gone"), "valid_from")
    return versions.groupBy("flight_id").agg(newest.alias("v")).select(
        F.col("flight_id").alias("old_id"), "v.old", "v.gone")


def load_extract(flights: DataFrame, moment: dt.datetime, table: str) -> None:
    """Add the extract taken at ``moment`` to the history in catalog table ``table``.

    Extracts must be loaded in the order they were taken.  The last one may be loaded
    again, which a rerun after a stop does.
    """
    spark = flights.sparkSession
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ("
              + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHTS.fields)
              + ", gone BOOLEAN, valid_from TIMESTAMP_NTZ) USING parquet PARTITIONED BY (valid_from)")
    new = flights.select(F.struct(*COLUMNS).alias("new"))
    before = _latest(spark.table(table).where(F.col("valid_from") < at))
    both = before.join(new, F.col("old_id") == F.col("new.flight_id"), "full_outer")
    appeared = F.col("new").isNotNull() & (F.coalesce("gone", F.lit(True))
                                           | ~F.col("new").eqNullSafe(F.col("old")))
    vanished = F.col("new").isNull() & ~F.col("gone")
    rows = both.where(appeared | vanished).select(
        F.coalesce("new", "old").alias("f"), vanished.alias("gone"))
    rows = rows.select(*(F.col(f"f.{c}") for c in COLUMNS), "gone").checkpoint()
    rows.createOrReplaceTempView("changed_flights")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (valid_from = "
              f"TIMESTAMP_NTZ'{moment.isoformat(sep=' ')}') SELECT * FROM changed_flights")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per version of a flight with the period in which it held; open if the newest."""
    order = Window.partitionBy("flight_id").orderBy("valid_from")
    return (spark.table(table).withColumn("valid_to", F.lead("valid_from").over(order))
            .where(~F.col("gone")).select(*COLUMNS, "valid_from", "valid_to"))
