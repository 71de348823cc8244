"""Whether the warehouse copy of flights still equals the operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.plans.copies import FLIGHTS_COPY_SCHEMA, from_database, read_flights_copy, with_departure_date
from airmart.sources.jdbc import read_jdbc

COMPARED = tuple(c for c in FLIGHTS_COPY_SCHEMA.names if c != "flight_id")


def compare_flights(flights_v: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per flight and finding; none if ``copy`` holds exactly the rows of ``flights_v``.

    A flight is ``missing`` from the copy, ``extra`` in it, there more than once
    (``repeated``) or ``different``; only then ``differing_columns`` names the columns in
    which any row of the copy differs.  NULL equals NULL.
    """
    source = with_departure_date(flights_v).select("flight_id", F.struct(*COMPARED).alias("source"))
    copied = copy.select(F.col("flight_id").alias("copied_id"), F.struct(*COMPARED).alias("copy"))
    both = source.join(copied, F.col("flight_id").eqNullSafe(F.col("copied_id")), "full_outer")
    differs = {c: F.bool_or(~F.col(f"source.{c}").eqNullSafe(F.col(f"copy.{c}"))) for c in COMPARED}
    flights = both.groupBy(F.coalesce("flight_id", "copied_id").alias("flight_id")).agg(
        F.count("source").alias("in_source"), F.count("copy").alias("in_copy"),
        F.concat_ws(",", *(F.when(d, c) for c, d in differs.items())).alias("columns"))
    in_both = "in_source > 0 AND in_copy > 0"
    findings = {"missing": "in_copy = 0", "extra": "in_source = 0", "repeated": "in_copy > 1",
                "different": f"{in_both} AND columns != ''"}
    found = F.array_compact(F.array(*(F.when(F.expr(c), name) for name, c in findings.items())))
    return flights.select("flight_id", F.explode(found).alias("finding"), "columns").select(
        "flight_id", "finding", F.when(F.col("finding") == "different", F.col("columns")).alias("differing_columns"))


def check_flights_copy(spark: SparkSession, url: str, copy: str, table: str = "flights_v",
                       user: str | None = None, password: str | None = None, driver: str | None = None,
                       num_partitions: int = 16, fmt: str = "parquet") -> DataFrame:
    """Compare the copy (a catalog table or location) with the database's flights view, read over JDBC."""
    source = read_jdbc(spark, url, table, user=user, password=password, driver=driver,
                       partition_column="flight_id", num_partitions=num_partitions)
    return compare_flights(from_database(source), read_flights_copy(spark, copy, fmt))
