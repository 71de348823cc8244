"""The two derived relations every report reads: flights_view and routes_view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.durations import seconds_between
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model

FLIGHTS_VIEW_COLUMNS = (
    "flight_id", "flight_no", "scheduled_departure", "scheduled_arrival",
    "departure_airport", "departure_city", "arrival_airport", "arrival_city", "status",
    "aircraft_code", "actual_departure", "actual_arrival", "scheduled_duration",
    "actual_duration",
)


def flights_view(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each flight with the cities of both airports and both durations in seconds.

    ``airports`` is lookup data whose size does not grow with the
    bookings, so Spark broadcasts it by its size: both lookups are map-side
    hash joins and the flights are never shuffled.  Unknown airport codes give
    a NULL city.
    """
    cities = airports.select("airport_code", "city")
    dep = cities.select(F.col("airport_code").alias("departure_airport"),
                        F.col("city").alias("departure_city"))
    arr = cities.select(F.col("airport_code").alias("arrival_airport"),
                        F.col("city").alias("arrival_city"))
    return (flights
            .join(dep, "departure_airport", "left")
            .join(arr, "arrival_airport", "left")
            .withColumns({
                "scheduled_duration": seconds_between("scheduled_departure", "scheduled_arrival"),
                "actual_duration": seconds_between("actual_departure", "actual_arrival"),
            })
            .select(*FLIGHTS_VIEW_COLUMNS))


def routes_view(flights_v: DataFrame) -> DataFrame:
    """Distinct directed airport pairs flown, any status, with their cities."""
    return flights_v.select("departure_airport", "arrival_airport", "departure_city",
                            "arrival_city").distinct()


def run_flights_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_model(spark, source_dir).flights_view


def run_routes_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_model(spark, source_dir).routes_view


# Cross-check statements over the raw tables.
FLIGHTS_VIEW_SQL = with_views("SELECT * FROM fv")
ROUTES_VIEW_SQL = with_views("SELECT * FROM routes")
