"""Approximate answers with stated error: distinct passengers, delay quantiles,
frequent passengers.

The estimates are built from mergeable summaries, so they aggregate on the
map side like a sum: a HyperLogLog sketch per flight merged per route, and a
quantile summary per airport.  Heavy hitters are counted exactly with a
combinable count, which meets any error bound with room to spare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.durations import fractional_minutes_between
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model

# HyperLogLog precision: 2^14 registers give a relative standard error of
# about 0.8 %, so a 10 % bound is more than ten standard errors away.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_passengers_per_route(flights: DataFrame, legs: DataFrame,
                                         tickets: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct passengers per airport pair of flights.

    Repeated rows cannot change a distinct count, so the raw tables are used
    without de-duplication.  One sketch per flight is built where the legs
    are (the hot flight is summarised on the map side), and only sketches
    travel to the per-route merge.
    """
    per_flight = (legs.select("ticket_no", "flight_id")
                  .join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
                  .groupBy("flight_id").agg(F.hll_sketch_agg("passenger_id", lg_k).alias("sketch")))
    per_route = (flights.select("flight_id", "departure_airport", "arrival_airport")
                 .join(per_flight, "flight_id", "left")
                 .groupBy("departure_airport", "arrival_airport")
                 .agg(F.hll_union_agg("sketch").alias("sketch")))
    return per_route.select(
        "departure_airport", "arrival_airport",
        F.when(F.col("sketch").isNull(), F.lit(0.0))
        .otherwise(F.hll_sketch_estimate("sketch").cast("double")).alias("distinct_passengers"))


def approx_delay_quantiles_by_airport(flights: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile departure delay (minutes) per airport."""
    delays = flights.where(F.col("actual_departure").isNotNull()).select(
        "departure_airport",
        fractional_minutes_between("scheduled_departure", "actual_departure").alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy("departure_airport").agg(F.count("*").alias("flights"), q.alias("q"))
            .select("departure_airport", "flights", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def legs_per_passenger(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs of each passenger's known tickets; both tables hold one copy of each row."""
    return (legs.select("ticket_no").join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
            .groupBy("passenger_id").agg(F.count("*").alias("legs")))


def approx_frequent_passengers(tickets: DataFrame, legs: DataFrame,
                               share: float = 0.0005) -> DataFrame:
    """Passengers holding at least ``share`` of all legs.

    Counts are exact (a combinable count per passenger), so every passenger
    at or above ``share * N`` is reported, none below it, and each reported
    count is exact.
    """
    counts = legs_per_passenger(tickets, legs)
    total = counts.agg(F.sum("legs")).scalar()
    return counts.where(F.col("legs") >= F.lit(share) * total).select(
        "passenger_id", F.col("legs").cast("double").alias("legs"))


def run_approx_distinct_passengers_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return approx_distinct_passengers_per_route(m.flights, m.raw("ticket_flights"),
                                                m.raw("tickets"))


def run_approx_delay_quantiles_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_delay_quantiles_by_airport(load_model(spark, source_dir).flights)


def run_approx_frequent_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return approx_frequent_passengers(m.table("tickets", "passenger_id"), m.leg_keys)


# Exact values the estimates approximate.
EXACT_DISTINCT_PASSENGERS_PER_ROUTE_SQL = with_views("""
SELECT f.departure_airport, f.arrival_airport, CAST(count(DISTINCT t.passenger_id) AS DOUBLE) AS distinct_passengers
FROM flights f LEFT JOIN ticket_flights tf USING (flight_id) LEFT JOIN tickets t USING (ticket_no)
GROUP BY 1, 2""")

EXACT_FREQUENT_PASSENGERS_SQL = with_views("""
WITH tt AS (SELECT DISTINCT ticket_no, passenger_id FROM t),
c AS (SELECT tt.passenger_id, count(*) AS legs FROM tf JOIN tt USING (ticket_no) GROUP BY 1)
SELECT passenger_id, CAST(legs AS DOUBLE) AS legs FROM c
WHERE legs >= 0.0005 * (SELECT sum(legs) FROM c)""")
