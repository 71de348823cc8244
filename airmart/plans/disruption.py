"""Aircraft rotation and what cancellations do to passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.functions.durations import seconds_between
from airmart.functions.status import not_cancelled
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model


def fleet_rotation_gaps(flights: DataFrame, tails: DataFrame) -> DataFrame:
    """Idle time between consecutive flights of each aircraft, negative when they overlap.

    Actual times count where known, else the timetable.  An aircraft flies a few flights a
    day, so ordering them in one task is safe.
    """
    flying = (flights.where(not_cancelled())
              .join(tails.where(F.col("tail_number").isNotNull()), "flight_id")
              .select("tail_number", "flight_id",
                      F.coalesce("actual_departure", "scheduled_departure").alias("starts"),
                      F.coalesce("actual_arrival", "scheduled_arrival").alias("ends")))
    order = Window.partitionBy("tail_number").orderBy("starts", "flight_id")
    return (flying.withColumn("to_flight_id", F.lead("flight_id").over(order))
            .withColumn("next_start", F.lead("starts").over(order))
            .where(F.col("to_flight_id").isNotNull())
            .select("tail_number", F.col("flight_id").alias("from_flight_id"), "to_flight_id",
                    seconds_between("ends", "next_start").alias("idle_seconds")))


def cancellation_impact(flights: DataFrame, legs: DataFrame, tickets: DataFrame,
                        days: int = 7) -> DataFrame:
    """Per cancelled flight, legs and fares of passengers without a later flight on the route.

    An alternative leaves within ``days`` days after the cancelled flight's own time; it
    counts if the passenger holds a leg on it, on any ticket.
    """
    route = ["departure_airport", "arrival_airport"]
    cancelled = flights.where(F.col("status") == "Cancelled").select(
        "flight_id", *route, "scheduled_departure")
    live = (flights.where(not_cancelled()).join(cancelled.select(*route), route, "left_semi")
            .select("flight_id", *route, F.col("scheduled_departure").alias("later")))
    owners = tickets.select("ticket_no", "passenger_id")
    hit = legs.join(cancelled, "flight_id").join(owners, "ticket_no")
    others = (legs.select("ticket_no", "flight_id").join(live, "flight_id").join(owners, "ticket_no")
              .select("passenger_id", *route, "later"))
    own, other = hit.alias("own"), others.alias("other")
    same = [F.col(f"own.{c}") == F.col(f"other.{c}") for c in ("passenger_id", *route)]
    departure = F.col("own.scheduled_departure")
    in_time = (F.col("other.later") > departure) & (
        F.col("other.later") <= departure + F.expr(f"INTERVAL {int(days) * 24} HOURS"))
    stranded = (own.join(other, [*same, in_time], "left_anti").groupBy("flight_id")
                .agg(F.count("*").alias("n"), F.sum("amount").alias("revenue")))
    return cancelled.select("flight_id").join(stranded, "flight_id", "left").select(
        "flight_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("stranded_legs"),
        F.col("revenue").cast("decimal(20,2)").alias("stranded_revenue"))


def run_fleet_rotation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return fleet_rotation_gaps(m.flights, m.raw("flight_tails"))


def run_cancellation_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return cancellation_impact(m.flights, m.leg_amounts, m.ticket_owners)


FLEET_ROTATION_GAPS_SQL = """
WITH f AS (
  SELECT tail_number, flight_id, coalesce(actual_departure, scheduled_departure) AS starts,
         coalesce(actual_arrival, scheduled_arrival) AS ends
  FROM flights JOIN flight_tails USING (flight_id) WHERE tail_number IS NOT NULL AND status <> 'Cancelled'),
n AS (SELECT *, lead(flight_id) OVER w AS to_flight_id, lead(starts) OVER w AS next_start
      FROM f WINDOW w AS (PARTITION BY tail_number ORDER BY starts, flight_id))
SELECT tail_number, flight_id AS from_flight_id, to_flight_id,
       CAST(trunc((epoch_us(next_start) - epoch_us(ends)) / 1000000.0) AS BIGINT) AS idle_seconds
FROM n WHERE to_flight_id IS NOT NULL"""

CANCELLATION_IMPACT_SQL = with_views("""
WITH p AS (SELECT passenger_id, amount, f.* FROM tf JOIN t USING (ticket_no) JOIN flights f USING (flight_id)),
s AS (SELECT flight_id, count(*) AS n, sum(amount) AS amount FROM p c
      WHERE status = 'Cancelled' AND NOT EXISTS (
        SELECT 1 FROM p a WHERE a.passenger_id = c.passenger_id AND a.status <> 'Cancelled'
          AND a.departure_airport = c.departure_airport AND a.arrival_airport = c.arrival_airport
          AND a.scheduled_departure > c.scheduled_departure
          AND a.scheduled_departure <= c.scheduled_departure + INTERVAL 168 HOURS)
      GROUP BY flight_id)
SELECT flight_id, coalesce(n, 0) AS stranded_legs, CAST(s.amount AS DECIMAL(20,2)) AS stranded_revenue
FROM flights LEFT JOIN s USING (flight_id) WHERE status = 'Cancelled'""")
