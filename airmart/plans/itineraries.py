"""Ticket journeys: ordered itineraries, tight connections and round trips.

A ticket's legs carry no sequence number; they are ordered by scheduled
departure, ties by flight_id.  The legs of one ticket (one to four in
practice) are gathered per ticket, which keeps each group as small as the
journey itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.functions.durations import minutes_between
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model


def ticket_legs(legs: DataFrame, flights_v: DataFrame) -> DataFrame:
    """Legs on known flights with the flight's schedule, airports and cities."""
    return legs.select("ticket_no", "flight_id").join(
        flights_v.select("flight_id", "scheduled_departure", "scheduled_arrival",
                         "departure_airport", "arrival_airport", "departure_city",
                         "arrival_city"), "flight_id")


def ticket_itineraries(legs: DataFrame, flights_v: DataFrame) -> DataFrame:
    """Per ticket: number of legs and the ordered cities it passes through."""
    ordered = F.sort_array(F.collect_list(F.struct(
        "scheduled_departure", "flight_id", "departure_city", "arrival_city")))
    per_ticket = ticket_legs(legs, flights_v).groupBy("ticket_no").agg(ordered.alias("steps"))
    return per_ticket.select(
        "ticket_no", F.size("steps").cast("bigint").alias("legs"),
        F.concat(F.array(F.col("steps")[0]["departure_city"]),
                 F.transform("steps", lambda s: s["arrival_city"])).alias("path"))


def tight_connections(legs: DataFrame, flights_v: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Consecutive legs at one airport with less than ``max_minutes`` to connect."""
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    nxt = ticket_legs(legs, flights_v).select(
        "ticket_no", "flight_id", "arrival_airport", "scheduled_arrival",
        F.lead("flight_id").over(w).alias("to_flight_id"),
        F.lead("departure_airport").over(w).alias("next_airport"),
        F.lead("scheduled_departure").over(w).alias("next_departure"))
    linked = nxt.where(F.col("to_flight_id").isNotNull()
                       & (F.col("next_airport") == F.col("arrival_airport")))
    return (linked.select("ticket_no", F.col("flight_id").alias("from_flight_id"), "to_flight_id",
                          minutes_between("scheduled_arrival", "next_departure")
                          .alias("connection_minutes"))
            .where(F.col("connection_minutes") < max_minutes))


def round_trip_tickets(legs: DataFrame, flights_v: DataFrame) -> DataFrame:
    """Tickets of two or more legs that end in the city where they started."""
    it = ticket_itineraries(legs, flights_v)
    first, last = F.element_at("path", 1), F.element_at("path", -1)
    return (it.where((F.col("legs") >= 2) & first.isNotNull() & (first == last))
            .select("ticket_no", first.alias("city"), "legs"))


def run_ticket_itineraries(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return ticket_itineraries(m.leg_keys, m.flights_view)


def run_tight_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return tight_connections(m.leg_keys, m.flights_view)


def run_round_trip_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return round_trip_tickets(m.leg_keys, m.flights_view)


_ORDERED = """
WITH tl AS (SELECT tf.ticket_no, tf.flight_id, fv.scheduled_departure, fv.scheduled_arrival,
                   fv.departure_airport, fv.arrival_airport, fv.departure_city, fv.arrival_city
            FROM tf JOIN fv USING (flight_id)),
it AS (SELECT ticket_no, count(*) AS legs,
              list(departure_city ORDER BY scheduled_departure, flight_id)[1] AS first_city,
              list(arrival_city ORDER BY scheduled_departure, flight_id) AS arrivals
       FROM tl GROUP BY ticket_no)
"""

TICKET_ITINERARIES_SQL = with_views(_ORDERED + """
SELECT ticket_no, legs, list_concat([first_city], arrivals) AS path FROM it""")

ROUND_TRIP_TICKETS_SQL = with_views(_ORDERED + """
SELECT ticket_no, first_city AS city, legs FROM it
WHERE legs >= 2 AND first_city IS NOT NULL AND first_city = arrivals[len(arrivals)]""")

TIGHT_CONNECTIONS_SQL = with_views(_ORDERED + """,
n AS (SELECT ticket_no, flight_id, arrival_airport, scheduled_arrival,
             lead(flight_id) OVER w AS to_flight_id, lead(departure_airport) OVER w AS next_airport,
             lead(scheduled_departure) OVER w AS next_departure
      FROM tl WINDOW w AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)),
c AS (SELECT ticket_no, flight_id AS from_flight_id, to_flight_id,
             CAST(trunc((epoch_us(next_departure) - epoch_us(scheduled_arrival)) / 60000000.0) AS BIGINT)
               AS connection_minutes
      FROM n WHERE to_flight_id IS NOT NULL AND next_airport = arrival_airport)
SELECT * FROM c WHERE connection_minutes < 60""")
