"""The wide table of ticket legs that analysts query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.plans.reports.statements import with_views
from airmart.session import run_location
from airmart.sinks.tables import read_target, write_table
from airmart.sources.model import AirlineModel, load_model


def leg_facts(m: AirlineModel) -> DataFrame:
    """Each distinct leg with its booking, passenger, flight, cities and aircraft model.

    Every join is a left join on a key, so a leg of an unknown ticket, booking, flight or
    aircraft type stays, with NULL in the columns that would come from it.
    """
    flights = m.flights_view.join(m.aircrafts.select("aircraft_code", "model"), "aircraft_code",
                                  "left")
    owners = m.ticket_owners.join(m.table("bookings", "book_date"), "book_ref", "left")
    return (m.ticket_flights.join(owners, "ticket_no", "left").join(flights, "flight_id", "left")
            .select("ticket_no", "flight_id", "fare_conditions", "amount", "book_ref", "passenger_id",
                    "book_date", "flight_no", "scheduled_departure", "status", "departure_city",
                    "arrival_city", F.col("model")))


def publish_leg_facts(m: AirlineModel, target: str) -> None:
    """Write the table to ``target``, replacing the previous one."""
    write_table(leg_facts(m), target)


def run_leg_facts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    target = target or run_location(spark, "leg_facts")
    publish_leg_facts(load_model(spark, source_dir), target)
    return read_target(spark, target)


LEG_FACTS_SQL = with_views("""
SELECT tf.*, t.book_ref, t.passenger_id, b.book_date, fv.flight_no, fv.scheduled_departure, fv.status,
       fv.departure_city, fv.arrival_city, a.model
FROM tf LEFT JOIN t USING (ticket_no) LEFT JOIN b ON b.book_ref = t.book_ref
LEFT JOIN fv ON fv.flight_id = tf.flight_id LEFT JOIN aircrafts a ON a.aircraft_code = fv.aircraft_code""")
