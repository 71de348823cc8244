"""Commercial views of the bookings: fare-class consistency, booking lead time
and seat load per route and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.durations import seconds_between
from airmart.functions.status import not_cancelled
from airmart.plans.analytics import seats_per_type
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model


def booking_fare_class_conflicts(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Bookings whose legs are sold in more than one fare class.

    A booking's passengers fly the same flights in one class, so two classes
    under one booking point at a broken fare record.  Classes are reduced per
    (booking, class) first, a combinable step, before counting per booking.
    """
    per_class = (legs.select("ticket_no", "fare_conditions")
                 .join(tickets.select("ticket_no", "book_ref"), "ticket_no")
                 .groupBy("book_ref", "fare_conditions").agg(F.count("*").alias("legs")))
    return (per_class.groupBy("book_ref")
            .agg(F.count("*").alias("fare_classes"), F.sum("legs").cast("bigint").alias("legs"))
            .where(F.col("fare_classes") > 1))


def booking_lead_time_by_month(bookings: DataFrame, tickets: DataFrame, legs: DataFrame,
                               flights: DataFrame) -> DataFrame:
    """Per month of a booking's first flight: bookings and days booked ahead.

    The first flight of a booking is the earliest scheduled departure among
    its legs on known flights; bookings without such legs are left out.
    """
    first_per_booking = (legs.select("ticket_no", "flight_id")
                         .join(tickets.select("ticket_no", "book_ref"), "ticket_no")
                         .join(flights.select("flight_id", "scheduled_departure"), "flight_id")
                         .groupBy("book_ref").agg(F.min("scheduled_departure").alias("first")))
    lead = (bookings.select("book_ref", "book_date").join(first_per_booking, "book_ref")
            .withColumn("lead_days", seconds_between("book_date", "first") / F.lit(86400.0)))
    return lead.groupBy(F.trunc("first", "month").alias("month")).agg(
        F.count("*").alias("bookings"), F.avg("lead_days").alias("mean_lead_days"),
        F.min("lead_days").alias("min_lead_days"), F.max("lead_days").alias("max_lead_days"))


def route_load_factor_by_month(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """Per airport pair and month of flights not cancelled: seats offered, legs sold, load."""
    per_flight = legs.groupBy("flight_id").agg(F.count("*").alias("legs"))
    offered = (flights.where(not_cancelled())
               .select("flight_id", "departure_airport", "arrival_airport", "aircraft_code",
                       F.trunc("scheduled_departure", "month").alias("month"))
               .join(seats_per_type(seats), "aircraft_code", "left")
               .join(per_flight, "flight_id", "left"))
    out = offered.groupBy("departure_airport", "arrival_airport", "month").agg(
        F.count("*").alias("flights"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats_offered"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs_sold"))
    return out.withColumn("load_factor", F.when(F.col("seats_offered") > 0,
                                                F.col("legs_sold") / F.col("seats_offered")))


# Mean Earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1, lon1, lat2, lon2):
    """Haversine distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi, dlmb = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def route_economics(flights: DataFrame, legs: DataFrame, seats: DataFrame,
                    airports: DataFrame) -> DataFrame:
    """Per airport pair, flights not cancelled: distance, seat-km offered and sold, revenue.

    ask = seats offered x distance, rpk = legs sold x distance,
    load_factor = rpk / ask and revenue_per_ask = revenue / ask (NULL when ask is 0).
    Pairs with an airport missing from airports have no distance and are left out.
    """
    per_flight = legs.groupBy("flight_id").agg(F.count("*").alias("legs"),
                                               F.sum("amount").alias("revenue"))
    pos = airports.select("airport_code", "latitude", "longitude")
    dep = pos.select(F.col("airport_code").alias("departure_airport"),
                     F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    arr = pos.select(F.col("airport_code").alias("arrival_airport"),
                     F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    live = (flights.where(not_cancelled())
            .select("flight_id", "departure_airport", "arrival_airport", "aircraft_code")
            .join(seats_per_type(seats), "aircraft_code", "left")
            .join(per_flight, "flight_id", "left"))
    per_route = live.groupBy("departure_airport", "arrival_airport").agg(
        F.count("*").alias("flights"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats_offered"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs_sold"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    placed = (per_route.join(dep, "departure_airport").join(arr, "arrival_airport")
              .withColumn("distance_km", great_circle_km("lat1", "lon1", "lat2", "lon2")))
    ask = F.col("seats_offered") * F.col("distance_km")
    rpk = F.col("legs_sold") * F.col("distance_km")
    return placed.select(
        "departure_airport", "arrival_airport", "distance_km", "flights", "seats_offered",
        "legs_sold", "revenue", ask.alias("ask"), rpk.alias("rpk"),
        F.when(ask > 0, rpk / ask).alias("load_factor"),
        F.when(ask > 0, F.col("revenue").cast("double") / ask).alias("revenue_per_ask"))


def run_route_economics(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return route_economics(m.flights, m.leg_amounts, m.seats, m.airports)


def run_booking_fare_class_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return booking_fare_class_conflicts(m.ticket_holders, m.table("ticket_flights", "fare_conditions"))


def run_booking_lead_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return booking_lead_time_by_month(m.table("bookings", "book_date"), m.ticket_holders,
                                      m.leg_keys, m.flights)


def run_route_load_factor_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return route_load_factor_by_month(m.flights, m.leg_keys, m.seats)


BOOKING_FARE_CLASS_CONFLICTS_SQL = with_views("""
SELECT t.book_ref, count(DISTINCT tf.fare_conditions) AS fare_classes, count(*) AS legs
FROM tf JOIN t USING (ticket_no) GROUP BY t.book_ref HAVING count(DISTINCT tf.fare_conditions) > 1""")

BOOKING_LEAD_TIME_BY_MONTH_SQL = with_views("""
WITH fb AS (SELECT t.book_ref, min(f.scheduled_departure) AS first
            FROM tf JOIN flights f USING (flight_id) JOIN t USING (ticket_no) GROUP BY t.book_ref),
l AS (SELECT fb.first, trunc((epoch_us(fb.first) - epoch_us(b.book_date)) / 1000000.0) / 86400.0 AS lead_days
      FROM b JOIN fb USING (book_ref))
SELECT CAST(date_trunc('month', first) AS DATE) AS month, count(*) AS bookings,
       avg(lead_days) AS mean_lead_days, min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days
FROM l GROUP BY 1""")

ROUTE_LOAD_FACTOR_BY_MONTH_SQL = with_views("""
WITH s AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1),
pf AS (SELECT flight_id, count(*) AS legs FROM tf GROUP BY 1),
o AS (SELECT f.departure_airport, f.arrival_airport,
             CAST(date_trunc('month', f.scheduled_departure) AS DATE) AS month, s.seats, pf.legs
      FROM flights f LEFT JOIN s USING (aircraft_code) LEFT JOIN pf USING (flight_id)
      WHERE f.status <> 'Cancelled'),
g AS (SELECT departure_airport, arrival_airport, month, count(*) AS flights,
             CAST(coalesce(sum(seats), 0) AS BIGINT) AS seats_offered,
             CAST(coalesce(sum(legs), 0) AS BIGINT) AS legs_sold FROM o GROUP BY 1, 2, 3)
SELECT *, CASE WHEN seats_offered > 0 THEN legs_sold / seats_offered END AS load_factor FROM g""")

ROUTE_ECONOMICS_SQL = with_views("""
WITH s AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1),
pf AS (SELECT flight_id, count(*) AS legs, sum(amount) AS revenue FROM tf GROUP BY 1),
r AS (SELECT f.departure_airport, f.arrival_airport, count(*) AS flights,
             CAST(coalesce(sum(s.seats), 0) AS BIGINT) AS seats_offered,
             CAST(coalesce(sum(pf.legs), 0) AS BIGINT) AS legs_sold,
             CAST(sum(pf.revenue) AS DECIMAL(20,2)) AS revenue
      FROM flights f LEFT JOIN s USING (aircraft_code) LEFT JOIN pf USING (flight_id)
      WHERE f.status <> 'Cancelled' GROUP BY 1, 2),
d AS (SELECT r.*, 2 * 6371.0 * asin(sqrt(
             pow(sin((radians(a2.latitude) - radians(a1.latitude)) / 2), 2)
             + cos(radians(a1.latitude)) * cos(radians(a2.latitude))
               * pow(sin((radians(a2.longitude) - radians(a1.longitude)) / 2), 2))) AS distance_km
      FROM r JOIN airports a1 ON a1.airport_code = r.departure_airport
             JOIN airports a2 ON a2.airport_code = r.arrival_airport)
SELECT departure_airport, arrival_airport, distance_km, flights, seats_offered, legs_sold, revenue,
       seats_offered * distance_km AS ask, legs_sold * distance_km AS rpk,
       CASE WHEN seats_offered * distance_km > 0 THEN (legs_sold * distance_km) / (seats_offered * distance_km) END AS load_factor,
       CASE WHEN seats_offered * distance_km > 0 THEN CAST(revenue AS DOUBLE) / (seats_offered * distance_km) END AS revenue_per_ask
FROM d""")
