"""Operational analytics over flights, legs and seats.

Most of these reports join leg facts to flight attributes.  The legs are
first reduced to one row per flight (count and fare sum, both combinable on
the map side), and only that reduced frame meets the flights.  A flight that
carries a third of all legs is then one row like any other, and the join
moves one row per flight instead of one per leg.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.durations import duration_text, fractional_minutes_between
from airmart.functions.status import arrived, flown, not_cancelled
from airmart.operators.groups import repeated_multisets
from airmart.operators.ranking import top_k_with_ties
from airmart.plans.reports.bookings import booked_tickets
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model



def grace(minutes: int = 15) -> Column:
    """An interval of ``minutes`` to compare times with."""
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def legs_per_flight(legs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct legs reduced to ``flight_id`` (and ``by``): leg count and fare sum."""
    return legs.groupBy("flight_id", *by).agg(F.count("*").alias("legs"),
                                              F.sum("amount").alias("revenue"))


def aircraft_type_utilization(aircrafts: DataFrame, flights_v: DataFrame,
                              legs: DataFrame) -> DataFrame:
    """Per aircraft type: flights, arrived flights, block hours and legs carried."""
    per_flight = flights_v.join(legs_per_flight(legs), "flight_id", "left")
    done = arrived()
    per_type = per_flight.groupBy("aircraft_code").agg(
        F.count("*").alias("flights"),
        _count_if(done).alias("arrived_flights"),
        F.sum(F.when(done, F.col("actual_duration"))).alias("block_seconds"),
        F.sum(F.when(done, F.col("legs"))).alias("legs"))
    return aircrafts.select("aircraft_code", "model").join(
        per_type, "aircraft_code", "left").select(
        "aircraft_code", "model",
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("arrived_flights", F.lit(0)).cast("bigint").alias("arrived_flights"),
        (F.coalesce("block_seconds", F.lit(0)) / F.lit(3600.0)).alias("block_hours"),
        F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"))


def daily_operations_summary(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Per scheduled day: flights, cancellations, arrivals, punctual departures, legs, revenue."""
    per_flight = flights.join(legs_per_flight(legs), "flight_id", "left")
    punctual = (F.col("actual_departure").isNotNull()
                & (F.col("actual_departure") <= F.col("scheduled_departure") + grace()))
    return per_flight.groupBy(F.to_date("scheduled_departure").alias("day")).agg(
        F.count("*").alias("flights"),
        _count_if(F.col("status") == "Cancelled").alias("cancelled"),
        _count_if(arrived()).alias("arrived"),
        _count_if(punctual).alias("on_time_departures"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs"),
        F.sum(F.when(not_cancelled(), F.col("revenue"))).cast("decimal(20,2)").alias("revenue"))


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Per airport and day: scheduled departures and arrivals of flights not cancelled.

    Each flight contributes a departure row and an arrival row; one union and
    one aggregation produce both counts, with no join.
    """
    live = flights.where(not_cancelled())
    deps = live.select(F.col("departure_airport").alias("airport_code"),
                       F.to_date("scheduled_departure").alias("day"),
                       F.lit(1).alias("d"), F.lit(0).alias("a"))
    arrs = live.select(F.col("arrival_airport").alias("airport_code"),
                       F.to_date("scheduled_arrival").alias("day"),
                       F.lit(0).alias("d"), F.lit(1).alias("a"))
    return deps.unionByName(arrs).groupBy("airport_code", "day").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))


def on_time_performance_by_flight_no(flights: DataFrame, grace_minutes: int = 15) -> DataFrame:
    """Per flight number: arrived flights and the share within ``grace_minutes`` of schedule."""
    allowed = grace(grace_minutes)
    done = flights.where(arrived() & F.col("actual_arrival").isNotNull())
    return (done.groupBy("flight_no").agg(
        F.count("*").alias("arrived"),
        _count_if(F.col("actual_arrival") <= F.col("scheduled_arrival") + allowed).alias("on_time"))
        .withColumn("on_time_share", F.col("on_time") / F.col("arrived")))


def fare_class_revenue_by_month(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs and fare revenue per month of flight and fare class, flights not cancelled."""
    per_flight = legs_per_flight(legs, ("fare_conditions",))
    months = flights.where(not_cancelled()).select(
        "flight_id", F.trunc("scheduled_departure", "month").alias("month"))
    return (per_flight.join(months, "flight_id").groupBy("month", "fare_conditions")
            .agg(F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def city_pair_traffic(flights_v: DataFrame, legs: DataFrame) -> DataFrame:
    """Per unordered pair of distinct cities: flights either way and legs on them."""
    dep, arr = F.col("departure_city"), F.col("arrival_city")
    paired = (flights_v.where(dep.isNotNull() & arr.isNotNull() & (dep != arr))
              .select("flight_id", F.least(dep, arr).alias("city_a"),
                      F.greatest(dep, arr).alias("city_b")))
    return (paired.join(legs_per_flight(legs), "flight_id", "left").groupBy("city_a", "city_b")
            .agg(F.count("*").alias("flights"),
                 F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs")))


def city_links(routes: DataFrame) -> DataFrame:
    """Undirected links between distinct non-NULL cities, both orientations, distinct."""
    dep, arr = F.col("departure_city"), F.col("arrival_city")
    directed = routes.where(dep.isNotNull() & arr.isNotNull() & (dep != arr)).select(
        dep.alias("city"), arr.alias("other"))
    return directed.unionByName(directed.select(F.col("other").alias("city"),
                                                F.col("city").alias("other"))).distinct()


def hub_cities_by_degree(routes: DataFrame, k: int = 10) -> DataFrame:
    """Cities ranking within the top ``k`` by number of directly linked cities, ties kept."""
    degrees = city_links(routes).groupBy("city").agg(F.count("*").alias("degree"))
    return top_k_with_ties(degrees, "degree", k)


def passenger_travel_profile(tickets: DataFrame, legs: DataFrame, flights_v: DataFrame) -> DataFrame:
    """Per passenger_id: tickets, bookings, legs, arrived legs, spend and airborne seconds."""
    facts = legs.join(flights_v.select("flight_id", "status", "actual_duration"), "flight_id", "left")
    per_ticket = facts.groupBy("ticket_no").agg(
        F.count("*").alias("legs"),
        _count_if(arrived()).alias("flown_legs"),
        F.sum(F.when(not_cancelled(), F.col("amount"))).alias("spend"),
        F.sum(F.when(arrived(), F.col("actual_duration"))).alias("airborne_seconds"))
    # ``tickets`` holds one row per ticket (a distinct projection keyed by
    # ticket_no), so counting rows counts distinct tickets.
    joined = tickets.select("passenger_id", "ticket_no", "book_ref").join(
        per_ticket, "ticket_no", "left")
    return joined.groupBy("passenger_id").agg(
        F.count("*").alias("tickets"),
        F.count_distinct("book_ref").alias("bookings"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs"),
        F.coalesce(F.sum("flown_legs"), F.lit(0)).cast("bigint").alias("flown_legs"),
        F.sum("spend").cast("decimal(20,2)").alias("spend"),
        F.sum("airborne_seconds").cast("bigint").alias("airborne_seconds"))


def route_performance(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Per airport pair: flights, cancellations, arrivals, mean delay, legs and revenue."""
    per_flight = flights.join(legs_per_flight(legs), "flight_id", "left")
    return per_flight.groupBy("departure_airport", "arrival_airport").agg(
        F.count("*").alias("flights"),
        _count_if(F.col("status") == "Cancelled").alias("cancelled"),
        _count_if(arrived()).alias("arrived"),
        F.avg(fractional_minutes_between("scheduled_departure", "actual_departure"))
        .alias("mean_delay_minutes"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs"),
        F.sum(F.when(not_cancelled(), F.col("revenue"))).cast("decimal(20,2)").alias("revenue"))


def seats_per_type(seats: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Seat counts per aircraft type (and ``by``): at most types x classes rows, broadcast."""
    return seats.groupBy("aircraft_code", *by).agg(F.count("*").alias("seats"))


def flight_load_factor(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """Per flight: legs sold, seats of its aircraft type and their ratio."""
    per_flight = legs.groupBy("flight_id").agg(F.count("*").alias("legs"))
    out = (flights.select("flight_id", "aircraft_code")
           .join(per_flight, "flight_id", "left")
           .join(seats_per_type(seats), "aircraft_code", "left")
           .select("flight_id", "aircraft_code",
                   F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"),
                   F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats")))
    return out.withColumn("load_factor", F.when(F.col("seats") > 0,
                                                F.col("legs") / F.col("seats")))


def overbooked_flights(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """Flight and fare class pairs with more legs sold than seats of that class."""
    per_class = legs.groupBy("flight_id", "fare_conditions").agg(F.count("*").alias("legs"))
    return (per_class.join(flights.select("flight_id", "aircraft_code"), "flight_id")
            .join(seats_per_type(seats, ("fare_conditions",)),
                  ["aircraft_code", "fare_conditions"], "left")
            .select("flight_id", "fare_conditions", F.col("legs").cast("bigint"),
                    F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"))
            .where(F.col("legs") > F.col("seats")))


def top_passengers_by_legs(legs: DataFrame, tickets: DataFrame, flights: DataFrame,
                           k: int = 10) -> DataFrame:
    """Passengers ranking within the top ``k`` by legs on flown flights, ties kept."""
    per_person = (legs.select("ticket_no", "flight_id")
                  .join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
                  .join(flights.where(flown()).select("flight_id"), "flight_id", "left_semi")
                  .groupBy("passenger_id").agg(F.count("*").alias("legs")))
    return top_k_with_ties(per_person, "legs", k)


def repeated_party_rosters(bookings: DataFrame, tickets: DataFrame, rows: int = 0) -> DataFrame:
    """Passenger lists (multisets) held by two or more bookings, any party size.

    Bookings are matched on a combinable hash of their passenger multiset
    first; only bookings whose hash repeats have their list gathered, and the
    exact lists decide.  Counting bookings per list is a combinable count, so
    a list shared by a third of all bookings is reduced on the map side.  ``rows`` tells about
    how many tickets there are, if many.
    """
    lists = repeated_multisets(booked_tickets(bookings, tickets), "book_ref", "passenger_id",
                               "passenger_ids", rows=rows)
    return (lists.groupBy("passenger_ids").agg(F.count("*").alias("bookings"))
            .where(F.col("bookings") >= 2)
            .select("passenger_ids", F.size("passenger_ids").cast("int").alias("party_size"),
                    "bookings"))


def flight_durations_text(flights_v: DataFrame) -> DataFrame:
    """Scheduled and actual durations of each flight as ``H:MM:SS`` text."""
    return flights_v.select("flight_id", duration_text("scheduled_duration").alias("scheduled_text"),
                            duration_text("actual_duration").alias("actual_text"))


def run_aircraft_type_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return aircraft_type_utilization(m.aircrafts, m.flights_view, m.leg_amounts)


def run_daily_operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return daily_operations_summary(m.flights, m.leg_amounts)


def run_airport_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return airport_daily_traffic(load_model(spark, source_dir).flights)


def run_on_time_performance_by_flight_no(spark: SparkSession, source_dir: str) -> DataFrame:
    return on_time_performance_by_flight_no(load_model(spark, source_dir).flights)


def run_fare_class_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return fare_class_revenue_by_month(m.flights, m.ticket_flights)


def run_city_pair_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return city_pair_traffic(m.flights_view, m.leg_amounts)


def run_hub_cities_by_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    return hub_cities_by_degree(load_model(spark, source_dir).routes_view)


def run_passenger_travel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return passenger_travel_profile(m.ticket_owners, m.leg_amounts, m.flights_view)


def run_route_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return route_performance(m.flights, m.leg_amounts)


def run_flight_load_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return flight_load_factor(m.flights, m.leg_keys, m.seats)


def run_overbooked_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return overbooked_flights(m.flights, m.table("ticket_flights", "fare_conditions"), m.seats)


def run_top_passengers_by_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return top_passengers_by_legs(m.leg_keys, m.ticket_holders, m.flights)


def run_repeated_party_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return repeated_party_rosters(m.booking_refs, m.ticket_owners, rows=m.row_count("tickets"))


def run_flight_durations_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return flight_durations_text(load_model(spark, source_dir).flights_view)


_PER_FLIGHT = """
WITH pf AS (SELECT flight_id, count(*) AS legs, sum(amount) AS revenue FROM tf GROUP BY flight_id)
"""

AIRCRAFT_TYPE_UTILIZATION_SQL = with_views(_PER_FLIGHT + """,
u AS (SELECT fv.aircraft_code, count(*) AS flights,
             count(*) FILTER (WHERE status = 'Arrived') AS arrived_flights,
             sum(actual_duration) FILTER (WHERE status = 'Arrived') AS block_seconds,
             sum(pf.legs) FILTER (WHERE status = 'Arrived') AS legs
      FROM fv LEFT JOIN pf USING (flight_id) GROUP BY fv.aircraft_code)
SELECT a.aircraft_code, a.model, coalesce(u.flights, 0) AS flights,
       coalesce(u.arrived_flights, 0) AS arrived_flights,
       coalesce(u.block_seconds, 0) / 3600.0 AS block_hours,
       CAST(coalesce(u.legs, 0) AS BIGINT) AS legs
FROM aircrafts a LEFT JOIN u USING (aircraft_code)""")

DAILY_OPERATIONS_SUMMARY_SQL = with_views(_PER_FLIGHT + """
SELECT CAST(f.scheduled_departure AS DATE) AS day, count(*) AS flights,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'Arrived') AS arrived,
       count(*) FILTER (WHERE actual_departure IS NOT NULL
                        AND actual_departure <= scheduled_departure + INTERVAL 15 MINUTE) AS on_time_departures,
       CAST(coalesce(sum(pf.legs), 0) AS BIGINT) AS legs,
       CAST(sum(pf.revenue) FILTER (WHERE status <> 'Cancelled') AS DECIMAL(20,2)) AS revenue
FROM flights f LEFT JOIN pf USING (flight_id) GROUP BY 1""")

AIRPORT_DAILY_TRAFFIC_SQL = """
WITH live AS (SELECT * FROM flights WHERE status <> 'Cancelled'),
u AS (SELECT departure_airport AS airport_code, CAST(scheduled_departure AS DATE) AS day, 1 AS d, 0 AS a FROM live
      UNION ALL
      SELECT arrival_airport, CAST(scheduled_arrival AS DATE), 0, 1 FROM live)
SELECT airport_code, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
FROM u GROUP BY airport_code, day"""

ON_TIME_PERFORMANCE_BY_FLIGHT_NO_SQL = """
SELECT flight_no, count(*) AS arrived,
       count(*) FILTER (WHERE actual_arrival <= scheduled_arrival + INTERVAL 15 MINUTE) AS on_time,
       (count(*) FILTER (WHERE actual_arrival <= scheduled_arrival + INTERVAL 15 MINUTE)) / count(*) AS on_time_share
FROM flights WHERE status = 'Arrived' AND actual_arrival IS NOT NULL GROUP BY flight_no"""

FARE_CLASS_REVENUE_BY_MONTH_SQL = with_views("""
SELECT CAST(date_trunc('month', f.scheduled_departure) AS DATE) AS month, tf.fare_conditions,
       count(*) AS legs, CAST(sum(tf.amount) AS DECIMAL(20,2)) AS revenue
FROM tf JOIN flights f USING (flight_id) WHERE f.status <> 'Cancelled' GROUP BY 1, 2""")

CITY_PAIR_TRAFFIC_SQL = with_views(_PER_FLIGHT + """
SELECT least(departure_city, arrival_city) AS city_a, greatest(departure_city, arrival_city) AS city_b,
       count(*) AS flights, CAST(coalesce(sum(pf.legs), 0) AS BIGINT) AS legs
FROM fv LEFT JOIN pf USING (flight_id)
WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND departure_city <> arrival_city
GROUP BY 1, 2""")

HUB_CITIES_BY_DEGREE_SQL = with_views("""
WITH d AS (SELECT departure_city AS city, arrival_city AS other FROM routes
           WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND departure_city <> arrival_city),
l AS (SELECT city, other FROM d UNION SELECT other, city FROM d),
g AS (SELECT city, count(*) AS degree FROM l GROUP BY city),
r AS (SELECT city, degree, rank() OVER (ORDER BY degree DESC) AS rk FROM g)
SELECT city, degree FROM r WHERE rk <= 10""")

PASSENGER_TRAVEL_PROFILE_SQL = with_views("""
WITH pt AS (SELECT tf.ticket_no, count(*) AS legs,
                   count(*) FILTER (WHERE fv.status = 'Arrived') AS flown_legs,
                   sum(tf.amount) FILTER (WHERE fv.status <> 'Cancelled') AS spend,
                   sum(fv.actual_duration) FILTER (WHERE fv.status = 'Arrived') AS airborne_seconds
            FROM tf LEFT JOIN fv USING (flight_id) GROUP BY tf.ticket_no)
SELECT t.passenger_id, count(DISTINCT t.ticket_no) AS tickets, count(DISTINCT t.book_ref) AS bookings,
       CAST(coalesce(sum(pt.legs), 0) AS BIGINT) AS legs,
       CAST(coalesce(sum(pt.flown_legs), 0) AS BIGINT) AS flown_legs,
       CAST(sum(pt.spend) AS DECIMAL(20,2)) AS spend,
       CAST(sum(pt.airborne_seconds) AS BIGINT) AS airborne_seconds
FROM t LEFT JOIN pt USING (ticket_no) GROUP BY t.passenger_id""")

ROUTE_PERFORMANCE_SQL = with_views(_PER_FLIGHT + """
SELECT departure_airport, arrival_airport, count(*) AS flights,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'Arrived') AS arrived,
       avg((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0) AS mean_delay_minutes,
       CAST(coalesce(sum(pf.legs), 0) AS BIGINT) AS legs,
       CAST(sum(pf.revenue) FILTER (WHERE status <> 'Cancelled') AS DECIMAL(20,2)) AS revenue
FROM flights LEFT JOIN pf USING (flight_id) GROUP BY 1, 2""")

FLIGHT_LOAD_FACTOR_SQL = with_views(_PER_FLIGHT + """,
s AS (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY aircraft_code)
SELECT f.flight_id, f.aircraft_code, CAST(coalesce(pf.legs, 0) AS BIGINT) AS legs,
       CAST(coalesce(s.seats, 0) AS BIGINT) AS seats,
       CASE WHEN coalesce(s.seats, 0) > 0 THEN coalesce(pf.legs, 0) / s.seats END AS load_factor
FROM flights f LEFT JOIN pf USING (flight_id) LEFT JOIN s USING (aircraft_code)""")

OVERBOOKED_FLIGHTS_SQL = with_views("""
WITH pc AS (SELECT flight_id, fare_conditions, count(*) AS legs FROM tf GROUP BY 1, 2),
s AS (SELECT aircraft_code, fare_conditions, count(*) AS seats FROM seats GROUP BY 1, 2)
SELECT pc.flight_id, pc.fare_conditions, pc.legs, CAST(coalesce(s.seats, 0) AS BIGINT) AS seats
FROM pc JOIN flights f USING (flight_id)
LEFT JOIN s ON s.aircraft_code = f.aircraft_code AND s.fare_conditions = pc.fare_conditions
WHERE pc.legs > coalesce(s.seats, 0)""")

TOP_PASSENGERS_BY_LEGS_SQL = with_views("""
WITH p AS (SELECT t.passenger_id, count(*) AS legs FROM tf JOIN t USING (ticket_no)
           JOIN flights f USING (flight_id) WHERE f.status IN ('Arrived', 'Departed') GROUP BY 1),
r AS (SELECT passenger_id, legs, rank() OVER (ORDER BY legs DESC) AS rk FROM p)
SELECT passenger_id, legs FROM r WHERE rk <= 10""")

REPEATED_PARTY_ROSTERS_SQL = with_views("""
WITH l AS (SELECT book_ref, list_sort(list(passenger_id)) AS ids FROM t
           WHERE book_ref IN (SELECT book_ref FROM b) AND passenger_id IS NOT NULL GROUP BY book_ref)
SELECT ids AS passenger_ids, CAST(len(ids) AS INTEGER) AS party_size, count(*) AS bookings
FROM l GROUP BY ids HAVING count(*) >= 2""")

_TEXT = """CASE WHEN {c} IS NULL THEN NULL ELSE (CASE WHEN {c} < 0 THEN '-' ELSE '' END) ||
  printf('%02d:%02d:%02d', abs({c}) // 3600, abs({c}) % 3600 // 60, abs({c}) % 60) END"""

FLIGHT_DURATIONS_TEXT_SQL = with_views(
    "SELECT flight_id, " + _TEXT.format(c="scheduled_duration") + " AS scheduled_text, "
    + _TEXT.format(c="actual_duration") + " AS actual_text FROM fv")
