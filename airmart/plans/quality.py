"""Data-quality jobs: rule-break counts, anomaly lists, orphans and a quarantine.

Every check runs on distinct rows, so an exact repeat is one row.  Foreign-key
checks are anti/left joins on keys; the dimension sides (airports,
aircrafts) are small and broadcast by Catalyst's size check.  Legs are counted
per flight before they meet the flights where counts are asked for; where the
legs themselves are, adaptive execution splits the flight with the most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.status import KNOWN_STATUSES, known_status
from airmart.plans.reports.statements import with_views
from airmart.session import run_location
from airmart.sinks.tables import read_target, write_table
from airmart.sources.model import AirlineModel, load_model

# (table_name, check_name) of every rule validate_model counts, in report order.
VALIDATION_CHECKS = (
    ("bookings", "duplicate_key"),
    ("tickets", "duplicate_key"),
    ("tickets", "unknown_booking"),
    ("flights", "duplicate_key"),
    ("flights", "unknown_airport"),
    ("flights", "unknown_aircraft"),
    ("flights", "unknown_status"),
    ("flights", "missing_actual_time"),
    ("flights", "arrival_before_departure"),
    ("ticket_flights", "duplicate_key"),
    ("ticket_flights", "unknown_ticket"),
    ("ticket_flights", "unknown_flight"),
    ("ticket_flights", "null_amount"),
)


def _flag(keys: DataFrame, key: list[str] | str, name: str) -> DataFrame:
    """Distinct key values with a TRUE marker column, for left-join lookups."""
    key = [key] if isinstance(key, str) else key
    return keys.select(*key).distinct().withColumn(name, F.lit(True))


def missing_actual_time() -> "F.Column":
    s = F.col("status")
    return (((s == "Arrived") & (F.col("actual_departure").isNull()
                                 | F.col("actual_arrival").isNull()))
            | ((s == "Departed") & F.col("actual_departure").isNull()))


def arrival_before_departure() -> "F.Column":
    return F.col("actual_arrival") < F.col("actual_departure")


def _checks_by_key(df: DataFrame, key: list[str], flags: dict[str, "F.Column"]) -> DataFrame:
    """One row of counts: distinct rows with a repeated key, and rows raising each flag.

    Rows are grouped on the key once, carrying each flag as a sum, so the
    repeated-key check and the row checks share one shuffle of the table.
    """
    per_key = df.groupBy(*key).agg(
        F.count("*").alias("_n"),
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()])
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("duplicate_key"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in flags])


def _legs_without(legs: DataFrame, known: DataFrame, key: str, name: str) -> DataFrame:
    """One row: how many legs refer to a ``key`` that is unknown.

    Legs are counted per key first, so a flight with many legs joins as one row.
    """
    counts = legs.groupBy(key).agg(F.count("*").alias("n"))
    return counts.join(known.select(key).distinct(), key, "left_anti").agg(F.sum("n").alias(name))


def validate_model(m: AirlineModel) -> DataFrame:
    """One row per check with the number of distinct rows breaking it."""
    bookings, tickets, flights, legs = m.bookings, m.tickets, m.flights.distinct(), m.ticket_flights

    def rows(table: str, frame: DataFrame) -> DataFrame:
        return frame.unpivot([], frame.columns, "check_name", "violations").select(
            F.lit(table).alias("table_name"), "check_name",
            F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))

    airports = m.airports.select("airport_code")
    flights_flagged = (flights
                       .join(_flag(airports.withColumnRenamed("airport_code", "departure_airport"),
                                   "departure_airport", "_d"), "departure_airport", "left")
                       .join(_flag(airports.withColumnRenamed("airport_code", "arrival_airport"),
                                   "arrival_airport", "_a"), "arrival_airport", "left")
                       .join(_flag(m.aircrafts, "aircraft_code", "_c"), "aircraft_code", "left"))
    parts = [
        rows("bookings", _checks_by_key(bookings, ["book_ref"], {})),
        rows("tickets", _checks_by_key(
            tickets.select("ticket_no", "book_ref").join(
                _flag(m.raw("bookings"), "book_ref", "_b"), "book_ref", "left"), ["ticket_no"],
            {"unknown_booking": F.col("_b").isNull()})),
        rows("flights", _checks_by_key(flights_flagged, ["flight_id"], {
            "unknown_airport": F.col("_d").isNull() | F.col("_a").isNull(),
            "unknown_aircraft": F.col("_c").isNull(),
            "unknown_status": ~known_status(),
            "missing_actual_time": missing_actual_time(),
            "arrival_before_departure": F.coalesce(arrival_before_departure(), F.lit(False)),
        })),
        rows("ticket_flights", _checks_by_key(legs, ["ticket_no", "flight_id"],
                                              {"null_amount": F.col("amount").isNull()})),
        rows("ticket_flights", _legs_without(legs, m.raw("tickets"), "ticket_no", "unknown_ticket")),
        rows("ticket_flights", _legs_without(legs, flights, "flight_id", "unknown_flight")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def flight_time_anomalies(flights: DataFrame) -> DataFrame:
    """One row per (flight_id, rule) for each life-cycle rule a flight breaks."""
    s = F.col("status")
    ad, aa = F.col("actual_departure"), F.col("actual_arrival")
    rules = {
        "unknown_status": ~known_status(),
        "missing_actual_time": missing_actual_time(),
        "unexpected_actual_time": ((s.isin("Scheduled", "On Time", "Delayed", "Cancelled")
                                    & (ad.isNotNull() | aa.isNotNull()))
                                   | ((s == "Departed") & aa.isNotNull())),
        "arrival_before_departure": arrival_before_departure(),
        "schedule_inverted": F.col("scheduled_arrival") <= F.col("scheduled_departure"),
    }
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return (flights.select("flight_id", F.explode(F.array_compact(broken)).alias("rule"))
            .distinct())


def orphan_tickets(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Distinct tickets whose booking is missing."""
    return (tickets.join(bookings.select("book_ref"), "book_ref", "left_anti")
            .select("ticket_no", "book_ref", "passenger_id"))


def bookings_without_tickets(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct bookings that no ticket refers to."""
    return (bookings.join(tickets.select("book_ref"), "book_ref", "left_anti")
            .select("book_ref", "book_date", "total_amount"))


def flights_without_passengers(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights on which no ticket holds a leg, any status."""
    # One row per flight enters the join, however many legs a flight carries.
    return (flights.join(legs.select("flight_id").distinct(), "flight_id", "left_anti")
            .select("flight_id", "flight_no", "status", "scheduled_departure"))


def passenger_identity_conflicts(tickets: DataFrame) -> DataFrame:
    """Document numbers seen under two or more exact spellings of the name.

    ``tickets`` holds one row per ticket (a distinct projection keyed by
    ticket_no), so counting rows counts distinct tickets and only the names
    need a distinct count.
    """
    per_person = tickets.groupBy("passenger_id").agg(
        F.count_distinct("passenger_name").alias("name_variants"),
        F.count("*").alias("tickets"))
    return per_person.where(F.col("name_variants") >= 2)


def booking_total_mismatch(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Bookings whose stored total is NULL or differs from the sum of their legs."""
    per_booking = (legs.select("ticket_no", "amount").join(tickets.select("ticket_no", "book_ref"), "ticket_no")
                   .groupBy("book_ref").agg(F.sum("amount").alias("legs_total")))
    joined = bookings.join(per_booking, "book_ref", "left").withColumn(
        "legs_total", F.coalesce(F.col("legs_total"), F.lit(0)).cast("decimal(20,2)"))
    return (joined.where(F.col("total_amount").isNull()
                         | (F.col("total_amount") != F.col("legs_total")))
            .select("book_ref", "total_amount", "legs_total",
                    (F.col("total_amount") - F.col("legs_total")).cast("decimal(21,2)")
                    .alias("difference")))


def classify_legs(legs: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct legs with ``reason``: NULL when clean, else which foreign key is unknown.

    ``flights`` has one row per flight.  With no aggregation on that side, Spark can split
    the join where one flight carries a large share of the legs.
    """
    t = F.col("_t").isNull()
    f = F.col("_f").isNull()
    return (legs.join(_flag(tickets, "ticket_no", "_t"), "ticket_no", "left")
            .join(flights.select("flight_id", F.lit(True).alias("_f")), "flight_id", "left")
            .select("ticket_no", "flight_id", "fare_conditions", "amount",
                    F.when(t & f, "unknown_ticket_and_flight").when(t, "unknown_ticket")
                    .when(f, "unknown_flight").alias("reason")))


def quarantine_orphan_legs(legs: DataFrame, tickets: DataFrame, flights: DataFrame,
                           clean_target: str, quarantine_target: str) -> None:
    """Write clean legs and quarantined legs (with reason) to two tables."""
    classified = classify_legs(legs, tickets, flights)
    write_table(classified.where(F.col("reason").isNull()).drop("reason"), clean_target)
    write_table(classified.where(F.col("reason").isNotNull()), quarantine_target)


CONTACT_SCHEMA = "phone string, email string, remark string"
LONG_REMARK_CHARS = 2000


def contact_data_coverage(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per month of booking: tickets, and how many lack contact data or carry a phone,
    an e-mail, a remark or a remark longer than ``LONG_REMARK_CHARS`` characters.

    The whole JSON text of every ticket is parsed once with ``from_json``;
    tickets of unknown bookings are left out.
    """
    contact = F.from_json("contact_data", CONTACT_SCHEMA)
    rows = (tickets.select("book_ref", contact.alias("c"), F.col("contact_data").isNull().alias("none"))
            .join(bookings.select("book_ref", "book_date"), "book_ref"))
    return rows.groupBy(F.trunc("book_date", "month").alias("month")).agg(
        F.count("*").alias("tickets"),
        F.count(F.when(F.col("none"), 1)).alias("without_contact"),
        F.count("c.phone").alias("with_phone"),
        F.count("c.email").alias("with_email"),
        F.count("c.remark").alias("with_remark"),
        F.count(F.when(F.length("c.remark") > LONG_REMARK_CHARS, 1)).alias("long_remarks"))


def run_contact_data_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return contact_data_coverage(m.table("bookings", "book_date"),
                                 m.table("tickets", "book_ref", "contact_data"))


def run_validate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_model(load_model(spark, source_dir))


def run_flight_time_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return flight_time_anomalies(load_model(spark, source_dir).flights)


def run_orphan_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return orphan_tickets(m.ticket_owners, m.booking_refs)


def run_bookings_without_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return bookings_without_tickets(m.bookings, m.raw("tickets"))


def run_flights_without_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return flights_without_passengers(m.flights, m.raw("ticket_flights"))


def run_passenger_identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return passenger_identity_conflicts(
        load_model(spark, source_dir).table("tickets", "passenger_id", "passenger_name"))


def run_booking_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return booking_total_mismatch(m.bookings, m.ticket_holders, m.leg_amounts)


def run_quarantine_orphan_legs(spark: SparkSession, source_dir: str,
                               target_dir: str | None = None) -> DataFrame:
    """Write both tables under ``target_dir`` and return the quarantine as written."""
    target_dir = target_dir or run_location(spark, "legs")
    m = load_model(spark, source_dir)
    quarantine = f"{target_dir}/ticket_flights_quarantine"
    quarantine_orphan_legs(m.ticket_flights, m.raw("tickets"), m.flights,
                           f"{target_dir}/ticket_flights_clean", quarantine)
    return read_target(spark, quarantine)


_STATUS_LIST = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)

VALIDATE_MODEL_SQL = with_views(f"""
WITH fl AS (SELECT DISTINCT * FROM flights),
dups AS (
  SELECT 'bookings' AS table_name, 'duplicate_key' AS check_name,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM b GROUP BY book_ref HAVING count(*) > 1)) AS v
  UNION ALL SELECT 'tickets', 'duplicate_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM t GROUP BY ticket_no HAVING count(*) > 1))
  UNION ALL SELECT 'flights', 'duplicate_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM fl GROUP BY flight_id HAVING count(*) > 1))
  UNION ALL SELECT 'ticket_flights', 'duplicate_key',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM tf GROUP BY ticket_no, flight_id HAVING count(*) > 1))
  UNION ALL SELECT 'tickets', 'unknown_booking',
         (SELECT count(*) FROM t WHERE book_ref NOT IN (SELECT book_ref FROM b))
  UNION ALL SELECT 'ticket_flights', 'unknown_ticket',
         (SELECT count(*) FROM tf WHERE ticket_no NOT IN (SELECT ticket_no FROM t))
  UNION ALL SELECT 'ticket_flights', 'unknown_flight',
         (SELECT count(*) FROM tf WHERE flight_id NOT IN (SELECT flight_id FROM flights))
  UNION ALL SELECT 'ticket_flights', 'null_amount', (SELECT count(*) FROM tf WHERE amount IS NULL)
  UNION ALL SELECT 'flights', 'unknown_airport',
         (SELECT count(*) FROM fl WHERE departure_airport NOT IN (SELECT airport_code FROM airports)
                                   OR arrival_airport NOT IN (SELECT airport_code FROM airports))
  UNION ALL SELECT 'flights', 'unknown_aircraft',
         (SELECT count(*) FROM fl WHERE aircraft_code NOT IN (SELECT aircraft_code FROM aircrafts))
  UNION ALL SELECT 'flights', 'unknown_status',
         (SELECT count(*) FROM fl WHERE status IS NULL OR status NOT IN ({_STATUS_LIST}))
  UNION ALL SELECT 'flights', 'missing_actual_time',
         (SELECT count(*) FROM fl WHERE (status = 'Arrived' AND (actual_departure IS NULL OR actual_arrival IS NULL))
                                     OR (status = 'Departed' AND actual_departure IS NULL))
  UNION ALL SELECT 'flights', 'arrival_before_departure',
         (SELECT count(*) FROM fl WHERE actual_arrival < actual_departure))
SELECT table_name, check_name, CAST(v AS BIGINT) AS violations FROM dups""")

FLIGHT_TIME_ANOMALIES_SQL = f"""
SELECT DISTINCT flight_id, rule FROM (
  SELECT flight_id, 'unknown_status' AS rule FROM flights WHERE status IS NULL OR status NOT IN ({_STATUS_LIST})
  UNION ALL SELECT flight_id, 'missing_actual_time' FROM flights
    WHERE (status = 'Arrived' AND (actual_departure IS NULL OR actual_arrival IS NULL))
       OR (status = 'Departed' AND actual_departure IS NULL)
  UNION ALL SELECT flight_id, 'unexpected_actual_time' FROM flights
    WHERE (status IN ('Scheduled', 'On Time', 'Delayed', 'Cancelled')
           AND (actual_departure IS NOT NULL OR actual_arrival IS NOT NULL))
       OR (status = 'Departed' AND actual_arrival IS NOT NULL)
  UNION ALL SELECT flight_id, 'arrival_before_departure' FROM flights WHERE actual_arrival < actual_departure
  UNION ALL SELECT flight_id, 'schedule_inverted' FROM flights WHERE scheduled_arrival <= scheduled_departure)"""

ORPHAN_TICKETS_SQL = with_views("""
SELECT ticket_no, book_ref, passenger_id FROM t WHERE book_ref NOT IN (SELECT book_ref FROM b)""")

BOOKINGS_WITHOUT_TICKETS_SQL = with_views("""
SELECT book_ref, book_date, total_amount FROM b WHERE book_ref NOT IN (SELECT book_ref FROM tickets)""")

FLIGHTS_WITHOUT_PASSENGERS_SQL = """
SELECT flight_id, flight_no, status, scheduled_departure FROM flights
WHERE flight_id NOT IN (SELECT flight_id FROM ticket_flights)"""

PASSENGER_IDENTITY_CONFLICTS_SQL = with_views("""
SELECT passenger_id, count(DISTINCT passenger_name) AS name_variants, count(DISTINCT ticket_no) AS tickets
FROM t GROUP BY passenger_id HAVING count(DISTINCT passenger_name) >= 2""")

BOOKING_TOTAL_MISMATCH_SQL = with_views("""
WITH lt AS (SELECT t.book_ref, sum(tf.amount) AS s FROM tf JOIN t USING (ticket_no) GROUP BY t.book_ref),
j AS (SELECT b.book_ref, b.total_amount, CAST(coalesce(lt.s, 0) AS DECIMAL(20,2)) AS legs_total
      FROM b LEFT JOIN lt USING (book_ref))
SELECT book_ref, total_amount, legs_total, CAST(total_amount - legs_total AS DECIMAL(21,2)) AS difference
FROM j WHERE total_amount IS NULL OR total_amount <> legs_total""")

QUARANTINE_ORPHAN_LEGS_SQL = with_views("""
SELECT ticket_no, flight_id, fare_conditions, amount,
       CASE WHEN ticket_no NOT IN (SELECT ticket_no FROM tickets)
                 AND flight_id NOT IN (SELECT flight_id FROM flights) THEN 'unknown_ticket_and_flight'
            WHEN ticket_no NOT IN (SELECT ticket_no FROM tickets) THEN 'unknown_ticket'
            ELSE 'unknown_flight' END AS reason
FROM tf WHERE ticket_no NOT IN (SELECT ticket_no FROM tickets)
           OR flight_id NOT IN (SELECT flight_id FROM flights)""")

CONTACT_DATA_COVERAGE_SQL = with_views("""
SELECT CAST(date_trunc('month', b.book_date) AS DATE) AS month, count(*) AS tickets,
       count(*) FILTER (WHERE t.contact_data IS NULL) AS without_contact,
       count(json_extract_string(t.contact_data, '$.phone')) AS with_phone,
       count(json_extract_string(t.contact_data, '$.email')) AS with_email,
       count(json_extract_string(t.contact_data, '$.remark')) AS with_remark,
       count(*) FILTER (WHERE length(json_extract_string(t.contact_data, '$.remark')) > 2000) AS long_remarks
FROM t JOIN b USING (book_ref) GROUP BY 1""")
