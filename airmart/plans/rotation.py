"""Where departure delays come from: the aircraft that arrived late, or the airport itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.functions.durations import fractional_minutes_between
from airmart.sources.model import load_model

TURNAROUND_MINUTES = 25

_COLUMNS = ("flight_id", "tail_number", "departure_airport", "scheduled_departure", "actual_departure",
            "actual_arrival")


def last_arrivals(flights: DataFrame) -> DataFrame:
    """Add ``inbound``: when the aircraft of each flight last landed before it left, wherever that was.

    Arrivals and departures of an aircraft are put in one order of time, so that each row
    sees the latest arrival up to its own moment: one sort, and no join of flights with all
    earlier ones.  An aircraft flies a few flights a day, so its history fits one task.
    Arrivals that are not later than their own departure are errors and don't count.
    """
    moments = F.array(
        F.struct(F.col("actual_departure").alias("at"), F.lit(1).alias("leaves"),
                 F.lit(None).cast("timestamp_ntz").alias("landed")),
        F.struct(F.col("actual_arrival").alias("at"), F.lit(0).alias("leaves"),
                 F.col("actual_arrival").alias("landed")))
    so_far = (Window.partitionBy("tail_number").orderBy("at", "leaves")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (flights.withColumn("moment", F.explode(moments)).select("*", "moment.*")
            .where("leaves = 1 or actual_arrival > actual_departure")
            .withColumn("inbound", F.max("landed").over(so_far)).where("leaves = 1")
            .select(*flights.columns, "inbound"))


def split_delays(flights: DataFrame, turnaround: int = TURNAROUND_MINUTES) -> DataFrame:
    """Per flight its departure delay in minutes, as an inherited and an own part.

    ``flights`` has a ``tail_number``; flights without one or not yet flown are left out.
    An aircraft is ready ``turnaround`` minutes after it landed.  What that is later than the
    timetable is inherited, up to the whole delay; the rest arose here.
    """
    known = flights.select(*_COLUMNS).where("tail_number is not null and actual_departure is not null")
    delay = F.greatest(fractional_minutes_between("scheduled_departure", "actual_departure"), F.lit(0.0))
    ready = fractional_minutes_between("scheduled_departure", "inbound") + turnaround
    return (last_arrivals(known).withColumn("delay", delay)
            .withColumn("inherited", F.coalesce(F.least(F.greatest(ready, F.lit(0.0)), "delay"), F.lit(0.0)))
            .withColumn("own", F.col("delay") - F.col("inherited")))


def inbound_delay_propagation(flights: DataFrame, turnaround: int = TURNAROUND_MINUTES) -> DataFrame:
    """Per departure airport, the minutes of delay that late aircraft brought and those that arose there."""
    return split_delays(flights, turnaround).groupBy("departure_airport").agg(
        F.count("*").alias("flights"), F.sum("delay").alias("delay_minutes"),
        F.sum("inherited").alias("inherited_minutes"), F.sum("own").alias("own_minutes"))


def run_inbound_delay_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    scheduled = m.flights.join(m.raw("flight_tails"), "flight_id").select(*_COLUMNS)
    return inbound_delay_propagation(scheduled.unionByName(m.raw("shuttle_flights").select(*_COLUMNS)))


INBOUND_DELAY_PROPAGATION_SQL = f"""
WITH f AS (
  SELECT flight_id, tail_number, departure_airport, scheduled_departure, actual_departure, actual_arrival
  FROM flights JOIN flight_tails USING (flight_id)
  UNION ALL
  SELECT flight_id, tail_number, departure_airport, scheduled_departure, actual_departure, actual_arrival
  FROM shuttle_flights),
k AS (SELECT * FROM f WHERE tail_number IS NOT NULL AND actual_departure IS NOT NULL),
i AS (SELECT k.flight_id, max(b.actual_arrival) AS inbound
      FROM k JOIN k b ON b.tail_number = k.tail_number AND b.actual_arrival <= k.actual_departure
                     AND b.actual_arrival > b.actual_departure GROUP BY k.flight_id),
d AS (SELECT departure_airport,
             greatest(epoch_us(actual_departure) - epoch_us(scheduled_departure), 0) / 60000000.0 AS delay,
             (epoch_us(inbound) - epoch_us(scheduled_departure)) / 60000000.0 + {TURNAROUND_MINUTES} AS ready
      FROM k LEFT JOIN i USING (flight_id)),
s AS (SELECT departure_airport, delay, CASE WHEN ready IS NULL THEN 0 ELSE least(greatest(ready, 0), delay) END AS inherited
      FROM d)
SELECT departure_airport, count(*) AS flights, sum(delay) AS delay_minutes, sum(inherited) AS inherited_minutes,
       sum(delay - inherited) AS own_minutes FROM s GROUP BY departure_airport"""
