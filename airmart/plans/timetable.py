"""Journeys by timetable: how soon one can be in every other city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.functions.status import not_cancelled
from airmart.session import stored
from airmart.sources.model import load_model

START = dt.datetime(2026, 6, 1)
MIN_CONNECTION = 60


def connections(flights_v: DataFrame, start: dt.datetime) -> DataFrame:
    """``src, dst, leaves, lands``: for every moment of departure the earliest arrival."""
    usable = flights_v.where(not_cancelled()).where(
        "departure_city is not null and arrival_city is not null and departure_city != arrival_city "
        "and scheduled_arrival > scheduled_departure")
    return (usable.where(F.col("scheduled_departure") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
            .groupBy(F.col("departure_city").alias("src"), F.col("arrival_city").alias("dst"),
                     F.col("scheduled_departure").alias("leaves"))
            .agg(F.min("scheduled_arrival").alias("lands")))


def next_arrivals(waiting: DataFrame, timetable: DataFrame) -> DataFrame:
    """The earliest arrival in every neighbouring city: ``from_city, to_city, arrival``.

    ``waiting`` has ``from_city, city, ready``: who may leave a city from when on.  Travellers
    and departures of a pair of cities are put in one order, latest first.  The least arrival
    so far is then that of the best flight a traveller can still catch.
    """
    pairs = timetable.select(F.col("src").alias("city"), "dst").distinct()
    asked = waiting.join(pairs, "city").select(
        F.col("city").alias("src"), "dst", F.col("ready").alias("leaves"),
        F.lit(None).cast("timestamp_ntz").alias("lands"), "from_city")
    later = Window.partitionBy("src", "dst").orderBy(F.desc("leaves")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = timetable.withColumn("from_city", F.lit(None).cast("string")).unionByName(asked)
    return (both.withColumn("arrival", F.min("lands").over(later))
            .where("from_city is not null and arrival is not null and from_city != dst")
            .groupBy("from_city", F.col("dst").alias("to_city")).agg(F.min("arrival").alias("arrival")))


def earliest_arrival_between_cities(flights_v: DataFrame, start: dt.datetime = START,
                                    min_connection: int = MIN_CONNECTION) -> DataFrame:
    """For every ordered pair of cities the earliest arrival from ``start`` on, and its fewest flights.

    Round k finds the earliest arrivals with k flights.  Only arrivals that are earlier than
    all with fewer flights go on, since any other can be replaced by a better one; without
    such an arrival the search ends.  There are as many rounds as flights on the longest
    useful journey, and rows as pairs of cities.  ``min_connection`` is in minutes.
    """
    timetable = stored(connections(flights_v, start), "timetable")
    origins = timetable.select(F.col("src").alias("from_city")).distinct()
    begin = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    waiting = origins.select("from_city", F.col("from_city").alias("city"), begin.alias("ready"))
    best, flights = None, 0
    while True:
        flights += 1
        found = next_arrivals(waiting, timetable).withColumn("flights", F.lit(flights))
        if best is not None:
            known = best.select("from_city", "to_city", F.col("arrival").alias("before"))
            found = found.join(known, ["from_city", "to_city"], "left").where(
                "before is null or arrival < before").drop("before")
        found = stored(found, "arrivals")
        if found.isEmpty():
            return found if best is None else best
        rest = found if best is None else found.unionByName(
            best.join(found, ["from_city", "to_city"], "left_anti"))
        best = stored(rest, "best-arrivals")
        waiting = found.select("from_city", F.col("to_city").alias("city"),
                               (F.col("arrival") + F.expr(f"INTERVAL {int(min_connection)} MINUTES")).alias("ready"))


def run_earliest_arrival_between_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return earliest_arrival_between_cities(load_model(spark, source_dir).flights_view)
