"""Different passengers over a sliding window, from summaries that are kept per day.

A theta sketch of each day's passengers is kept in a table partitioned by day.  A new
day adds its own partition, from its own legs, and the window merges the kept sketches:
nothing older is read again but at most 64 kB a day.  A theta sketch keeps the smallest hashes,
so merging gives the same estimate in any order, and later days never change earlier rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.calendar import day_range, within
from airmart.functions.status import flown
from airmart.session import run_location
from airmart.sinks.tables import is_location, read_target
from airmart.sources.model import load_model

LG_K = 13
"""2 ** 13 hashes: a relative standard error of about 1.1 %."""

WINDOW_DAYS = 30


def day_sketches(flights: DataFrame, legs: DataFrame, tickets: DataFrame, first: dt.date | None = None,
                 last: dt.date | None = None) -> DataFrame:
    """``day, sketch``: the passengers flown each day, from ``first`` to ``last`` if given.

    Repeated rows don't change a sketch, so the tables may hold them.
    """
    left = flights.where(flown()).where("actual_departure is not null")
    if first is not None or last is not None:
        begin, end = day_range(first or dt.date(1, 1, 1))[0], day_range(last or dt.date(9999, 12, 30))[1]
        left = left.where(within("actual_departure", begin, end))
    # Each flight is summarised before its day, so a hot flight or day is combined where its legs are.
    return (legs.select("ticket_no", "flight_id")
            .join(left.select("flight_id", F.to_date("actual_departure").alias("day")), "flight_id")
            .join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
            .groupBy("day").agg(F.theta_sketch_agg("passenger_id", LG_K).alias("sketch")))


def keep_days(sketches: DataFrame, target: str) -> None:
    """Store the sketches in ``target``, replacing those of the same days only."""
    writer = (sketches.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("day"))
    if is_location(target):
        writer.parquet(target)
    elif sketches.sparkSession.catalog.tableExists(target):
        sketches.select("sketch", "day").write.option("partitionOverwriteMode", "dynamic").insertInto(
            target, overwrite=True)
    else:
        writer.saveAsTable(target)


def rolling_distinct_passengers(sketches: DataFrame, window_days: int = WINDOW_DAYS,
                                first: dt.date | None = None) -> DataFrame:
    """Per day with a sketch, the estimated passengers of that day and the ``window_days - 1`` before.

    With ``first`` only the days from then on are estimated, and only their windows are read.
    """
    if first is not None:
        sketches = sketches.where(F.col("day") > F.lit(first - dt.timedelta(days=window_days)))
    days = sketches.select(F.col("day").alias("at"))
    if first is not None:
        days = days.where(F.col("at") >= F.lit(first))
    reach = F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
    return (sketches.select(reach.alias("at"), "sketch").join(days, "at").groupBy(F.col("at").alias("day"))
            .agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", LG_K)).cast("double").alias("passengers")))


def run_rolling_distinct_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the sketches of all days in a new table and read the windows from it."""
    m = load_model(spark, source_dir)
    target = run_location(spark, "passengers-by-day")
    keep_days(day_sketches(m.flights, m.raw("ticket_flights"), m.raw("tickets")), target)
    return rolling_distinct_passengers(read_target(spark, target, schema="sketch binary, day date"))
