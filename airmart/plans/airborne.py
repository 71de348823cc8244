"""How many flights are in the air at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.sources.model import load_model


def peak_flights_in_the_air(flights: DataFrame) -> DataFrame:
    """Per day, the most flights in the air at one moment, and when that was first reached.

    Each flight is cut at midnight.  A part adds one when it begins and takes one away when
    it ends, and the changes of each moment are summed before a day's moments are put in
    order.  So no flight meets another, and a day is at most as long as its different moments,
    however many flights it has.  A flight that lands as another leaves never counts with it.
    Flights that lack a time or land before they leave are ignored.
    """
    flown = flights.where("actual_arrival > actual_departure").select("actual_departure", "actual_arrival")
    last_moment = F.col("actual_arrival") - F.expr("INTERVAL '0.000001' SECOND")
    days = F.sequence(F.to_date("actual_departure"), F.to_date(last_moment))
    midnight = F.col("day").cast("timestamp_ntz")
    parts = flown.withColumn("day", F.explode(days)).select(
        "day", F.greatest("actual_departure", midnight).alias("begins"),
        F.when(F.to_date("actual_arrival") == F.col("day"), F.col("actual_arrival")).alias("ends"))
    changes = parts.select("day", F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("c")).select("day", "c.*")
    moments = changes.where("at is not null").groupBy("day", "at").agg(F.sum("change").alias("change"))
    in_air = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    first = F.min(F.struct((-F.col("n")).alias("minus"), "at"))
    return (moments.withColumn("n", in_air).groupBy("day").agg(first.alias("first"))
            .select("day", (-F.col("first.minus")).alias("peak"), F.col("first.at").alias("peak_from")))


def run_peak_flights_in_the_air(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_flights_in_the_air(load_model(spark, source_dir).flights)


PEAK_FLIGHTS_IN_THE_AIR_SQL = """
WITH f AS (SELECT actual_departure AS a, actual_arrival AS z FROM flights WHERE actual_arrival > actual_departure),
m AS (SELECT a AS m FROM f UNION
      SELECT CAST(unnest(generate_series(CAST(a AS DATE), CAST(z AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) FROM f),
n AS (SELECT m.m, count(*) AS n FROM m JOIN f ON f.a <= m.m AND f.z > m.m GROUP BY m.m),
r AS (SELECT *, row_number() OVER (PARTITION BY CAST(m AS DATE) ORDER BY n DESC, m) AS place FROM n)
SELECT CAST(m AS DATE) AS day, n AS peak, m AS peak_from FROM r WHERE place = 1"""
