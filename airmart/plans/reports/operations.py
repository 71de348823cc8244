"""Operations reports: schedule gaps, destinations on a day, top revenue,
quiet days, daily departures and long-haul cities.

Time-window reports take ``clock`` (which timestamp), ``source_tz`` (the zone
of the stored wall clock) and ``report_tz`` (the zone the day or month is
meant in).  With both zones equal the window is a plain range on the raw
column, which Parquet can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.calendar import as_date, day_range, month_range, report_date, within
from airmart.functions.status import arrived, flown, not_cancelled
from airmart.operators.ranking import extreme_with_ties, top_k, top_k_with_ties
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model

# The classic parameters: origins, the day and the month the reports ask about.
DEFAULT_DAY_ORIGIN = "Санкт-Петербург"
DEFAULT_DAY = dt.date(2016, 9, 13)
DEFAULT_MONTH_ORIGIN = "Москва"
DEFAULT_YEAR, DEFAULT_MONTH, DEFAULT_DAYS = 2016, 9, 30
MOSCOW = "Europe/Moscow"


def _clock_column(clock: str) -> str:
    if clock not in ("scheduled", "actual"):
        raise ValueError(f"clock must be 'scheduled' or 'actual', not {clock!r}")
    return f"{clock}_departure"


def schedule_gap_minutes(flights_v: DataFrame) -> DataFrame:
    """One row: |total scheduled - total actual duration| of arrived flights, in minutes."""
    sums = flights_v.where(arrived()).agg(
        F.sum("scheduled_duration").alias("s"), F.sum("actual_duration").alias("a"))
    return sums.select((F.abs(F.col("s") - F.col("a")) / 60).cast("bigint").alias("minutes"))


def destinations_on_day(flights_v: DataFrame, origin: str = DEFAULT_DAY_ORIGIN,
                        day: dt.date | str = DEFAULT_DAY, clock: str = "scheduled",
                        source_tz: str = "UTC", report_tz: str = "UTC") -> DataFrame:
    """Distinct arrival cities of flown flights leaving ``origin`` on ``day``."""
    start, end = day_range(as_date(day))
    return (flights_v.where(flown() & (F.col("departure_city") == origin)
                            & within(_clock_column(clock), start, end, source_tz, report_tz))
            .select("arrival_city").distinct())


def flight_revenue(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Revenue per flight not cancelled; flights whose amounts are all NULL drop out.

    Amounts are summed per flight before the join, so the hot flight is
    reduced on the map side.
    """
    per_flight = legs.groupBy("flight_id").agg(F.sum("amount").alias("revenue"))
    return (per_flight.where(F.col("revenue").isNotNull())
            .join(flights.where(not_cancelled()).select("flight_id"), "flight_id", "left_semi"))


def top_revenue_flight(flights: DataFrame, legs: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Highest-revenue flight; with ``keep_ties`` every tied flight and its revenue."""
    revenue = flight_revenue(flights, legs)
    if keep_ties:
        return extreme_with_ties(revenue, "revenue").select(
            "flight_id", F.col("revenue").cast("decimal(20,2)").alias("revenue"))
    return top_k(revenue, [F.col("revenue").desc(), F.col("flight_id").asc()], 1).select("flight_id")


def quietest_days(flights: DataFrame, source_tz: str = "UTC", report_tz: str = "UTC") -> DataFrame:
    """Actual-departure days with the fewest flights not cancelled, all ties."""
    per_day = (flights.where(not_cancelled() & F.col("actual_departure").isNotNull())
               .groupBy(report_date("actual_departure", source_tz, report_tz).alias("day"))
               .agg(F.count("*").alias("n")))
    return extreme_with_ties(per_day, "n", largest=False).select("day")


def average_daily_departures(flights_v: DataFrame, origin: str = DEFAULT_MONTH_ORIGIN,
                             year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH,
                             days: int = DEFAULT_DAYS, clock: str = "scheduled",
                             source_tz: str = "UTC", report_tz: str = "UTC") -> DataFrame:
    """One row: flown departures from ``origin`` in the month, divided by ``days``."""
    start, end = month_range(year, month)
    n = flights_v.where(flown() & (F.col("departure_city") == origin)
                        & within(_clock_column(clock), start, end, source_tz, report_tz)
                        ).agg(F.count("*").alias("n"))
    return n.select((F.col("n") / F.lit(days)).cast("bigint").alias("avg_daily_departures"))


def city_mean_durations(flights_v: DataFrame, min_hours: float = 3) -> DataFrame:
    """Mean actual duration per departure city, kept when above ``min_hours``."""
    means = flights_v.groupBy("departure_city").agg(F.avg("actual_duration").alias("mean_seconds"))
    return means.where(F.col("mean_seconds") > F.lit(float(min_hours) * 3600.0))


def long_haul_cities(flights_v: DataFrame, min_hours: float = 3, k: int = 5,
                     keep_ties: bool = False) -> DataFrame:
    """Top ``k`` departure cities by mean actual flight time above the threshold."""
    means = city_mean_durations(flights_v, min_hours)
    if keep_ties:
        return top_k_with_ties(means, "mean_seconds", k).select("departure_city", "mean_seconds")
    return top_k(means, [F.col("mean_seconds").desc(), F.col("departure_city").asc_nulls_last()],
                 k).select("departure_city")


def run_schedule_gap_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    return schedule_gap_minutes(load_model(spark, source_dir).flights_view)


def run_destinations_on_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return destinations_on_day(load_model(spark, source_dir).flights_view)


def run_destinations_on_day_moscow_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    return destinations_on_day(load_model(spark, source_dir).flights_view, clock="actual",
                               source_tz=MOSCOW)


def run_top_revenue_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return top_revenue_flight(m.flights, m.leg_amounts)


def run_top_revenue_flights_with_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return top_revenue_flight(m.flights, m.leg_amounts, keep_ties=True)


def run_quietest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return quietest_days(load_model(spark, source_dir).flights)


def run_quietest_days_moscow(spark: SparkSession, source_dir: str) -> DataFrame:
    return quietest_days(load_model(spark, source_dir).flights, source_tz=MOSCOW)


def run_average_daily_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_daily_departures(load_model(spark, source_dir).flights_view)


def run_average_daily_departures_moscow_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_daily_departures(load_model(spark, source_dir).flights_view, clock="actual",
                                    source_tz=MOSCOW)


def run_long_haul_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return long_haul_cities(load_model(spark, source_dir).flights_view)


def run_long_haul_cities_with_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    return long_haul_cities(load_model(spark, source_dir).flights_view, keep_ties=True)


SCHEDULE_GAP_MINUTES_SQL = with_views("""
SELECT CAST(trunc(abs(sum(scheduled_duration) - sum(actual_duration)) / 60) AS BIGINT) AS minutes
FROM fv WHERE status = 'Arrived'""")

DESTINATIONS_ON_DAY_SQL = with_views("""
SELECT DISTINCT arrival_city FROM fv
WHERE status IN ('Arrived', 'Departed') AND departure_city = 'Санкт-Петербург'
  AND scheduled_departure >= TIMESTAMP '2016-09-13 00:00:00'
  AND scheduled_departure < TIMESTAMP '2016-09-14 00:00:00'""")

DESTINATIONS_ON_DAY_MOSCOW_ACTUAL_SQL = with_views("""
SELECT DISTINCT arrival_city FROM fv
WHERE status IN ('Arrived', 'Departed') AND departure_city = 'Санкт-Петербург'
  AND actual_departure - INTERVAL 3 HOUR >= TIMESTAMP '2016-09-13 00:00:00'
  AND actual_departure - INTERVAL 3 HOUR < TIMESTAMP '2016-09-14 00:00:00'""")

_REVENUE = """
WITH r AS (SELECT tf.flight_id, sum(tf.amount) AS revenue FROM tf JOIN flights f USING (flight_id)
           WHERE f.status <> 'Cancelled' GROUP BY tf.flight_id HAVING sum(tf.amount) IS NOT NULL)
"""

TOP_REVENUE_FLIGHT_SQL = with_views(_REVENUE + """
SELECT flight_id FROM r ORDER BY revenue DESC, flight_id LIMIT 1""")

TOP_REVENUE_FLIGHTS_WITH_TIES_SQL = with_views(_REVENUE + """
SELECT flight_id, CAST(revenue AS DECIMAL(20,2)) AS revenue FROM r
WHERE revenue = (SELECT max(revenue) FROM r)""")

_QUIET = """
WITH d AS (SELECT CAST({ts} AS DATE) AS day, count(*) AS n FROM flights
           WHERE status <> 'Cancelled' AND actual_departure IS NOT NULL GROUP BY 1)
SELECT day FROM d WHERE n = (SELECT min(n) FROM d)"""

QUIETEST_DAYS_SQL = with_views(_QUIET.format(ts="actual_departure"))

# Moscow has kept UTC+3 all year since 2014, the period these extracts cover.
QUIETEST_DAYS_MOSCOW_SQL = with_views(_QUIET.format(ts="actual_departure - INTERVAL 3 HOUR"))

AVERAGE_DAILY_DEPARTURES_SQL = with_views("""
SELECT CAST(count(*) // 30 AS BIGINT) AS avg_daily_departures FROM fv
WHERE status IN ('Arrived', 'Departed') AND departure_city = 'Москва'
  AND scheduled_departure >= TIMESTAMP '2016-09-01' AND scheduled_departure < TIMESTAMP '2016-10-01'""")

AVERAGE_DAILY_DEPARTURES_MOSCOW_ACTUAL_SQL = with_views("""
SELECT CAST(count(*) // 30 AS BIGINT) AS avg_daily_departures FROM fv
WHERE status IN ('Arrived', 'Departed') AND departure_city = 'Москва'
  AND actual_departure - INTERVAL 3 HOUR >= TIMESTAMP '2016-09-01'
  AND actual_departure - INTERVAL 3 HOUR < TIMESTAMP '2016-10-01'""")

_MEANS = """
WITH m AS (SELECT departure_city, avg(actual_duration) AS mean_seconds FROM fv
           GROUP BY departure_city HAVING avg(actual_duration) > 3 * 3600)
"""

LONG_HAUL_CITIES_SQL = with_views(_MEANS + """
SELECT departure_city FROM m ORDER BY mean_seconds DESC, departure_city ASC NULLS LAST LIMIT 5""")

LONG_HAUL_CITIES_WITH_TIES_SQL = with_views(_MEANS + """
SELECT departure_city, mean_seconds FROM m
WHERE mean_seconds >= (SELECT min(mean_seconds) FROM
                       (SELECT mean_seconds FROM m ORDER BY mean_seconds DESC LIMIT 5))""")
