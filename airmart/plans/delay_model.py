"""Arrival delay model: learn from completed flights, predict for flights not yet flown.

An additive model with shrinkage, fitted by aggregation:

    delay = mean + route + aircraft type + departure hour + weekday

Each effect is the mean residual of its group after the effects before it,
shrunk toward zero by ``prior`` pseudo-observations, so a route seen twice
moves the prediction a little and a route seen a thousand times moves it
almost fully.  Fitting is four grouped aggregations over the completed
flights (partial on every partition); the effect tables are as small as the
number of routes, types, hours and weekdays, and Catalyst broadcasts them
when it scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.durations import fractional_minutes_between
from airmart.functions.status import arrived
from airmart.session import shared_dir
from airmart.sources.model import load_model

# Feature groups in fitting order, each a tuple of feature columns.
EFFECTS = (
    ("route", ("departure_airport", "arrival_airport")),
    ("aircraft", ("aircraft_code",)),
    ("hour", ("departure_hour",)),
    ("weekday", ("departure_weekday",)),
)
PRIOR = 100.0


def with_features(flights: DataFrame, airports: DataFrame | None = None) -> DataFrame:
    """Hour and weekday of departure, on the airport's own clock where ``airports`` are given."""
    departure = F.col("scheduled_departure")
    if airports is not None:
        zones = airports.select(F.col("airport_code").alias("departure_airport"), "timezone")
        flights = flights.join(zones, "departure_airport", "left")
        departure = F.convert_timezone(F.lit("UTC"), F.coalesce("timezone", F.lit("UTC")), departure)
    return flights.withColumns({"departure_hour": F.hour(departure),
                                "departure_weekday": F.dayofweek(departure)})


def training_rows(flights: DataFrame, airports: DataFrame | None = None) -> DataFrame:
    """Arrived flights with an actual arrival, labelled with the arrival delay in minutes."""
    done = flights.where(arrived() & F.col("actual_arrival").isNotNull())
    return with_features(done, airports).withColumn(
        "delay", fractional_minutes_between("scheduled_arrival", "actual_arrival"))


@dataclass
class DelayModel:
    mean: float | None
    effects: dict[str, DataFrame]

    def contribution(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``predicted_delay_minutes`` (NULL when nothing was learnt)."""
        out = rows.withColumn("_pred", F.lit(self.mean).cast("double"))
        for name, keys in EFFECTS:
            out = (out.join(self.effects[name], list(keys), "left")
                   .withColumn("_pred", F.col("_pred") + F.coalesce(F.col(f"_{name}"), F.lit(0.0)))
                   .drop(f"_{name}"))
        return out.withColumnRenamed("_pred", "predicted_delay_minutes")


def fit_delay_model(train: DataFrame, prior: float = PRIOR) -> DelayModel:
    """Fit the additive model on labelled rows (column ``delay``)."""
    shared_dir(train.sparkSession)
    mean = train.agg(F.avg("delay")).first()[0]
    resid: Column = F.col("delay") - F.lit(mean)
    rows = train.withColumn("_resid", resid)
    effects: dict[str, DataFrame] = {}
    for name, keys in EFFECTS:
        effect = (rows.groupBy(*keys)
                  .agg((F.sum("_resid") / (F.count("*") + F.lit(prior))).alias(f"_{name}"))
                  .checkpoint(eager=True))
        effects[name] = effect
        rows = (rows.join(effect, list(keys), "left")
                .withColumn("_resid", F.col("_resid") - F.coalesce(F.col(f"_{name}"), F.lit(0.0)))
                .drop(f"_{name}"))
    return DelayModel(mean, effects)


def not_yet_flown(flights: DataFrame) -> DataFrame:
    """Flights without an actual departure that are not cancelled."""
    status = F.col("status")
    return flights.where(F.col("actual_departure").isNull()
                         & (status.isNull() | (status != "Cancelled")))


def arrival_delay_model(flights: DataFrame, airports: DataFrame | None = None,
                        prior: float = PRIOR) -> DataFrame:
    """Predicted arrival delay (minutes) and arrival time of every flight not yet flown."""
    model = fit_delay_model(training_rows(flights, airports), prior)
    scored = model.contribution(with_features(not_yet_flown(flights), airports))
    return scored.select(
        "flight_id", "flight_no", "departure_airport", "arrival_airport", "aircraft_code",
        "scheduled_departure", "scheduled_arrival", "predicted_delay_minutes",
        (F.col("scheduled_arrival")
         + F.make_dt_interval(secs=F.round(F.col("predicted_delay_minutes") * 60).cast("decimal(18,6)")))
        .alias("predicted_arrival"))


def run_arrival_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return arrival_delay_model(m.flights, m.airports)
