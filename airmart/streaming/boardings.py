"""Legs as they are flown: a stream of boardings matched with a stream of departures.

Both streams carry a watermark, so each row is forgotten as soon as no row that could match
it can still come.  The state holds about a day of boardings, however long the streams run.
Spark commits the files of a batch to the target together with its progress, so a restart
neither loses nor repeats a leg.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATENESS = "2 hours"
MOST_HOURS = 24


def _event_time(name: str) -> Column:
    """A wall-clock value as the kind of time that watermarks need, whatever the session's zone."""
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', {name}))")


def flown_legs(boardings: DataFrame, departures: DataFrame, lateness: str = LATENESS,
               most_hours: int = MOST_HOURS) -> DataFrame:
    """Each boarding with the departure of its flight, up to ``most_hours`` later.

    ``boardings`` has ``ticket_no, flight_id, amount, boarded_at`` and ``departures`` has
    ``flight_id, departure_airport, actual_departure``.  Rows of a stream may come up to
    ``lateness`` after later ones; which stream runs ahead doesn't matter.  Repeated rows
    count once.  The same function gives the same legs for tables that are no streams.
    """
    delay = f"{lateness} 1 second"  # a row that is late by just as much still counts
    boarded = (boardings.select("ticket_no", "flight_id", "amount", "boarded_at",
                                _event_time("boarded_at").alias("boarded"))
               .withWatermark("boarded", delay).dropDuplicates(["ticket_no", "flight_id", "boarded"]))
    left = (departures.where("actual_departure is not null")
            .select(F.col("flight_id").alias("departed_id"), "departure_airport", "actual_departure",
                    _event_time("actual_departure").alias("departed"))
            .withWatermark("departed", delay).dropDuplicates(["departed_id", "departed"]))
    in_time = F.expr(f"flight_id = departed_id AND boarded <= departed "
                     f"AND boarded >= departed - INTERVAL {int(most_hours)} HOURS")
    return boarded.join(left, in_time).select(
        "ticket_no", "flight_id", "amount", "boarded_at", "departure_airport", "actual_departure")


def start_flown_legs_stream(boardings: DataFrame, departures: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append matched legs to the files at ``target``; ``available_now`` stops when all input is read."""
    writer = (flown_legs(boardings, departures).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start(target)
