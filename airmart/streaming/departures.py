"""Actual departures per day from a stream of flight rows, late rows included.

Rows arrive in file order and some come long after their day.  The count
per day is a streaming aggregation without a watermark, so a late row still
updates its own day and nothing is dropped; the state is one row per
calendar day.  Each micro-batch replaces the small result table with the
complete counts, which makes the sink idempotent on replay.

A batch starts a task for every partition of the state, however little it reads,
so files are taken together up to a size and not one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airmart.functions.calendar import report_date
from airmart.functions.status import not_cancelled
from airmart.session import run_location
from airmart.sources.schemas import FLIGHTS

BATCH_BYTES = 1 << 30
"""Size of the files that one micro-batch reads, unless their number is given."""


def departures_per_day(flights: DataFrame, source_tz: str = "UTC",
                       report_tz: str = "UTC") -> DataFrame:
    """Counts of actual departures of flights not cancelled, per calendar day."""
    return (flights.where(not_cancelled() & F.col("actual_departure").isNotNull())
            .groupBy(report_date("actual_departure", source_tz, report_tz).alias("day"))
            .agg(F.count("*").alias("departures")))


def _replace_table(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def start_departures_stream(spark: SparkSession, source_path: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start counting from the flight files at ``source_path`` (a folder or a glob)."""
    reader = spark.readStream.schema(FLIGHTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    counts = departures_per_day(reader.parquet(source_path))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_replace_table(target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_departures_per_day_stream(spark: SparkSession, source_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Stream the flights extract to the end and return the counts per day."""
    work_dir = work_dir or run_location(spark, "departures")
    source = f"{source_dir.rstrip('/')}/flights.parquet*"
    query = start_departures_stream(spark, source, f"{work_dir}/counts", f"{work_dir}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work_dir}/counts")


DEPARTURES_PER_DAY_STREAM_SQL = """
SELECT CAST(actual_departure AS DATE) AS day, count(*) AS departures FROM flights
WHERE status <> 'Cancelled' AND actual_departure IS NOT NULL GROUP BY 1"""
