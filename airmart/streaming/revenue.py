"""Running passenger counts and fare revenue per flight while legs stream in.

Legs are de-duplicated on (ticket_no, flight_id) with streaming state that
never expires, because a repeated leg may arrive arbitrarily late; on a
cluster the RocksDB state store keeps that state on local disk with
checkpointed changelogs.  A micro-batch emits the running totals of the flights
it touched and writes just those, under its own number.  A flight's totals are
its row of the highest number.  A batch replayed after a stop replaces its own
rows and no others, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airmart.session import run_location
from airmart.sources.schemas import TICKET_FLIGHTS

TOTALS_SCHEMA = "flight_id bigint, legs bigint, revenue decimal(20,2), whole boolean, batch bigint"
BATCHES_PER_SNAPSHOT = 100


def running_flight_revenue(legs: DataFrame) -> DataFrame:
    """Streaming totals per flight over distinct legs: ``flight_id, legs, revenue``."""
    distinct = legs.dropDuplicates(["ticket_no", "flight_id"])
    return distinct.groupBy("flight_id").agg(
        F.count("*").alias("legs"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))


def write_totals(updates: DataFrame, batch: int, target: str) -> None:
    """Store the totals that a micro-batch changed, replacing what the same batch wrote before.

    Every ``BATCHES_PER_SNAPSHOT`` batches, the totals of all flights are written as well,
    so that readers need no older batch.
    """
    updates.write.mode("overwrite").parquet(f"{target}/whole=false/batch={batch}")
    if batch % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1:
        (current_flight_revenue(updates.sparkSession, target, batch).write.mode("overwrite")
         .parquet(f"{target}/whole=true/batch={batch}"))


def start_flight_revenue_stream(spark: SparkSession, source_path: str, target: str,
                                checkpoint: str, max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from the files at ``source_path`` (a folder or a glob).

    ``available_now`` processes what is there in as many batches as
    ``max_files_per_trigger`` asks for and stops; otherwise the query keeps
    polling every ``processing_time``.
    """
    reader = spark.readStream.schema(TICKET_FLIGHTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = running_flight_revenue(reader.parquet(source_path))
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(lambda rows, batch: write_totals(rows, batch, target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_flight_revenue(spark: SparkSession, target: str,
                           batch: int | None = None) -> DataFrame:
    """The latest totals: one row per flight seen so far, or seen up to a batch.

    Reads the last complete snapshot before that and the changes since.
    """
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(target)
    if batch is not None:
        # A snapshot of this very batch may be a stopped attempt.
        rows = rows.where((F.col("batch") < batch) | (F.col("batch") == batch) & ~F.col("whole"))
    snapshot = rows.where("whole").agg(F.max("batch")).first()[0]
    if snapshot is not None:
        rows = rows.where((F.col("batch") > snapshot) | (F.col("batch") == snapshot) & F.col("whole"))
    return rows.groupBy("flight_id").agg(
        F.max_by(F.struct("legs", "revenue"), "batch").alias("t")).select("flight_id", "t.*")


def run_flight_revenue_stream(spark: SparkSession, source_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Stream the ticket_flights extract to the end and return the running totals."""
    work_dir = work_dir or run_location(spark, "flight_revenue")
    source = f"{source_dir.rstrip('/')}/ticket_flights.parquet*"
    query = start_flight_revenue_stream(spark, source, f"{work_dir}/totals",
                                        f"{work_dir}/checkpoint")
    query.awaitTermination()
    return current_flight_revenue(spark, f"{work_dir}/totals")


FLIGHT_REVENUE_STREAM_SQL = """
SELECT flight_id, count(*) AS legs, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights) GROUP BY flight_id"""
