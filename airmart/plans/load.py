"""Loading the raw extracts into clean warehouse tables, with row counts.

Each table is reduced to its distinct rows (NULL equal to NULL) in one
shuffle and written; the counts come from the input and from the written
table, so they report what actually landed in the warehouse.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.session import run_location
from airmart.sinks.tables import write_table
from airmart.sources.model import load_model
from airmart.sources.schemas import TABLE_SCHEMAS


def load_table(raw: DataFrame, target: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Write the distinct rows of ``raw`` to ``target``; return one row of counts.

    The write runs now; the counts are computed when the returned frame is
    read: rows_read from the input (Parquet answers a count from its
    footers), rows_written from the table as written.
    """
    write_table(raw.distinct(), target, "overwrite", fmt)
    written = raw.sparkSession.read.format(fmt).load(target)
    read = raw.agg(F.count("*")).scalar()
    return written.agg(F.count("*").alias("rows_written")).select(
        F.lit(name).alias("table_name"), read.alias("rows_read"), "rows_written",
        (read - F.col("rows_written")).alias("repeated_rows"))


def load_all(spark: SparkSession, source_dir: str, target_dir: str,
             fmt: str = "parquet", parallel: int = 4) -> DataFrame:
    """Load all seven tables into ``<target_dir>/<table>``; one row of counts per table.

    Every table is checked for missing columns before anything is written.
    The seven writes are independent Spark jobs, submitted ``parallel`` at a
    time so small dimension tables do not wait behind the large fact tables.
    """
    m = load_model(spark, source_dir, strict=True)
    raws = {name: m.raw(name) for name in TABLE_SCHEMAS}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(load_table, raws[name], f"{target_dir.rstrip('/')}/{name}", name, fmt)
                   for name in TABLE_SCHEMAS]
        parts = [f.result() for f in futures]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Bucketing of the clean catalog tables: each fact table on the key the
# reports join it by, so those joins read matching buckets without a shuffle.
BUCKET_COLUMNS = {
    "bookings": "book_ref",
    "tickets": "ticket_no",
    "ticket_flights": "ticket_no",
    "flights": "flight_id",
}


def load_into_catalog(spark: SparkSession, source_dir: str, database: str, buckets: int = 64,
                      fmt: str = "parquet", parallel: int = 4) -> DataFrame:
    """Load the seven tables into catalog tables ``<database>.<table>``, fact tables bucketed.

    Same counts and contents as :func:`load_all`; the tables are then read
    with :func:`airmart.sources.model.catalog_model`.  ``buckets`` should give
    buckets of a few hundred megabytes at the target scale.
    """
    m = load_model(spark, source_dir, strict=True)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def one(name: str) -> DataFrame:
        raw = m.raw(name)
        writer = raw.distinct().write.mode("overwrite").format(fmt)
        column = BUCKET_COLUMNS.get(name)
        if column:
            writer = writer.bucketBy(buckets, column).sortBy(column)
        target = f"{database}.{name}"
        writer.saveAsTable(target)
        read = raw.agg(F.count("*")).scalar()
        return spark.table(target).agg(F.count("*").alias("rows_written")).select(
            F.lit(name).alias("table_name"), read.alias("rows_read"), "rows_written",
            (read - F.col("rows_written")).alias("repeated_rows"))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = list(pool.map(one, TABLE_SCHEMAS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_load_model(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    return load_all(spark, source_dir, target_dir or run_location(spark, "warehouse"))


_COUNT = ("SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
          "(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written")

LOAD_MODEL_SQL = ("SELECT table_name, rows_read, rows_written, rows_read - rows_written AS repeated_rows "
                  "FROM (" + " UNION ALL ".join(_COUNT.format(t=t) for t in TABLE_SCHEMAS) + ")")
