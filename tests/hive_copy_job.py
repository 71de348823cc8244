"""Copy the seats extract into a Hive-format table, in a session with Hive support.

Run as its own process by the tests: ``python -m tests.hive_copy_job <seats.parquet> <workdir>``.
Prints the number of rows read back and the table's provider.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from airmart.plans.copies import copy_table_snapshot


def main(seats_path: str, work: str) -> None:
    spark = (SparkSession.builder.master("local[2]").appName("airmart-hive-copy")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", f"{work}/warehouse")
             .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                     f"jdbc:derby:;databaseName={work}/metastore;create=true")
             .enableHiveSupport().getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    seats = spark.read.parquet(seats_path)
    copy_table_snapshot(seats.limit(5), "seats_copy", fmt="hive")
    copy_table_snapshot(seats, "seats_copy", fmt="hive")
    provider = [r for r in spark.sql("DESCRIBE TABLE EXTENDED seats_copy").collect()
                if r.col_name == "Provider"][0].data_type
    print(f"ROWS {spark.table('seats_copy').count()} {seats.count()} PROVIDER {provider}")
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1], sys.argv[2])
