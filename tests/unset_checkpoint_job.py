"""Run a checkpointing job in a session that names no checkpoint folder.

Run as its own process by the tests: ``python -m tests.unset_checkpoint_job <source folder>``.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from airmart.plans.network_graph import route_network_components
from airmart.sources.model import load_model


def main(source_dir: str) -> None:
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    before = spark.sparkContext.getCheckpointDir()
    m = load_model(spark, source_dir)
    rows = route_network_components(m.airports, m.routes_view).count()
    print(f"BEFORE {before} ROWS {rows} AFTER {spark.sparkContext.getCheckpointDir() is not None}")
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1])
