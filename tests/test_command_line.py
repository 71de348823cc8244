from __future__ import annotations

import uuid

from airmart.__main__ import main
from tests.helpers import bag


def test_run_on_loaded_tables(spark, small_dir, tmp_dir):
    database = f"clean_{uuid.uuid4().hex[:8]}"
    assert main(["load", small_dir, database, "--buckets", "2"]) == 0
    for source, name in ((small_dir, "a"), (f"catalog:{database}", "b")):
        assert main(["run", "largest_party", source, "--output", f"{tmp_dir}/{name}"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/a").collect() == spark.read.parquet(f"{tmp_dir}/b").collect()


def test_copy_from_a_database(spark, small_dir, tmp_dir):
    url = f"jdbc:derby:memory:cli_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    seats = spark.read.parquet(f"{small_dir}/seats.parquet")
    seats.write.jdbc(url, "seats", properties={"driver": driver})
    assert main(["copy", "seats", f"{tmp_dir}/seats", "--url", url, "--driver", driver]) == 0
    assert bag(spark.read.parquet(f"{tmp_dir}/seats").collect()) == bag(seats.collect())


def test_unknown_job():
    assert main(["run", "nothing", "/nowhere"]) == 2
