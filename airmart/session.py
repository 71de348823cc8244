"""Session helpers: a sensible SparkSession for the jobs, and a shared folder.

The jobs never assume a particular master.  ``get_session`` only fills in
settings the caller has not chosen; on a cluster ``spark-submit`` decides the
master, memory and the shared checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for.  All timestamps are wall-clock values
# (TIMESTAMP_NTZ), so the session zone only matters for LTZ conversions; UTC
# keeps any such conversion free of daylight-saving surprises.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the de-duplication keys of the revenue stream) on local
    # disk with changelog checkpoints, rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "airmart", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above, leaving explicit choices alone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    The deployment names a shared (distributed) folder there, and it is used as is.  A
    session on the local machine alone may leave it out and gets a fresh local folder;
    on a cluster that folder would be out of the executors' reach, so it is an error.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="airmart-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared folder for one run's output tables."""
    return f"{shared_dir(spark)}/airmart-runs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a fresh table of this run.

    Like a checkpoint this cuts the lineage, and it also tells Spark the true size.  A
    checkpoint keeps the estimate, which multiplies with every join of a long loop.
    """
    location = run_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
