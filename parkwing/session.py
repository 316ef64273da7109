"""Session settings and shared folders.

The jobs need two settings: JSON objects with a repeated key keep the last
value, as a streaming JSON reader would, and streams keep their state in RocksDB.  Durable intermediate output
(stream sinks, checkpoints, merged tables) goes under the shared folder the
cluster names in ``spark.checkpoint.dir``; a job never invents a local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    # State of streams stays on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A repeated JSON key keeps its last value instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every message-parsing job relies on."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "parkwing",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, UTC, JSON)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **SETTINGS,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/parkwing/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
