"""Streaming monitors over the device topic: traffic windows and running alert counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions import json as J
from parkwing.session import new_work_dir
from parkwing.sources.topics import FileTopics
from parkwing.streaming.common import RunOptions, distinct_stream_records, run
from parkwing.streaming.routing import device_stream, routed_schema, start_router


def windowed_traffic(stream: DataFrame, window: str = "1 minute", watermark: str = "10 minutes") -> DataFrame:
    """Records per key in tumbling event-time windows; data older than the watermark is dropped."""
    distinct = distinct_stream_records(stream, watermark)
    return (distinct.groupBy(F.window("timestamp", window), "key")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "key", "records"))


def drone_traffic_windowed_stream(spark: SparkSession, tables_dir: str, window: str = "1 minute",
                                  watermark: str = "10 minutes", work_dir: str | None = None,
                                  options: RunOptions | None = None) -> DataFrame:
    """Stream one-minute traffic counts per key into a table and read the latest counts.

    Each micro-batch writes the counts it changed, open windows included, to a
    partition of its own; a retried batch replaces its earlier attempt."""
    options = options or RunOptions()
    work = work_dir or new_work_dir(spark, "traffic-windows")
    q = (windowed_traffic(device_stream(spark, tables_dir), window, watermark)
         .writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoints/windows")
         .foreachBatch(lambda df, bid: write_counts(df, bid, f"{work}/windows"))
         .trigger(**options.trigger()).start())
    run(q, options.available_now)
    return latest_counts(spark, f"{work}/windows")


def write_counts(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the window counts that one micro-batch changed."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """Each window's count as of the last micro-batch that changed it."""
    schema = "window_start timestamp, window_end timestamp, key string, records bigint, batch_id int"
    counts = spark.read.schema(schema).parquet(path)
    return counts.groupBy("window_start", "window_end", "key").agg(F.max_by("records", "batch_id").alias("records"))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Running count per DroneID (null when absent or not a string) of the alert route,
    which holds every alert once."""
    alerts = J.with_parsed(alerts).select(J.as_string(J.get(F.col(J.PARSED), "DroneID")).alias("drone_id"))
    return alerts.groupBy("drone_id").agg(F.count(F.lit(1)).alias("alerts"))


def _overwrite(df: DataFrame, batch_id: int, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def alert_counts_by_drone_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                 options: RunOptions | None = None) -> DataFrame:
    """Route the device topic and keep running alert counts per drone; each
    micro-batch replaces the published table with the complete, current counts."""
    options = options or RunOptions()
    work = work_dir or new_work_dir(spark, "alert-counts")
    out = f"{work}/counts"
    routes = FileTopics(f"{work}/routes")
    run(start_router(spark, device_stream(spark, tables_dir), routes, f"{work}/checkpoints/router", options),
        options.available_now)
    q = (alert_counts(routes.subscribe(spark, S.ALERT_TOPIC, routed_schema())).writeStream.outputMode("complete")
         .option("checkpointLocation", f"{work}/checkpoints/counts")
         .foreachBatch(lambda df, bid: _overwrite(df, bid, out))
         .trigger(**options.trigger()).start())
    run(q, options.available_now)
    return spark.read.schema("drone_id string, alerts bigint").parquet(out)


def session_counts(stream: DataFrame, gap: str = "10 minutes", watermark: str = "1 hour") -> DataFrame:
    """Patrol sessions per drone from a stream, closed once the watermark passes them."""
    distinct = distinct_stream_records(stream, watermark)
    p = J.with_parsed(distinct)
    m = F.col(J.PARSED)
    ev = p.select(J.as_string(J.get(m, "DroneID")).alias("drone_id"), "timestamp",
                  J.is_alert(m).alias("is_alert")).where(F.col("drone_id").isNotNull())
    return (ev.groupBy("drone_id", F.session_window("timestamp", gap).alias("session"))
            .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("is_alert"), True)).alias("alerts"))
            .select("drone_id", "session_start", "session_end", "messages", "alerts"))


def drone_sessions_stream(spark: SparkSession, tables_dir: str, gap: str = "10 minutes",
                          watermark: str = "1 hour", work_dir: str | None = None,
                          options: RunOptions | None = None) -> DataFrame:
    """Stream patrol sessions into a table (append mode: each session once, when closed)."""
    options = options or RunOptions()
    work = work_dir or new_work_dir(spark, "drone-sessions")
    q = (session_counts(device_stream(spark, tables_dir), gap, watermark)
         .writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{work}/checkpoints/sessions")
         .trigger(**options.trigger()).start(f"{work}/sessions"))
    run(q, options.available_now)
    return spark.read.parquet(f"{work}/sessions")
