"""Replay schedules that go on: ticket files get emit times as they land.

A drone sends its first ticket at once and then one per interval, whichever
file a ticket comes in.  Where each drone's schedule stands is written after
every micro-batch, next to the messages; a batch that is tried again starts
from where its predecessor ended and gives every ticket the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.operators.messages import json_encode
from parkwing.operators.ordering import replay_schedule
from parkwing.plans.publish import DEFAULT_START, publishable
from parkwing.session import configure
from parkwing.streaming.common import RunOptions, query_name
from parkwing.streaming.files import ticket_file_stream

_STAND = "drone_id string, next_offset_ms bigint"


def start_feed_scheduler(spark: SparkSession, landing_dir: str, registry: DataFrame, path: str, checkpoint: str,
                         start: str = DEFAULT_START, options: RunOptions | None = None,
                         max_files_per_trigger: int | None = None):
    """Give every valid ticket of a listed drone in new ticket files its emit time.

    Inside a micro-batch a drone's tickets go by ``row_id``, copies by their
    message.  ``registry`` has one row per drone; a changed interval applies to
    tickets that land later."""
    configure(spark)
    options = options or RunOptions()
    return (ticket_file_stream(spark, landing_dir, max_files_per_trigger).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda tickets, batch_id: schedule_batch(tickets, batch_id, registry, path, start))
            .trigger(**options.trigger()).queryName(query_name("feed_scheduler")).start())


def schedule_batch(tickets: DataFrame, batch_id: int, registry: DataFrame, path: str, start: str = DEFAULT_START) -> None:
    """Schedule the tickets of one micro-batch behind those of earlier ones."""
    spark = tickets.sparkSession
    begun = (spark.read.schema(_STAND).parquet(f"{path}/stand/batch_id={batch_id - 1}") if batch_id
             else spark.createDataFrame([], _STAND))
    valid, _ = publishable(tickets, registry)
    scheduled = replay_schedule(json_encode(valid), registry, order_by=("row_id", "value"), start=start, begun=begun)
    messages = f"{path}/messages/batch_id={batch_id}"
    scheduled.select("row_id", "drone_id", "value", "emit_offset_ms", "emit_at").write.mode("overwrite").parquet(messages)
    last = spark.read.parquet(messages).groupBy("drone_id").agg(F.max("emit_offset_ms").alias("_last"))
    went_on = last.join(registry, "drone_id").select("drone_id", (F.col("_last") + F.col("send_interval_ms")).alias("next_offset_ms"))
    stand = went_on.unionByName(begun).groupBy("drone_id").agg(F.max("next_offset_ms").alias("next_offset_ms"))
    stand.write.mode("overwrite").parquet(f"{path}/stand/batch_id={batch_id}")


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Device-topic messages with the time at which each is due."""
    fields = "row_id bigint, drone_id string, value string, emit_offset_ms bigint, emit_at timestamp, batch_id bigint"
    return spark.read.schema(fields).parquet(f"{path}/messages").select(
        "row_id", "drone_id", F.lit(S.DEVICE_TOPIC).alias("topic"), "value", "emit_offset_ms", "emit_at")
