"""Publishing tickets to the device topic, replay schedules and positional joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.operators import columns as C
from parkwing.operators import messages as M
from parkwing.operators.ordering import positional_join, replay_schedule
from parkwing.plans.tickets import drones, tickets
from parkwing.session import new_work_dir
from parkwing.sources.tables import is_directory, read_table
from parkwing.sources.topics import FileTopics

DEFAULT_START = "2024-03-01T00:00:00Z"


def publishable(df: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tickets into (publishable tickets of listed drones, invalid tickets).

    Invalid tickets carry ``invalid_fields``, the required numeric fields that
    are null; tickets of unlisted drones are in neither output."""
    checked = C.validate_required(df)
    invalid = checked.where(~F.col("valid")).drop("valid")
    valid = C.split_by_device(checked.where(F.col("valid")), registry).drop("valid", "invalid_fields")
    return valid, invalid


def message_key(key: str = "key", key_column: str | None = None) -> F.Column:
    """The message key: a ticket column (such as ``drone_id``, which spreads a
    keyed topic's partitions by device) or, by default, one constant."""
    return F.col(key_column).cast("string") if key_column else F.lit(key)


def feed_messages(valid: DataFrame, registry: DataFrame, key: str = "key",
                  key_column: str | None = None) -> DataFrame:
    """Device-topic messages for publishable tickets, with each drone's emit offset."""
    scheduled = replay_schedule(valid, registry)
    encoded = M.json_encode(scheduled)
    return encoded.select("row_id", F.lit(S.DEVICE_TOPIC).alias("topic"),
                          message_key(key, key_column).alias("key"), "value", "emit_offset_ms")


def _not_in(rows: DataFrame, written: DataFrame) -> DataFrame:
    """Rows whose ``row_id`` is not among those written before; rows without one are told apart by all their values."""
    content = F.when(F.col("row_id").isNull(), F.xxhash64(*rows.columns))
    new = rows.withColumn("_content", content)
    old = written.select(F.col("row_id").alias("_old_id"), content.alias("_old_content")).distinct()
    same = F.col("row_id").eqNullSafe(F.col("_old_id")) & F.col("_content").eqNullSafe(F.col("_old_content"))
    return new.join(old, same, "left_anti").select(*rows.columns)


def publish_drone_feeds(spark: SparkSession, tables_dir: str, key: str = "key",
                        key_column: str | None = None, topics_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Publish every listed drone's valid tickets on the device topic; invalid
    tickets go to a quarantine table.  Returns the published messages.

    Tickets that the topic or the quarantine already holds are not written
    again, so a restart with the same folders publishes nothing twice."""
    registry = drones(spark, tables_dir)
    valid, invalid = publishable(tickets(spark, tables_dir), registry)
    quarantine = quarantine_path or new_work_dir(spark, "publish-quarantine")
    if is_directory(spark, quarantine):
        invalid = _not_in(invalid, spark.read.schema(invalid.schema).parquet(quarantine))
    invalid.write.mode("append").parquet(quarantine)
    topics = FileTopics(topics_path or new_work_dir(spark, "topics"))
    messages = feed_messages(valid, registry, key, key_column)
    schema = messages.schema
    if is_directory(spark, topics.root):
        messages = _not_in(messages, topics.read(spark, S.DEVICE_TOPIC, schema))
    topics.publish(messages)
    out = topics.read(spark, S.DEVICE_TOPIC, schema)
    return out.select("row_id", "topic", "key", "value", "emit_offset_ms")


def replay_drone_feeds(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START) -> DataFrame:
    """When each listed drone would emit each of its tickets, feeds running in parallel."""
    t = tickets(spark, tables_dir).select("row_id", "drone_id")
    out = replay_schedule(t, drones(spark, tables_dir), start=start)
    return out.select("row_id", "drone_id", "emit_offset_ms", "emit_at")


def attach_flags_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair the k-th ticket (by row_id) with the k-th archive line (by file, line)."""
    left = tickets(spark, tables_dir).select("row_id")
    right = read_table(spark, tables_dir, "archive_lines").select("file_path", "line_no")
    joined = positional_join(left, right, ["row_id"], ["file_path", "line_no"], "position")
    return joined.select("position", "row_id", "file_path", "line_no")
