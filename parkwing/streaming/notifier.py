"""Render one notification per alert into an outbox table.

Each micro-batch overwrites its own ``batch_id`` partition of the outbox, so
a batch retried after a failure replaces its earlier attempt instead of
adding duplicates.  An optional ``deliver`` callback then sees the batch's
rows partition by partition (for example to send the mails); it may run
again after a failure, so it should use ``summons_number`` as an
idempotency key.  No credential is stored in the outbox.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.operators import notify as N
from parkwing.plans.messages import render_alert_messages
from parkwing.session import new_work_dir
from parkwing.sources.tables import is_directory
from parkwing.sources.topics import FileTopics
from parkwing.streaming.common import RunOptions, query_name, run
from parkwing.streaming.routing import device_stream, routed_schema, start_router

OUTBOX_COLUMNS = ["partition", "offset", "summons_number", "sender", "recipient", "subject", "html",
                  "missing_fields"]


def write_outbox_batch(batch: DataFrame, batch_id: int, outbox_path: str,
                       deliver: Callable[[Iterable], None] | None = None) -> None:
    """Overwrite the outbox partition of one micro-batch, then run the delivery hook."""
    (batch.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(outbox_path))
    if deliver is not None:
        written = read_outbox(batch.sparkSession, outbox_path).where(F.col("batch_id") == int(batch_id)).drop("batch_id")
        written.foreachPartition(deliver)


def start_notifier(spark: SparkSession, routes: FileTopics, outbox_path: str, checkpoint: str,
                   sender: str, recipient: str, logo_url: str = N.DEFAULT_LOGO,
                   map_base: str = N.DEFAULT_MAP_BASE, deliver: Callable | None = None,
                   options: RunOptions | None = None, max_files_per_trigger: int | None = None):
    """Stream the alert route into the outbox, one partition per micro-batch."""
    options = options or RunOptions()
    alerts = routes.subscribe(spark, S.ALERT_TOPIC, routed_schema(), max_files_per_trigger)
    notes = render_alert_messages(alerts, sender, recipient, logo_url, map_base)
    return (notes.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: write_outbox_batch(df, bid, outbox_path, deliver))
            .trigger(**options.trigger()).queryName(query_name("notifier")).start())


OUTBOX_SCHEMA = ("partition int, offset bigint, summons_number string, sender string, recipient string, "
                 "subject string, html string, missing_fields array<string>, drone_id string, batch_id int")


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """The outbox table, all micro-batches; empty before the first alert."""
    if not is_directory(spark, outbox_path):
        return spark.createDataFrame([], OUTBOX_SCHEMA)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox_path)


def notify_alerts(spark: SparkSession, tables_dir: str, sender: str = "alerts@example.org",
                  recipient: str = "officers@example.org", logo_url: str = N.DEFAULT_LOGO,
                  map_base: str = N.DEFAULT_MAP_BASE, work_dir: str | None = None,
                  deliver: Callable | None = None) -> DataFrame:
    """Route the device topic, render the alert route into the outbox and read it back."""
    work = work_dir or new_work_dir(spark, "notifying")
    routes = FileTopics(f"{work}/routes")
    run(start_router(spark, device_stream(spark, tables_dir), routes, f"{work}/checkpoints/router"))
    run(start_notifier(spark, routes, f"{work}/outbox", f"{work}/checkpoints/notifier", sender,
                       recipient, logo_url, map_base, deliver))
    return read_outbox(spark, f"{work}/outbox").select(*OUTBOX_COLUMNS)
