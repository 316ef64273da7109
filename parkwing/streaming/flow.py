"""The whole alert flow over the device topic: route, archive and notify.

Three streaming queries with their own checkpoints share the routes sink:
the router writes it, the archiver and the notifier consume it.  Run with
``available_now`` the router drains first and the consumers follow; run
continuously all three start together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions import json as J
from parkwing.operators import notify as N
from parkwing.operators.messages import merge_feeds
from parkwing.session import new_work_dir
from parkwing.sources.topics import FileTopics, KafkaTopics
from parkwing.streaming.archiver import archived_lines, close_archive, start_archiver
from parkwing.streaming.common import RunOptions, run
from parkwing.streaming.notifier import read_outbox, start_notifier
from parkwing.streaming.routing import device_stream, routed_schema, start_router


def start_alert_flow(spark: SparkSession, source: DataFrame, work: str, sender: str, recipient: str,
                     max_records: int = 10_000, logo_url: str = N.DEFAULT_LOGO,
                     map_base: str = N.DEFAULT_MAP_BASE, deliver: Callable | None = None,
                     options: RunOptions | None = None, routes: FileTopics | KafkaTopics | None = None,
                     join_lines: bool = False) -> list:
    """Start (and, when draining, finish) the router, archiver and notifier.

    ``routes`` is where messages are forwarded to; by default Parquet folders
    under ``work``.  ``join_lines`` archives every message as one line."""
    options = options or RunOptions()
    routes = routes or FileTopics(f"{work}/routes")
    router = start_router(spark, source, routes, f"{work}/checkpoints/router", options)
    if options.available_now:
        run(router)
    archiver = start_archiver(spark, routes, f"{work}/archive", f"{work}/checkpoints/archiver",
                              max_records, options, join_lines=join_lines)
    notifier = start_notifier(spark, routes, f"{work}/outbox", f"{work}/checkpoints/notifier", sender,
                              recipient, logo_url, map_base, deliver, options)
    if options.available_now:
        run(archiver)
        close_archive(spark, f"{work}/archive", max_records)
        run(notifier)
    return [router, archiver, notifier]


def flow_summary(spark: SparkSession, work: str) -> DataFrame:
    """Rows in each sink of a flow: one row per route, the archive and the outbox."""
    routes = (FileTopics(f"{work}/routes").read(spark, schema=routed_schema())
              .groupBy(F.col("topic").alias("sink")).agg(F.count(F.lit(1)).alias("rows")))
    archived = archived_lines(spark, f"{work}/archive").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("archive").alias("sink"), "rows")
    outbox = read_outbox(spark, f"{work}/outbox").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("outbox").alias("sink"), "rows")
    return routes.unionByName(archived).unionByName(outbox)


def alert_flow(spark: SparkSession, tables_dir: str, sender: str = "alerts@example.org",
               recipient: str = "officers@example.org", max_records: int = 10_000,
               work_dir: str | None = None) -> DataFrame:
    """Run routing, archiving and notification over the device topic; report sink sizes."""
    work = work_dir or new_work_dir(spark, "alert-flow")
    start_alert_flow(spark, device_stream(spark, tables_dir), work, sender, recipient, max_records)
    return flow_summary(spark, work)


def messages_by_drone(spark: SparkSession, routes: FileTopics | KafkaTopics, work: str) -> DataFrame:
    """Messages per sink of a flow and drone: each topic, the archive and the outbox.

    The archive must hold one message per line."""
    topics = [routes.read(spark, topic, routed_schema()).select(F.lit(topic).alias("sink"), "value")
              for topic in (S.DEAD_LETTER_TOPIC, S.STORAGE_TOPIC, S.ALERT_TOPIC)]
    texts = merge_feeds(*topics, archived_lines(spark, f"{work}/archive").select(F.lit("archive").alias("sink"), "value"))
    held = J.with_parsed(texts).select("sink", J.as_string(J.get(F.col(J.PARSED), "DroneID")).alias("drone_id"))
    sent = read_outbox(spark, f"{work}/outbox").select(F.lit("outbox").alias("sink"), "drone_id")
    return held.union(sent).groupBy("sink", "drone_id").agg(F.count(F.lit(1)).alias("records"))


def alert_flow_over_topics(spark: SparkSession, tables_dir: str, transport: FileTopics | KafkaTopics | None = None,
                           sender: str = "alerts@example.org", recipient: str = "officers@example.org",
                           max_records: int = 10_000, work_dir: str | None = None) -> DataFrame:
    """Run the alert flow with every hand-off on topics of ``transport`` (by default
    folders), and count the messages in each sink per drone."""
    work = work_dir or new_work_dir(spark, "alert-flow")
    routes = transport or FileTopics(f"{work}/routes")
    start_alert_flow(spark, device_stream(spark, tables_dir), work, sender, recipient, max_records,
                     routes=routes, join_lines=True)
    return messages_by_drone(spark, routes, work)
