"""Route the device topic: storage for every readable message, the alert topic
as well for alerts, dead letters (with a reason) for the rest.

All routes go through one sink with a ``topic`` column, so the storage and
alert copies of a message are committed together in the same micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkwing import schema as S
from parkwing.operators import messages as M
from parkwing.session import configure, new_work_dir
from parkwing.sources.tables import stream_table
from parkwing.sources.topics import FileTopics
from parkwing.streaming.audit import RoutingAudit
from parkwing.streaming.common import RunOptions, query_name, run
from parkwing.streaming.copies import new_records

ROUTED_COLUMNS = ["partition", "offset", "timestamp", "key", "value", "reason", "topic"]


def routed_schema():
    """Columns of the routes sink: the record, the reason and the route as ``topic``."""
    from pyspark.sql import types as T
    base = S.message_schema()
    fields = {f.name: f for f in base.fields}
    return T.StructType([fields[c] for c in ["partition", "offset", "timestamp", "key", "value"]]
                        + [T.StructField("reason", T.StringType(), True),
                           T.StructField("topic", T.StringType(), True)])


def route_stream(stream: DataFrame) -> DataFrame:
    """The routing plan for a stream of device records (copies dropped)."""
    return M.route_alerts(new_records(stream)).select(*ROUTED_COLUMNS)


def start_router(spark: SparkSession, source: DataFrame, routes: FileTopics, checkpoint: str,
                 options: RunOptions | None = None, audit: RoutingAudit | None = None):
    """Start the router: device records in, all routes out through one sink.

    ``audit`` takes down how many records of each micro-batch went which way."""
    configure(spark)
    options = options or RunOptions()
    routed, name = route_stream(source), query_name("router")
    if audit is not None:
        routed = audit.watch(routed, name)
    return routes.publish_stream(routed, checkpoint, options.trigger(), name)


def device_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The device topic table read as a stream of record files."""
    configure(spark)
    return stream_table(spark, tables_dir, "drone_messages", S.message_schema(), max_files_per_trigger)


def route_drone_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Route the device topic as a stream into one routes sink and read the routes back."""
    work = work_dir or new_work_dir(spark, "routing")
    routes = FileTopics(f"{work}/routes")
    run(start_router(spark, device_stream(spark, tables_dir), routes, f"{work}/checkpoints/router"))
    return routes.read(spark, schema=routed_schema()).select(
        "partition", "offset", "topic", "key", "value", "reason")


def routing_audit(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                  work_dir: str | None = None) -> DataFrame:
    """Route the device topic and return, for each micro-batch, how many records were
    stored, raised an alert or couldn't be read, as counted while they were routed."""
    work = work_dir or new_work_dir(spark, "routing-audit")
    audit = RoutingAudit(spark, f"{work}/audit")
    run(start_router(spark, device_stream(spark, tables_dir, max_files_per_trigger), FileTopics(f"{work}/routes"),
                     f"{work}/checkpoints/router", audit=audit))
    audit.finish()
    return audit.read()
