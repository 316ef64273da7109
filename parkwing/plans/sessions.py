"""Patrol sessions: each drone's messages split where the feed goes quiet.

A session is a run of a drone's messages in which no two consecutive record
timestamps are more than ``gap_minutes`` apart.  Sessions show when each
drone was on patrol and how much it reported while out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing.functions import json as J
from parkwing.operators.ordering import with_previous, with_prior_max
from parkwing.operators.layout import materialize
from parkwing.operators.messages import RECORD_KEY
from parkwing.plans.messages import messages, narrow_records

MICROS_PER_MINUTE = 60_000_000


def drone_events(df: DataFrame) -> DataFrame:
    """(drone_id, timestamp, is_alert) of distinct records whose DroneID is a JSON string."""
    p = J.with_parsed(df)
    m = F.col(J.PARSED)
    out = narrow_records(p, J.as_string(J.get(m, "DroneID")).alias("drone_id"), "timestamp",
                         J.is_alert(m).alias("is_alert"))
    return out.where(F.col("drone_id").isNotNull()).drop(*RECORD_KEY)


def sessionize(events: DataFrame, gap_minutes: float = 10.0) -> DataFrame:
    """Per drone, sessions with start, end, message and alert counts.

    Session starts are found on each drone's distinct timestamps (so ties
    cannot split a session), using the skew-safe neighbour and running-max
    operators; every event then joins back to its session start."""
    gap_us = int(gap_minutes * MICROS_PER_MINUTE)
    # The events feed several branches; writing the narrow rows once keeps
    # the message parse from running again for each of them.
    ev = materialize(events.withColumn("_us", F.unix_micros("timestamp")), "drone-events")
    instants = ev.select("drone_id", "_us").distinct()
    prev = with_previous(instants, ["drone_id"], "_us", name="_prev")
    starts = prev.withColumn("_start", F.when(
        F.col("_prev").isNull() | ((F.col("_us") - F.col("_prev")) > gap_us), F.col("_us")))
    owned = with_prior_max(starts, ["drone_id"], "_us", "_start", name="_open")
    owned = owned.select("drone_id", "_us", F.coalesce("_start", "_open").alias("_session"))
    joined = ev.join(owned, ["drone_id", "_us"])
    return joined.groupBy("drone_id", "_session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("is_alert"), True)).alias("alerts"),
    ).select("drone_id", "session_start", "session_end", "messages", "alerts")


def drone_flight_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 10.0) -> DataFrame:
    """Patrol sessions of every drone over the distinct records of the device topic."""
    return sessionize(drone_events(messages(spark, tables_dir)), gap_minutes)
