"""Deliver alert notifications until their recipient accepts them.

Alerts about one summons number are one incident, and each incident is notified
once.  A delivery log tells which incidents were accepted and which still wait,
with their attempts and the time of the next one.  Every round of deliveries
writes one version of the log:

* accepted incidents, by number only; no later version repeats them,
* all incidents that still wait, with their notification.

A refused notification thus holds up no other.  If a round is cut off before its
version is complete, its notifications go out again, so the recipient is given
the incident as a key to know them by.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing.functions import json as J
from parkwing.plans.messages import render_alert_messages
from parkwing.sources.versions import committed_versions, next_version, version_path
from parkwing.streaming.common import RunOptions, query_name, run

Send = Callable[[DataFrame], DataFrame]
"""Hands over notifications (``NOTE`` columns, and ``attempts`` with this one) and returns the accepted ``incident`` s."""

NOTE = ["incident", "sender", "recipient", "subject", "html"]
_LOG = "incident string, sender string, recipient string, subject string, html string, attempts long, next_try timestamp, accepted boolean"


def incident_notifications(alerts: DataFrame, sender: str, recipient: str) -> DataFrame:
    """One notification per incident of the alert records in ``alerts``.

    An alert without a whole summons number is an incident of its own, named by
    topic, partition and offset."""
    first = with_incident(alerts).dropDuplicates(["incident"])
    return render_alert_messages(first, sender, recipient, keep=("incident",)).select(*NOTE)


def with_incident(records: DataFrame) -> DataFrame:
    """The alerts among device records, each with its ``incident``."""
    parsed = J.with_parsed(records)
    m = F.col(J.PARSED)
    own = F.concat_ws("/", "topic", "partition", "offset")
    return parsed.where(J.is_alert(m)).withColumn("incident", F.coalesce(J.summons_of(m).cast("string"), own)).drop(J.PARSED)


def read_log(spark: SparkSession, log_path: str) -> tuple[DataFrame, DataFrame]:
    """The accepted incidents (``incident, attempts``) and the ones that wait."""
    versions = committed_versions(spark, log_path)
    if not versions:
        empty = spark.createDataFrame([], _LOG)
        return empty.select("incident", "attempts"), empty
    accepted = spark.read.schema(_LOG).parquet(*[version_path(log_path, v) for v in versions]).where("accepted")
    waiting = spark.read.schema(_LOG).parquet(version_path(log_path, versions[-1])).where("NOT accepted")
    return accepted.select("incident", "attempts"), waiting


def deliver_round(notes: DataFrame, log_path: str, send: Send, retry_seconds: int = 60) -> None:
    """Hand over the notifications of new incidents, and those whose next try is due.

    The wait doubles with every refusal.  Only one round may run at a time."""
    spark = notes.sparkSession
    accepted, waiting = read_log(spark, log_path)
    new = notes.join(accepted, "incident", "left_anti").join(waiting, "incident", "left_anti")
    new = new.withColumns({"attempts": F.lit(0).cast("long"), "next_try": F.lit(None).cast("timestamp"), "accepted": F.lit(False)})
    now = F.lit(time.time()).cast("timestamp")
    is_due = F.col("next_try").isNull() | (F.col("next_try") <= now)
    due = new.unionByName(waiting.where(is_due)).withColumn("attempts", F.col("attempts") + 1)
    taken = send(due.select(*NOTE, "attempts")).select("incident", F.lit(True).alias("taken"))
    wait = F.make_dt_interval(secs=(F.pow(F.lit(2), F.least(F.col("attempts"), F.lit(11)) - 1) * retry_seconds).cast("decimal(18,6)"))
    tried = due.join(taken, "incident", "left").withColumns({"accepted": F.coalesce("taken", F.lit(False)), "next_try": now + wait}).drop("taken")
    texts = {c: F.when(~F.col("accepted"), F.col(c)) for c in [*NOTE[1:], "next_try"]}
    log = tried.withColumns(texts).unionByName(waiting.where(~is_due))
    log.write.mode("error").parquet(version_path(log_path, next_version(spark, log_path)))


def retry_until_accepted(spark: SparkSession, log_path: str, send: Send, retry_seconds: int = 60) -> None:
    """Repeat refused notifications, each when it is due, until none waits."""
    while (due := read_log(spark, log_path)[1].agg(F.unix_micros(F.min("next_try"))).first()[0]) is not None:
        time.sleep(max(0.0, due / 1e6 - time.time()))
        deliver_round(spark.createDataFrame([], ", ".join(f"{c} string" for c in NOTE)), log_path, send, retry_seconds)


def start_delivery(alerts: DataFrame, log_path: str, checkpoint: str, send: Send, sender: str, recipient: str,
                   retry_seconds: int = 60, options: RunOptions | None = None):
    """Notify about each incident of a stream of device records.

    Run continuously, refused notifications are tried again with the micro-batches;
    a drained stream is followed by ``retry_until_accepted``."""
    options = options or RunOptions()

    def deliver(batch: DataFrame, batch_id: int) -> None:
        deliver_round(incident_notifications(batch, sender, recipient), log_path, send, retry_seconds)
    query = (alerts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(deliver)
             .trigger(**options.trigger()).queryName(query_name("delivery")).start())
    if options.available_now:
        run(query)
        retry_until_accepted(alerts.sparkSession, log_path, send, retry_seconds)
    return query
