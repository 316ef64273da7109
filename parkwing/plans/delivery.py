"""How long alerts take to reach the notifier's outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing.functions import json as J
from parkwing.operators import messages as M
from parkwing.operators.ordering import group_row_index
from parkwing.plans.messages import MICROS_PER_MS, messages, narrow_records
from parkwing.sources.tables import read_table


def alert_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drone: alerts, those that wait for a notification, and the exact median,
    95th percentile and maximum of the time from record to first outbox batch.

    Lags are ranked across range partitions, so a busy drone is spread."""
    parsed = J.with_parsed(messages(spark, tables_dir))
    m = F.col(J.PARSED)
    alerts = narrow_records(parsed.where(J.is_alert(m)), J.as_string(J.get(m, "DroneID")).alias("drone_id"), "timestamp")
    sent = read_table(spark, tables_dir, "alert_outbox").groupBy(*M.RECORD_KEY).agg(F.min("batch_at").alias("sent_at"))
    lag = (F.unix_micros("sent_at") - F.unix_micros("timestamp")) / MICROS_PER_MS
    lags = alerts.join(sent, M.RECORD_KEY, "left").select("drone_id", "partition", "offset", lag.alias("lag"))
    # Missing lags sort last, so the ranks of the others count from 0.
    ranked = group_row_index(lags, ["drone_id"], [F.col("lag").asc_nulls_last(), "partition", "offset"], "rank")
    totals = ranked.groupBy("drone_id").agg(F.count("*").alias("alerts"), F.count("lag").alias("n")).alias("t")
    joined = ranked.alias("r").join(totals, F.col("r.drone_id").eqNullSafe(F.col("t.drone_id")))

    def at(percent: int) -> F.Column:
        return F.max(F.when(F.col("rank") == F.ceil(F.col("n") * percent / 100) - 1, F.col("lag")))
    return joined.groupBy("t.drone_id", "alerts", "n").agg(
        at(50).alias("median_ms"), at(95).alias("p95_ms"), F.max("lag").alias("max_ms")).select(
        "drone_id", "alerts", (F.col("alerts") - F.col("n")).alias("waiting"), "median_ms", "p95_ms", "max_ms")
