"""Batch jobs over the device topic: routing audits, decoding and delivery checks.

Rows sharing (topic, partition, offset) are copies of one record, and every
job counts a record once.  Jobs that return whole records de-duplicate the
records first; reports parse every row first and de-duplicate only the few
derived columns they need (``narrow_records``), which keeps their shuffles
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions import json as J
from parkwing.functions.text import display_time
from parkwing.operators import messages as M
from parkwing.operators import notify as N
from parkwing.operators.layout import materialize
from parkwing.operators.ordering import group_order_statistic, with_previous, with_prior_max
from parkwing.session import configure
from parkwing.sources.tables import read_table

MICROS_PER_MS = 1000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device topic, read with the record schema."""
    configure(spark)
    return read_table(spark, tables_dir, "drone_messages", S.message_schema())


def placed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device topic with ``_place``, which tells copies of a record apart by their place in the files."""
    return messages(spark, tables_dir).select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))


def archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive table."""
    configure(spark)
    return read_table(spark, tables_dir, "archive_lines", S.archive_line_schema())


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records of the device topic."""
    return M.distinct_records(messages(spark, tables_dir))


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic row (copies included) parsed and classified, before any shuffle."""
    return M.classify(messages(spark, tables_dir))


def narrow_records(df: DataFrame, *cols) -> DataFrame:
    """One row per record, keeping only ``cols`` derived from it.

    Copies of a record are identical rows, so anything derived from them is
    identical too: parsing first and de-duplicating the narrow derived rows
    shuffles a few bytes per record instead of the whole message body."""
    return df.select(*M.RECORD_KEY, *cols).distinct()


def utc_day(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: F.Column) -> F.Column:
    """The timestamp truncated to its whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def daily_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, alerts and unreadable records per UTC day of record time."""
    c = narrow_records(classified(spark, tables_dir), utc_day(F.col("timestamp")).alias("day"),
                       "is_alert", "reason")
    return c.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_alert"), True)).alias("alerts"),
        F.count(F.when(F.col("reason") == "malformed", True)).alias("unreadable"))


def drone_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and alerts per message key and UTC hour, late records included."""
    c = narrow_records(classified(spark, tables_dir), "key", utc_hour(F.col("timestamp")).alias("hour_start"),
                       "is_alert")
    return c.groupBy("key", "hour_start").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("is_alert"), True)).alias("alerts"))


def storage_vs_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing audit per message key: stored, alerts, malformed and missing_key."""
    c = narrow_records(classified(spark, tables_dir), "key", "is_alert", "reason")
    return c.groupBy("key").agg(
        F.count(F.when(F.col("reason").isNull(), True)).alias("stored"),
        F.count(F.when(F.col("reason").isNull() & F.col("is_alert"), True)).alias("alerts"),
        F.count(F.when(F.col("reason") == "malformed", True)).alias("malformed"),
        F.count(F.when(F.col("reason") == "missing_key", True)).alias("missing_key"))


def dead_letter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records routing cannot read, with the reason."""
    c = classified(spark, tables_dir).where(F.col("reason").isNotNull())
    return narrow_records(c, "timestamp", "key", "value", "reason").select(
        "partition", "offset", "timestamp", "key", "value", "reason")


def route_drone_messages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing decision for every record, as a batch (see the streaming job)."""
    return M.route_alerts(records(spark, tables_dir)).select(
        "partition", "offset", "topic", "key", "value", "reason")


def decode_messages_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as a text-to-text map of its JSON object, or flagged malformed."""
    return M.decode_map(records(spark, tables_dir)).select("partition", "offset", "fields", "malformed")


NOTIFY_TEXT = {
    "latitude": "Latitude", "longitude": "Longitude", "violation_time": "Violation Time",
    "summons_number": "Summons Number", "drone_id": "DroneID",
    "violation_code": "Violation Code", "image_id": "ImageID",
}


def extract_alert_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven notification fields as text, with the missing ones listed."""
    out = M.extract_fields(messages(spark, tables_dir), NOTIFY_TEXT)
    out = narrow_records(out, *NOTIFY_TEXT.keys(), "missing_fields")
    return out.select("partition", "offset", *NOTIFY_TEXT.keys(), "missing_fields")


def decode_messages_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readable record as the typed ticket record, with wrong-typed fields listed."""
    out = M.decode_typed(messages(spark, tables_dir))
    out = narrow_records(out, *S.TICKET_COLUMNS, "invalid_fields")
    return out.select("partition", "offset", *S.TICKET_COLUMNS, "invalid_fields")


def alert_records(df: DataFrame) -> DataFrame:
    """Records whose last ``Alert`` is a JSON number equal to 1, with ``_msg`` kept."""
    p = J.with_parsed(df)
    return p.where(J.is_alert(F.col(J.PARSED)))


def alerts_to_send(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each alert's notification says: subject, drone, code, time and position."""
    a = alert_records(messages(spark, tables_dir))
    m = F.col(J.PARSED)
    return narrow_records(
        a,
        F.concat(F.lit("Alert #"), F.coalesce(J.as_text(J.get(m, "Summons Number")), F.lit(""))).alias("subject"),
        J.as_text(J.get(m, "DroneID")).alias("drone_id"),
        J.as_text(J.get(m, "Violation Code")).alias("violation_code"),
        display_time(J.as_text(J.get(m, "Violation Time"))).alias("violation_time"),
        J.as_double(J.get(m, "Latitude")).alias("latitude"),
        J.as_double(J.get(m, "Longitude")).alias("longitude")).drop("topic")


def alerts_with_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records whose notification would lack a field."""
    a = alert_records(messages(spark, tables_dir))
    out = narrow_records(a, F.col("key").alias("drone_key"), J.missing_keys(F.col(J.PARSED)).alias("missing_fields"))
    return out.where(F.size("missing_fields") > 0).drop("topic")


def render_alert_messages(df: DataFrame, sender: str, recipient: str,
                          logo_url: str = N.DEFAULT_LOGO, map_base: str = N.DEFAULT_MAP_BASE,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Notifications for the alert records of ``df`` (batch or stream), with its columns ``keep``.

    ``drone_id`` is the sending drone as the message writes it, null unless it is a string."""
    a = alert_records(df)
    m = F.col(J.PARSED)
    t = {k: J.as_text(J.get(m, w)) for k, w in NOTIFY_TEXT.items()}
    out = N.render_notification(a, sender, recipient, t["summons_number"], t["drone_id"],
                                t["violation_code"], t["violation_time"], t["image_id"],
                                t["latitude"], t["longitude"], logo_url, map_base)
    return out.select(*keep, "partition", "offset", t["summons_number"].alias("summons_number"),
                      "sender", "recipient", "subject", "html",
                      J.missing_keys(m).alias("missing_fields"), J.as_string(J.get(m, "DroneID")).alias("drone_id"))


def dedupe_drone_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per integer summons number: the earliest delivered (timestamp,
    then partition, then offset), with the number of records carrying it.

    Winners are chosen from narrow parsed rows, which also tell one row of the
    copies of a record by its place in the files.  Only then are the winning
    rows' bodies fetched, by a hash table of the winners: bodies are neither
    sorted nor aggregated, so tasks hold none of them."""
    rows = placed_messages(spark, tables_dir)
    narrow = J.with_parsed(rows).select(
        *M.RECORD_KEY, J.summons_of(F.col(J.PARSED)).alias("summons_number"), "timestamp", "_place").where(
        F.col("summons_number").isNotNull()).groupBy(*M.RECORD_KEY, "summons_number", "timestamp").agg(F.min("_place").alias("_place"))
    winners = narrow.groupBy("summons_number").agg(
        F.min(F.struct("timestamp", "partition", "offset", "topic", "_place")).alias("_w"),
        F.count(F.lit(1)).alias("copies"),
    ).select("summons_number", "_w.topic", "_w.partition", "_w.offset", "_w._place", "copies")
    bodies = rows.join(winners.hint("shuffle_hash"), [*M.RECORD_KEY, "_place"])
    return bodies.select("summons_number", "partition", "offset", "timestamp", "key", "value", "copies")


def message_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level key name: records containing it and the JSON kinds of its values."""
    p = J.with_parsed(messages(spark, tables_dir)).where(F.col(J.PARSED).isNotNull())
    kinds = F.transform_values(F.try_variant_get(F.col(J.PARSED), "$", "map<string,variant>"), lambda k, x: J.kind(x))
    narrow = p.select(*M.RECORD_KEY, F.array_sort(F.map_entries(kinds)).alias("_kinds")).distinct()
    k = narrow.select(F.inline("_kinds").alias("key_name", "_k"))

    def n(kind: str) -> F.Column:
        return F.count(F.when(F.col("_k") == kind, True))

    return k.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"), n("null").alias("nulls"), n("string").alias("strings"),
        n("number").alias("numbers"), n("boolean").alias("booleans"),
        F.count(F.when(F.col("_k").isin("object", "array"), True)).alias("nested"))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets, re-read rows and the
    largest gap between consecutive offsets."""
    m = messages(spark, tables_dir)
    per_offset = m.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    prev = with_previous(per_offset, ["partition"], "offset", name="_prev")
    return prev.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum(F.col("_rows") - 1).alias("repeated"),
        F.coalesce(F.max(F.col("offset") - F.col("_prev") - 1), F.lit(0)).alias("largest_gap"),
    ).select("partition", "first_offset", "last_offset", "records",
             (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
             "repeated", "largest_gap")


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivery per message key: records, distinct bodies, redelivered and re-read rows."""
    m = messages(spark, tables_dir)
    # Copies of a record are identical rows, so grouping by every column keeps
    # one row per record (as a hash aggregation) and counts its copies.
    per_record = m.groupBy(*m.columns).agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_record.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("value").alias("distinct_values"),
        F.count(F.when(F.col("value").isNull(), True)).alias("_nulls"),
        F.sum(F.col("_rows") - 1).alias("reread"))
    return agg.select("key", "records", "distinct_values",
                      (F.col("records") - F.col("distinct_values") - F.col("_nulls")).alias("redelivered"),
                      "reread")


def late_message_report(spark: SparkSession, tables_dir: str, threshold_ms: int = 60_000) -> DataFrame:
    """Records more than threshold_ms older than the newest earlier record of their partition."""
    r = messages(spark, tables_dir).select(*M.RECORD_KEY, "timestamp").distinct()
    pm = with_prior_max(r, ["partition"], "offset", "timestamp", name="prior_max")
    lag_us = F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("timestamp"))
    return (pm.where(lag_us > threshold_ms * MICROS_PER_MS)
            .select("partition", "offset", "timestamp", "prior_max",
                    F.floor(lag_us / MICROS_PER_MS).cast("bigint").alias("lateness_ms")))


def partition_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic partition, its share, distinct keys and the dominant key."""
    r = messages(spark, tables_dir).select(*M.RECORD_KEY, "key").distinct()
    per_key = r.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    # The most records first, then the smallest key; nulls are smallest.
    out = per_key.groupBy("partition").agg(
        F.sum("_n").alias("records"), F.count("key").alias("distinct_keys"),
        F.min(F.struct((-F.col("_n")).alias("n"), "key")).alias("_top")).withColumns(
        {"top_key": F.col("_top.key"), "top_key_records": -F.col("_top.n")})
    return out.select("partition", "records",
                      (F.col("records") / F.sum("records").over(Window.partitionBy())).alias("share"),
                      "distinct_keys", "top_key", "top_key_records")


def drone_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(drone_id, timestamp, partition, offset) of records whose DroneID is a JSON string."""
    p = J.with_parsed(messages(spark, tables_dir))
    d = narrow_records(p, J.as_string(J.get(F.col(J.PARSED), "DroneID")).alias("drone_id"), "timestamp")
    return d.where(F.col("drone_id").isNotNull()).select("drone_id", "timestamp", "partition", "offset")


def drone_gaps(stamps: DataFrame) -> DataFrame:
    """Gaps in milliseconds between each drone's consecutive messages (by timestamp),
    from ``drone_timestamps`` rows."""
    d = stamps.withColumn("_us", F.unix_micros("timestamp"))
    prev = with_previous(d, ["drone_id"], "_us", name="_prev")
    return (prev.where(F.col("_prev").isNotNull())
            .select("drone_id", "partition", "offset",
                    ((F.col("_us") - F.col("_prev")) / float(MICROS_PER_MS)).alias("gap_ms")))


def approx_gap_quantiles_per_drone(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile gap per drone (mergeable sketches)."""
    g = drone_gaps(drone_timestamps(spark, tables_dir))
    q = F.percentile_approx("gap_ms", [0.5, 0.9, 0.99], accuracy)
    agg = g.groupBy("drone_id").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
    return agg.select("drone_id", "gaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def drone_feed_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drone: messages, first and last timestamp, exact lower-median gap and the
    configured send interval."""
    # The narrow timestamps feed three branches and an eager numbering job;
    # writing them once parses the topic once.
    d = materialize(drone_timestamps(spark, tables_dir), "drone-timestamps")
    base = d.groupBy("drone_id").agg(F.count(F.lit(1)).alias("messages"),
                                     F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    gaps = drone_gaps(d)
    median = group_order_statistic(gaps, ["drone_id"], "gap_ms", ["partition", "offset"],
                                   lambda g: F.floor((g - 1) / 2), "median_gap_ms")
    reg = read_table(spark, tables_dir, "drones").select("drone_id", F.col("send_interval_ms").alias("interval_ms"))
    return (base.join(median, "drone_id", "left").join(reg, "drone_id", "left")
            .select("drone_id", "messages", "first_ts", "last_ts", "median_gap_ms", "interval_ms"))


def summons_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per integer summons number: records in the live topic and lines in the archive."""
    parsed = J.with_parsed(messages(spark, tables_dir))
    topic = (narrow_records(parsed, J.summons_of(F.col(J.PARSED)).alias("summons_number"))
             .where(F.col("summons_number").isNotNull())
             .groupBy("summons_number").agg(F.count(F.lit(1)).alias("topic_records")))
    arch = (J.with_parsed(archive_lines(spark, tables_dir))
            .select(J.summons_of(F.col(J.PARSED)).alias("summons_number"))
            .where(F.col("summons_number").isNotNull())
            .groupBy("summons_number").agg(F.count(F.lit(1)).alias("archive_lines")))
    return (topic.join(arch, "summons_number", "full_outer")
            .select("summons_number", F.coalesce("topic_records", F.lit(0)).alias("topic_records"),
                    F.coalesce("archive_lines", F.lit(0)).alias("archive_lines")))


def archive_summons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct summons numbers that some archive line carries as an integral number."""
    a = J.with_parsed(archive_lines(spark, tables_dir))
    return (a.select(J.as_integral(J.get(F.col(J.PARSED), "Summons Number"), "bigint").alias("summons_number"))
            .where(F.col("summons_number").isNotNull()).distinct())


def reconcile_feed_with_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records whose summons number no archive line covers."""
    c = classified(spark, tables_dir).where(F.col("reason").isNull())
    s = (narrow_records(c, J.summons_of(F.col(J.PARSED)).alias("summons_number"), "timestamp")
         .where(F.col("summons_number").isNotNull()))
    # Aggregate first: one row per summons enters the anti-join, so a summons
    # re-sent many times cannot pile up in one join task.
    per_summons = s.groupBy("summons_number").agg(F.count(F.lit(1)).alias("messages"),
                                                  F.min("timestamp").alias("first_seen"))
    return per_summons.join(archive_summons(spark, tables_dir), "summons_number", "left_anti")


def reconcile_tickets_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishable tickets (listed drone, required fields present) never seen on the topic."""
    from parkwing.operators import columns as C
    from parkwing.plans.tickets import drones, tickets
    t = C.validate_required(C.split_by_device(tickets(spark, tables_dir), drones(spark, tables_dir)))
    t = t.where(F.col("valid"))
    seen = (J.with_parsed(messages(spark, tables_dir))
            .select(J.as_integral(J.get(F.col(J.PARSED), "Summons Number"), "bigint").alias("summons_number"))
            .where(F.col("summons_number").isNotNull()).distinct())
    return t.join(seen, "summons_number", "left_anti").select("row_id", "summons_number", "drone_id")


def archive_coverage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of record time: stored records carrying an integer summons, how
    many of them some archive line covers, and that share, to see when the
    archiver falls behind.

    Records are first counted per (hour, summons), so a summons sent many times
    enters the archive join as one row per hour."""
    c = classified(spark, tables_dir).where(F.col("reason").isNull())
    s = (narrow_records(c, J.summons_of(F.col(J.PARSED)).alias("summons_number"),
                        utc_hour(F.col("timestamp")).alias("hour_start"))
         .where(F.col("summons_number").isNotNull()))
    per = s.groupBy("hour_start", "summons_number").agg(F.count(F.lit(1)).alias("_n"))
    covered = archive_summons(spark, tables_dir).withColumn("_covered", F.lit(True))
    joined = per.join(covered, "summons_number", "left")
    out = joined.groupBy("hour_start").agg(
        F.sum("_n").alias("stored"),
        F.coalesce(F.sum(F.when(F.col("_covered"), F.col("_n"))), F.lit(0)).alias("archived"))
    return out.withColumn("share", F.col("archived") / F.col("stored"))
