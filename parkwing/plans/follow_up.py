"""Follow-up of repeat offenders, suspicious plates and alerts that nobody was told about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkwing.functions import json as J
from parkwing.functions.text import minute_of_day, normalized_key, us_date
from parkwing.operators import messages as M
from parkwing.operators.layout import materialize
from parkwing.operators.ordering import with_previous
from parkwing.plans.archive import append_to_outbox
from parkwing.plans.messages import archive_lines, messages, narrow_records, placed_messages, render_alert_messages
from parkwing.plans.raw import raw
from parkwing.session import new_work_dir
from parkwing.sources.tables import read_table


def plates_on_several_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates (per state) reported on vehicles of at least two makes: likely cloned or misread.

    ``tickets`` counts distinct summons numbers, those without a make included."""
    r = raw(spark, tables_dir).select(
        normalized_key(F.col("plate_id")).alias("plate"), normalized_key(F.col("registration_state")).alias("state"),
        normalized_key(F.col("vehicle_make")).alias("make"), "summons_number").where(F.col("plate").isNotNull())
    # Repeats fold first, so a plate with very many rows is spread over its summons numbers.
    per_summons = r.groupBy("plate", "state", "summons_number").agg(F.collect_set("make").alias("makes"))
    groups = per_summons.groupBy("plate", "state").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("makes")))).alias("makes"),
        F.count("summons_number").alias("tickets"))
    return groups.where(F.size("makes") >= 2)


def double_tickets(spark: SparkSession, tables_dir: str, max_hours: int = 24) -> DataFrame:
    """Tickets of a vehicle for the same violation at most ``max_hours`` after the one before.

    Re-issued tickets count once, at their earliest time; rows without a real
    date and time, plate, state or code are left out."""
    minute = F.unix_date(us_date(F.col("issue_date"))).cast("long") * 1440 + minute_of_day(F.col("violation_time"))
    vehicle = {"plate": "plate_id", "state": "registration_state", "code": "violation_code"}
    rows = raw(spark, tables_dir).select(*[normalized_key(F.col(c)).alias(name) for name, c in vehicle.items()], "summons_number",
                                         minute.alias("minute")).dropna()
    tickets = rows.groupBy(*vehicle, "summons_number").agg(F.min("minute").alias("minute"))
    tickets = tickets.select(*vehicle, F.struct("minute", "summons_number").alias("ticket"))
    apart = F.col("ticket.minute") - F.col("earlier.minute")
    return with_previous(tickets, list(vehicle), "ticket", "earlier").where(apart <= max_hours * 60).select(
        *vehicle, "ticket.summons_number", F.col("earlier.summons_number").alias("earlier_summons"), apart.alias("minutes"))


def misread_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of plates of one state that differ in one character, with their tickets.

    Such plates are equal once that character is left out, so each plate is
    looked up by its parts before and behind every position."""
    rows = raw(spark, tables_dir).select(
        normalized_key(F.col("registration_state")).alias("state"), normalized_key(F.col("plate_id")).alias("plate"),
        normalized_key(F.col("vehicle_make")).alias("make"), "summons_number").where("state IS NOT NULL AND plate IS NOT NULL")
    per_summons = rows.groupBy("state", "plate", "summons_number").agg(F.collect_set("make").alias("makes"))
    plates = materialize(per_summons.groupBy("state", "plate").agg(
        F.count("summons_number").alias("tickets"), F.array_distinct(F.flatten(F.collect_set("makes"))).alias("makes")), "plates")
    at = F.explode(F.sequence(F.lit(1), F.length("plate")))
    parts = plates.select("*", at.alias("at")).select("state", "plate", "tickets", "makes", F.substring("plate", F.lit(1), F.col("at") - 1).alias("head"),
                                                      F.substring("plate", F.col("at") + 1, F.length("plate")).alias("tail"))
    other = parts.withColumnsRenamed({"plate": "other_plate", "tickets": "other_tickets", "makes": "other_makes"})
    return parts.join(other, ["state", "head", "tail"]).where("plate < other_plate").select(
        "state", "plate", "other_plate", "tickets", "other_tickets", F.arrays_overlap("makes", "other_makes").alias("same_make"))


def plate_of(parsed: F.Column) -> F.Column:
    """The message's plate, trimmed and upper-cased; null if absent, empty or not a string."""
    return normalized_key(J.as_string(J.get(parsed, "Plate ID")))


def plate_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per plate and issue day, from the topic and the archive together.

    An alert counts once however often its summons number occurs;
    ``alerts_to_date`` adds up a plate's days so far, unknown days last."""
    texts = messages(spark, tables_dir).select("value").union(archive_lines(spark, tables_dir).select("value"))
    parsed = J.with_parsed(texts)
    m = F.col(J.PARSED)
    alerts = parsed.where(J.is_alert(m)).select(
        plate_of(m).alias("plate"), us_date(J.as_string(J.get(m, "Issue Date"))).alias("issue_day"),
        J.summons_of(m).alias("summons_number"))
    alerts = alerts.where("plate IS NOT NULL AND summons_number IS NOT NULL").distinct()
    days = alerts.groupBy("plate", "issue_day").agg(
        F.count(F.lit(1)).alias("alerts"), F.array_sort(F.collect_list("summons_number")).alias("summons_numbers"))
    # A plate has one row per day, so its window stays small.
    to_date = Window.partitionBy("plate").orderBy(F.col("issue_day").asc_nulls_last())
    return days.select("plate", "issue_day", "alerts", F.sum("alerts").over(to_date).alias("alerts_to_date"),
                       "summons_numbers")


def undelivered_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of which no notification was delivered.

    Alerts with the same summons number are one incident; an alert without one
    is an incident of its own.  ``incident`` names it, however many alerts join
    it later; topic, partition and offset are those of its earliest record."""
    parsed = J.with_parsed(messages(spark, tables_dir))
    m = F.col(J.PARSED)
    alerts = narrow_records(parsed.where(J.is_alert(m)), J.summons_of(m).alias("summons_number"), "timestamp")
    sent = read_table(spark, tables_dir, "alert_outbox").groupBy(*M.RECORD_KEY).agg(
        F.count(F.lit(1)).alias("attempts"), F.count("delivered_at").alias("delivered"))
    incident = F.coalesce(F.col("summons_number").cast("string"), F.to_json(F.struct(*M.RECORD_KEY)))
    per = alerts.join(sent, M.RECORD_KEY, "left").groupBy(incident.alias("incident"), "summons_number").agg(
        F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first"), F.count(F.lit(1)).alias("alerts"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"), F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered"))
    return per.where("delivered = 0").select(
        "incident", "first.topic", "first.partition", "first.offset", "summons_number",
        F.col("first.timestamp").alias("waiting_since"), "alerts", "attempts")


def resend_undelivered_alerts(spark: SparkSession, tables_dir: str, sender: str = "alerts@example.org",
                              recipient: str = "officers@example.org", outbox_path: str | None = None) -> DataFrame:
    """List the incidents nobody was notified of, and queue one notification for each.

    Incidents that the outbox at ``outbox_path`` already holds aren't queued again."""
    waiting = materialize(undelivered_incidents(spark, tables_dir), "undelivered")
    first = waiting.select("incident", *M.RECORD_KEY)
    rows = placed_messages(spark, tables_dir)
    chosen = rows.join(first, M.RECORD_KEY).groupBy("incident", *M.RECORD_KEY).agg(F.min("_place").alias("_place"))
    bodies = rows.join(chosen.hint("shuffle_hash"), [*M.RECORD_KEY, "_place"])
    notes = render_alert_messages(bodies, sender, recipient, keep=("incident", "topic"))
    append_to_outbox(spark, outbox_path or new_work_dir(spark, "resend-outbox"), notes, key="incident")
    return waiting.drop("incident")
