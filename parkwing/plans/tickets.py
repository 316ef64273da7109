"""Jobs over the prepared ticket table: fleet reports, enrichment and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions.text import display_time, hour_of_day, map_url, normalized_key, us_date
from parkwing.operators import columns as C
from parkwing.operators import messages as M
from parkwing.operators import notify as N
from parkwing.operators import sampling as R
from parkwing.operators.ordering import preview_rows
from parkwing.session import new_work_dir, shuffle_partitions
from parkwing.sources import files
from parkwing.sources.tables import read_table


# Photo URLs the preparation step draws from when none are given.
DEFAULT_IMAGES = [
    "https://img.example.org/violations/curb-1.jpg",
    "https://img.example.org/violations/curb-2.jpg",
    "https://img.example.org/violations/hydrant-1.jpg",
    "https://img.example.org/violations/double-park-1.jpg",
]


def tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket table, read with the declared ticket schema."""
    return read_table(spark, tables_dir, "tickets", S.ticket_schema())


def drones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet registry: drone_id, send_interval_ms, model, commissioned_on."""
    return read_table(spark, tables_dir, "drones")


def _alerts() -> F.Column:
    return F.count(F.when(F.col("alert") == 1, True))


def _with_share(df: DataFrame, count_col: str = "tickets") -> DataFrame:
    # The window runs over the aggregated groups only (one row per group).
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def tickets_per_drone_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and alerts per drone and issue day (MM/DD/YYYY; bad dates give null)."""
    t = tickets(spark, tables_dir)
    return (t.groupBy("drone_id", us_date(F.col("issue_date")).alias("issue_day"))
            .agg(F.count(F.lit(1)).alias("tickets"), _alerts().alias("alerts")))


def violations_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and alerts per violation code, with the code's share of all tickets."""
    t = tickets(spark, tables_dir)
    agg = t.groupBy("violation_code").agg(F.count(F.lit(1)).alias("tickets"), _alerts().alias("alerts"))
    return _with_share(agg).select("violation_code", "tickets", "alerts", "share")


def violations_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per hour of day parsed from the compact 12-hour time; invalid gives null."""
    t = tickets(spark, tables_dir)
    return t.groupBy(hour_of_day(F.col("violation_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("tickets"))


def violation_hotspots_grid(spark: SparkSession, tables_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Tickets and alerts per map cell of 1/cells_per_degree of a degree."""
    t = tickets(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    k = float(cells_per_degree)
    return (t.groupBy(F.floor(F.col("latitude") * k).cast("int").alias("cell_lat"),
                      F.floor(F.col("longitude") * k).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("tickets"), _alerts().alias("alerts")))


def repeat_offender_plates(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k plates with most tickets (plates trimmed and upper-cased), with the
    number of distinct registration states seen for each."""
    t = tickets(spark, tables_dir).select(normalized_key(F.col("plate_id")).alias("plate"),
                                          normalized_key(F.col("registration_state")).alias("state"))
    per_plate = (t.where(F.col("plate").isNotNull()).groupBy("plate")
                 .agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct("state").alias("states")))
    top = preview_rows(per_plate, [F.col("tickets").desc(), F.col("plate").asc()], k)
    # The ranking window sees only the k rows kept above.
    rank = F.row_number().over(Window.orderBy(F.col("tickets").desc(), F.col("plate").asc()))
    return top.select(rank.cast("int").alias("rank"), "plate", "tickets", "states")


def registration_state_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per normalised registration state, with its share."""
    t = tickets(spark, tables_dir)
    agg = t.groupBy(normalized_key(F.col("registration_state")).alias("state")).agg(
        F.count(F.lit(1)).alias("tickets"))
    return _with_share(agg).select("state", "tickets", "share")


def alert_rate_by_drone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert share of each drone's tickets."""
    t = tickets(spark, tables_dir)
    return (t.groupBy("drone_id").agg(F.count(F.lit(1)).alias("tickets"), _alerts().alias("alerts"))
            .withColumn("alert_rate", F.col("alerts") / F.col("tickets")))


def approx_distinct_plates_per_drone(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised plates per drone (mergeable sketches)."""
    t = tickets(spark, tables_dir)
    return t.groupBy("drone_id").agg(
        F.approx_count_distinct(normalized_key(F.col("plate_id")), rsd).cast("bigint").alias("plates"))


def unlisted_drone_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose drone is null or not in the fleet registry (exact match)."""
    t = tickets(spark, tables_dir)
    return C.unlisted_devices(t, drones(spark, tables_dir)).select("row_id", "summons_number", "drone_id")


def filter_alert_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets flagged as alerts."""
    return C.filter_alerts(tickets(spark, tables_dir)).select(
        "row_id", "summons_number", "plate_id", "violation_code", "violation_time", "latitude",
        "longitude", "image_id", "drone_id")


def preview_tickets(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n tickets with the smallest row_id."""
    t = tickets(spark, tables_dir).select("row_id", "summons_number", "plate_id", "violation_time",
                                         "alert", "image_id", "drone_id")
    return preview_rows(t, ["row_id"], n)


def format_violation_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable violation times, by character position only."""
    t = tickets(spark, tables_dir)
    return t.select("row_id", "violation_time", display_time(F.col("violation_time")).alias("display"))


def build_map_links(spark: SparkSession, tables_dir: str,
                    base: str = N.DEFAULT_MAP_BASE) -> DataFrame:
    """Static-map link centred on each ticket's position."""
    t = tickets(spark, tables_dir)
    return t.select("row_id", map_url(base, F.col("latitude"), F.col("longitude")).alias("map_url"))


def render_notifications(spark: SparkSession, tables_dir: str, sender: str = "alerts@example.org",
                         recipient: str = "officers@example.org", logo_url: str = N.DEFAULT_LOGO,
                         map_base: str = N.DEFAULT_MAP_BASE) -> DataFrame:
    """Subject and escaped HTML body for every alert ticket, with the null fields listed."""
    t = C.filter_alerts(tickets(spark, tables_dir))
    out = N.render_notification(
        t, sender, recipient, F.col("summons_number"), F.col("drone_id"), F.col("violation_code"),
        F.col("violation_time"), F.col("image_id"), F.col("latitude"), F.col("longitude"),
        logo_url, map_base)
    notify_cols = ["latitude", "longitude", "violation_time", "summons_number", "drone_id",
                   "violation_code", "image_id"]
    return out.select("row_id", "sender", "recipient", "subject", "html",
                      C.null_fields(notify_cols).alias("missing_fields"))


def encode_tickets_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticket as one JSON message body with wire names, nulls left out."""
    return M.json_encode(tickets(spark, tables_dir)).select("row_id", "value")


def validate_tickets(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Check the required numeric fields; invalid tickets are also written to a
    quarantine table with their ``invalid_fields``."""
    checked = C.validate_required(tickets(spark, tables_dir)).select(
        "row_id", "summons_number", "valid", "invalid_fields")
    path = quarantine_path or new_work_dir(spark, "ticket-quarantine")
    checked.where(~F.col("valid")).write.mode("append").parquet(path)
    return checked


def flag_alerts_bernoulli(spark: SparkSession, tables_dir: str, seed: int = 7, p: float = 0.01) -> DataFrame:
    """A reproducible 0/1 flag per ticket that is 1 with probability p."""
    t = tickets(spark, tables_dir).select("row_id")
    return R.bernoulli_flag(t, "row_id", seed, p, "flag")


def assign_drone_and_image(spark: SparkSession, tables_dir: str, seed: int = 7,
                           drones_list: list[str] | None = None,
                           images: list[str] | None = None) -> DataFrame:
    """A uniformly drawn drone and image per ticket, independent of each other."""
    t = tickets(spark, tables_dir).select("row_id")
    t = R.assign_category(t, "drone_id", drones_list or R.DEFAULT_DRONES, "row_id", seed)
    return R.assign_category(t, "image_id", images or DEFAULT_IMAGES, "row_id", seed)


def mask_coordinates_uniform(spark: SparkSession, tables_dir: str, seed: int = 7,
                             box: dict | None = None) -> DataFrame:
    """Coordinates replaced by reproducible uniform positions inside a box."""
    t = tickets(spark, tables_dir).select("row_id", "latitude", "longitude")
    return R.uniform_coordinates(t, "row_id", seed, box)


def split_tickets_by_drone(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Tickets of listed drones, written as one folder per drone_id and read back."""
    t = tickets(spark, tables_dir)
    kept = C.split_by_device(t, drones(spark, tables_dir))
    path = out_path or new_work_dir(spark, "tickets-by-drone")
    # Range partitioning on (drone_id, row_id) gives each writer a contiguous
    # slice: a busy drone is split over many writers, a quiet one stays in
    # one, so each drone folder gets few files.
    (kept.repartitionByRange(shuffle_partitions(spark), "drone_id", "row_id")
     .write.mode("error").partitionBy("drone_id").parquet(path))
    back = spark.read.schema(S.ticket_schema()).option("basePath", path).parquet(path)
    return back.select(*S.TICKET_COLUMNS)


def write_ticket_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write tickets as CSV (blank-named index column, then wire names) and read it back."""
    path = out_path or new_work_dir(spark, "ticket-csv")
    write_tickets_csv(tickets(spark, tables_dir), path)
    return read_tickets_csv(spark, path)


def write_tickets_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """The ticket file format: header row, blank-named index first, wire names after."""
    names = {**S.WIRE_NAME, "row_id": ""}
    out = df.select(*[F.col(c).alias(names[c]) for c in S.TICKET_COLUMNS])
    files.csv_write(out, path, mode)


def read_tickets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ticket CSV files by header name into the typed ticket schema."""
    raw = files.csv_scan(spark, path)
    by_wire = {"_c0": "row_id", **{w: n for n, w in S.WIRE_NAME.items() if n != "row_id"}}
    named = C.rename_columns(raw, by_wire)
    present = set(named.columns)
    # The file was written from typed columns, so a plain cast restores each value.
    return named.select(*[
        (F.col(f"`{n}`").try_cast(t) if n in present else F.lit(None).cast(t)).alias(n)
        for n, _, t in S.TICKET_FIELDS])
