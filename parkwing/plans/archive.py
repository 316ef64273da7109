"""Jobs over the message archive: read-back, quality reports, compaction, merges
and notification backfill.

The archive is a set of rolling text files, one message per line.  As a
table it is ``file_path, line_no, value``; ``parkwing.sources.files.text_lines``
produces that table from the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions import json as J
from parkwing.operators import columns as C
from parkwing.operators import messages as M
from parkwing.operators import notify as N
from parkwing.operators.layout import materialize
from parkwing.plans.messages import NOTIFY_TEXT
from parkwing.session import configure, new_work_dir, shuffle_partitions
from parkwing.sources import files
from parkwing.sources.tables import read_table
from parkwing.sources.versions import committed_versions, newest_parts, next_version, version_path

ARCHIVE_COLUMNS = ["file_path", "line_no", *S.ARCHIVE_TEXT_FIELDS]


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive table."""
    configure(spark)
    return read_table(spark, tables_dir, "archive_lines", S.archive_line_schema())


def read_back(lines: DataFrame) -> DataFrame:
    """Archive lines as seventeen text fields; unreadable lines give all nulls."""
    return M.decode_text(lines).select(*ARCHIVE_COLUMNS)


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive table read back as seventeen nullable text fields per line."""
    return read_back(archive(spark, tables_dir))


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every archive text file under ``path`` back into the flat table."""
    configure(spark)
    return read_back(files.text_lines(spark, path))


def read_archive_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive read back with the typed ticket record; ``parsed`` tells readable lines."""
    out = M.decode_typed(archive(spark, tables_dir), invalid=None, keep_unparsed=True)
    return out.select("file_path", "line_no", "parsed", *S.TICKET_COLUMNS)


def line_status(lines: DataFrame) -> DataFrame:
    """Add ``reason``: 'empty' (empty or white space), 'malformed' (not a JSON
    object) or null for a readable line."""
    p = J.with_parsed(lines)
    blank = F.coalesce(F.col("value").rlike(r"^\s*$"), F.lit(True))
    return p.withColumn("reason", F.when(blank, "empty").when(F.col(J.PARSED).isNull(), "malformed")).drop(J.PARSED)


def archive_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not readable messages, with the reason."""
    s = line_status(archive(spark, tables_dir))
    return s.where(F.col("reason").isNotNull()).select("file_path", "line_no", "value", "reason")


def archive_file_report(spark: SparkSession, tables_dir: str, max_records: int = 10_000) -> DataFrame:
    """Per archive file: lines, empty, bad and repeated lines, cap overrun and a bad last line.

    A repeated line is found by joining each line to the line before it on
    (file_path, line_no - 1), so a very long file is still spread over tasks.
    An archive holds one row per (file_path, line_no), as every archive job
    assumes."""
    lines = archive(spark, tables_dir)
    s = line_status(lines)
    before = lines.select("file_path", (F.col("line_no") + 1).alias("line_no"), F.col("value").alias("_prev"))
    j = s.join(before, ["file_path", "line_no"], "left")
    agg = j.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason") == "empty", True)).alias("empty_lines"),
        F.count(F.when(F.col("reason") == "malformed", True)).alias("bad_lines"),
        F.count(F.when(F.col("value") == F.col("_prev"), True)).alias("repeated_lines"),
        F.max_by(F.col("reason").isNotNull(), F.col("line_no")).alias("last_line_bad"))
    return agg.select("file_path", "lines", "empty_lines", "bad_lines", "repeated_lines",
                      (F.col("lines") > max_records).alias("over_cap"), "last_line_bad")


# Most lines one writer task handles when compacting.
LINES_PER_WRITER = 5_000_000


def recompact(lines: DataFrame, path: str, max_records: int = 10_000) -> None:
    """Rewrite non-empty lines into text files of at most ``max_records`` lines.

    Lines are spread evenly over as few writers as the cap allows, but never
    more than ``LINES_PER_WRITER`` lines per writer; each writer rolls a new
    file every ``max_records`` lines, so all its files but the last are full."""
    kept = lines.where(F.col("value") != "").select("value")
    n = kept.count()
    by_cap = max(1, -(-n // int(max_records)))
    by_size = max(1, -(-n // LINES_PER_WRITER))
    writers = min(by_cap, max(by_size, shuffle_partitions(lines.sparkSession)))
    files.text_write(kept.repartition(writers), path, "error", max_records)


def recompact_archive_files(spark: SparkSession, tables_dir: str, max_records: int = 10_000,
                            out_path: str | None = None) -> DataFrame:
    """Compact the archive's non-empty lines into capped text files and read them back."""
    path = out_path or new_work_dir(spark, "archive-compacted")
    recompact(archive(spark, tables_dir), path, max_records)
    return files.text_scan(spark, path)


# Fields the merged ticket table keeps from archived messages, with their types.
MERGED_FIELDS = [
    ("row_id", "_c0", "bigint"), ("drone_id", "DroneID", "string"), ("alert", "Alert", "int"),
    ("violation_code", "Violation Code", "int"), ("violation_time", "Violation Time", "string"),
    ("issue_date", "Issue Date", "string"), ("plate_id", "Plate ID", "string"),
    ("latitude", "Latitude", "double"), ("longitude", "Longitude", "double"),
]
MERGED_COLUMNS = ["summons_number", *[n for n, _, _ in MERGED_FIELDS], "source_file", "source_line"]


def latest_per_summons(lines: DataFrame) -> DataFrame:
    """Per integer summons number, the fields of the line with the greatest (file_path, line_no)."""
    p = J.with_parsed(lines)
    keys = {"_x_summons": "Summons Number", **{f"_x_{n}": w for n, w, _ in MERGED_FIELDS}}
    staged = J.with_keys(p, keys)
    staged = staged.select("*", *[J.type_name(F.col(k)).alias(f"_t{k}") for k in keys])
    rows = staged.select(
        J.as_integral(F.col("_x_summons"), "bigint", F.col("_t_x_summons")).alias("summons_number"),
        F.struct(F.col("file_path").alias("source_file"), F.col("line_no").alias("source_line"),
                 *[J.as_typed(F.col(f"_x_{n}"), t, F.col(f"_t_x_{n}")).alias(n)
                   for n, _, t in MERGED_FIELDS]).alias("_r"),
    ).where(F.col("summons_number").isNotNull())
    return C.flatten_struct(rows.groupBy("summons_number").agg(F.max("_r").alias("_r")), "_r", keep=["summons_number"])


MERGE_PARTS = 4096
"""Parts of a merged table; a merge rewrites those that it changes."""
_PART = f"pmod(summons_number div 100000, {MERGE_PARTS})"  # numbers issued together lie together


def read_merged(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest committed rows of a merged table, or None if there are none."""
    parts = newest_parts(spark, table_path, "part")
    return spark.read.parquet(*parts.values()).select(*MERGED_COLUMNS) if parts else None


def merge_latest(spark: SparkSession, table_path: str, lines: DataFrame) -> DataFrame:
    """Merge archive lines into the ticket table at ``table_path``, keyed by summons.

    A key's row comes from its greatest (source_file, source_line) over the old
    table and the new lines, so re-merging lines changes nothing.  The table is
    cut into parts by runs of summons numbers.  Each merge writes the parts that
    its lines belong to as a new version, so new tickets cost little however large
    the table is; readers take the newest committed version of each part."""
    updates = materialize(latest_per_summons(lines).withColumn("part", F.expr(_PART)), "ticket-updates")
    current = newest_parts(spark, table_path, "part")
    touched = [current[r.part] for r in updates.select("part").distinct().collect() if r.part in current]
    if touched:
        old = spark.read.parquet(*touched).withColumn("part", F.expr(_PART))
        fields = [c for c in updates.columns if c not in ("summons_number", "part")]
        # One shuffle serves both the grouping and the writing by part.
        both = old.unionByName(updates).repartition("part").groupBy("part", "summons_number")
        merged = C.flatten_struct(both.agg(F.max(F.struct(*fields)).alias("_r")), "_r", keep=["part", "summons_number"])
    else:
        merged = updates.repartition("part")
    merged.write.mode("error").partitionBy("part").parquet(version_path(table_path, next_version(spark, table_path)))
    table = read_merged(spark, table_path)
    return updates.select(*MERGED_COLUMNS) if table is None else table


def upsert_archive_into_ticket_table(spark: SparkSession, tables_dir: str,
                                     table_path: str | None = None) -> DataFrame:
    """Merge the archive into a persistent ticket table and return the table.
    Merging the same archive again changes nothing."""
    path = table_path or new_work_dir(spark, "merged-tickets")
    return merge_latest(spark, path, archive(spark, tables_dir)).select(*MERGED_COLUMNS)


def archived_alerts(lines: DataFrame, sender: str, recipient: str, logo_url: str = N.DEFAULT_LOGO,
                    map_base: str = N.DEFAULT_MAP_BASE) -> DataFrame:
    """One notification per summons text of archived alert lines (latest line wins)."""
    p = J.with_parsed(lines)
    m = F.col(J.PARSED)
    t = {k: J.as_text(J.get(m, w)) for k, w in NOTIFY_TEXT.items()}
    alerts = p.where(J.is_alert(m) & t["summons_number"].isNotNull())
    rec = alerts.select(
        t["summons_number"].alias("summons_number"),
        F.struct(F.col("file_path"), F.col("line_no"),
                 *[v.alias(k) for k, v in t.items() if k != "summons_number"],
                 J.missing_keys(m).alias("missing_fields")).alias("_r"))
    latest = rec.groupBy("summons_number").agg(F.max("_r").alias("_r"))
    def r(c: str) -> F.Column:
        return F.col(f"_r.{c}")

    out = N.render_notification(latest, sender, recipient, F.col("summons_number"), r("drone_id"),
                                r("violation_code"), r("violation_time"), r("image_id"), r("latitude"),
                                r("longitude"), logo_url, map_base)
    return out.select("summons_number", "sender", "recipient", "subject", "html",
                      F.col("_r.missing_fields").alias("missing_fields"))


def append_to_outbox(spark: SparkSession, outbox_path: str, notes: DataFrame, key: str = "summons_number") -> None:
    """Append notifications whose key is not already in the outbox."""
    versions = committed_versions(spark, outbox_path)
    fresh = notes
    if versions:
        existing = spark.read.parquet(*[version_path(outbox_path, v) for v in versions]).select(key)
        fresh = notes.join(existing.distinct(), key, "left_anti")
    fresh.write.mode("error").parquet(version_path(outbox_path, next_version(spark, outbox_path)))


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Every committed version of a versioned outbox."""
    versions = committed_versions(spark, outbox_path)
    return spark.read.parquet(*[version_path(outbox_path, v) for v in versions])


def backfill_notifications_from_archive(spark: SparkSession, tables_dir: str,
                                        sender: str = "alerts@example.org",
                                        recipient: str = "officers@example.org",
                                        outbox_path: str | None = None) -> DataFrame:
    """Re-render archived alerts into an outbox, skipping summons numbers already
    there; running it twice adds nothing the second time."""
    path = outbox_path or new_work_dir(spark, "backfill-outbox")
    notes = archived_alerts(archive(spark, tables_dir), sender, recipient)
    append_to_outbox(spark, path, notes)
    return read_outbox(spark, path).select("summons_number", "sender", "recipient", "subject", "html",
                                           "missing_fields")


def repair_archive(spark: SparkSession, tables_dir: str, max_records: int = 10_000, out_path: str | None = None) -> DataFrame:
    """Write a whole archive: every stored message of the topic and the old archive once.

    Line feeds in a message become spaces, so that it is one line; cut-off lines,
    empty ones and repeats are left out.  ``added`` tells the messages that the old
    archive lacked.  The new files go to a folder of their own, and the old archive
    stays as it is."""
    texts = archive(spark, tables_dir).select("value", F.lit(True).alias("archived")).union(
        read_table(spark, tables_dir, "drone_messages", S.message_schema()).select("value", F.lit(False)))
    stored = M.classify(texts).where("reason IS NULL").groupBy(F.translate("value", "\n", " ").alias("value")).agg(
        (~F.max("archived")).alias("added"))
    whole = materialize(stored, "repaired-archive")
    files.text_write(whole.select("value"), out_path or new_work_dir(spark, "archive"), "error", max_records)
    return whole
