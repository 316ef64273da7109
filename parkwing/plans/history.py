"""One typed table of every ticket seen on the topic or in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.functions.text import us_date
from parkwing.operators import messages as M
from parkwing.plans.messages import archive_lines, messages, narrow_records
from parkwing.session import new_work_dir
from parkwing.sources.versions import committed_versions, next_version, version_path

_DETAILS = [c for c in S.TICKET_COLUMNS if c != "summons_number"]
HISTORY_COLUMNS = ["summons_number", *_DETAILS, "issue_day", "source", "copies"]


def ticket_history(records: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per summons number over topic records and archive lines.

    Its newest record gives the fields, or else its last archive line;
    ``copies`` counts all of both."""
    live = narrow_records(M.decode_typed(records, invalid=None), "timestamp", *S.TICKET_COLUMNS)
    stored = M.decode_typed(lines, invalid=None)
    places = {"timestamp": "timestamp", "partition": "int", "offset": "bigint", "topic": "string",
              "file_path": "string", "line_no": "bigint"}

    def version(df: DataFrame, source: str) -> DataFrame:
        # Records are greater than lines, and both are in order of their place.
        place = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in places.items()]
        return df.where("summons_number IS NOT NULL").select("summons_number", F.struct(
            F.lit(source == "topic").alias("live"), *place, *_DETAILS).alias("v"))
    newest = version(live, "topic").union(version(stored, "archive")).groupBy("summons_number").agg(
        F.max("v").alias("v"), F.count(F.lit(1)).alias("copies"))
    return newest.select("summons_number", *[f"v.{c}" for c in _DETAILS], us_date(F.col("v.issue_date")).alias("issue_day"),
                         F.when(F.col("v.live"), "topic").otherwise("archive").alias("source"), "copies")


def write_history(history: DataFrame, table_path: str) -> None:
    """Write a new version of the table, partitioned by issue day.

    Rows are gathered by day; Spark cuts days that are too large for one file."""
    spark = history.sparkSession
    history.hint("rebalance", F.col("issue_day")).write.mode("error").partitionBy("issue_day").parquet(
        version_path(table_path, next_version(spark, table_path)))


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the table."""
    types = {**S.SQL_TYPE, "issue_day": "date", "source": "string", "copies": "bigint"}
    newest = committed_versions(spark, table_path)[-1]
    return spark.read.schema(", ".join(f"{c} {types[c]}" for c in HISTORY_COLUMNS)).parquet(
        version_path(table_path, newest)).select(*HISTORY_COLUMNS)


def build_ticket_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Build the ticket history from the live topic and the archive, and read it back.

    Each run writes a whole new version; the same input gives the same rows."""
    path = table_path or new_work_dir(spark, "ticket-history")
    write_history(ticket_history(messages(spark, tables_dir), archive_lines(spark, tables_dir)), path)
    return read_history(spark, path)
