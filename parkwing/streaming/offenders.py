"""Flag device messages, as they arrive, of plates with several other tickets on file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing.functions import json as J
from parkwing.operators.layout import materialize
from parkwing.plans.follow_up import plate_of
from parkwing.plans.messages import archive_lines
from parkwing.session import new_work_dir
from parkwing.streaming.common import RunOptions, distinct_stream_records, query_name, run
from parkwing.streaming.routing import device_stream

FLAG_SCHEMA = "topic string, partition int, offset bigint, plate string, summons_number bigint, other_tickets bigint"


def plate_tickets(df: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, plate and summons number of messages that name a plate."""
    m = F.col(J.PARSED)
    return J.with_parsed(df).select(*keep, plate_of(m).alias("plate"), J.summons_of(m).alias("summons_number")).where(
        F.col("plate").isNotNull())


def flag_offenders(stream: DataFrame, known: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Messages whose plate has at least ``min_tickets`` tickets in ``known`` besides its own.

    ``known`` holds distinct (plate, summons_number) rows.  Copies of a message
    are dropped last, so only flagged messages are kept in state."""
    totals = known.groupBy("plate").agg(F.count(F.lit(1)).alias("tickets")).where(F.col("tickets") >= min_tickets)
    own = known.withColumn("own", F.lit(1))
    seen = plate_tickets(stream, "topic", "partition", "offset").join(totals, "plate").join(
        own, ["plate", "summons_number"], "left")
    flagged = seen.withColumn("other_tickets", F.col("tickets") - F.coalesce("own", F.lit(0))).where(
        F.col("other_tickets") >= min_tickets)
    return distinct_stream_records(flagged).select("topic", "partition", "offset", "plate", "summons_number", "other_tickets")


def watch_repeat_offenders_stream(spark: SparkSession, tables_dir: str, min_tickets: int = 3,
                                  work_dir: str | None = None, options: RunOptions | None = None) -> DataFrame:
    """Stream the device topic against the archive's tickets and return the flags.

    The archive is read once, before the stream starts."""
    options = options or RunOptions()
    work = work_dir or new_work_dir(spark, "repeat-offenders")
    known = materialize(plate_tickets(archive_lines(spark, tables_dir)).where(F.col("summons_number").isNotNull()).distinct(),
                        "archived-tickets")
    query = (flag_offenders(device_stream(spark, tables_dir), known, min_tickets).writeStream.format("parquet")
             .option("checkpointLocation", f"{work}/checkpoints/flags").trigger(**options.trigger())
             .queryName(query_name("repeat_offenders")).start(f"{work}/flags"))
    run(query, options.available_now)
    return spark.read.schema(FLAG_SCHEMA).parquet(f"{work}/flags")
