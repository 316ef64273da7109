"""File-driven streams: archive files read back as they appear, and prepared
ticket files published as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkwing import schema as S
from parkwing.plans.archive import read_back
from parkwing.plans.publish import message_key, publishable
from parkwing.session import configure
from parkwing.sources.files import CSV_READ_OPTIONS, number_lines, with_splits
from parkwing.sources.topics import FileTopics
from parkwing.streaming.common import RunOptions, query_name, run


def archive_line_stream(spark: SparkSession, archive_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new archive text files, each with its file and the start of its split."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return with_splits(reader.load(archive_dir))


def write_readback_batch(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Flatten one micro-batch of archive lines and overwrite its own ``batch_id``
    partition of the table, so a retried batch replaces its earlier attempt."""
    flat = read_back(number_lines(batch))
    (flat.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_path))


def start_archive_readback(spark: SparkSession, archive_dir: str, table_path: str, checkpoint: str,
                           options: RunOptions | None = None):
    """Append every line of each new archive file, flattened, to a Parquet table.

    The file source hands each file to exactly one micro-batch, and the
    checkpoint records which files were read, so across restarts every file
    is read once.  Files of any size are split across tasks."""
    configure(spark)
    options = options or RunOptions()
    return (archive_line_stream(spark, archive_dir).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: write_readback_batch(df, bid, table_path))
            .trigger(**options.trigger()).queryName(query_name("archive_readback")).start())


def read_readback_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The read-back table without its micro-batch partition column."""
    return spark.read.parquet(table_path).drop("batch_id")


def ticket_file_schema() -> T.StructType:
    """Declared layout of a prepared ticket file: the unnamed index, then the wire names."""
    fields = [T.StructField("", T.LongType(), True)]
    fields += [T.StructField(w, S.ticket_schema()[n].dataType, True)
               for n, w, _ in S.TICKET_FIELDS if n != "row_id"]
    return T.StructType(fields)


def ticket_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Prepared ticket CSV files as they land, typed by the declared layout.

    A file whose header has other names, or another order, stops the stream
    with an error instead of shifting values into wrong columns."""
    reader = (spark.readStream.options(**CSV_READ_OPTIONS).option("mode", "PERMISSIVE")
              .option("enforceSchema", "false").schema(ticket_file_schema()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(landing_dir).toDF("row_id", *[n for n, _, _ in S.TICKET_FIELDS if n != "row_id"])


def start_ticket_publisher(spark: SparkSession, landing_dir: str, registry: DataFrame, topics: FileTopics,
                           quarantine_path: str, checkpoint_dir: str, key: str = "key",
                           options: RunOptions | None = None, key_column: str | None = None) -> list:
    """Two queries over the landing folder: valid tickets of listed drones to the
    device topic, invalid tickets (with ``invalid_fields``) to quarantine."""
    options = options or RunOptions()
    valid, invalid = publishable(ticket_file_stream(spark, landing_dir), registry)
    msgs = valid.select("row_id", F.lit(S.DEVICE_TOPIC).alias("topic"), message_key(key, key_column).alias("key"),
                        F.to_json(F.struct(*[F.col(n).alias(w) for n, w in S.WIRE_NAME.items()]),
                                  {"ignoreNullFields": "true"}).alias("value"))
    pub = topics.publish_stream(msgs, f"{checkpoint_dir}/publisher", options.trigger(), query_name("ticket_publisher"))
    quarantine = (invalid.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
                  .trigger(**options.trigger()).queryName(query_name("ticket_quarantine")).start(quarantine_path))
    if options.available_now:
        run(pub)
        run(quarantine)
    return [pub, quarantine]

