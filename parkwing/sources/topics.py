"""Topics: keyed message logs that jobs publish to and subscribe from.

A *transport* names where a topic lives.  ``FileTopics`` keeps every topic as
a Parquet folder partitioned by ``topic`` (the tested default; exactly-once
with Spark's file sink).  ``KafkaTopics`` uses Spark's Kafka source and sink
when the connector is on the classpath; delivery there is at-least-once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class FileTopics:
    """Topics as a Parquet folder partitioned by ``topic``.

    ``file_records`` is the most records a published file holds.  Subscribers
    take whole files, so it is what lets them limit the records of a batch."""

    root: str
    file_records: int | None = None

    def _limited(self, writer):
        return writer.option("maxRecordsPerFile", int(self.file_records)) if self.file_records else writer

    def publish(self, df: DataFrame, mode: str = "append") -> None:
        """Write messages (with a ``topic`` column) as a batch."""
        self._limited(df.write.mode(mode).partitionBy("topic")).parquet(self.root)

    def publish_stream(self, df: DataFrame, checkpoint: str, trigger: dict | None = None,
                       query_name: str | None = None):
        """Stream messages into the folder; the checkpoint makes each commit exactly once."""
        writer = (df.writeStream.format("parquet").partitionBy("topic")
                  .option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"availableNow": True})))
        if query_name:
            writer = writer.queryName(query_name)
        return self._limited(writer).start(self.root)

    def read(self, spark: SparkSession, topic: str | None = None, schema=None) -> DataFrame:
        """Batch read of the whole folder (through its commit log), optionally one topic."""
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.root)
        return df.where(F.col("topic") == topic) if topic else df

    def subscribe(self, spark: SparkSession, topic: str, schema,
                  max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """Stream one topic.  The folder root is read so the sink's commit log is honoured.

        ``max_offsets_per_trigger`` limits the records of a batch, also after a
        restart.  It needs files of at most that many records (``file_records``)."""
        reader = spark.readStream.schema(schema)
        if max_offsets_per_trigger:
            if not self.file_records or self.file_records > max_offsets_per_trigger:
                raise ValueError(f"files of this topic may hold more than {max_offsets_per_trigger} records; "
                                 "publish with a smaller file_records")
            fitting = int(max_offsets_per_trigger) // int(self.file_records)
            max_files_per_trigger = min(fitting, max_files_per_trigger or fitting)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.parquet(self.root).where(F.col("topic") == topic)


@dataclass
class KafkaTopics:
    """Topics on a Kafka cluster (needs the spark-sql-kafka connector)."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def publish(self, df: DataFrame, mode: str = "append") -> None:
        """Send messages (``topic, key, value``) as a batch."""
        (df.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers).options(**self.options).save())

    def publish_stream(self, df: DataFrame, checkpoint: str, trigger: dict | None = None,
                       query_name: str | None = None):
        """Stream messages to Kafka (at-least-once)."""
        writer = (df.select("topic", "key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .options(**self.options).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"processingTime": "500 milliseconds"})))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def subscribe(self, spark: SparkSession, topic: str, schema=None,
                  max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """Stream one topic from the earliest offset, as record columns with text key and value."""
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return self._records(reader)

    def read(self, spark: SparkSession, topic: str, schema=None) -> DataFrame:
        """Batch read of one topic, from its first record to its last."""
        return self._records(spark.read.format("kafka").option("subscribe", topic))

    def _records(self, reader) -> DataFrame:
        reader = reader.option("kafka.bootstrap.servers", self.bootstrap_servers).options(**self.options)
        return reader.load().select(
            "topic", "partition", "offset", "timestamp",
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
