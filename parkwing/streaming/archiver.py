"""Archive the storage route: message bodies, unchanged, in uncompressed text files.

A file ends when it holds enough messages or bytes, never on a timer and not
with a micro-batch.  Text files can't grow, so each micro-batch takes up the
messages that still wait for their file to fill, and leaves the new rest waiting:

    <archive>/v=<batch>/file=<n>/            finished text files
    <archive>/_packed/v=<batch>/state=open/  waiting messages, as JSON texts
    <archive>/closed/v=<batch>/file=<n>/     the last ones after ``close_archive``

A batch is written to ``_packed``, which readers of the archive don't see, and
its finished files are then moved out by renaming one folder.  A batch that runs
again after a failure goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkwing import schema as S
from parkwing.session import new_work_dir
from parkwing.sources.files import text_scan
from parkwing.sources.tables import is_directory, move_folder
from parkwing.sources.topics import FileTopics
from parkwing.sources.versions import committed_versions, version_path
from parkwing.streaming.common import RunOptions, query_name, run
from parkwing.streaming.routing import device_stream, routed_schema, start_router

MAX_RECORDS = 10_000
MAX_BYTES = 256 << 20
_FILES_PER_TASK = 8
_PACKED = "value string, state string, file string"


def start_archiver(spark: SparkSession, routes: FileTopics, archive_path: str, checkpoint: str,
                   max_records: int = MAX_RECORDS, options: RunOptions | None = None,
                   max_files_per_trigger: int | None = None, join_lines: bool = False, max_bytes: int = MAX_BYTES):
    """Stream the storage route into text files of at most ``max_records`` messages
    that end once they reach ``max_bytes``.

    An archive belongs to one checkpoint.  Line feeds may stand between the parts
    of a JSON message.  With ``join_lines`` they become spaces, which mean the
    same, so every message is one line."""
    options = options or RunOptions()
    stored = routes.subscribe(spark, S.STORAGE_TOPIC, routed_schema(), max_files_per_trigger)
    value = in_one_line(F.col("value")).alias("value") if join_lines else "value"
    return (stored.select(value).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: archive_batch(df, bid, archive_path, max_records, max_bytes))
            .trigger(**options.trigger()).queryName(query_name("archiver")).start())


def in_one_line(message: Column) -> Column:
    """A JSON message with spaces for its line feeds.

    ``replace`` searches the bytes and leaves most messages as they are;
    ``translate`` would look up each character."""
    return F.replace(message, F.lit("\n"), F.lit(" "))


def archive_batch(batch: DataFrame, batch_id: int, archive_path: str, max_records: int = MAX_RECORDS,
                  max_bytes: int = MAX_BYTES) -> None:
    """Add one micro-batch of messages (``value``) to the archive, unless it is there."""
    spark, packed_path = batch.sparkSession, f"{archive_path}/_packed"
    if batch_id + 1 not in committed_versions(spark, packed_path):
        _pack(batch, batch_id, archive_path, max_records, max_bytes)
    full = f"{version_path(packed_path, batch_id + 1)}/state=full"
    if is_directory(spark, full):
        move_folder(spark, full, version_path(archive_path, batch_id + 1))


def _pack(batch: DataFrame, batch_id: int, archive_path: str, max_records: int, max_bytes: int) -> None:
    """Deal the batch and the waiting messages to files, several of them to a task."""
    spark = batch.sparkSession
    rows = batch.select("value").union(waiting_messages(spark, archive_path))
    records, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0))).first()
    tasks = 1 + max(records // (_FILES_PER_TASK * max_records), size // (_FILES_PER_TASK * max_bytes))
    packed = rows.repartition(tasks).mapInArrow(_packer(max_records, max_bytes), _PACKED)
    value = F.when(F.col("state") == "open", F.to_json(F.struct("value"))).otherwise(F.col("value"))
    (packed.withColumn("value", value).write.mode("overwrite").partitionBy("state", "file").option("compression", "none")
     .text(version_path(f"{archive_path}/_packed", batch_id + 1)))


def _packer(max_records: int, max_bytes: int):
    """Messages with the file each goes to; a task holds one file until it is full."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files, held, count, size = TaskContext.get().partitionId(), 0, [], 0, 0

        def tagged(state: str) -> Iterator[pa.RecordBatch]:
            for part in held:
                yield pa.record_batch([part, pa.repeat(state, len(part)), pa.repeat(f"{task}-{files}", len(part))],
                                      ["value", "state", "file"])
        for batch in batches:
            values, at = batch.column(0), 0
            ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
            while at < len(values):
                before = int(ends[at - 1]) if at else 0
                # The message that reaches the byte limit is the last of its file.
                stop = min(at + max_records - count, int(np.searchsorted(ends, before + max_bytes - size)) + 1, len(values))
                held.append(values.slice(at, stop - at))
                count, size, at = count + stop - at, size + int(ends[stop - 1]) - before, stop
                if count == max_records or size >= max_bytes:
                    yield from tagged("full")
                    files, held, count, size = files + 1, [], 0, 0
        yield from tagged("open")
    return run


def _waiting_version(spark: SparkSession, archive_path: str) -> int | None:
    """The batch whose rest is still waiting, if any."""
    done = committed_versions(spark, f"{archive_path}/_packed")
    if not done or done[-1] in committed_versions(spark, f"{archive_path}/closed"):
        return None
    return done[-1] if is_directory(spark, f"{version_path(f'{archive_path}/_packed', done[-1])}/state=open") else None


def waiting_messages(spark: SparkSession, archive_path: str) -> DataFrame:
    """Archived messages whose file isn't full yet."""
    version = _waiting_version(spark, archive_path)
    if version is None:
        return spark.createDataFrame([], "value string")
    texts = spark.read.text(f"{version_path(f'{archive_path}/_packed', version)}/state=open/*")
    return texts.select(F.from_json("value", "value string", {"maxStringLen": str(2**31 - 1)})["value"].alias("value"))


def close_archive(spark: SparkSession, archive_path: str, max_records: int = MAX_RECORDS, max_bytes: int = MAX_BYTES) -> None:
    """Write the waiting messages as last files, as when the archiver shuts down for long.

    A later run goes on with new files."""
    version = _waiting_version(spark, archive_path)
    if version is not None:
        packed = waiting_messages(spark, archive_path).mapInArrow(_packer(max_records, max_bytes), _PACKED).drop("state")
        (packed.write.mode("overwrite").partitionBy("file").option("compression", "none")
         .text(version_path(f"{archive_path}/closed", version)))


def archived_lines(spark: SparkSession, archive_path: str) -> DataFrame:
    """The lines of all finished archive files; none before the first batch."""
    if not is_directory(spark, archive_path):
        return spark.createDataFrame([], "value string")
    return text_scan(spark, archive_path, recursive=True)


def archive_storage_messages(spark: SparkSession, tables_dir: str, max_records: int = MAX_RECORDS,
                             work_dir: str | None = None, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Route the device topic, archive the storage route and read the archive's lines back."""
    work = work_dir or new_work_dir(spark, "archiving")
    routes = FileTopics(f"{work}/routes")
    run(start_router(spark, device_stream(spark, tables_dir), routes, f"{work}/checkpoints/router"))
    run(start_archiver(spark, routes, f"{work}/archive", f"{work}/checkpoints/archiver", max_records, max_bytes=max_bytes))
    close_archive(spark, f"{work}/archive", max_records, max_bytes)
    return archived_lines(spark, f"{work}/archive")
