"""Document lengths in flat token files, which hold nothing but token ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkwing.operators.layout import materialize

BLOCK_BYTES = 8 << 20


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The tokens of each document in the files of ``folder``, where the id ``separator``
    ends a document.

    Blocks of a file are searched on their own.  A document that spans blocks is
    stitched: a running maximum over the blocks of a file tells where the last
    document before each block ended, and a running sum how many did.

    Returns ``path``, ``doc_no`` (place in the file, from 0), ``start`` (token
    offset), ``n_tokens`` (without the separator) and ``closed``: false for tokens
    after a file's last separator.  Empty documents count 0 tokens; empty files
    have no row.  A file whose size isn't a whole number of ids raises an error."""
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    blocks = files.select("path", (F.col("length") / width).alias("size"), F.explode(
        F.sequence(F.lit(0), F.floor((F.col("length") - 1) / (step * width)))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, block in zip(*(c.to_pylist() for c in batch.columns)):
                if size != int(size):
                    raise ValueError(f"{path}: its size is not a whole number of {width}-byte ids")
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    f.seek(block * step * width)
                    tokens = np.frombuffer(f.read(step * width), dtype)
                ends = np.flatnonzero(tokens == separator) + block * step
                if block * step + len(tokens) == size and tokens[-1] != separator:
                    ends = np.append(ends, int(size))  # the open document at the end of the file
                yield pa.record_batch([pa.array([path]), pa.array([block]), pa.array([int(size)]),
                                       pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "size", "ends"])

    found = materialize(blocks.repartition(F.col("path"), F.col("block")).mapInArrow(
        scan, "path string, block long, size long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        "path", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs"))
    starts = F.concat(F.array("open"), F.transform("ends", lambda e: e + 1))
    return found.join(carried, ["path", "block"]).select("path", "docs", "size", F.posexplode(
        F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end")))).select(
        "path", (F.col("docs") + F.col("pos")).alias("doc_no"), F.col("col.start"),
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"), (F.col("col.end") < F.col("size")).alias("closed"))
