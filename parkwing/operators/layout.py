"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwing.session import new_work_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Cuts the lineage where a result feeds several branches or must not be
    recomputed (for example after ``monotonically_increasing_id``): the plan
    runs a single time, survives lost executors, and later reads are
    columnar scans."""
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered_in(rows: DataFrame, some: DataFrame, number: Column) -> DataFrame:
    """The rows of ``rows`` whose ``number`` (from 0) also occurs in ``some``.

    Numbers are looked up in a broadcast bitmap, so no rows are shuffled.  It takes
    a bit per number if they are dense, and 4 KiB for each run of 32,768 in use."""
    place = number + 1
    bit = F.bitmap_bit_position(place)
    maps = some.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(maps), F.bitmap_bucket_number(place) == F.col("_bucket")).where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)
