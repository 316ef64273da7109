"""Sharding by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkwing.operators.ordering import group_row_index


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.  With one more shard a key stays or moves to the new one."""
    keys = keys.astype(np.uint64, copy=True)
    at, jump = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    while len(open_ := np.flatnonzero(jump < shards)):
        at[open_] = jump[open_]
        keys[open_] = keys[open_] * np.uint64(2862933555777941757) + np.uint64(1)
        jump[open_] = ((at[open_] + 1) * (float(1 << 31) / ((keys[open_] >> np.uint64(33)) + np.uint64(1)))).astype(np.int64)
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a key column; equal keys share one, null too."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.arrow_udf("int")
    def run(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards).astype(np.int32))
    return run(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``grown_shard`` (its shard if there were one more) and ``slot``,
    the row's place in its shard: 0, 1, 2 and so on in order of the id.

    Repeated ids share a shard and get slots of their own."""
    placed = docs.withColumns({"shard": shard_of(F.col(id_col), shards), "grown_shard": shard_of(F.col(id_col), shards + 1)})
    return group_row_index(placed, ["shard"], [id_col], "slot")
