"""Conversations as consecutive rows: one task reads each, turn by turn."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_turn_order(rows: DataFrame, *columns: Column) -> DataFrame:
    """``conv_id`` and the given columns, each conversation's rows together and by ``turn``.

    Nulls come first; rows of the same turn go by role and text."""
    sorted_ = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return sorted_.select("conv_id", *columns)


def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Each conversation's id and its rows (without the id), read as they are asked for."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for conv, turns in groupby(rows, key=lambda row: row[0]):
        yield conv, (row[1:] for row in turns)
