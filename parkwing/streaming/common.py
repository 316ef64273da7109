"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame


def distinct_stream_records(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Drop copies of a record in a stream, however late they come.

    The key of every record stays in the state store (RocksDB, so its size is
    bounded by disk, not memory).  With ``watermark``, for queries that also
    window by event time, records older than it are dropped and the state of
    the others expires with it."""
    if watermark is None:
        return stream.dropDuplicates(["topic", "partition", "offset"])
    return (stream.withWatermark("timestamp", watermark)
            .dropDuplicates(["topic", "partition", "offset", "timestamp"]))


@dataclass
class RunOptions:
    """How a streaming job is triggered: drain what is there, or run continuously."""

    available_now: bool = True
    processing_time: str = "500 milliseconds"

    def trigger(self) -> dict:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return {"availableNow": True} if self.available_now else {"processingTime": self.processing_time}


def query_name(purpose: str) -> str:
    """A readable, unique name for a streaming query (active names must differ)."""
    return f"{purpose}_{uuid.uuid4().hex[:8]}"


def run(query, available_now: bool = True):
    """Wait for a drain-and-stop query to finish (no-op for continuous ones)."""
    if available_now:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query
