"""Drop copies of stream records, remembering a bit for each record instead of a row.

A topic may deliver a record again at any time, so the router has to know every
offset it has seen.  Offsets of a partition are dense: one state row holds the
bits of 32,768 neighbouring ones in 4 KiB.  Spark keeps these rows with the
query's checkpoint, so a restart forgets nothing; blocks are keys of their own,
so a busy partition is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parkwing import schema as S

BLOCK_BITS = 15

_RECORD = "topic string, partition int, offset long, micros long, key string, value string"


def new_records(stream: DataFrame) -> DataFrame:
    """The records of a device topic without copies, however late those come.

    Takes and returns the columns of ``message_schema``; ``topic``, ``partition``
    and ``offset`` name a record and must not be null."""
    record = stream.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("micros"), "key", "value",
                           F.shiftright("offset", BLOCK_BITS).alias("block"))
    kept = record.groupBy("topic", "partition", "block").applyInPandasWithState(
        _unseen, _RECORD, "seen binary", "append", GroupStateTimeout.NoTimeout)
    return kept.withColumn("timestamp", F.timestamp_micros("micros")).select(*S.message_schema().fieldNames())


def _unseen(block: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows whose offset comes for the first time; their bits are set in the state."""
    packed = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(1 << BLOCK_BITS - 3, np.uint8)
    seen = np.unpackbits(packed).view(bool)
    for rows in batches:
        place = rows["offset"].to_numpy() & (1 << BLOCK_BITS) - 1
        fresh = ~seen[place] & ~rows["offset"].duplicated().to_numpy()
        seen[place] = True
        yield rows.loc[fresh, ["topic", "partition", "offset", "micros", "key", "value"]]
    state.update((np.packbits(seen).tobytes(),))
