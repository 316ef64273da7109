"""Counts of routing decisions, taken while a micro-batch runs.

The counts come from the routed rows on their way to the sink, so neither the
topic nor the sink is read again.  Spark reports them after each micro-batch;
a listener then writes one row to the audit table.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from parkwing import schema as S

_METRICS = "routing"


def _decisions() -> dict[str, F.Column]:
    """What is counted: each route, and dead letters by reason."""
    topic, reason = F.col("topic"), F.col("reason")
    return {"stored": topic == S.STORAGE_TOPIC, "alerts": topic == S.ALERT_TOPIC,
            "malformed": reason == "malformed", "missing_key": reason == "missing_key"}


class RoutingAudit(StreamingQueryListener):
    """An audit table with a row per micro-batch of one router.

    A batch that is tried again replaces its row, so ``path`` belongs to one
    checkpoint as the routes do.  If the application dies between a batch's commit
    and its report, the row of that batch is missing."""

    def __init__(self, spark: SparkSession, path: str):
        self.session, self.path = spark, path
        self._name = self._run = None
        self._ended = threading.Event()

    def watch(self, routed: DataFrame, name: str) -> DataFrame:
        """Count the rows of ``routed``, which the streaming query called ``name`` will write."""
        self._name = name
        self._ended.clear()
        self.session.streams.addListener(self)
        return routed.observe(_METRICS, *[F.count_if(is_so).alias(what) for what, is_so in _decisions().items()])

    def finish(self, timeout: float = 60) -> None:
        """Wait until the counts of a router that has ended are written."""
        ended = self._ended.wait(timeout)
        self.session.streams.removeListener(self)
        if not ended:
            raise TimeoutError(f"no report of the end of {self._name}")

    def read(self) -> DataFrame:
        """``batch_id`` and the counts, one row per micro-batch that read records."""
        counts = ", ".join(f"{what} bigint" for what in _decisions())
        return self.session.read.schema(f"batch_id bigint, {counts}").parquet(self.path)

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        counts = progress.observedMetrics.get(_METRICS)
        if progress.name != self._name or counts is None or not progress.numInputRows:
            return
        row = self.session.range(1).select(*[F.lit(counts[what]).cast("bigint").alias(what) for what in _decisions()])
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/batch_id={progress.batchId}")

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self._ended.set()
