"""How much state streaming queries hold, micro-batch by micro-batch, to size state stores before a rollout."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: One row for each micro-batch and stateful operator; place tells a query's operators apart.
STATE_ROW = ("query string, run_id string, batch long, started timestamp, input_rows long, watermark timestamp, place int, operator string, "
             "state_rows long, updated_rows long, removed_rows long, late_rows long, memory_bytes long, stores long")


def _time(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text.replace("Z", "+00:00")) if text else None


def _rows(progress) -> Iterator[tuple]:
    head = (progress.name or str(progress.id), str(progress.runId), progress.batchId, _time(progress.timestamp), progress.numInputRows,
            _time(progress.eventTime.get("watermark")))
    for place, op in enumerate(progress.stateOperators):
        yield (*head, place, op.operatorName, op.numRowsTotal, op.numRowsUpdated, op.numRowsRemoved, op.numRowsDroppedByWatermark,
               op.memoryUsedBytes, op.numStateStoreInstances)


class StateLog:
    """A lasting table of what queries report about their state.

    Spark keeps a query's last 100 reports (spark.sql.streaming.numRecentProgressUpdates), so a live query should be
    recorded more often than that; record() adds only what is new.  Late rows are those that came behind the
    watermark.  Reports of a query that waited for input are left out.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._last: dict[str, str] = {}

    def record(self, *queries: StreamingQuery) -> int:
        """Append the micro-batches since the last call; returns how many rows that gave."""
        rows, last = [], dict(self._last)
        for query in queries:
            for progress in query.recentProgress:
                run = str(progress.runId)
                if "addBatch" in progress.durationMs and progress.timestamp > last.get(run, ""):
                    rows.extend(_rows(progress))
                    last[run] = progress.timestamp
        if rows:
            self.spark.createDataFrame(rows, STATE_ROW).coalesce(1).write.mode("append").parquet(self.path)
        self._last = last
        return len(rows)

    def read(self) -> DataFrame:
        return self.spark.read.schema(STATE_ROW).parquet(self.path)


def state_needs(log: DataFrame) -> DataFrame:
    """Per query and stateful operator: what it held at most, and in its last micro-batch."""
    return log.groupBy("query", "place", "operator").agg(
        F.countDistinct("run_id", "batch").alias("batches"),
        F.max("state_rows").alias("most_rows"),
        F.max("memory_bytes").alias("most_bytes"),
        F.max_by("state_rows", F.struct("started", "batch")).alias("last_rows"),
        F.sum("late_rows").alias("late_rows"),
    )
