"""Base class for streaming jobs: storage layout, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitboard.sinks.versioned import VersionedTable
from hitboard.workspace import scratch_block

# Spark only retries its latest batch, so tables need only retain recent batch IDs.
REMEMBERED_BATCHES = 100


class StreamJob(ABC):
    """Applies a stream's micro-batches to tables under ``folder``.

    On restart, Spark replays the unfinished batch from its checkpoint with the same rows and batch
    number. Every table records its committed batch IDs, so each batch is applied exactly once. The
    checkpoint and the tables must stay in sync, so never delete one without the other.

    The small files written to ``tables`` are compacted every ``batches_per_compaction`` batches.
    """

    output_mode = "append"
    batches_per_compaction = 50

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[VersionedTable] = []

    def table(
        self,
        name: str,
        schema: str,
        partition_by: str,
        compact_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> VersionedTable:
        """Register and return a versioned table for this job."""
        path = f"{self.folder}/{name}"
        table = VersionedTable(
            self.spark, path, schema, [partition_by], REMEMBERED_BATCHES, compact_fn
        )
        self.tables.append(table)
        return table

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the tables with one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its stored tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with scratch_block(self.spark):
            self.apply(batch_df, f"batch-{batch_number}")
        if (batch_number + 1) % self.batches_per_compaction == 0:
            for table in self.tables:
                table.compact(only_new=True)
