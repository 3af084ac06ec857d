"""Ingest log files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hitboard.sinks.landing import LineStore, with_outcome
from hitboard.streaming.job import REMEMBERED_BATCHES, StreamJob


class FileLanding(StreamJob):
    """Appends lines from ``stream_lines`` as entries partitioned by day, quarantining invalid lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = LineStore(
            spark, f"{folder}/lines", "file_name string", REMEMBERED_BATCHES
        )
        self.tables.append(self.lines.table)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.lines.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the number of stored lines per file, outcome and day."""
        lines_df = with_outcome(self.lines.table.read())
        return lines_df.groupBy("file_name", "outcome", "day").agg(
            count("*").alias("line_count")
        )
