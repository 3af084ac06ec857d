"""Error rates over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, substring, window

from hitboard.functions.clock import day_key
from hitboard.functions.traffic import NOT_FOUND, in_status_class
from hitboard.streaming.job import StreamJob
from hitboard.workspace import materialize

_METRIC_COLUMNS = ("hits", "not_found", "server_errors")


class ErrorRates(StreamJob):
    """Maintains hit and error counts per sliding window from a stream of ``logged_at`` and ``status_code``.

    Unlike the other jobs, this one keeps its running totals in Spark's state store: the state is one small
    row per window, so no watermark is needed. Each batch upserts the windows that changed.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.windows = self.table(
            "windows",
            "window_start timestamp_ntz, window_end timestamp_ntz,"
            " hits bigint, not_found bigint, server_errors bigint, month string",
            partition_by="month",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(window("logged_at", self.length, self.slide)).agg(
            count("*").alias("hits"),
            count_if(col("status_code") == NOT_FOUND).alias("not_found"),
            count_if(in_status_class(5)).alias("server_errors"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        updates_df = batch_df.selectExpr(
            "window.start AS window_start", "window.end AS window_end", *_METRIC_COLUMNS
        )
        month = substring(day_key(col("window_start")), 1, 6)
        # Materialize even an already committed batch, or Spark's state store would miss its updates.
        self.windows.merge(
            materialize(updates_df.withColumn("month", month)), batch_id, self._newest
        )

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .drop("month")
            .withColumn("error_share", expr("(not_found + server_errors) / hits"))
        )

    @staticmethod
    def _newest(windows_df: DataFrame) -> DataFrame:
        """Return the latest totals per window. Running totals never decrease, so the maximum is the latest."""
        max_metrics = (F.max(name).alias(name) for name in _METRIC_COLUMNS)
        return windows_df.groupBy("month", "window_start", "window_end").agg(
            *max_metrics
        )
