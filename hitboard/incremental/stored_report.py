"""A persisted daily report, updated incrementally with new and late-arriving log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hitboard.analytics.report import DEFAULT_N, REPORT_SCHEMA, top_report
from hitboard.sinks.landing import LineStore
from hitboard.sinks.versioned import VersionedTable


class StoredReport:
    """Entry and report tables partitioned by day. ``origin`` is the schema of each line's lineage columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = DEFAULT_N,
        origin: str = "line_id bigint",
    ):
        self.n = n
        self.lines = LineStore(spark, f"{folder}/lines", origin)
        self.report = VersionedTable(
            spark, f"{folder}/report", f"{REPORT_SCHEMA}, delivery_id string", ["day"]
        )

    def add_delivery(self, lines: DataFrame, delivery_id: str) -> None:
        """Append the lines and recompute rankings for the affected days; other partitions are not read or written.

        Also processes any delivery that an earlier run stored but did not rank.
        """
        self.lines.append(lines, delivery_id)
        processed_ids = set(self.report.change_ids())
        for change_id in self.lines.table.change_ids():
            if change_id not in processed_ids:
                days = self.lines.table.partition_values("day", change_id)
                report_df = top_report(self.lines.entries(days), self.n).withColumn(
                    "delivery_id", lit(change_id)
                )
                self.report.overwrite(report_df, change_id, day=days)

    def read(self) -> DataFrame:
        """Return the report, including the ``delivery_id`` that last refreshed each row's day."""
        return self.report.read()
