"""Daily top-N reports from a stream of raw lines, either updated continuously or finalized at a cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from hitboard.analytics.report import DEFAULT_N, REPORT_COLUMNS, REPORT_SCHEMA
from hitboard.functions.clock import day_key, start_of_day
from hitboard.operators.joins import broadcast_if_small
from hitboard.operators.pairing import pair_sides
from hitboard.operators.parsing import parse_entries
from hitboard.operators.ranking import (
    COUNT,
    DAY,
    ITEM,
    SIDE,
    add_counts,
    filter_top_ranked,
)
from hitboard.report_job import split_counts_and_rejects, aggregate_lines
from hitboard.streaming.job import StreamJob
from hitboard.workspace import materialize, repartition_small_scan


class LiveReport(StreamJob):
    """Incrementally updates the paired daily report from a stream of ``line_id`` and ``value``.

    Each batch appends partial counts, which are summed during compaction. Counts never decrease, so
    only a day's previous top-N items and the items in the batch need to be ranked.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int = DEFAULT_N):
        super().__init__(spark, folder)
        self.n = n
        self.rejects = self.table(
            "rejects",
            "line_id bigint, value string, reason string, copies bigint",
            "reason",
        )
        self.counts = self.table(
            "counts",
            "day string, side string, item string, count bigint",
            "day",
            add_counts,
        )
        self.report = self.table("report", REPORT_SCHEMA, "day")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        counts_df, rejects_df = split_counts_and_rejects(
            aggregate_lines(repartition_small_scan(batch_df.select("line_id", "value")))
        )
        self.rejects.append(rejects_df, batch_id)
        self.counts.append(counts_df, batch_id)
        days = self.counts.partition_values("day", batch_id)
        if days & self.report.partition_values("day"):
            previous_top_df = self.report.read(day=days).unpivot(
                DAY, list(REPORT_COLUMNS), SIDE, ITEM
            )
            candidates_df = broadcast_if_small(
                materialize(previous_top_df.unionByName(counts_df.drop(COUNT)))
            )
            counts_df = add_counts(
                self.counts.read(day=days).join(
                    candidates_df, [DAY, SIDE, ITEM], "left_semi"
                )
            )
        top_items_df = materialize(filter_top_ranked(counts_df, [DAY, SIDE], self.n))
        self.report.overwrite(
            pair_sides(top_items_df, *REPORT_COLUMNS), batch_id, day=days
        )

    def result(self) -> DataFrame:
        return self.report.read()


class DailyTopUrlPublisher(StreamJob):
    """Publishes each day's top URLs once, from a stream of ``line_id``, ``received_at`` and ``value``.

    A day's cutoff is its end plus the ``grace`` period. Stream time is the latest ``received_at`` seen, so
    the result doesn't depend on when the job runs. Lines received at or after the cutoff go to the
    ``late`` table, as do out-of-order lines delivered after their day was published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = 5,
        grace: dt.timedelta = dt.timedelta(hours=12),
    ):
        super().__init__(spark, folder)
        self.n = n
        self.grace = grace
        self.counts = self.table(
            "counts", "day string, url string, count bigint", "day"
        )
        self.published = self.table(
            "published", "day string, url string, count bigint, daily_rank int", "day"
        )
        self.late = self.table(
            "late",
            "line_id bigint, received_at timestamp_ntz, value string, day string, url string, copies bigint",
            partition_by="day",
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        lines_df = batch_df.select("line_id", "received_at", "value")
        line_struct = struct(*lines_df.columns).alias("line")
        # A single aggregation counts on-time lines and preserves the full records of late ones.
        counts_df = materialize(
            parse_entries(
                repartition_small_scan(lines_df).select(line_struct, "value"),
                "logged_at",
            )
            .groupBy("day", "url", when(self._is_late(), col("line")).alias("late"))
            .count()
        )
        late_df = counts_df.filter("late IS NOT NULL").select(
            "late.*", "day", "url", col("count").alias("copies")
        )
        self.late.append(late_df, batch_id)
        self.counts.append(counts_df.filter("late IS NULL"), batch_id)

        first_open_day = lines_df.agg(
            day_key(F.max("received_at") - self.grace)
        ).first()[0]
        if first_open_day is not None:
            self._publish({day for day in self._open_days() if day < first_open_day})

    def close_all(self) -> None:
        """Publish all remaining open days. Call this after the stream has ended."""
        self._publish(self._open_days())

    def result(self) -> DataFrame:
        """Return the published rankings with the number of late lines per day and URL."""
        late_counts_df = (
            self.late.read()
            .groupBy("day", "url")
            .agg(F.sum("copies").alias("late_count"))
        )
        return (
            self.published.read()
            .join(late_counts_df, ["day", "url"], "left")
            .fillna(0, ["late_count"])
        )

    def _is_late(self) -> Column:
        cutoff = start_of_day(col("logged_at").cast("date")) + (
            dt.timedelta(days=1) + self.grace
        )
        return (col("line.received_at") >= cutoff) | col("day").isin(
            self.published.partition_values("day")
        )

    def _open_days(self) -> set[str]:
        return self.counts.partition_values("day") - self.published.partition_values(
            "day"
        )

    def _publish(self, days: set[str]) -> None:
        if days:
            top_urls_df = filter_top_ranked(
                add_counts(self.counts.read(day=days)), ["day"], self.n
            )
            self.published.append(top_urls_df, f"close-{min(days)}")
