"""Streaming jobs that maintain per-visitor tables: daily hits, sessions and running totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from hitboard.functions.clock import day_key, explode_date_range
from hitboard.functions.traffic import all_not_null
from hitboard.operators.parsing import parse_entries
from hitboard.operators.ranking import add_counts, count_within
from hitboard.operators.sessions import (
    MAX_PAUSE,
    merge_spans,
    number_sessions,
    build_slot_spans,
)
from hitboard.streaming.job import StreamJob
from hitboard.workspace import materialize, get_table_size, repartition_small_scan

_LONG_SESSION_THRESHOLD = dt.timedelta(hours=12)
_LONG_SESSION_PARTITION = "long"


class DeduplicatedLineCounts(StreamJob):
    """Counts hits per day and visitor from an at-least-once stream of ``line_id``, ``received_at`` and ``value``.

    Redelivered rows are exact duplicates, so seen IDs are partitioned by original arrival date, and
    each batch is deduplicated only against the dates it contains, however old they are.
    Each batch appends partial counts, which are summed on read or during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = self.table(
            "seen", "line_id bigint, received_on string", "received_on"
        )
        self.counts = self.table(
            "counts", "day string, visitor string, count bigint", "day", add_counts
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        lines_df = batch_df.select(
            "line_id", day_key(col("received_at")).alias("received_on"), "value"
        )
        arrival_dates = _folders(lines_df, col("received_on"))
        new_lines_df = materialize(
            parse_entries(repartition_small_scan(lines_df))
            .select("line_id", "received_on", "day", "visitor")
            .distinct()
            .join(self.seen.read(received_on=arrival_dates), "line_id", "left_anti")
        )
        # Commit the IDs last, so a batch retried before that commit still treats the same lines as new.
        self.counts.append(count_within(new_lines_df, "visitor"), batch_id)
        self.seen.append(new_lines_df, batch_id)

    def result(self) -> DataFrame:
        return add_counts(self.counts.read())


class LiveSessions(StreamJob):
    """Incrementally sessionizes a stream of ``visitor`` and ``logged_at`` that may arrive out of order.

    Sessions are partitioned by end date in the ``folder`` column, with a separate partition for the few
    very long ones. Each batch therefore reads only the dates near its events, however late they arrive,
    and rewrites only the partitions where a session is added or removed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_pause: dt.timedelta = MAX_PAUSE
    ):
        super().__init__(spark, folder)
        self.max_pause = max_pause
        self.sessions = self.table(
            "sessions",
            "visitor string, session_start timestamp_ntz, session_end timestamp_ntz, hits bigint, folder string",
            partition_by="folder",
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        spans_df = materialize(
            build_slot_spans(
                batch_df.filter(all_not_null("visitor", "logged_at")),
                max_pause=self.max_pause,
            )
        )
        all_spans_df = spans_df.unionByName(
            self._within_reach(spans_df), allowMissingColumns=True
        )
        old_keys = collect_list(
            when(all_not_null("folder"), struct("folder", "session_start"))
        ).alias("replaces")
        is_long = col("session_end") - col("session_start") > lit(
            _LONG_SESSION_THRESHOLD
        )
        partition_key = when(is_long, _LONG_SESSION_PARTITION).otherwise(
            day_key(col("session_end"))
        )
        merged_df = merge_spans(number_sessions(all_spans_df, self.max_pause), old_keys)
        updates_df = materialize(merged_df.withColumn("folder", partition_key))

        stale_df = updates_df.select("visitor", inline("replaces"))
        partitions = _folders(
            updates_df.select("folder").union(stale_df.select("folder")), col("folder")
        )
        unchanged_df = self.sessions.read(folder=partitions).join(
            stale_df, ["visitor", "session_start"], "left_anti"
        )
        self.sessions.overwrite(
            unchanged_df.unionByName(updates_df.select(*unchanged_df.columns)),
            batch_id,
            folder=partitions,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("folder")

    def _within_reach(self, spans_df: DataFrame) -> DataFrame:
        """Return the stored sessions that the new spans might extend or merge."""
        earliest = col("session_start") - self.max_pause
        latest = col("session_end") + self.max_pause
        end_dates_df = spans_df.select(
            explode_date_range(earliest, latest + _LONG_SESSION_THRESHOLD).alias("date")
        )
        bounds_df = spans_df.groupBy("visitor").agg(
            F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
        )
        return (
            self.sessions.read(
                folder={
                    _LONG_SESSION_PARTITION,
                    *_folders(end_dates_df, day_key(col("date"))),
                }
            )
            .join(bounds_df, "visitor")
            .filter("session_end >= earliest AND session_start <= latest")
        )


class VisitorTotals(StreamJob):
    """Upserts one profile per visitor from a stream of ``line_id`` and ``value``.

    Profiles store each visitor's active days and latest request, so they can be merged in any order.
    A batch's visitors are scattered across the table, so rewriting it for each small batch would cause
    heavy write amplification. Small batches are instead upserted into a ``recent`` tier, which is merged
    into the ``settled`` tier once it reaches ``merge_at`` times the settled row count.
    """

    def __init__(self, spark: SparkSession, folder: str, merge_at: float = 0.1):
        super().__init__(spark, folder)
        self.merge_at = merge_at
        self.profiles = self.table(
            "profiles",
            "visitor string, hits bigint, days array<string>,"
            " latest struct<logged_at: timestamp_ntz, line_id: bigint, url: string>, tier string",
            partition_by="tier",
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        updates_df = (
            parse_entries(
                repartition_small_scan(batch_df.select("line_id", "value")), "logged_at"
            )
            .groupBy("visitor")
            .agg(
                count("*").alias("hits"),
                collect_set("day").alias("days"),
                F.max(struct("logged_at", "line_id", "url")).alias("latest"),
            )
        )
        recent_df, settled_df = (
            self.profiles.read(tier=[tier]).drop("tier")
            for tier in ("recent", "settled")
        )
        recent_df = materialize(self._combine(recent_df.unionByName(updates_df)))
        if get_table_size(recent_df).rows < self.merge_at * settled_df.count():
            self.profiles.overwrite(
                recent_df.withColumn("tier", lit("recent")), batch_id, tier=["recent"]
            )
        else:
            merged_df = self._combine(settled_df.unionByName(recent_df))
            self.profiles.overwrite(
                merged_df.withColumn("tier", lit("settled")), batch_id
            )

    def result(self) -> DataFrame:
        return self._combine(self.profiles.read()).selectExpr(
            "visitor",
            "hits",
            "array_min(days) AS first_day",
            "array_max(days) AS last_day",
            "size(days) AS active_days",
            "latest.url AS last_url",
        )

    @staticmethod
    def _combine(profiles_df: DataFrame) -> DataFrame:
        """Merge profiles into one row per visitor. The input has at most two rows per visitor."""
        return profiles_df.groupBy("visitor").agg(
            F.sum("hits").alias("hits"),
            array_distinct(flatten(collect_list("days"))).alias("days"),
            F.max("latest").alias("latest"),
        )


def _folders(df: DataFrame, partition_key: Column) -> set[str]:
    """Collect the distinct partition values to the driver; there is roughly one per date."""
    return set(df.agg(collect_set(partition_key)).first()[0])
