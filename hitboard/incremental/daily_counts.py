"""Persisted daily URL counts, so rankings don't need to rescan historical logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from hitboard.functions.traffic import all_not_null
from hitboard.operators.ranking import count_within
from hitboard.sinks.versioned import VersionedTable
from hitboard.workspace import materialize

# ``added`` is the increment to ``count`` from the batch that last rewrote the row's day partition.
_SCHEMA = "day string, url string, count bigint, added bigint, delivery_id string, day_folder string"


class DailyCounts:
    """Hit counts per day and URL. A batch rewrites only the day partitions it has entries for."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, ["day_folder"])

    def merge(self, entries: DataFrame, delivery_id: str) -> None:
        """Upsert a batch's hit counts, adding to existing rows. Do nothing if ``delivery_id`` was already merged."""
        if self.table.has(delivery_id):
            return
        day, count = col("day"), col("count")
        delivery_id_column = lit(delivery_id).alias("delivery_id")
        # A malformed day, such as an empty string, wouldn't round-trip as a partition value.
        partition_column = (
            when(day.rlike(r"^\d{8}\z"), day).otherwise("other").alias("day_folder")
        )
        hit_counts = count_within(entries.filter(all_not_null("day", "url")), "url")
        updates = materialize(
            hit_counts.select(
                "*", count.alias("added"), delivery_id_column, partition_column
            )
        )

        def sum_counts(df: DataFrame) -> DataFrame:
            added = F.sum(
                when(col("delivery_id") == delivery_id, count).otherwise(0)
            ).alias("added")
            return df.groupBy("day_folder", "day", "url").agg(
                F.sum(count).alias("count"), added, delivery_id_column
            )

        self.table.merge(updates, delivery_id, sum_counts)

    def read(self) -> DataFrame:
        """Return ``day``, ``url``, ``count`` and ``previous_count`` (before the latest batch; null for new rows)."""
        is_latest_batch = col("delivery_id").isin(self.table.change_ids()[-1:])
        previous_count = nullif(
            col("count") - when(is_latest_batch, col("added")).otherwise(0), lit(0)
        )
        return self.table.read().select(
            "day", "url", "count", previous_count.alias("previous_count")
        )
