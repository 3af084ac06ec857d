"""As-of aggregation: event counts by the revision in effect at event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_contains, col, collect_set, last, lit, when

from hitboard.functions.clock import MINUTE, start_of_day, minute_of_day
from hitboard.operators.joins import lookup_join
from hitboard.workspace import materialize


def count_as_of(events: DataFrame, revisions: DataFrame, key: str) -> DataFrame:
    """Count ``events`` (``key``, ``moment``) as-of joined to ``revisions`` (``key``, ``moment``, ``revision``).

    Returns ``key``, ``date``, ``revision`` (null before the first revision) and ``count``. Rows are
    not unique on the first three columns. ``revisions`` must be unique on ``key`` and ``moment``.

    A key's events share one revision within any date, or failing that any minute, with no revision
    change, so they are pre-aggregated before the shuffle. The counts are then unioned with the revisions,
    which are forward-filled in time order, so no event is compared with more than one revision.
    """
    timestamp = col("moment")
    date = timestamp.cast("date").alias("date")
    minute = minute_of_day(timestamp)
    changes = materialize(
        revisions.groupBy(key, date).agg(collect_set(minute).alias("_changing_minutes"))
    )
    truncated_timestamp = (
        when(col("_changing_minutes").isNull(), start_of_day(col("date")))
        .when(
            ~array_contains("_changing_minutes", minute),
            start_of_day(col("date")) + minute * lit(MINUTE),
        )
        .otherwise(timestamp)
    )
    counts = (
        lookup_join(events.select(key, timestamp, date), changes, [key, "date"], "left")
        .groupBy(key, truncated_timestamp.alias("moment"))
        .count()
    )
    as_of_window = Window.partitionBy(key).orderBy(timestamp)
    return (
        counts.unionByName(revisions, allowMissingColumns=True)
        .select(
            key,
            date,
            last("revision", ignorenulls=True).over(as_of_window).alias("revision"),
            "count",
        )
        .filter(col("count").isNotNull())
    )
