"""Sessionize each visitor's requests.

Time slots are as long as the inactivity timeout (``max_pause``), so requests in the same slot always
share a session. They are pre-aggregated map-side into one span per visitor and slot, and only the
spans are sorted: by default at most 48 a day per visitor, even for the busiest proxy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from hitboard.functions.clock import time_bucket_index

MAX_PAUSE = dt.timedelta(minutes=30)


def session_slot(max_pause: dt.timedelta = MAX_PAUSE) -> Column:
    """Return an entry's time bucket index, aliased as ``slot``."""
    return time_bucket_index(col("logged_at"), max_pause).alias("slot")


def span_aggregates() -> list[Column]:
    """Return the ``session_start``, ``session_end`` and ``hits`` aggregates for a group of entries."""
    return [
        expr("min(logged_at) AS session_start"),
        expr("max(logged_at) AS session_end"),
        expr("count(*) hits"),
    ]


def merged_span_aggregates() -> list[Column]:
    """Return the ``session_start``, ``session_end`` and ``hits`` aggregates for a group of spans."""
    agg_funcs = {"session_start": F.min, "session_end": F.max, "hits": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def build_slot_spans(
    entries: DataFrame, max_pause: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Aggregate entries into one span per ``visitor`` and ``slot``."""
    return entries.groupBy("visitor", session_slot(max_pause)).agg(*span_aggregates())


def number_sessions(spans: DataFrame, max_pause: dt.timedelta = MAX_PAUSE) -> DataFrame:
    """Add a 1-based ``session_number`` per visitor. Spans may be adjacent or overlapping."""
    visitor_window = Window.partitionBy("visitor").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("session_start") - max_previous_end > lit(max_pause), lit(True)
    )
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn(
            "session_number", count_if("_opens").over(visitor_window).cast("int")
        )
        .drop("_opens")
    )


def merge_spans(numbered_spans: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Merge spans into one row per ``visitor`` and ``session_number``, adding any ``extra_aggregates``."""
    return numbered_spans.groupBy("visitor", "session_number").agg(
        *merged_span_aggregates(), *extra_aggregates
    )
