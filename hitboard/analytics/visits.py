"""Session analytics: sessionization, landing and exit pages, concurrency, funnels and request bursts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
)

from hitboard.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    explode_date_range,
    start_of_day,
    minute_of_day,
    time_bucket_index,
)
from hitboard.functions.traffic import is_page_view, all_not_null
from hitboard.operators.joins import lookup_join
from hitboard.operators.ranking import with_rank
from hitboard.operators.sessions import (
    MAX_PAUSE,
    merge_spans,
    merged_span_aggregates,
    number_sessions,
    session_slot,
    build_slot_spans,
    span_aggregates,
)
from hitboard.workspace import materialize

_WINDOWS_PER_BURST_BUCKET = 10


def sessions(
    entries: DataFrame, session_timeout: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Return one row per session with its start, end, hit count, distinct URL count and first and last URL."""
    return _build_sessions(
        _preaggregate_requests(
            entries.filter(all_not_null("visitor", "logged_at")), session_timeout
        ),
        session_timeout,
    )


def landings_and_exits(
    entries: DataFrame, session_timeout: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Compute views, landings, exits, bounces and bounce rate per page, ranked by landings."""
    request_stats = _preaggregate_requests(
        entries.filter(is_page_view()), session_timeout
    )
    landing_exit_events = _build_sessions(request_stats, session_timeout).selectExpr(
        "stack(2, first_url, 1, 0, int(hits = 1), last_url, 0, 1, 0) AS (url, landings, exits, bounces)"
    )
    page_stats = (
        landing_exit_events.unionByName(
            request_stats.selectExpr("url", "hits AS views"), allowMissingColumns=True
        )
        .groupBy("url")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("views", "landings", "exits", "bounces")
            )
        )
        .withColumn("bounce_rate", try_divide("bounces", "landings"))
    )
    return with_rank(page_stats, [], "landings", "landing_rank")


def request_bursts(
    entries: DataFrame, n: int = 100, window_duration: dt.timedelta = MINUTE
) -> DataFrame:
    """Return the visitors with the most requests in any sliding window of ``window_duration``.

    Requests are counted per timestamp and sorted only within time buckets a few windows wide. A row
    whose window extends into the next bucket is replicated there, so no single task has to process
    a visitor's entire history.
    """
    window_micros = window_duration // MICROSECOND
    bucket_micros = window_micros * _WINDOWS_PER_BURST_BUCKET
    source_bucket = expr(f"tick div {bucket_micros}")
    bucket_window = Window.partitionBy("visitor", "slot").orderBy("tick")
    running_count = F.sum("count").over(bucket_window)
    expired_count = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    peaks = (
        entries.filter(all_not_null("visitor", "logged_at"))
        .groupBy("visitor", "logged_at")
        .count()
        .withColumn("tick", time_bucket_index(col("logged_at"), MICROSECOND))
        .withColumn(
            "slot",
            explode(
                sequence(
                    source_bucket, expr(f"(tick + {window_micros}) div {bucket_micros}")
                )
            ),
        )
        .withColumn("load", running_count - coalesce(expired_count, lit(0)))
        .filter(col("slot") == source_bucket)
        .groupBy("visitor")
        .agg(
            F.max("load").alias("peak_hits"),
            max_by("logged_at", struct("load", -col("tick"))).alias("peak_at"),
            F.sum("count").alias("hits"),
        )
    )
    # Avoid sorting the visitors: the ranking is global and may have a very large tie at the cutoff.
    return with_rank(peaks, [], "peak_hits", "burst_rank").filter(
        col("burst_rank") <= n
    )


def peak_concurrency(
    entries: DataFrame, session_timeout: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Return each date's active session count (``visits``), peak per-minute concurrency and first peak minute.

    Sessions are split at midnight and converted to +1/-1 deltas aggregated per minute, so each
    date's running total covers at most 1,441 rows.
    """
    spans = build_slot_spans(
        entries.filter(all_not_null("visitor", "logged_at")), max_pause=session_timeout
    )
    day_start = start_of_day(col("log_date"))
    first_minute = minute_of_day(greatest("session_start", day_start))
    last_minute = minute_of_day(least("session_end", day_start + (24 * HOUR - MINUTE)))
    deltas = (
        merge_spans(number_sessions(spans, session_timeout))
        .withColumn(
            "log_date", explode_date_range(col("session_start"), col("session_end"))
        )
        .select("log_date", first_minute.alias("first"), last_minute.alias("last"))
        .selectExpr("log_date", "stack(2, first, 1, last + 1, -1) AS (minute, change)")
        .groupBy("log_date", "minute")
        .agg(F.sum("change").alias("change"), expr("count_if(change > 0) AS begun"))
    )
    peak_minute = expr("max_by(minute, struct(under_way, -minute))")
    return (
        deltas.withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy("log_date").orderBy("minute")),
        )
        .groupBy("log_date")
        .agg(
            F.sum("begun").alias("visits"),
            F.max("under_way").alias("peak_visits"),
            (day_start + peak_minute * lit(MINUTE)).alias("peak_at"),
        )
    )


def funnel(
    entries: DataFrame, steps: Sequence[str], session_timeout: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Return the session count (``visits``) and conversion rate per funnel step, by date of the first step.

    Each step is a ``LIKE`` pattern on the URL. Steps must occur in order, but other requests may
    come in between. Each step uses one aggregation to find the earliest match after the previous
    step, so a session's requests are never sorted or collected.
    """
    if not steps:
        raise ValueError("a funnel needs at least one step")
    session_keys = ["visitor", "session_number"]
    requests = entries.filter(all_not_null("visitor", "logged_at"))
    session_lookup = number_sessions(
        build_slot_spans(requests, max_pause=session_timeout), session_timeout
    ).select(*session_keys, "slot")
    step_conditions = [col("url").like(step) for step in steps]
    funnel_events = requests.filter(
        array_contains(array(*step_conditions), True)
    ).select(
        "visitor",
        session_slot(session_timeout),
        "url",
        struct("logged_at", "entry_id").alias("at"),
    )
    funnel_events = materialize(
        lookup_join(funnel_events, materialize(session_lookup), ["visitor", "slot"])
    )

    reached_at = F.min("at").alias("reached_at")
    step_sessions = materialize(
        funnel_events.filter(step_conditions[0])
        .groupBy(*session_keys)
        .agg(reached_at, F.min("at").alias("entered_at"))
    )
    completed_steps = step_sessions.withColumn("taken", lit(1))
    for step_number, condition in enumerate(step_conditions[1:], start=2):
        step_events = lookup_join(
            funnel_events.filter(condition), step_sessions, session_keys
        ).filter("at > reached_at")
        step_sessions = materialize(
            step_events.groupBy(*session_keys, "entered_at").agg(reached_at)
        )
        completed_steps = completed_steps.unionByName(
            step_sessions.withColumn("taken", lit(step_number))
        )

    step_counts = (
        struct(lit(step_number), lit(step), count_if(col("taken") == step_number))
        for step_number, step in enumerate(steps, start=1)
    )
    return (
        completed_steps.groupBy(
            col("entered_at.logged_at").cast("date").alias("log_date")
        )
        .agg(
            expr("count_if(taken = 1) AS entered"), array(*step_counts).alias("tallies")
        )
        .select(
            "log_date",
            "entered",
            inline("tallies").alias("step_number", "step", "visits"),
        )
        .selectExpr(
            "log_date",
            "step_number",
            "step",
            "visits",
            "visits / entered AS conversion",
        )
    )


def _preaggregate_requests(
    requests: DataFrame, session_timeout: dt.timedelta
) -> DataFrame:
    """Scan the log once and materialize one row per ``visitor``, ``slot`` and ``url``.

    Each request's timestamp and ID are packed into one numeric ordering key. Unlike a struct, it
    fits in a hash aggregation buffer, which avoids sorting the requests.
    """
    timestamp_micros = time_bucket_index(col("logged_at"), MICROSECOND).cast(
        "decimal(18)"
    )
    return materialize(
        requests.withColumn("turn", timestamp_micros * Decimal(2**64) + col("entry_id"))
        .groupBy("visitor", session_slot(session_timeout), "url")
        .agg(
            *span_aggregates(),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
        )
    )


def _build_sessions(
    request_stats: DataFrame, session_timeout: dt.timedelta
) -> DataFrame:
    spans = number_sessions(
        request_stats.groupBy("visitor", "slot").agg(*merged_span_aggregates()),
        session_timeout,
    )
    session_url_stats = (
        lookup_join(
            request_stats,
            materialize(spans.select("visitor", "slot", "session_number")),
            ["visitor", "slot"],
        )
        .groupBy("visitor", "session_number", "url")
        .agg(
            *merged_span_aggregates(),
            F.min("first_turn").alias("first_turn"),
            F.max("last_turn").alias("last_turn"),
        )
    )
    return merge_spans(
        session_url_stats,
        count("url").alias("urls"),
        min_by("url", "first_turn").alias("first_url"),
        max_by("url", "last_turn").alias("last_url"),
    )
