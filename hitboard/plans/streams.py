"""Plans that replay historical data through the streaming jobs in batches, restarting after each batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitboard.functions.clock import HOUR
from hitboard.operators.sessions import MAX_PAUSE
from hitboard.plans import sql
from hitboard.plans.inputs import read_stored_entries
from hitboard.sources.tables import read_table
from hitboard.streaming.error_rates import ErrorRates
from hitboard.streaming.job import StreamJob
from hitboard.streaming.landing import FileLanding
from hitboard.streaming.replay import arrival_order, replay_rows, replay_uploads
from hitboard.streaming.reports import DailyTopUrlPublisher, LiveReport
from hitboard.streaming.visitors import (
    LiveSessions,
    DeduplicatedLineCounts,
    VisitorTotals,
)
from hitboard.workspace import new_folder


def stream_land_log_files(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Ingest log files as they arrive in a watched directory and summarize the stored lines."""
    job = FileLanding(spark, folder or new_folder(spark, "file-landing"))
    replay_uploads(job, read_table(spark, data_dir, "log_files"))
    return job.result()


def stream_daily_top_report(
    spark: SparkSession, data_dir: str, *, n: int = 5, folder: str | None = None
) -> DataFrame:
    """Incrementally update the top-N URL and visitor report from a stream of raw lines."""
    job = LiveReport(spark, folder or new_folder(spark, "live-report"), n)
    _stream_raw_lines(job, data_dir)
    return job.result()


def stream_counts_without_resends(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count daily hits per visitor, deduplicating lines from an at-least-once feed."""
    job = DeduplicatedLineCounts(
        spark, folder or new_folder(spark, "unique-line-counts")
    )
    _stream_raw_lines(job, data_dir)
    return job.result()


COUNTS_WITHOUT_RESENDS_SQL = f"""
    WITH {sql.PARSED_LINES} SELECT day, visitor, count(DISTINCT line_id) AS count FROM entries GROUP BY day, visitor"""


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 5,
    grace: dt.timedelta = 12 * HOUR,
    folder: str | None = None,
) -> DataFrame:
    """Publish each day's final top ``n`` URLs after the grace period, tracking late-arriving lines separately."""
    job = DailyTopUrlPublisher(
        spark, folder or new_folder(spark, "day-close"), n, grace
    )
    _stream_raw_lines(job, data_dir)
    job.close_all()
    return job.result()


CLOSED_DAYS_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT day, url, count, rank() OVER (PARTITION BY day ORDER BY count DESC)::int AS daily_rank, late_count
    FROM (SELECT day, url, count(*) FILTER (received_at < logged_at::date + INTERVAL 36 HOUR) AS count,
                 count(*) FILTER (received_at >= logged_at::date + INTERVAL 36 HOUR) AS late_count
          FROM entries GROUP BY day, url)
    WHERE count > 0 QUALIFY daily_rank <= 5"""


def stream_sliding_error_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    folder: str | None = None,
) -> DataFrame:
    """Compute 404 and 5xx error rates over sliding windows (by default, one hour sliding every 15 minutes)."""
    job = ErrorRates(spark, folder or new_folder(spark, "error-rates"), length, slide)
    _stream_entries(job, data_dir, "logged_at", "status_code")
    return job.result()


SLIDING_ERROR_RATES_SQL = """
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS hits,
           count(*) FILTER (status_code = 404) AS not_found,
           count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_errors,
           (not_found + server_errors) / hits AS error_share
    FROM (SELECT status_code,
                 time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
          FROM log_entries WHERE logged_at IS NOT NULL)
    GROUP BY window_start"""


def stream_visitor_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_pause: dt.timedelta = MAX_PAUSE,
    folder: str | None = None,
) -> DataFrame:
    """Sessionize a stream of entries, merging sessions when a late-arriving entry connects them."""
    job = LiveSessions(spark, folder or new_folder(spark, "live-sessions"), max_pause)
    _stream_entries(job, data_dir, "visitor", "logged_at")
    return job.result()


SESSION_SPANS_SQL = f"""
    SELECT visitor, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS hits
    FROM {sql.sessionize_sql('log_entries')} GROUP BY visitor, session_number"""


def stream_visitor_totals(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert running aggregates for each visitor from a stream of raw lines."""
    job = VisitorTotals(spark, folder or new_folder(spark, "visitor-totals"))
    _stream_raw_lines(job, data_dir)
    return job.result()


VISITOR_TOTALS_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT visitor, count(*) AS hits, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT day)::int AS active_days, last(url ORDER BY logged_at, line_id) AS last_url
    FROM entries GROUP BY visitor"""


def _stream_raw_lines(job: StreamJob, data_dir: str) -> None:
    lines = read_table(job.spark, data_dir, "access_lines").select(
        "line_id", "received_at", "value"
    )
    replay_rows(job, lines, arrival_order())


def _stream_entries(job: StreamJob, data_dir: str, *columns: str) -> None:
    replay_rows(
        job,
        read_stored_entries(job.spark, data_dir).select("entry_id", *columns),
        col("entry_id"),
    )
