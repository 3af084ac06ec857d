"""Plans for monitoring site health and log quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitboard.analytics import health
from hitboard.functions.clock import HOUR, MINUTE
from hitboard.functions.traffic import NOT_FOUND
from hitboard.plans import sql
from hitboard.plans.inputs import (
    read_raw_lines,
    read_stored_entries,
    stage_uploaded_files,
)
from hitboard.sources.log_files import read_lines
from hitboard.sources.tables import read_table


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, visitors, bytes and status classes per day to accompany the daily report."""
    return health.traffic_summary(read_stored_entries(spark, data_dir))


TRAFFIC_SUMMARY_SQL = f"""
    SELECT day, count(*) AS hits, count(DISTINCT visitor) AS visitors, count(DISTINCT url) AS urls,
           {sql.BYTES_TOTAL}, count(*) FILTER (bytes_sent = 0) AS zero_byte_hits,
           count(*) FILTER (status_code BETWEEN 200 AND 299) AS hits_2xx,
           count(*) FILTER (status_code BETWEEN 300 AND 399) AS hits_3xx,
           count(*) FILTER (status_code BETWEEN 400 AND 499) AS hits_4xx,
           count(*) FILTER (status_code BETWEEN 500 AND 599) AS hits_5xx,
           count(*) FILTER (status_code IS NULL OR status_code NOT BETWEEN 200 AND 599) AS hits_other
    FROM log_entries GROUP BY day"""


def line_quality_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, duplicate deliveries and rejects by reason for each server and arrival date."""
    return health.line_quality(read_raw_lines(spark, data_dir))


LINE_QUALITY_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT server_name, received_at::date AS received_date, count(*) AS line_count,
           count(*) - count(DISTINCT line_id) AS resent_count,
           count(*) FILTER (reason = 'no_match') AS no_match,
           count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
           count(*) FILTER (reason = 'bad_bytes') AS bad_bytes,
           count(*) FILTER (reason = 'reserved_visitor') AS reserved_visitor,
           count(reason) / count(*) AS reject_share
    FROM checked GROUP BY server_name, received_date"""


def not_found_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = 5,
    factor: int = 3,
    prior_days: int = 7,
) -> DataFrame:
    """Detect daily 404 spikes per URL: at least ``min_count`` hits and over ``factor`` times the trailing average."""
    return health.detect_status_spikes(
        read_stored_entries(spark, data_dir), NOT_FOUND, min_count, factor, prior_days
    )


NOT_FOUND_SPIKES_SQL = f"""
    WITH daily AS (
        SELECT log_date, url, count(*) AS count, count(DISTINCT visitor) AS visitors
        FROM {sql.dated_entries_sql('url')} WHERE status_code = 404 GROUP BY log_date, url)
    SELECT log_date, url, count, prior_count, visitors,
           rank() OVER (PARTITION BY log_date ORDER BY count DESC)::int AS spike_rank
    FROM (SELECT *, (SELECT coalesce(sum(p.count), 0)::bigint FROM daily p
                     WHERE p.url = d.url AND p.log_date BETWEEN d.log_date - 7 AND d.log_date - 1) AS prior_count
          FROM daily d)
    WHERE count >= 5 AND 7 * count > 3 * prior_count"""


def server_error_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    slot_length: dt.timedelta = 15 * MINUTE,
    min_errors: int = 3,
    min_share: float = 0.1,
) -> DataFrame:
    """Detect periods of elevated 5xx rates, with the affected visitor count and the URL with the most errors."""
    return health.detect_error_incidents(
        read_stored_entries(spark, data_dir), slot_length, min_errors, min_share
    )


ERROR_INCIDENTS_SQL = """
    WITH timed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, logged_at) AS slot, status_code BETWEEN 500 AND 599 AS is_error
        FROM log_entries WHERE logged_at IS NOT NULL),
    failing AS (
        SELECT slot, slot - to_minutes(15 * row_number() OVER (ORDER BY slot)) AS incident FROM timed GROUP BY slot
        HAVING count(*) FILTER (is_error) >= 3 AND 10 * count(*) FILTER (is_error) >= count(*))
    SELECT min(slot) AS incident_start, max(slot) + INTERVAL 15 MINUTE AS incident_end, count(*) AS hits,
           count(*) FILTER (is_error) AS errors, count(DISTINCT visitor) FILTER (is_error) AS affected_visitors,
           first(url ORDER BY url_errors DESC, url) FILTER (is_error AND url IS NOT NULL) AS worst_url
    FROM (SELECT *, count(*) FILTER (is_error) OVER (PARTITION BY incident, url) AS url_errors
          FROM timed JOIN failing USING (slot))
    GROUP BY incident"""


def logging_gaps(
    spark: SparkSession, data_dir: str, *, longer_than: dt.timedelta = 10 * MINUTE
) -> DataFrame:
    """Find gaps between requests that exceed ``longer_than``. These outages leave a day's ranking incomplete."""
    return health.find_traffic_gaps(read_stored_entries(spark, data_dir), longer_than)


LOGGING_GAPS_SQL = """
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM (SELECT lag(logged_at) OVER (ORDER BY logged_at) AS gap_start, logged_at AS gap_end
          FROM log_entries WHERE logged_at IS NOT NULL)
    WHERE gap_end > gap_start + INTERVAL 600 SECOND"""


def feed_gaps_by_server(
    spark: SparkSession, data_dir: str, *, longer_than: dt.timedelta = 6 * HOUR
) -> DataFrame:
    """Find per-server feed gaps that exceed ``longer_than``, which traffic from other servers would mask."""
    return health.find_feed_gaps(
        read_table(spark, data_dir, "access_lines"), longer_than
    )


FEED_GAPS_SQL = """
    SELECT server_name, gap_start, coalesce(next_line, feed_end) AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds, next_line IS NULL AS is_open
    FROM (SELECT server_name, received_at AS gap_start, max(received_at) OVER () AS feed_end,
                 lead(received_at) OVER (PARTITION BY server_name ORDER BY received_at) AS next_line
          FROM access_lines)
    WHERE server_name IS NOT NULL AND gap_end > gap_start + INTERVAL 6 HOUR"""


def arrival_delays_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each server's lines by arrival delay, to help choose a late-data cutoff and detect clock skew."""
    return health.arrival_delays(read_raw_lines(spark, data_dir))


ARRIVAL_DELAYS_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT server_name, count(*) AS line_count, count(*) FILTER (minutes < 0) AS early,
           count(*) FILTER (minutes >= 0 AND minutes < 1) AS within_minute,
           count(*) FILTER (minutes >= 1 AND minutes < 60) AS within_hour,
           count(*) FILTER (minutes >= 60 AND minutes < 720) AS within_12_hours,
           count(*) FILTER (minutes >= 720 AND minutes < 2880) AS within_2_days,
           count(*) FILTER (minutes >= 2880) AS later
    FROM (SELECT server_name, (epoch_us(received_at) - epoch_us(logged_at)) / 60000000 + offset_minutes AS minutes
          FROM entries)
    GROUP BY server_name"""


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate another file's lines under a new name and would be double-counted in the report."""
    return health.find_duplicate_files(
        read_lines(spark, stage_uploaded_files(spark, data_dir))
    )
