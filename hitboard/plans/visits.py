"""Session and navigation path analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitboard.analytics import navigation, visits
from hitboard.functions.clock import MINUTE
from hitboard.operators.sessions import MAX_PAUSE
from hitboard.plans import sql
from hitboard.plans.inputs import read_stored_entries


def visitor_sessions(
    spark: SparkSession, data_dir: str, *, max_pause: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Sessionize each visitor's requests, splitting on gaps longer than ``max_pause`` (30 minutes by default)."""
    return visits.sessions(read_stored_entries(spark, data_dir), max_pause)


SESSIONS_SQL = f"""
    SELECT visitor, session_number, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS hits,
           count(DISTINCT url) AS urls, first(url ORDER BY logged_at, entry_id) AS first_url,
           last(url ORDER BY logged_at, entry_id) AS last_url
    FROM {sql.sessionize_sql('log_entries')} GROUP BY visitor, session_number"""


def landing_and_exit_pages(
    spark: SparkSession, data_dir: str, *, max_pause: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Rank pages by the number of sessions that start on them, with exit and bounce counts."""
    return visits.landings_and_exits(read_stored_entries(spark, data_dir), max_pause)


LANDINGS_AND_EXITS_SQL = f"""
    WITH {sql.PAGE_VIEWS}
    SELECT *, bounces / nullif(landings, 0) AS bounce_rate, rank() OVER (ORDER BY landings DESC)::int AS landing_rank
    FROM (SELECT url, count(*) AS views, count(*) FILTER (is_first) AS landings, count(*) FILTER (is_last) AS exits,
                 count(*) FILTER (is_first AND is_last) AS bounces
          FROM (SELECT url, lag(entry_id) OVER visit IS NULL AS is_first, lead(entry_id) OVER visit IS NULL AS is_last
                FROM {sql.sessionize_sql('page_views')}
                WINDOW visit AS (PARTITION BY visitor, session_number ORDER BY logged_at, entry_id))
          GROUP BY url)"""


def peak_concurrent_visits(
    spark: SparkSession, data_dir: str, *, max_pause: dt.timedelta = MAX_PAUSE
) -> DataFrame:
    """Return each date's peak number of concurrent sessions per minute, for capacity planning."""
    return visits.peak_concurrency(read_stored_entries(spark, data_dir), max_pause)


PEAK_CONCURRENCY_SQL = f"""
    WITH minutes AS (
        SELECT *, minute::date AS log_date, count(*) OVER (PARTITION BY minute) AS under_way
        FROM (SELECT visitor, session_number,
                     unnest(generate_series(date_trunc('minute', session_start), session_end, INTERVAL 1 MINUTE))
                         AS minute
              FROM ({SESSIONS_SQL})))
    SELECT log_date, count(DISTINCT (visitor, session_number)) AS visits, max(under_way) AS peak_visits,
           first(minute ORDER BY under_way DESC, minute) AS peak_at
    FROM minutes GROUP BY log_date"""


def visit_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: tuple[str, ...] = ("/", "/_%/", "%.html", "%.zip"),
) -> DataFrame:
    """Return session counts and conversion per funnel step (by default: home page, section, article, download)."""
    return visits.funnel(read_stored_entries(spark, data_dir), steps)


FUNNEL_SQL = f"""
    WITH visits AS (
        SELECT (min(logged_at) FILTER (url = '/'))::date AS log_date,
               string_agg(CASE WHEN url = '/' THEN 'h' WHEN url LIKE '/_%/' THEN 's' WHEN url LIKE '%.html' THEN 'a'
                               WHEN url LIKE '%.zip' THEN 'd' END, '' ORDER BY logged_at, entry_id) AS trail
        FROM {sql.sessionize_sql('log_entries')} GROUP BY visitor, session_number)
    SELECT log_date, step_number, step, count(*) FILTER (regexp_matches(trail, wanted)) AS visits,
           avg(regexp_matches(trail, wanted)::int) AS conversion
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_number, unnest(['/', '/_%/', '%.html', '%.zip']) AS step,
                 unnest(['h', 'h.*s', 'h.*s.*a', 'h.*s.*a.*d']) AS wanted
          FROM visits WHERE log_date IS NOT NULL)
    GROUP BY log_date, step_number, step"""


def visitor_request_bursts(
    spark: SparkSession, data_dir: str, *, n: int = 100, span: dt.timedelta = MINUTE
) -> DataFrame:
    """Return the top ``n`` visitors by peak request count in a sliding window of length ``span``."""
    return visits.request_bursts(read_stored_entries(spark, data_dir), n, span)


REQUEST_BURSTS_SQL = f"""
    SELECT visitor, max(recent) AS peak_hits, first(logged_at ORDER BY recent DESC, logged_at) AS peak_at,
           count(*) AS hits, rank() OVER (ORDER BY max(recent) DESC)::int AS burst_rank
    FROM (SELECT visitor, logged_at,
                 count(*) OVER (PARTITION BY visitor ORDER BY epoch_us(logged_at) RANGE 59999999 PRECEDING) AS recent
          FROM {sql.dated_entries_sql('visitor')})
    GROUP BY visitor QUALIFY burst_rank <= 100"""


def top_page_transitions(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent page-to-page transitions per day."""
    return navigation.top_transitions(read_stored_entries(spark, data_dir), n)


TOP_TRANSITIONS_SQL = f"""
    WITH {sql.TRANSITIONS}, dated AS (SELECT *, logged_at::date AS log_date FROM transitions)
    SELECT * FROM ({sql.daily_ranking_sql('dated', 'from_url, to_url', 'log_date')}) WHERE daily_rank <= 10"""


def co_visited_pages(
    spark: SparkSession, data_dir: str, *, n: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each page, return the ``n`` pages most often viewed by the same visitor on the same date."""
    return navigation.top_co_viewed_pages(
        read_stored_entries(spark, data_dir), n, min_shared
    )


CO_VISITED_PAGES_SQL = f"""
    WITH {sql.PAGE_VIEWS},
    baskets AS (
        SELECT *, count(*) OVER (PARTITION BY url) AS holding
        FROM (SELECT DISTINCT visitor, logged_at::date AS log_date, url FROM page_views))
    SELECT a.url, b.url AS other_url, count(*) AS shared_baskets, count(*) / a.holding AS confidence,
           rank() OVER (PARTITION BY a.url ORDER BY count(*) DESC)::int AS pair_rank
    FROM baskets a JOIN baskets b USING (visitor, log_date) WHERE a.url <> b.url
    GROUP BY a.url, b.url, a.holding HAVING count(*) >= 2 QUALIFY pair_rank <= 5"""


def page_importance(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph of observed page transitions."""
    return navigation.compute_page_rank(read_stored_entries(spark, data_dir), damping)


def click_depth_from_home(
    spark: SparkSession, data_dir: str, *, home: str = "/"
) -> DataFrame:
    """Return each page's click depth from the home page, based on observed page transitions."""
    return navigation.click_depth(read_stored_entries(spark, data_dir), home)
