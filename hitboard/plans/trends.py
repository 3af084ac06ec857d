"""Rankings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitboard.analytics import trends
from hitboard.plans import sql
from hitboard.plans.inputs import read_stored_entries


def top_urls_by_period(
    spark: SparkSession, data_dir: str, *, column: str = "url", n: int = 5
) -> DataFrame:
    """Return the top ``n`` URLs per hour, week and month, and for the entire log."""
    return trends.top_by_period(read_stored_entries(spark, data_dir), column, n)


TOP_URLS_BY_PERIOD_SQL = f"""
    SELECT period, period_start, url, count(*) AS count,
           rank() OVER (PARTITION BY period, period_start ORDER BY count(*) DESC)::int AS period_rank
    FROM (SELECT url, unnest(['hour', 'week', 'month', 'all']) AS period,
                 unnest([date_trunc('hour', logged_at), date_trunc('week', logged_at),
                         date_trunc('month', logged_at), NULL])::timestamp AS period_start
          FROM {sql.dated_entries_sql('url')})
    GROUP BY period, period_start, url QUALIFY period_rank <= 5"""


def rolling_week_top_urls(
    spark: SparkSession, data_dir: str, *, column: str = "url", n: int = 10
) -> DataFrame:
    """Return the top ``n`` URLs for each date over a rolling seven-day window."""
    return trends.rolling_week_top(read_stored_entries(spark, data_dir), column, n)


ROLLING_WEEK_TOP_URLS_SQL = f"""
    WITH hits AS {sql.dated_entries_sql('url')}
    SELECT d.log_date, url, count(*) AS week_count,
           rank() OVER (PARTITION BY d.log_date ORDER BY count(*) DESC)::int AS week_rank,
           count(*) FILTER (h.log_date = d.log_date) AS day_count
    FROM (SELECT DISTINCT log_date FROM hits) d JOIN hits h ON h.log_date BETWEEN d.log_date - 6 AND d.log_date
    GROUP BY d.log_date, url QUALIFY week_rank <= 10"""


def daily_rank_changes(
    spark: SparkSession, data_dir: str, *, column: str = "url", n: int = 20
) -> DataFrame:
    """Return day-over-day rank changes for the top ``n`` URLs, including those that entered or left the ranking."""
    return trends.top_rank_changes(read_stored_entries(spark, data_dir), column, n)


RANK_CHANGES_SQL = f"""
    WITH ranked AS ({sql.daily_ranking_sql(sql.dated_entries_sql('url'), 'url', 'log_date')})
    SELECT log_date, url, daily_rank, previous_rank,
           CASE WHEN previous_rank IS NULL OR previous_rank > 20 THEN 'entered'
                WHEN daily_rank IS NULL OR daily_rank > 20 THEN 'left'
                WHEN daily_rank < previous_rank THEN 'up'
                WHEN daily_rank > previous_rank THEN 'down' ELSE 'same' END AS movement
    FROM ranked
    FULL JOIN (SELECT log_date + 1 AS log_date, url, daily_rank AS previous_rank FROM ranked) USING (log_date, url)
    WHERE (daily_rank <= 20 OR previous_rank <= 20) AND log_date IN (SELECT log_date FROM ranked)"""


def top_visitor_streaks(
    spark: SparkSession, data_dir: str, *, column: str = "visitor", n: int = 10
) -> DataFrame:
    """Return each visitor's streaks of consecutive days in the daily top ``n``."""
    return trends.top_streaks(read_stored_entries(spark, data_dir), column, n)


VISITOR_STREAKS_SQL = f"""
    SELECT visitor, min(log_date) AS first_date, max(log_date) AS last_date, count(*)::int AS streak_days,
           min(daily_rank) AS best_rank, sum(count)::bigint AS hits
    FROM (SELECT *, log_date - row_number() OVER (PARTITION BY visitor ORDER BY log_date)::int AS run
          FROM ({sql.daily_ranking_sql(sql.dated_entries_sql('visitor'), 'visitor', 'log_date')}) WHERE daily_rank <= 10)
    GROUP BY visitor, run"""


def trending_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = "url",
    n: int = 10,
    min_surprise: float = 0.0,
) -> DataFrame:
    """Return each date's top ``n`` URLs by growth over their prior-week baseline, which raw hit counts miss."""
    return trends.top_trending(
        read_stored_entries(spark, data_dir), column, n, min_surprise=min_surprise
    )


TRENDING_URLS_SQL = f"""
    WITH daily AS (SELECT log_date, url, count(*) AS count FROM {sql.dated_entries_sql('url')} GROUP BY ALL),
    measured AS (
        SELECT *, (SELECT sum(if(p.url = d.url, p.count, 0))::double / sum(p.count) FROM daily p
                   WHERE p.log_date BETWEEN d.log_date - 7 AND d.log_date - 1)
                  * (SELECT sum(s.count)::double FROM daily s WHERE s.log_date = d.log_date) AS expected
        FROM daily d)
    SELECT *, rank() OVER (PARTITION BY log_date ORDER BY surprise DESC)::int AS trend_rank
    FROM (SELECT *, (count - expected) / sqrt(expected + 1) AS surprise FROM measured)
    WHERE surprise > 1e-9 QUALIFY trend_rank <= 10"""
