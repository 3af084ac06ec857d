"""Plans for daily top-N rankings by alternative measures and finer-grained groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitboard.analytics import breakdowns
from hitboard.operators.parsing import parse_entries
from hitboard.plans import sql
from hitboard.plans.inputs import read_raw_lines, read_stored_entries


def top_visitors_by_bytes(
    spark: SparkSession, data_dir: str, *, column: str = "visitor", n: int = 10
) -> DataFrame:
    """Return the top ten visitors per day by bytes sent, along with their rank by hits."""
    return breakdowns.top_by_bytes(read_stored_entries(spark, data_dir), column, n)


TOP_VISITORS_BY_BYTES_SQL = f"""
    SELECT day, visitor, bytes_total, rank() OVER (PARTITION BY day ORDER BY bytes_total DESC)::int AS bytes_rank,
           hits, rank() OVER (PARTITION BY day ORDER BY hits DESC)::int AS hits_rank
    FROM (SELECT day, visitor, {sql.BYTES_TOTAL}, count(*) AS hits FROM log_entries
          WHERE day IS NOT NULL AND visitor IS NOT NULL GROUP BY day, visitor)
    QUALIFY bytes_rank <= 10"""


def top_urls_by_unique_visitors(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top ten URLs per day by unique visitors."""
    return breakdowns.top_by_unique_visitors(read_stored_entries(spark, data_dir), n)


TOP_URLS_BY_AUDIENCE_SQL = """
    SELECT day, url, count(DISTINCT visitor) AS visitors, count(*) AS hits,
           rank() OVER (PARTITION BY day ORDER BY count(DISTINCT visitor) DESC)::int AS daily_rank
    FROM log_entries WHERE day IS NOT NULL AND url IS NOT NULL AND visitor IS NOT NULL
    GROUP BY day, url QUALIFY daily_rank <= 10"""


def top_visitors_of_top_urls(
    spark: SparkSession, data_dir: str, *, urls: int = 5, visitors: int = 3
) -> DataFrame:
    """Return the top three visitors by hits for each of the day's top five URLs."""
    return breakdowns.top_visitors_per_top_url(
        read_stored_entries(spark, data_dir), urls, visitors
    )


VISITORS_OF_TOP_URLS_SQL = f"""
    WITH hits AS (SELECT * FROM log_entries WHERE day IS NOT NULL AND url IS NOT NULL AND visitor IS NOT NULL)
    SELECT day, url, count AS url_count, daily_rank AS url_rank, visitor, visitor_count, visitor_rank,
           visitor_count / count AS share
    FROM ({sql.daily_ranking_sql('hits', 'url')})
    JOIN (SELECT day, url, visitor, count(*) AS visitor_count,
                 rank() OVER (PARTITION BY day, url ORDER BY count(*) DESC)::int AS visitor_rank
          FROM hits GROUP BY day, url, visitor) USING (day, url)
    WHERE daily_rank <= 5 AND visitor_rank <= 3"""


def traffic_concentration(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Compute the daily traffic share of the top ten URLs and visitors, and the size of the long tail."""
    return breakdowns.concentration(
        read_stored_entries(spark, data_dir), ("url", "visitor"), n
    )


CONCENTRATION_SQL = f"""
    WITH items AS (
        SELECT * FROM (SELECT day, unnest(['url', 'visitor']) AS side, unnest([url, visitor]) AS item FROM log_entries)
        WHERE day IS NOT NULL AND item IS NOT NULL),
    running AS (
        SELECT *, row_number() OVER busiest AS place, sum(count) OVER busiest AS covered,
               sum(count) OVER (PARTITION BY day, side) AS total
        FROM ({sql.daily_ranking_sql('items', 'item', 'day, side')})
        WINDOW busiest AS (PARTITION BY day, side ORDER BY count DESC, item))
    SELECT day, side, sum(count)::bigint AS hits, count(*) AS distinct_values,
           count(*) FILTER (count = 1) AS single_hit_values,
           sum(count) FILTER (daily_rank <= 10) / sum(count) AS top_share,
           min(place) FILTER (5 * covered >= 4 * total) AS values_for_80
    FROM running GROUP BY day, side"""


def top_urls_by_utc_day(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top ten URLs per UTC day, for logs from servers in multiple time zones."""
    return breakdowns.top_by_utc_day(read_raw_lines(spark, data_dir), n)


TOP_URLS_BY_UTC_DAY_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT utc_day, url, count(*) AS count, count(*) FILTER (day <> utc_day) AS shifted_count,
           rank() OVER (PARTITION BY utc_day ORDER BY count(*) DESC)::int AS daily_rank
    FROM (SELECT *, strftime(logged_at - to_minutes(offset_minutes), '%Y%m%d') AS utc_day FROM entries)
    GROUP BY utc_day, url QUALIFY daily_rank <= 10"""


def top_urls_by_server(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the top five URLs per server and day, along with their site-wide rank."""
    return breakdowns.top_by_server(parse_entries(read_raw_lines(spark, data_dir)), n)


TOP_URLS_BY_SERVER_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT server_name, day, url, one.count, one.daily_rank AS server_rank,
           site.count AS site_count, site.daily_rank AS site_rank
    FROM ({sql.daily_ranking_sql('entries', 'url', 'server_name, day')}) one
    JOIN ({sql.daily_ranking_sql('entries', 'url')}) site USING (day, url)
    WHERE one.daily_rank <= 5"""
