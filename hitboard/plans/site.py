"""Plans for breaking down traffic by site structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitboard.analytics import caching, site
from hitboard.plans import sql
from hitboard.plans.inputs import SITE_HOST, read_raw_lines, read_stored_entries
from hitboard.sources.tables import read_table


def top_paths_normalized(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Return the top ``n`` paths per day after URL normalization."""
    return site.top_paths(read_stored_entries(spark, data_dir), n)


TOP_PATHS_SQL = rf"""
    SELECT day, path, count(*) AS count, count(DISTINCT url) AS spellings,
           rank() OVER (PARTITION BY day ORDER BY count(*) DESC)::int AS daily_rank
    FROM (SELECT day, url,
                 translate(trim({sql.PATH}, ' '), {sql.TO_LOWER}) AS plain,
                 regexp_replace(regexp_replace(plain, '/+', '/', 'g'), '/index\.html$', '') AS bare,
                 coalesce(nullif(regexp_replace(bare, '/$', ''), ''), '/') AS path
          FROM log_entries WHERE day IS NOT NULL AND url IS NOT NULL)
    GROUP BY day, path QUALIFY daily_rank <= 20"""


def top_search_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    parameter: str = "q",
    n: int = 20,
    min_visitors: int = 1,
) -> DataFrame:
    """Return the top ``n`` site search terms per week, ranked by visitor count."""
    return site.top_searches(
        read_stored_entries(spark, data_dir), parameter, n, min_visitors
    )


def cache_hit_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    capacities: tuple[int, ...] = (10, 100, 1_000, 10_000),
) -> DataFrame:
    """Simulate an LRU cache of URLs at each capacity and return the requests and bytes it would serve per date."""
    return caching.simulate_lru_cache(read_stored_entries(spark, data_dir), capacities)


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hits, distinct visitors and bytes at each level of the site's directory tree."""
    return site.roll_up_directories(read_stored_entries(spark, data_dir))


DIRECTORY_ROLLUP_SQL = f"""
    SELECT array_to_string(parts[:depth + 1], '/') || '/' AS directory, depth::int AS depth, count(*) AS hits,
           count(DISTINCT visitor) AS visitors, {sql.BYTES_TOTAL}
    FROM (SELECT *, unnest(range(len(parts) - 1)) AS depth
          FROM (SELECT *, string_split({sql.PATH}, '/') AS parts FROM log_entries WHERE starts_with(url, '/')))
    GROUP BY ALL"""


def rank_sections_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank site sections per day, attributing each hit through a point-in-time join to the site catalog."""
    return site.rank_sections(
        read_stored_entries(spark, data_dir),
        read_table(spark, data_dir, "site_catalog"),
    )


SECTION_RANKING_SQL = f"""
    SELECT log_date, section_name, count(*) AS count, count(DISTINCT url) AS urls,
           rank() OVER (PARTITION BY log_date ORDER BY count(*) DESC)::int AS daily_rank
    FROM (SELECT e.log_date, e.url,
                 CASE WHEN c.url IS NULL THEN '(unlisted)' WHEN NOT c.is_live THEN '(withdrawn)'
                      ELSE coalesce(c.section_name, '(none)') END AS section_name
          FROM {sql.dated_entries_sql('url')} e LEFT JOIN site_catalog c ON c.url = e.url AND c.valid_from <= e.logged_at
          QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY valid_from DESC, revision_id DESC) = 1)
    GROUP BY log_date, section_name"""


def unrequested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live catalog URLs that received no requests."""
    return site.find_unrequested_urls(
        read_stored_entries(spark, data_dir),
        read_table(spark, data_dir, "site_catalog"),
    )


UNREQUESTED_PAGES_SQL = """
    SELECT url, section_name, valid_from
    FROM (SELECT * FROM site_catalog
          QUALIFY row_number() OVER (PARTITION BY url ORDER BY valid_from DESC, revision_id DESC) = 1) c
    WHERE is_live AND NOT EXISTS (SELECT 1 FROM log_entries e WHERE e.url = c.url)"""


def rank_urls_after_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank URLs across the entire log, attributing hits on redirected URLs to their final targets."""
    return site.rank_resolved_urls(
        read_stored_entries(spark, data_dir),
        read_table(spark, data_dir, "url_redirects"),
    )


RANKING_AFTER_REDIRECTS_SQL = """
    WITH RECURSIVE rules AS (
        SELECT old_url, arg_max(new_url, rule_id) AS new_url FROM url_redirects
        WHERE new_url IS NOT NULL GROUP BY old_url),
    walks AS (
        SELECT old_url AS url, new_url AS reached, [old_url] AS passed FROM rules
        UNION ALL
        SELECT url, new_url, list_append(passed, reached) FROM walks JOIN rules ON old_url = reached
        WHERE NOT list_contains(passed, reached))
    SELECT coalesce(reached, url) AS final_url, count(*) AS hits, count(reached) AS redirected_hits,
           coalesce(max(len(passed)), 0)::int AS max_hops, rank() OVER (ORDER BY count(*) DESC)::int AS overall_rank
    FROM log_entries LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT old_url FROM rules)) USING (url)
    WHERE url IS NOT NULL GROUP BY final_url"""


def broken_link_sources(
    spark: SparkSession, data_dir: str, *, own_hosts: tuple[str, ...] = (SITE_HOST,)
) -> DataFrame:
    """Find internal and external referrers that link to URLs returning 404."""
    return site.find_broken_links(read_raw_lines(spark, data_dir), own_hosts)


BROKEN_LINKS_SQL = f"""
    WITH {sql.PARSED_LINES}
    SELECT url, referring_page, is_internal, count(*) AS hits, count(DISTINCT visitor) AS visitors,
           min(day) AS first_day, max(day) AS last_day,
           rank() OVER (ORDER BY count(DISTINCT visitor) DESC)::int AS link_rank
    FROM (SELECT *, regexp_extract(trailer, '(?s)^ "(https?://.+?)(?:[?#]|" "|"?$)', 1) AS referring_page,
                 {sql.REFERRER_HOST} = '{SITE_HOST}' AS is_internal
          FROM entries WHERE status_code = 404)
    WHERE referring_page <> '' GROUP BY url, referring_page, is_internal"""
