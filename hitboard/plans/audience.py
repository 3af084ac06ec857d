"""Plans for traffic sources, visitor identity and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitboard.analytics import attribution, audience, privacy
from hitboard.functions.clock import HOUR
from hitboard.functions.log_line import AGENT_RULES
from hitboard.plans import sql
from hitboard.plans.inputs import SITE_HOST, read_raw_lines, read_stored_entries
from hitboard.sinks.replacing import replace_table
from hitboard.sources.tables import read_table
from hitboard.workspace import new_folder


def top_referrers_per_day(
    spark: SparkSession,
    data_dir: str,
    *,
    own_hosts: tuple[str, ...] = (SITE_HOST,),
    n: int = 10,
) -> DataFrame:
    """Return the top ten external referrers per day by request count."""
    return audience.top_referrers(read_raw_lines(spark, data_dir), own_hosts, n)


TOP_REFERRERS_SQL = f"""
    WITH {sql.PARSED_LINES},
    referred AS (
        SELECT day, {sql.REFERRER_HOST} AS referrer_host FROM entries WHERE referrer_host NOT IN ('', '{SITE_HOST}'))
    SELECT * FROM ({sql.daily_ranking_sql('referred', 'referrer_host')}) WHERE daily_rank <= 10"""


def download_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    downloads_under: str = "/files/",
    look_back: dt.timedelta = 168 * HOUR,
    own_hosts: tuple[str, ...] = (SITE_HOST,),
) -> DataFrame:
    """Count downloads per external referrer using last-touch attribution."""
    return attribution.attribute_downloads(
        read_raw_lines(spark, data_dir), own_hosts, downloads_under, look_back
    )


CREDITED_DOWNLOADS_SQL = f"""
    WITH {sql.PARSED_LINES},
    hits AS (SELECT *, logged_at - to_minutes(offset_minutes) AS utc, {sql.REFERRER_HOST} AS host FROM entries),
    arrived AS (SELECT * FROM hits WHERE host NOT IN ('', '{SITE_HOST}'))
    SELECT host AS referrer_host, count(comer) AS arrivals, count(DISTINCT comer) AS visitors,
           count(taker) AS downloads, count(DISTINCT taker) AS downloaders,
           downloaders / nullif(visitors, 0) AS conversion
    FROM (SELECT host, visitor AS comer, NULL AS taker FROM arrived
          UNION ALL
          SELECT (SELECT last(a.host ORDER BY a.utc, a.line_id) FROM arrived a
                  WHERE a.visitor = d.visitor AND a.utc BETWEEN d.utc - INTERVAL 168 HOUR AND d.utc), NULL, visitor
          FROM hits d WHERE request = 'GET' AND status_code = 200 AND starts_with(url, '/files/'))
    GROUP BY host"""


def top_user_agents(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top ten browsers and bots per day by request count, ignoring versions."""
    return audience.top_agents(read_raw_lines(spark, data_dir), n)


TOP_AGENTS_SQL = f"""
    WITH {sql.PARSED_LINES},
    sent AS (
        SELECT day, visitor, split_part(split_part(trailer[3:], '" "', 2), '"', 1) AS text
        FROM entries WHERE starts_with(trailer, ' "'))
    SELECT day, agent, count(*) AS count, count(DISTINCT visitor) AS visitors,
           rank() OVER (PARTITION BY day ORDER BY count(*) DESC)::int AS daily_rank
    FROM (SELECT *, coalesce({", ".join(f"nullif(regexp_extract(text, '{rule}', 1), '')" for rule in AGENT_RULES)})
                    AS agent
          FROM sent)
    WHERE agent <> '-' GROUP BY day, agent QUALIFY daily_rank <= 10"""


def top_visitor_domains(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the ten most active organizations per day, identified by visitor hostname domain."""
    return audience.top_domains(read_stored_entries(spark, data_dir), n)


TOP_DOMAINS_SQL = rf"""
    SELECT day, regexp_extract(host, '([^.]*\.)?[^.]*$') AS domain, count(*) AS count, count(DISTINCT host) AS hosts,
           rank() OVER (PARTITION BY day ORDER BY count(*) DESC)::int AS daily_rank
    FROM (SELECT day, regexp_replace(translate(visitor, {sql.TO_LOWER}), '\.$', '') AS host FROM log_entries)
    WHERE day IS NOT NULL AND NOT contains(host, ':') AND NOT regexp_full_match(host, '[0-9.]*')
    GROUP BY day, domain QUALIFY daily_rank <= 10"""


def top_networks_per_day(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the ten most active networks per day, matching IPv4 visitors to address ranges."""
    return audience.top_networks(
        read_stored_entries(spark, data_dir),
        read_table(spark, data_dir, "network_blocks"),
        n,
    )


TOP_NETWORKS_SQL = r"""
    WITH split AS MATERIALIZED (
        SELECT day, string_split(visitor, '.')::bigint[] AS o FROM log_entries
        WHERE day IS NOT NULL AND regexp_full_match(visitor, '[0-9]{1,3}(\.[0-9]{1,3}){3}')),
    hits AS (SELECT day, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS address FROM split WHERE list_max(o) < 256),
    placed AS (
        SELECT address, coalesce(network_name, '(unknown)') AS network_name
        FROM (SELECT DISTINCT address FROM hits)
        LEFT JOIN network_blocks ON address BETWEEN first_address AND last_address
        QUALIFY row_number() OVER (PARTITION BY address ORDER BY last_address::hugeint - first_address, block_id) = 1)
    SELECT day, network_name, count(*) AS count, count(DISTINCT address) AS addresses,
           rank() OVER (PARTITION BY day ORDER BY count(*) DESC)::int AS daily_rank
    FROM hits JOIN placed USING (address) GROUP BY day, network_name QUALIFY daily_rank <= 10"""


def new_and_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily unique visitors and hits, split by new and returning visitors."""
    return audience.count_new_and_returning_visitors(
        read_stored_entries(spark, data_dir)
    )


NEW_AND_RETURNING_SQL = f"""
    SELECT log_date, count(DISTINCT visitor) FILTER (is_new) AS new_visitors,
           count(DISTINCT visitor) FILTER (NOT is_new) AS returning_visitors,
           count(*) FILTER (is_new) AS new_hits, count(*) FILTER (NOT is_new) AS returning_hits
    FROM (SELECT *, log_date = min(log_date) OVER (PARTITION BY visitor) AS is_new FROM {sql.dated_entries_sql('visitor')})
    GROUP BY log_date"""


def weekly_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping visitors by the week they were first seen."""
    return audience.weekly_retention(read_stored_entries(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
    WITH weeks AS (
        SELECT DISTINCT visitor, date_trunc('week', log_date)::date AS week FROM {sql.dated_entries_sql('visitor')}),
    cohorts AS (
        SELECT visitor, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM weeks GROUP BY visitor)
    SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_later, count(*) AS active_visitors, cohort_size,
           count(*) / cohort_size AS retention
    FROM weeks JOIN cohorts USING (visitor) GROUP BY cohort_week, weeks_later, cohort_size"""


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that share authenticated users so that each identity is ranked once."""
    return audience.resolve_identities(read_stored_entries(spark, data_dir))


IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT visitor, auth_user FROM log_entries WHERE visitor IS NOT NULL AND auth_user NOT IN ('-', '')),
    connected AS (
        SELECT visitor, visitor AS other FROM links
        UNION
        SELECT c.visitor, b.visitor
        FROM connected c JOIN links a ON a.visitor = c.other JOIN links b USING (auth_user)),
    members AS (SELECT visitor, min(other) AS group_id FROM connected GROUP BY visitor),
    totals AS (
        SELECT group_id, count(DISTINCT visitor) AS group_size, count(*) AS group_hits,
               rank() OVER (ORDER BY count(*) DESC)::int AS group_rank
        FROM members JOIN log_entries USING (visitor) GROUP BY group_id)
    SELECT visitor, totals.* FROM members JOIN totals USING (group_id)"""


def export_masked_entries(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Export entries without hosts, accounts and query strings, so that they can be shared more widely."""
    return replace_table(
        privacy.mask_entries(read_stored_entries(spark, data_dir)),
        folder or new_folder(spark, "masked"),
    )


MASKED_ENTRIES_SQL = rf"""
    SELECT day, logged_at,
           CASE WHEN regexp_full_match(visitor, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}')
                     AND list_max(try_cast(string_split(visitor, '.') AS int[])) < 256
                THEN regexp_replace(visitor, '\.[0-9]+$', '')
                WHEN regexp_full_match(host, '([0-9a-f]{{1,4}}:){{2}}[0-9a-f:.]*:[0-9a-f.]+')
                THEN regexp_extract(host, '^[^:]*:[^:]*')
                WHEN regexp_full_match(host, '[^.\s:/]+(\.[^.\s:/]+){{2,}}\.?') AND regexp_matches(host, '[^0-9.]')
                THEN regexp_extract(regexp_replace(host, '\.$', ''), '([^.]*\.)?[^.]*$') END AS network,
           coalesce(auth_user NOT IN ('-', ''), false) AS signed_in, request, {sql.PATH} AS path,
           status_code, bytes_sent
    FROM (SELECT *, translate(visitor, {sql.TO_LOWER}) AS host FROM log_entries)"""
