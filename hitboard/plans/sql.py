"""SQL fragments shared by the DuckDB queries that accompany the plans."""

from __future__ import annotations

from hitboard.functions.log_line import MONTHS, SHORT_MONTHS

# Log line regex with a capture group per field. RE2's \s does not match vertical tabs, so use the POSIX class.
_LINE = (
    (
        r"^(\S+) (\S+) (\S+) \[([\w:/]+)\s([+-])(\d\d)(\d\d)\] "
        r'"(GET|HEAD|POST)\s((?s:.)+?)\s?(?:HTTP/[01|]\.[0-2])?" (\d{3}) (\S+)((?s:.)*)'
    )
    .replace(r"\s", "[[:space:]]")
    .replace(r"\S", "[^[:space:]]")
)
_TIME = (
    r"(?i)^(\d{1,6})/("
    + "|".join(MONTHS + SHORT_MONTHS)
    + r")/(\d{1,4}):(\d{1,6}):(\d{1,6}):(\d{1,6})"
)

# CTEs: ``checked`` has every access_lines row with its rejection reason; ``entries`` has the valid, parsed rows.
PARSED_LINES = f"""
    matched AS (
        SELECT *, regexp_extract(value, '{_LINE}', ['visitor', 'ident', 'account', 'stamp', 'sign', 'hh', 'mm',
                                                    'method', 'url', 'status', 'bytes', 'trailer']) AS f
        FROM access_lines),
    timed AS (SELECT *, regexp_extract(f.stamp, '{_TIME}', ['d', 'mon', 'y', 'h', 'm', 's']) AS t FROM matched),
    checked AS MATERIALIZED (
        SELECT *, CASE
            WHEN coalesce(f.visitor, '') = '' THEN 'no_match'
            WHEN t.d = '' THEN 'bad_timestamp'
            WHEN f.bytes <> '-' AND NOT (regexp_full_match(f.bytes, '[+-]?[0-9]+')
                                         AND try_cast(f.bytes AS bigint) IS NOT NULL) THEN 'bad_bytes'
            WHEN f.visitor = 'Empty' THEN 'reserved_visitor' END AS reason
        FROM timed),
    entries AS MATERIALIZED (
        SELECT line_id, server_name, received_at, f.visitor AS visitor, f.ident AS client_identity,
               f.account AS auth_user, f.stamp AS date_time_str, f.method AS request, f.url AS url,
               f.status::int AS status_code, coalesce(try_cast(nullif(f.bytes, '-') AS bigint), 0) AS bytes_sent,
               f.trailer AS trailer, (f.hh::int * 60 + f.mm::int) * if(f.sign = '-', -1, 1) AS offset_minutes,
               make_date(t.y::int, list_position({[name.lower() for name in SHORT_MONTHS]}, lower(t.mon[:3])), 1)
                   + to_days(t.d::int - 1) + to_hours(t.h::int) + to_minutes(t.m::int) + to_seconds(t.s::int)
                   AS logged_at,
               strftime(logged_at, '%Y%m%d') AS day
        FROM checked WHERE reason IS NULL)"""

PAGE_VIEWS = """
    page_views AS (
        SELECT * FROM log_entries
        WHERE visitor IS NOT NULL AND logged_at IS NOT NULL AND status_code IN (200, 304)
          AND (ends_with(url, '/') OR ends_with(url, '.html')))"""

TRANSITIONS = f"""{PAGE_VIEWS},
    transitions AS (
        SELECT lag(url) OVER visit AS from_url, url AS to_url, logged_at FROM page_views
        WINDOW visit AS (PARTITION BY visitor ORDER BY logged_at, entry_id)
        QUALIFY from_url <> to_url AND logged_at <= lag(logged_at) OVER visit + INTERVAL 30 MINUTE)"""

PATH = "regexp_replace(url, '(?s)([?#]| HTTP/).*', '')"
TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
REFERRER_HOST = (
    f"""translate(regexp_extract(trailer, '^ "https?://([^/:?#" ]*)', 1), {TO_LOWER})"""
)
BYTES_TOTAL = "sum(greatest(coalesce(bytes_sent, 0), 0))::decimal(38, 0) AS bytes_total"


def daily_ranking_sql(source: str, column: str, day_column: str = "day") -> str:
    """Build a query that ranks all values of ``column`` by row count within each day."""
    return f"""
        SELECT {day_column}, {column}, count(*) AS count,
               rank() OVER (PARTITION BY {day_column} ORDER BY count(*) DESC)::int AS daily_rank
        FROM {source} GROUP BY {day_column}, {column}"""


def paired_report_sql(
    source: str, n: int | None, left: str = "url", right: str = "visitor"
) -> str:
    """Build a query that full outer joins two daily rankings, then applies the optional top-N filter."""
    return f"""
        SELECT day, daily_rank, l.{left}, l.count AS {left}_count, r.{right}, r.count AS {right}_count
        FROM ({daily_ranking_sql(source, left)}) l FULL JOIN ({daily_ranking_sql(source, right)}) r USING (day, daily_rank)
        {"" if n is None else f"WHERE daily_rank <= {n}"}"""


def dated_entries_sql(column: str) -> str:
    """Build a subquery that selects entries with non-null ``logged_at`` and ``column`` and adds ``log_date``."""
    return f"""(
        SELECT *, logged_at::date AS log_date FROM log_entries WHERE logged_at IS NOT NULL AND {column} IS NOT NULL)"""


def sessionize_sql(source: str) -> str:
    """Build a subquery that selects rows with non-null ``visitor`` and ``logged_at`` and adds ``session_number``."""
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY logged_at, entry_id)::int AS session_number
        FROM (SELECT *, if(logged_at <= lag(logged_at) OVER (PARTITION BY visitor ORDER BY logged_at, entry_id)
                                        + INTERVAL 30 MINUTE, 0, 1) AS opens
              FROM {source} WHERE visitor IS NOT NULL AND logged_at IS NOT NULL))"""
