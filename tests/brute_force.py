"""Pure-Python reference implementations for computing expected results, written for clarity over speed."""

import calendar
import datetime as dt
import gzip
import re
from collections import Counter, defaultdict
from itertools import pairwise, product
from typing import NamedTuple

# Patterns for a log line and the prefix of its timestamp field.
_LINE = re.compile(
    r'(\S+) (\S+) (\S+) \[([\w:/]+)\s([+-]\d{4})\] "(GET|HEAD|POST)\s(.+?)\s?(?:HTTP/[01|]\.[0-2])?" (\d{3}) (\S+)',
    re.ASCII | re.DOTALL,
)
_TIME = re.compile(
    r"(\d{1,6})/([A-Za-z]+)/(\d{1,4}):(\d{1,6}):(\d{1,6}):(\d{1,6})", re.ASCII
)
_MONTHS = {
    names[number].lower(): number
    for names in (calendar.month_name, calendar.month_abbr)
    for number in range(1, 13)
}


class ParsedLine(NamedTuple):
    reason: str | None
    visitor: str | None = None
    client_identity: str | None = None
    auth_user: str | None = None
    date_time_str: str | None = None
    day: str | None = None
    request: str | None = None
    url: str | None = None
    status_code: int | None = None
    bytes_sent: int | None = None
    logged_at: dt.datetime | None = None
    offset_minutes: int | None = None
    trailer: str | None = None


def parse(text):
    if not (line_match := _LINE.match(text or "")):
        return ParsedLine("no_match")
    visitor, identity, user, date_time_str, utc_offset, method, url, status, size = (
        line_match.groups()
    )
    time_match = _TIME.match(date_time_str)
    if not time_match or time_match[2].lower() not in _MONTHS:
        return ParsedLine("bad_timestamp")
    size = "0" if size == "-" else size
    if not re.fullmatch(r"[+-]?[0-9]+", size) or not -(2**63) <= int(size) < 2**63:
        return ParsedLine("bad_bytes")
    if visitor == "Empty":
        return ParsedLine("reserved_visitor")
    day, year, hours, minutes, seconds = map(int, time_match.group(1, 3, 4, 5, 6))
    logged_at = dt.datetime(year, _MONTHS[time_match[2].lower()], 1)
    logged_at += dt.timedelta(
        days=day - 1, hours=hours, minutes=minutes, seconds=seconds
    )
    day_key = f"{logged_at.year:04}{logged_at.month:02}{logged_at.day:02}"
    offset_minutes = int(utc_offset[0] + "1") * (
        int(utc_offset[1:3]) * 60 + int(utc_offset[3:])
    )
    fields = (
        visitor,
        identity,
        user,
        date_time_str,
        day_key,
        method,
        url,
        int(status),
        int(size),
    )
    return ParsedLine(
        None, *fields, logged_at, offset_minutes, text[line_match.end() :]
    )


def file_lines(uploads):
    """Return ``(file_name, line)`` for every line in the given ``log_files`` rows."""
    lines = []
    for upload in uploads:
        name, content = upload["file_name"], upload["content"]
        content = gzip.decompress(content) if name.endswith(".gz") else content
        lines += [
            (name, raw.decode(errors="replace"))
            for raw in content.removeprefix(b"\xef\xbb\xbf").splitlines()
        ]
    return lines


def ranking(pairs):
    """Rank ``(group, value)`` pairs by frequency within each group, returning ``(group, value, count, rank)``."""
    counts_by_group = defaultdict(Counter)
    for group, value in pairs:
        counts_by_group[group][value] += 1
    return [
        (group, value, count, 1 + sum(other > count for other in counts.values()))
        for group, counts in counts_by_group.items()
        for value, count in counts.items()
    ]


def report(lines, n):
    """Build the daily top-N report from raw lines, pairing URLs and visitors by rank."""
    entries = [entry for entry in map(parse, lines) if entry.reason is None]
    items_by_day_rank = defaultdict(lambda: ([], []))
    for side, field in enumerate(("url", "visitor")):
        for day, value, count, rank in ranking(
            (entry.day, getattr(entry, field)) for entry in entries
        ):
            items_by_day_rank[day, rank][side].append((value, count))
    return [
        (day, rank, *url, *visitor)
        for (day, rank), (urls, visitors) in sorted(items_by_day_rank.items())
        for url, visitor in product(
            sorted(urls) or [(None, None)], sorted(visitors) or [(None, None)]
        )
        if rank <= n
    ]


def is_page(url):
    return url is not None and url.endswith(("/", ".html"))


def page_views(entries):
    return [
        entry
        for entry in entries
        if entry["visitor"] is not None
        and entry["logged_at"] is not None
        and entry["status_code"] in (200, 304)
        and is_page(entry["url"])
    ]


def transitions(entries):
    """Return ``(from_url, to_url, logged_at)`` for every page transition."""
    views = sorted(
        page_views(entries),
        key=lambda view: (view["visitor"], view["logged_at"], view["entry_id"]),
    )
    return [
        (previous["url"], current["url"], current["logged_at"])
        for previous, current in pairwise(views)
        if previous["visitor"] == current["visitor"]
        and previous["url"] != current["url"]
        and current["logged_at"] - previous["logged_at"] <= dt.timedelta(minutes=30)
    ]
