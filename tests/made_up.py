"""Test data generators. All hosts, accounts, URLs and malformed lines are synthetic."""

import datetime as dt
import gzip
import random

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")

ARROW_SCHEMAS = {
    name: pa.schema(columns)
    for name, columns in {
        "access_lines": {
            "line_id": _LONG,
            "server_name": _TEXT,
            "received_at": _TIME,
            "value": _TEXT,
        },
        "log_files": {
            "file_id": _LONG,
            "file_name": _TEXT,
            "received_at": _TIME,
            "content": pa.binary(),
        },
        "log_entries": {
            "entry_id": _LONG,
            **dict.fromkeys(
                (
                    "visitor",
                    "client_identity",
                    "auth_user",
                    "date_time_str",
                    "day",
                    "request",
                ),
                _TEXT,
            ),
            "url": _TEXT,
            "status_code": _INT,
            "bytes_sent": _LONG,
            "logged_at": _TIME,
        },
        "visitor_labels": {
            "visitor": _TEXT,
            "is_robot": pa.bool_(),
            "reviewed_on": pa.date32(),
        },
        "site_catalog": {
            "revision_id": _LONG,
            "url": _TEXT,
            "section_name": _TEXT,
            "is_live": pa.bool_(),
            "valid_from": _TIME,
        },
        "url_redirects": {"rule_id": _LONG, "old_url": _TEXT, "new_url": _TEXT},
        "network_blocks": {
            "block_id": _LONG,
            "first_address": _LONG,
            "last_address": _LONG,
            "network_name": _TEXT,
        },
        "report_settings": {
            "report_id": _LONG,
            "ranked_column": _TEXT,
            "top_n": _INT,
            "keep_statuses": pa.list_(_INT),
            "drop_statuses": pa.list_(_INT),
        },
        "events": {
            "event_id": _LONG,
            "ts": _TIME,
            "user_id": _LONG,
            "event_type": _TEXT,
        },
    }.items()
}

NOON = dt.datetime(2024, 2, 12, 12)
# This local time falls in the daylight saving gap of the test time zone, so it doesn't exist there.
DST_GAP_TIMESTAMP = dt.datetime(2024, 3, 10, 2, 30)
PROXY = "proxy.relay.example"

VISITORS = (
    "a.shop.example",
    "A.Shop.Example",
    "b.shop.example.",
    "c.dial.net.test",
    "localhost",
    "É.example",
    "empty",
    "10.0.0.1",
    "010.000.0.01",
    "10.0.0.200",
    "10.0.1.7",
    "192.0.2.1",
    "255.255.255.255",
    "0.0.0.0",
    "256.1.1.1",
    "1.2.3",
    "2001:DB8::1",
    "::1",
    ".",
    "..x",
    "\U0001f600.example",
    "\ufb01.example",
)
URLS = (
    "/index.html",
    "/a/",
    "/A/",
    "/a//index.html",
    "/a/b.html",
    "/a/b.html?q=/x/",
    "/a/b/c.html",
    "/a/b/d.html",
    "/b/",
    "/b/e.html",
    "/b/f.html#top",
    "/c/g.html",
    "/old",
    "/older",
    "/loop",
    "/into-loop",
    "//x",
    "relative/",
    "/caf\u00e9.html",
    "/cafe\u0301.html",
    '/say, "hi".png',
    "/back\\slash",
    " /padded/ ",
    "/x HTTP/2.0",
    "/\U0001f600.html",
    "/\ufb01.html",
    "/long/" + "x" * 3000 + ".html",
    "/deep" * 40 + "/",
    "/kit.zip",
)
STATUSES = (200, 200, 200, 200, 200, 304, 404, 404, 301, 500, 599, 600, 999, 100)
TRAILERS = (
    "",
    "",
    ' "-" "agent/1"',
    ' "http://www.velmoria.example/a/" "agent/1"',
    ' "https://Find.Example:8/?q=1" "x"',
    ' "http://other.test',
    ' "http://" "x"',
    ' "HTTP://loud.test/" "x"',
    '  "http://gap.test/"',
    '\t"http://tab.test/"',
    ' "http://other.test/say, "hi".html" "x"',
)


def make_log_line(
    visitor="host.example",
    url="/page.html",
    time="12/Feb/2024:12:00:00",
    zone="+0000",
    method="GET",
    protocol=" HTTP/1.1",
    status=200,
    size=100,
    trailer="",
):
    """Build a raw access log line."""
    return f'{visitor} - - [{time} {zone}] "{method} {url}{protocol}" {status} {size}{trailer}'


def entry(visitor="host.example", url="/page.html", logged_at=NOON, **others):
    """Build a parsed log entry without an ``entry_id``."""
    return {
        "visitor": visitor,
        "client_identity": "-",
        "auth_user": "-",
        "date_time_str": logged_at and format_log_timestamp(logged_at),
        "day": logged_at and logged_at.date().isoformat().replace("-", ""),
        "request": "GET",
        "url": url,
        "status_code": 200,
        "bytes_sent": 100,
        "logged_at": logged_at,
        **others,
    }


def format_log_timestamp(timestamp):
    """Format a timestamp as it appears in an access log."""
    return timestamp.strftime("%d/%b/%Y:%H:%M:%S")


MALFORMED_LINES = (
    "",
    "token",
    make_log_line()[:40],
    make_log_line() + make_log_line(),
    make_log_line(method="PUT"),
    make_log_line(time="12/Foo/2024:12:00:00"),
    make_log_line(size="many"),
    make_log_line(visitor="Empty"),
)
VALID_EDGE_CASE_LINES = (
    make_log_line(time="9/MARCH/24:1:2:3"),
    make_log_line(time="00/Mar/2024:23:59:60", size=2**63 - 1),
    make_log_line(time="30/Feb/2024:00:00:00", size=2**63 - 1),
    make_log_line(time="09/Mar/2024:26:30:00", size=-5, zone="-9999"),
    make_log_line(time="01/Jan/1500:00:00:00", protocol=""),
    make_log_line(url="/cut/off")[:56] + make_log_line(url="/glued/on"),
)


def write_tables(folder, **tables):
    """Write every table to Parquet from tuple or dict rows. Omitted tables are written empty."""
    for name, schema in ARROW_SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, ())
        ]
        if name == "log_entries":
            rows = [{"entry_id": entry_id, **row} for entry_id, row in enumerate(rows)]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def odd_tables():
    """Generate small tables with nulls, duplicates, ties and boundary values.

    The data is skewed: one visitor and one URL each account for about a third of the log rows.
    """
    rng = random.Random(7)
    return {
        "access_lines": _generate_edge_case_lines(rng),
        "log_files": _generate_edge_case_files(rng),
        "log_entries": _generate_edge_case_entries(rng),
        "visitor_labels": [
            (
                visitor,
                rng.choice((True, False, False, None)),
                dt.date(2024, 3, rng.choice((1, 1, 20))),
            )
            for visitor in (PROXY, "never.seen.example", *VISITORS)
        ],
        "site_catalog": [
            (
                i,
                url,
                rng.choice(("news", "News", "", None, "(none)")),
                rng.random() < 0.7,
                _random_timestamp(rng),
            )
            for i, url in enumerate(
                rng.choices(
                    ("/",) * 8 + URLS[:12] + ("/idle/1", "/idle/2", "/idle/3"), k=90
                )
            )
        ],
        "url_redirects": [
            (1, "/old", "/a/"),
            (2, "/old", "/"),
            (3, "/old", None),
            (4, "/older", "/old"),
            (5, "/loop", "/loop"),
            (6, "/into-loop", "/b/"),
            (7, "/b/", "/A/"),
            (8, "/A/", "/b/"),
            (9, "", "/hop/0"),
            *((10 + hop, f"/hop/{hop}", f"/hop/{hop + 1}") for hop in range(40)),
        ],
        "network_blocks": [
            (1, 10 << 24, (11 << 24) - 1, "wide"),
            (2, 10 << 24, (10 << 24) + 255, "narrow"),
            (3, 10 << 24, (10 << 24) + 255, "twin"),
            (4, (10 << 24) + 200, (10 << 24) + 200, None),
            (5, (10 << 24) + 300, (10 << 24) + 100, "swapped"),
            (6, -5, 0, "below"),
            (7, 2**32 - 1, 2**63 - 1, "above"),
        ],
        "report_settings": [
            (1, "url", 3, None, None),
            (2, "url", 3, [], [None]),
            (3, "url", None, None, [404, None]),
            (4, "visitor", 2, [200, 304, 304], [304]),
            (5, "status_code", 99, None, []),
            (6, "request", 1, [None], []),
            (7, "auth_user", 2, [500], None),
            (8, "client_identity", 5, None, None),
            (9, "url", 0, None, None),
            (10, "visitor", -1, None, None),
            (11, "URL", 5, None, None),
            (12, None, 5, None, None),
        ],
        "events": [
            (
                i % 150,
                rng.choice((None, DST_GAP_TIMESTAMP, NOON, NOON)),
                rng.choice((None, *range(12))),
                event_type,
            )
            for i, event_type in enumerate(
                rng.choices(("view", "View", "buy", "", None, "a", "b", "c"), k=200)
            )
        ],
    }


def _random_timestamp(rng):
    offsets = (
        0,
        0,
        1,
        59,
        60,
        600,
        601,
        1200.5,
        1800,
        1800.000001,
        3600,
        5401,
        43199,
        43200,
    )
    return NOON + dt.timedelta(
        days=rng.choice((-8, 0, 0, 1, 2, 4, 6, 7, 8)), seconds=rng.choice(offsets)
    )


def _skewed_choice(rng, hot_key, others):
    return hot_key if rng.random() < 1 / 3 else rng.choice(others)


def _random_line(rng, timestamp):
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_LINES + VALID_EDGE_CASE_LINES)
    return make_log_line(
        _skewed_choice(rng, PROXY, VISITORS),
        _skewed_choice(rng, "/", URLS),
        format_log_timestamp(timestamp),
        zone=rng.choice(("+0000", "+0000", "-0500", "+0530", "-0030")),
        method=rng.choice(("GET", "GET", "HEAD", "POST")),
        status=rng.choice(STATUSES),
        size=rng.choice(("-", 0, 512, 70_000)),
        trailer=rng.choice(TRAILERS),
    )


def _generate_edge_case_lines(rng):
    rows = []
    for line_id in range(700):
        timestamp = DST_GAP_TIMESTAMP + dt.timedelta(
            days=rng.randint(-3, 1), hours=rng.choice((-2.5, 0, 9.5, 21))
        )
        delay = dt.timedelta(
            hours=rng.choice(
                (0, 0, 0, 0, 0.5, 12, 24, 36) if timestamp.day > 7 else (0, 1)
            )
        )
        line = _random_line(rng, timestamp) if line_id % 100 else None
        rows.append(
            (
                line_id,
                rng.choice(("one", "one", "One", "two", None)),
                timestamp + delay,
                line,
            )
        )
    rows += [rows[1]] * 200 + rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_edge_case_files(rng):
    def make_content(num_lines, line_ending="\n"):
        return "".join(
            _random_line(rng, _random_timestamp(rng)) + line_ending
            for _ in range(num_lines)
        ).encode()

    duplicate_content = make_content(20)
    contents = {
        "month.log.gz": gzip.compress(make_content(150))
        + gzip.compress(b"")
        + gzip.compress(make_content(50, "\r\n")),
        "plain.log": duplicate_content,
        "plain again.log.gz": gzip.compress(duplicate_content.replace(b"\n", b"\r\n")),
        "100% [odd]+{name}#é*.log": b"\xef\xbb\xbf"
        + make_content(10, "\r")
        + make_log_line(url="/last").encode(),
        "damaged.log": make_log_line(url="/?").encode().replace(b"?", b"\xff\xe2\x82")
        + b"\n\n\n"
        + make_content(5),
        "empty.log": b"",
        "empty.log.gz": gzip.compress(b""),
        "_underscore.log": make_content(4),
        ".dot.log": make_content(3),
        "12:00.log": make_content(2),
        "%41.log": make_content(1),
    }
    start = dt.datetime(2023, 12, 28)
    return [
        (i, name, start + dt.timedelta(days=i), contents[name])
        for i, name in enumerate(contents)
    ]


def _generate_edge_case_entries(rng):
    entries = []
    for _ in range(1200):
        visitor = _skewed_choice(
            rng, PROXY, (*VISITORS, "", " padded.example ", "10.0.0.1\n")
        )
        accounts = (
            "-",
            "",
            f"user{len(visitor) // 2}",
            f"user{len(visitor) // 3}",
            "localhost",
        )
        row = entry(
            visitor,
            _skewed_choice(rng, "/", (*URLS, "", "/line\nbreak/")),
            _random_timestamp(rng),
            auth_user=rng.choices(accounts, (80, 5, 6, 1, 0.2))[0],
            request=rng.choice(("GET", "GET", "GET", "HEAD", "POST")),
            status_code=rng.choice((*STATUSES, -1)),
            bytes_sent=rng.choice((0, -1, 1, 512, 70_000, 2**53 + 1, 2**63 - 1)),
        )
        entries.append(
            {
                name: None if rng.random() < 0.03 else value
                for name, value in row.items()
            }
        )
    for timestamp in (
        DST_GAP_TIMESTAMP,
        dt.datetime(1969, 12, 31, 23, 59, 59, 500),
        dt.datetime(2021, 1, 1),
    ):
        entries += [
            entry(PROXY, "/", timestamp),
            entry(PROXY, "/island.html", timestamp + dt.timedelta(minutes=31)),
        ]
    entries += [entry(day=day) for day in ("", "a/b=c", "00240101", "20240309")]
    entries += [entry(PROXY, "/gone", status_code=404)] * 150
    rng.shuffle(entries)
    return entries
