"""Test the built-in jobs on small synthetic inputs against hand-computed results. 12 February 2024 is a Monday."""

import datetime as dt

import pytest

from hitboard.functions.clock import HOUR, MICROSECOND, MINUTE, SECOND
from hitboard.plans import audience, breakdowns, health, reports, site, trends, visits
from tests.made_up import NOON, entry, make_log_line, write_tables, format_log_timestamp
from tests.support import assert_rows_equal

DAY = 24 * HOUR
MONDAY, MIDNIGHT = NOON.date(), NOON - 12 * HOUR
KEY, NEXT_KEY = "20240212", "20240213"


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, tables, **parameters):
        return plan(spark, write_tables(tmp_path, **tables), **parameters)

    return run_plan


def entries(*rows):
    return {"log_entries": rows}


def lines(*log_lines, server="one"):
    return {
        "access_lines": [
            (line_id, server, NOON, line) for line_id, line in enumerate(log_lines)
        ]
    }


def make_entries_by_day(column, values_by_day):
    """Build one entry per character, using it as the ``column`` value. Keys are day offsets from ``MONDAY``."""
    return [
        entry(**{column: value}, logged_at=NOON + offset * DAY)
        for offset, values in values_by_day.items()
        for value in values
    ]


def referred(referrer, *fields, **named):
    return make_log_line(*fields, trailer=f' "{referrer}" "agent/1"', **named)


def test_configured_top_lists_keep_ties_and_null_items_and_filter_statuses(run):
    rows = [
        entry(url=url, status_code=status)
        for url, status in zip("aabb", (200, 404, 200, None), strict=True)
    ]
    settings = [
        (1, "url", 1, None, None),
        (2, "url", 1, [None], [404]),
        (3, "url", None, [200], []),
    ]
    settings += [(4, "url", 0, [], [])]

    result_df = run(
        reports.top_lists_from_settings,
        entries(*rows, entry(url=None)) | {"report_settings": settings},
    )

    no_limit_rows = [(3, KEY, url, 1, 1) for url in ("a", "b", None)]
    assert_rows_equal(
        result_df,
        [(1, KEY, "a", 2, 1), (1, KEY, "b", 2, 1), (2, KEY, "b", 2, 1), *no_limit_rows],
    )


def test_all_invalid_settings_rows_are_reported(run, capsys):
    run(
        reports.top_lists_from_settings,
        {"report_settings": [(i, "colour", 5, None, None) for i in range(150)]},
    )

    assert capsys.readouterr().err.count("\tcolour\t") == 150


def test_week_starts_on_monday_at_midnight(run):
    rows = [
        entry(url="a", logged_at=MIDNIGHT - SECOND),
        *[entry(url="b", logged_at=MIDNIGHT)] * 2,
        entry(url=None),
    ]

    assert_rows_equal(
        run(trends.top_urls_by_period, entries(*rows, entry(logged_at=None)), n=1),
        [
            ("hour", MIDNIGHT - HOUR, "a", 1, 1),
            ("hour", MIDNIGHT, "b", 2, 1),
            ("week", MIDNIGHT - 7 * DAY, "a", 1, 1),
            ("week", MIDNIGHT, "b", 2, 1),
            ("month", dt.datetime(2024, 2, 1), "b", 2, 1),
            ("all", None, "b", 2, 1),
        ],
    )


def test_rolling_window_spans_seven_days_and_omits_dates_without_traffic(run):
    result_df = run(
        trends.rolling_week_top_urls,
        entries(*make_entries_by_day("url", {0: "aaa", 6: "b", 7: "c"})),
        n=1,
    )

    next_monday_rows = [
        (MONDAY + 7 * DAY, "b", 1, 1, 0),
        (MONDAY + 7 * DAY, "c", 1, 1, 1),
    ]
    assert_rows_equal(
        result_df,
        [(MONDAY, "a", 3, 1, 3), (MONDAY + 6 * DAY, "a", 3, 1, 0), *next_monday_rows],
    )


def test_streak_continues_on_tie_and_ends_on_date_gap_or_rank_drop(run):
    result_df = run(
        trends.top_visitor_streaks,
        entries(*make_entries_by_day("visitor", {0: "aa", 1: "ab", 3: "a", 4: "abb"})),
        n=1,
    )

    streaks = [
        ("a", 0, 1, 2, 3),
        ("b", 1, 1, 1, 1),
        ("a", 3, 3, 1, 1),
        ("b", 4, 4, 1, 2),
    ]
    assert_rows_equal(
        result_df,
        [
            (visitor, MONDAY + start * DAY, MONDAY + end * DAY, days, 1, hits)
            for visitor, start, end, days, hits in streaks
        ],
    )


def test_byte_totals_do_not_overflow_and_hit_rank_covers_all_visitors(run):
    sizes_by_visitor = {
        "huge": [2**63 - 1] * 2,
        "tied": [5],
        "odd": [5, -1, None],
        "busy": [1] * 4,
        None: [2**62],
    }
    rows = [
        entry(visitor, bytes_sent=size)
        for visitor, sizes in sizes_by_visitor.items()
        for size in sizes
    ]

    result_df = run(breakdowns.top_visitors_by_bytes, entries(*rows), n=2)

    assert_rows_equal(
        result_df,
        [
            (KEY, "huge", 2**64 - 2, 1, 2, 3),
            (KEY, "tied", 5, 2, 1, 4),
            (KEY, "odd", 5, 2, 3, 2),
        ],
    )


def test_repeat_hits_do_not_increase_unique_visitor_count(run):
    visitors_by_url = {"/busy": ["a"] * 5 + [None], "/wide": "ab", "/also": "bcc"}
    rows = [
        entry(visitor, url)
        for url, visitors in visitors_by_url.items()
        for visitor in visitors
    ]

    result_df = run(breakdowns.top_urls_by_unique_visitors, entries(*rows), n=1)

    assert_rows_equal(result_df, [(KEY, "/wide", 2, 2, 1), (KEY, "/also", 2, 3, 1)])


def test_visitor_share_is_relative_to_total_url_hits(run):
    rows = [
        *(entry(visitor, "/top") for visitor in [*"aabbc", None]),
        *[entry("c", "/second")] * 4,
    ]

    result_df = run(
        breakdowns.top_visitors_of_top_urls, entries(*rows), urls=1, visitors=1
    )

    assert_rows_equal(
        result_df, [(KEY, "/top", 5, 1, visitor, 2, 1, 0.4) for visitor in "ab"]
    )


def test_top_urls_by_server_include_sitewide_rank(run):
    urls_by_server = {"one": "aaabb", "two": "c", None: "ab"}
    rows = [
        (0, server, NOON, make_log_line(url=url))
        for server, urls in urls_by_server.items()
        for url in urls
    ]

    result_df = run(breakdowns.top_urls_by_server, {"access_lines": rows}, n=1)

    null_server_rows = [(None, KEY, "a", 1, 1, 4, 1), (None, KEY, "b", 1, 1, 3, 2)]
    assert_rows_equal(
        result_df,
        [
            ("one", KEY, "a", 3, 1, 4, 1),
            ("two", KEY, "c", 1, 1, 1, 3),
            *null_server_rows,
        ],
    )


def test_summary_counts_other_statuses_separately_and_includes_null_day(run):
    size_by_status = {
        199: 0,
        200: 10,
        299: -1,
        300: None,
        404: 5,
        599: 0,
        600: 1,
        None: 1,
    }
    rows = [
        entry(status_code=status, bytes_sent=size)
        for status, size in size_by_status.items()
    ]

    result_df = run(
        health.daily_traffic_summary,
        entries(*rows, entry(None, None, None, bytes_sent=None)),
    )

    assert_rows_equal(
        result_df,
        [(KEY, 8, 1, 1, 17, 2, 2, 1, 1, 1, 3), (None, 1, 0, 0, 0, 0, 1, 0, 0, 0, 0)],
    )


def test_line_quality_counts_resends_and_each_reject_reason(run):
    log_lines = [
        make_log_line(),
        make_log_line(),
        None,
        make_log_line(time="1/Foo/2024:1:1:1"),
        make_log_line(size="x"),
        make_log_line("Empty"),
    ]
    rows = lines(*log_lines)["access_lines"]

    result_df = run(
        health.line_quality_by_server,
        {"access_lines": [*rows, rows[2], rows[0], (9, None, NOON + DAY, "")]},
    )

    assert_rows_equal(
        result_df,
        [
            ("one", MONDAY, 8, 2, 2, 1, 1, 1, 5 / 8),
            (None, MONDAY + DAY, 1, 0, 1, 0, 0, 0, 1.0),
        ],
    )


def test_feed_gap_stays_open_when_server_does_not_resume(run):
    hours_by_server = {
        "steady": (0, 6, 12, 18),
        "back": (0, 7, 13, 19),
        "dead": (0, 1),
        None: (0, 20),
    }
    rows = [
        (0, server, NOON + hour * HOUR, "")
        for server, hours in hours_by_server.items()
        for hour in hours
    ]

    assert_rows_equal(
        run(health.feed_gaps_by_server, {"access_lines": rows}),
        [
            ("back", NOON, NOON + 7 * HOUR, 7 * 3600, False),
            ("dead", NOON + HOUR, NOON + 20 * HOUR, 19 * 3600, True),
        ],
    )


def test_arrival_delays_use_utc_and_buckets_exclude_upper_bound(run):
    delays = (-MICROSECOND, 0 * SECOND, 59 * SECOND, MINUTE, HOUR, 12 * HOUR, 2 * DAY)
    rows = [
        (0, "east", NOON - 2 * HOUR + delay, make_log_line(zone="+0200"))
        for delay in delays
    ]

    result_df = run(
        health.arrival_delays_by_server,
        {"access_lines": [*rows, (1, "east", NOON, "bad")]},
    )

    assert_rows_equal(result_df, [("east", 7, 1, 2, 1, 1, 1, 1)])


def test_incident_spans_midnight_and_ends_at_empty_or_healthy_window(run):
    def make_window_entries(window_index, failed_requests, non_error_count=0):
        window_start = MIDNIGHT + window_index * 15 * MINUTE
        errors = [
            entry(visitor, url, window_start, status_code=500)
            for visitor, url in failed_requests
        ]
        return (
            errors + [entry(logged_at=window_start, status_code=None)] * non_error_count
        )

    rows = make_window_entries(
        -1, ["ab", "bb", "ca"], non_error_count=27
    ) + make_window_entries(0, ["aa", ("a", None), (None, None)])
    rows += (
        make_window_entries(2, [(None, None)] * 3)
        + make_window_entries(3, ["aa"] * 3, non_error_count=28)
        + make_window_entries(4, ["aa"] * 2)
    )

    assert_rows_equal(
        run(health.server_error_incidents, entries(*rows)),
        [
            (MIDNIGHT - 15 * MINUTE, MIDNIGHT + 15 * MINUTE, 33, 6, 3, "a"),
            (MIDNIGHT + 30 * MINUTE, MIDNIGHT + 45 * MINUTE, 3, 3, 0, None),
        ],
    )


def test_directory_rollup_includes_descendants_and_ignores_query_string_slashes(run):
    rows = [
        entry("x", "/a/b/c.html"),
        entry("x", "/a/?to=/b/"),
        entry(None, "/top.html"),
        entry("y", "relative/"),
    ]

    result_df = run(site.directory_rollup, entries(*rows))

    assert_rows_equal(
        result_df, [("/", 0, 3, 1, 300), ("/a/", 1, 2, 1, 200), ("/a/b/", 2, 1, 1, 100)]
    )


def test_unrequested_pages_use_live_status_of_latest_revision(run):
    catalog = [
        (1, "/asked", "s", True, NOON),
        (3, "/gone", "s", True, NOON - DAY),
        (2, "/gone", "s", False, NOON),
    ]
    catalog += [(4, "/back", "s", False, NOON), (5, "/back", None, True, NOON)]

    result_df = run(
        site.unrequested_pages,
        entries(entry(url="/asked"), entry(url=None)) | {"site_catalog": catalog},
    )

    assert_rows_equal(result_df, [("/back", None, NOON)])


def test_broken_links_are_grouped_by_referrer_ignoring_query_string(run):
    log_lines = [
        referred("http://other.test/p?x=1", "a", "/gone", status=404),
        referred(
            "http://other.test/p#top",
            "b",
            "/gone",
            format_log_timestamp(NOON + DAY),
            status=404,
        ),
        *[referred("https://OWN.test/", "a", "/gone", status=404)] * 3,
        referred("-", "c", "/gone", status=404),
        referred("http://other.test/p", "c", "/there"),
    ]

    assert_rows_equal(
        run(site.broken_link_sources, lines(*log_lines), own_hosts=("own.test",)),
        [
            ("/gone", "http://other.test/p", False, 2, 2, KEY, NEXT_KEY, 1),
            ("/gone", "https://OWN.test/", True, 3, 1, KEY, KEY, 2),
        ],
    )


def test_lru_cache_retains_urls_across_dates(run):
    rows = [
        *make_entries_by_day("url", {0: "aab", 1: "acb"}),
        entry(url="b", request="HEAD"),
        entry(url="b", status_code=304),
    ]

    assert_rows_equal(
        run(site.cache_hit_curve, entries(*rows), capacities=(1, 2, 3)),
        [
            *((capacity, MONDAY, 3, 1, 300, 100, 1 / 3) for capacity in (1, 2, 3)),
            *(
                (hits + 1, MONDAY + DAY, 3, hits, 300, 100 * hits, hits / 3)
                for hits in (0, 1, 2)
            ),
        ],
    )


def test_top_referrers_count_external_http_hosts_ignoring_case_and_port(run):
    referrers = (
        "http://Find.test:8/?q",
        "https://find.test",
        "http://b.test/",
        "http://own.test/",
        "-",
        "ftp://f",
    )

    result_df = run(
        audience.top_referrers_per_day,
        lines(*map(referred, referrers), make_log_line()),
        own_hosts=("own.test",),
    )

    assert_rows_equal(result_df, [(KEY, "find.test", 2, 1), (KEY, "b.test", 1, 2)])


def test_downloads_use_last_touch_attribution_with_inclusive_seven_day_lookback(run):
    week_later = NOON + 168 * HOUR
    log_lines = [
        referred("http://tied.test/", "ann"),
        referred(
            "http://last.test/",
            "ann",
            time=format_log_timestamp(NOON + HOUR),
            zone="+0100",
        ),
        make_log_line("ann", "/files/a", format_log_timestamp(week_later)),
        make_log_line("ann", "/files/a", format_log_timestamp(week_later + SECOND)),
        make_log_line("ann", "/files/a", format_log_timestamp(NOON - SECOND)),
        make_log_line("ann", "/files/a", status=206),
        referred("http://last.test/", "bob"),
        referred("http://direct.test/", "bob", "/files/b"),
    ]

    assert_rows_equal(
        run(audience.download_attribution, lines(*log_lines)),
        [
            ("tied.test", 1, 1, 0, 0, 0.0),
            ("last.test", 2, 2, 1, 1, 0.5),
            ("direct.test", 1, 1, 1, 1, 1.0),
            (None, 0, 0, 2, 1, None),
        ],
    )


def test_distinguishes_user_agents_with_mozilla_prefix(run):
    webkit = "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko)"
    user_agents = {
        "Chrome": f"{webkit} Chrome/121.0.0.0 Safari/537.36",
        "Edg": f"{webkit} Chrome/121.0.0.0 Safari/537.36 Edg/121.0.2277.83",
        "Safari": f"{webkit} Version/17.2 Safari/605.1.15",
        "Firefox": "Mozilla/5.0 (X11; Linux x86_64; rv:122.0) Gecko/20100101 Firefox/122.0",
        "Googlebot": "Mozilla/5.0 (compatible; Googlebot/2.1; +http://crawler.example/bot.html)",
        "bingbot": f"{webkit[:-1]}; compatible; bingbot/2.0) Chrome/116.0.1938.76 Safari/537.36",
        "curl": "curl/8.5.0",
    }
    log_lines = [
        make_log_line(visitor, trailer=f' "-" "{agent}"')
        for agent in (*user_agents.values(), "-", "")
        for visitor in "aab"
    ]

    assert_rows_equal(
        run(audience.top_user_agents, lines(*log_lines)),
        [(KEY, name, 3, 2, 1) for name in user_agents],
    )


def test_domain_is_last_two_hostname_labels(run):
    hosts = (
        "a.Shop.test",
        "A.shop.test.",
        "x.y.shop.test",
        "localhost",
        "10.0.0.1",
        "::1",
        "",
        None,
    )

    result_df = run(audience.top_visitor_domains, entries(*map(entry, hosts)))

    assert_rows_equal(
        result_df, [(KEY, "shop.test", 3, 2, 1), (KEY, "localhost", 1, 1, 2)]
    )


def test_visitor_counts_as_new_throughout_first_seen_date(run):
    result_df = run(
        audience.new_and_returning_visitors,
        entries(*make_entries_by_day("visitor", {9: "abbc", 0: "aab"}), entry(None)),
    )

    assert_rows_equal(result_df, [(MONDAY, 2, 0, 3, 0), (MONDAY + 9 * DAY, 1, 2, 1, 3)])


def test_retention_uses_calendar_weeks_and_omits_empty_weeks(run):
    result_df = run(
        audience.weekly_visitor_retention,
        entries(*make_entries_by_day("visitor", {0: "a", 6: "ab", 7: "bc", 21: "a"})),
    )

    first_cohort_rows = [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 1, 1, 2, 0.5),
        (MONDAY, 3, 1, 2, 0.5),
    ]
    assert_rows_equal(result_df, [*first_cohort_rows, (MONDAY + 7 * DAY, 0, 1, 1, 1.0)])


def test_landings_exits_and_bounces_count_only_page_views(run):
    rows = [entry("ann", url) for url in ("/logo.png", "/", "/a/", "/b/")] + [
        entry("ann", "/", NOON + HOUR)
    ]

    result_df = run(
        visits.landing_and_exit_pages,
        entries(*rows, entry("bob", "/b/", status_code=404)),
    )

    assert_rows_equal(
        result_df,
        [
            ("/", 2, 2, 1, 1, 0.5, 1),
            ("/a/", 1, 0, 0, 0, None, 2),
            ("/b/", 1, 0, 1, 0, None, 2),
        ],
    )


def test_visit_spanning_midnight_is_active_on_both_dates(run):
    minutes_by_visitor = {
        "owl": (-10, 10),
        "late": (-1.5,),
        "early": (10.9,),
        "later": (11,),
    }
    rows = [
        entry(visitor, logged_at=MIDNIGHT + minute * MINUTE)
        for visitor, minutes in minutes_by_visitor.items()
        for minute in minutes
    ]

    result_df = run(visits.peak_concurrent_visits, entries(*rows))

    assert_rows_equal(
        result_df,
        [
            (MONDAY - DAY, 2, 2, MIDNIGHT - 2 * MINUTE),
            (MONDAY, 3, 2, MIDNIGHT + 10 * MINUTE),
        ],
    )


def test_page_transitions_skip_reloads_and_images_and_use_end_date(run):
    url_by_minute = {-2: "/", -1: "/", 0: "/logo.png", 29: "/a/", 60: "/b/"}
    rows = [
        entry("ann", url, MIDNIGHT + minute * MINUTE)
        for minute, url in url_by_minute.items()
    ]

    assert_rows_equal(
        run(visits.top_page_transitions, entries(*rows)), [(MONDAY, "/", "/a/", 1, 1)]
    )
