"""Boundary tests for the analytics, using synthetic inputs small enough to verify by hand."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hitboard import tuning
from hitboard.analytics import (
    audience,
    breakdowns,
    caching,
    health,
    privacy,
    site,
    trends,
    visits,
)
from hitboard.functions.clock import HOUR, MICROSECOND, MINUTE, SECOND
from tests.made_up import NOON, DST_GAP_TIMESTAMP, entry, make_log_line
from tests.support import (
    assert_rows_equal,
    with_row_counter,
    create_entries_df,
    create_df,
)

MONDAY = NOON.date()
DAY = 24 * HOUR


def test_gap_equal_to_timeout_continues_session_across_dst_change(spark):
    start = DST_GAP_TIMESTAMP - 30 * MINUTE
    end = start + HOUR
    next_start = start + HOUR + 30 * MINUTE + MICROSECOND
    requests = {start: None, DST_GAP_TIMESTAMP: "/a", end: "/a", next_start: "/b"}

    result_df = visits.sessions(
        create_entries_df(
            spark, [entry("ann", url, ts) for ts, url in requests.items()]
        )
    )

    assert_rows_equal(
        result_df,
        [
            ("ann", 1, start, end, 3, 1, None, "/a"),
            ("ann", 2, next_start, next_start, 1, 1, "/b", "/b"),
        ],
    )


def test_burst_window_spans_midnight_and_excludes_lower_bound(spark):
    midnight = NOON + 12 * HOUR
    rows = [
        entry("ann", logged_at=midnight + seconds * SECOND)
        for seconds in (-30, -29, 0, 30, 30, 500)
    ]

    assert_rows_equal(
        visits.request_bursts(create_entries_df(spark, rows)),
        [("ann", 4, midnight + 30 * SECOND, 6, 1)],
    )


def test_funnel_requires_ordered_steps_within_one_session(spark):
    clickstreams = {
        "all": "a x b b c",
        "backwards": "c b a",
        "again": "b a b",
        "never": "b c",
    }
    rows = [
        entry(visitor, url)
        for visitor, clickstream in clickstreams.items()
        for url in clickstream.split()
    ]
    rows += [entry("slow", "a"), entry("slow", "b", NOON + HOUR)]

    result_df = visits.funnel(create_entries_df(spark, rows), ["a", "b", "c", "c"])

    steps = [(1, "a", 4, 1.0), (2, "b", 2, 0.5), (3, "c", 1, 0.25), (4, "c", 0, 0.0)]
    assert_rows_equal(result_df, [(MONDAY, *step) for step in steps])


def test_traffic_gap_must_exceed_threshold_and_can_span_years(spark):
    timestamps = [
        NOON - 1000 * DAY,
        NOON,
        NOON + 10 * MINUTE,
        NOON + 20 * MINUTE + MICROSECOND,
    ]

    result_df = health.find_traffic_gaps(
        create_entries_df(spark, [entry(logged_at=ts) for ts in timestamps]),
        10 * MINUTE,
    )

    assert_rows_equal(
        result_df, [(*timestamps[:2], 86_400_000), (*timestamps[2:], 600)]
    )


def test_spike_must_exceed_three_times_trailing_seven_day_mean(spark):
    history = {
        "/above": {-7: 13, 0: 6},
        "/equal": {-7: 14, 0: 6},
        "/forgotten": {-8: 99, 0: 5},
        "/few": {0: 4},
    }
    rows = [
        entry(None, url, NOON + day_offset * DAY, status_code=404)
        for url, counts in history.items()
        for day_offset, count in counts.items()
        for _ in range(count)
    ]

    result_df = health.detect_status_spikes(create_entries_df(spark, rows)).filter(
        f"log_date = '{MONDAY}'"
    )

    assert_rows_equal(
        result_df, [(MONDAY, "/above", 6, 13, 0, 1), (MONDAY, "/forgotten", 5, 0, 0, 2)]
    )


def test_trending_detects_new_urls_and_ignores_overall_traffic_growth(spark):
    baseline_rows = [entry(url="/steady")] * 20
    peak_rows = [
        entry(url=url, logged_at=NOON + DAY)
        for url in ["/steady"] * 90 + ["/new"] * 9 + ["/rare"]
    ]
    entries_df = create_entries_df(spark, baseline_rows + peak_rows)

    new_row = (MONDAY + DAY, "/new", 9, 0.0, 9.0, 1)
    rare_row = (MONDAY + DAY, "/rare", 1, 0.0, 1.0, 2)
    assert_rows_equal(trends.top_trending(entries_df), [new_row, rare_row])
    assert_rows_equal(trends.top_trending(entries_df, min_surprise=3), [new_row])


def test_rank_changes_report_new_rank_of_url_leaving_top_n(spark):
    urls_by_day = {NOON: "aaabbc", NOON + DAY: "cccbba", NOON + 3 * DAY: "c"}
    rows = [
        entry(url=url, logged_at=ts) for ts, urls in urls_by_day.items() for url in urls
    ]

    assert_rows_equal(
        trends.top_rank_changes(create_entries_df(spark, rows), n=1),
        [
            (MONDAY, "a", 1, None, "entered"),
            (MONDAY + DAY, "c", 1, 3, "entered"),
            (MONDAY + DAY, "a", 3, 1, "left"),
            (MONDAY + 3 * DAY, "c", 1, None, "entered"),
        ],
    )


@pytest.mark.parametrize(
    ("urls", "needed"), [("aaaaaaaabc", 1), ("aaaaaaabcd", 2), ("abcde", 4)]
)
def test_concentration_80_percent_threshold_is_exact(spark, urls, needed):
    result_df = breakdowns.concentration(
        create_entries_df(spark, [entry(url=url) for url in urls]), ("url",)
    )

    assert result_df.first().values_for_80 == needed


def test_utc_day_applies_offset_as_logged(spark):
    time_by_offset = {
        "-0100": "12/Feb/2024:23:00:00",
        "+0530": "13/Feb/2024:05:30:00",
        "+9999": "17/Feb/2024:04:39:00",
    }
    lines_df = create_df(
        spark,
        [
            (make_log_line(url="/", time=time, zone=offset),)
            for offset, time in time_by_offset.items()
        ],
        "value string",
    )

    assert_rows_equal(breakdowns.top_by_utc_day(lines_df), [("20240213", "/", 3, 2, 1)])


def test_url_variants_are_grouped_by_normalized_path(spark):
    urls_by_path = {
        "/a": ["/A/", " /a//index.html?x", "/a#b", "/a HTTP/2.0"],
        "/": ["", "/index.html", "//"],
        "/É": ["/É"],
    }
    rows = [entry(url=url) for urls in urls_by_path.values() for url in urls]

    result_df = site.top_paths(create_entries_df(spark, rows)).select(
        "path", "spellings"
    )

    assert_rows_equal(
        result_df, [(path, len(urls)) for path, urls in urls_by_path.items()]
    )


def test_search_terms_are_decoded_and_rare_terms_can_be_suppressed(spark):
    searches = {
        "ann": [
            "/find?q=Red+Shoes",
            "/find?q=red%20shoes&page=2",
            "/find?q=100%",
            "/find?q=caf%C3%A9",
            "/?q=mine",
        ],
        "bob": [
            "/find?page=2&q=+red++shoes#top",
            "/find?q=100% HTTP/2.0",
            "/find?q=café",
            "/?faq=mine",
            "/?q=",
        ],
        "cat": ["/find?q=RED SHOES", "/#?q=mine", "/?q=", None],
        None: ["/?q=mine"],
    }
    entries = [
        entry(visitor, url, NOON + 6 * DAY)
        for visitor, urls in searches.items()
        for url in urls
    ]
    entries = create_entries_df(
        spark, [*entries, entry("dan", "/?q=mine", NOON + 7 * DAY)]
    )

    common_terms = [
        (MONDAY, "red shoes", 3, 4, 1),
        (MONDAY, "100%", 2, 2, 2),
        (MONDAY, "café", 2, 2, 2),
    ]
    assert_rows_equal(
        site.top_searches(entries),
        [*common_terms, (MONDAY, "mine", 1, 1, 4), (MONDAY + 7 * DAY, "mine", 1, 1, 1)],
    )
    assert_rows_equal(site.top_searches(entries, min_visitors=2), common_terms)


def test_account_and_visitor_with_same_name_are_not_linked(spark):
    links = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("x", "a"),
        ("a", "-"),
        ("loner", "-"),
        ("blank", ""),
    ]

    result_df = audience.resolve_identities(
        create_entries_df(spark, [entry(host, auth_user=user) for host, user in links])
    )

    assert_rows_equal(
        result_df, [*((host, "a", 3, 5, 1) for host in "abc"), ("x", "x", 1, 1, 2)]
    )


def test_masking_removes_host_account_and_query_string(spark):
    networks = {
        "10.1.2.3": "10.1.2",
        "2001:DB8::7": "2001:db8",
        "PC7.Shop.Example.": "shop.example",
        "1.2.3.999": None,
    }
    networks |= dict.fromkeys(
        (
            "kiosk8615",
            "pc7.example",
            "10.1.2.3:8080",
            "pc7.shop.example:443",
            "::1",
            "a:b",
            "",
        )
    )
    rows = [
        entry(visitor, "/find?q=secret", auth_user="secret", client_identity="secret")
        for visitor in networks
    ]

    masked_df = privacy.mask_entries(create_entries_df(spark, rows))

    assert_rows_equal(
        masked_df.select("network", "signed_in", "path"),
        [(name, True, "/find") for name in networks.values()],
    )
    assert "secret" not in str(masked_df.collect())


def test_sessions_scan_input_once_with_broadcast_disabled(spark, set_limit):
    set_limit(tuning.BROADCAST_BYTES, 0)
    ids = (-(2**63), 2**63 - 1, 0)
    rows = [entry("ann", f"/{entry_id}", entry_id=entry_id) for entry_id in ids]
    entries_df, rows_read = with_row_counter(
        create_entries_df(
            spark, [*rows, entry("ann", "/0", NOON - MICROSECOND, entry_id=5)]
        )
    )

    assert_rows_equal(
        visits.sessions(entries_df),
        [("ann", 1, NOON - MICROSECOND, NOON, 4, 3, "/0", f"/{ids[1]}")],
    )
    assert rows_read.value == 4


def test_lru_cache_state_propagates_across_many_blocks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(caching, "_FAN_IN", 2)
    rng = random.Random(3)
    # The first URL is only requested again at the very end, so its reuse spans every block.
    urls = [
        "/first",
        *(f"/{int(30 * rng.random() ** 3)}" for _ in range(400)),
        "/first",
    ]
    rows = [
        entry(url=url, logged_at=NOON + i // 3 * HOUR) for i, url in enumerate(urls)
    ]
    capacities = (1, 4, 20, 50)

    result_df = caching.simulate_lru_cache(
        create_entries_df(spark, rows), capacities
    ).filter(col("cached_requests") > 0)

    expected, lru_stack = Counter(), []
    for row in rows:
        hit_capacities = (
            capacity for capacity in capacities if row["url"] in lru_stack[:capacity]
        )
        expected.update(
            (capacity, row["logged_at"].date()) for capacity in hit_capacities
        )
        lru_stack = list(dict.fromkeys([row["url"], *lru_stack]))
    assert_rows_equal(
        result_df.select("capacity", "log_date", "cached_requests"),
        [(*key, n) for key, n in expected.items()],
    )
