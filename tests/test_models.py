"""Test model accuracy on holdout data and invariants on small and edge-case inputs. All visitors are synthetic."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hitboard.analytics.report import top_report
from hitboard.models.anomalies import unusual_days
from hitboard.models.forecast import forecast_hourly_hits
from hitboard.models.robots import evaluate_robot_scores
from hitboard.models.segments import segment_visitors
from hitboard.plans import models
from hitboard.plans.models import ENTRIES_HELD_OUT_FROM, LABELS_HELD_OUT_FROM
from tests import brute_force
from tests.made_up import NOON, entry, write_tables
from tests.support import create_entries_df, create_df, collect_rows, read_table_rows

HOUR = dt.timedelta(hours=1)
BEFORE_HOLDOUT = LABELS_HELD_OUT_FROM - dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["odd_tables", "large_tables"])
def tables(request):
    """Provide the edge-case and large tables. Accuracy can only be evaluated on the large ones."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def entries(tables):
    return read_table_rows(tables, "log_entries")


@pytest.fixture
def is_large(tables, large_tables):
    return tables == large_tables


def test_robot_scores_meet_auc_threshold_on_holdout_labels(
    spark, tables, entries, is_large, capsys
):
    result = models.robot_visitor_scores(spark, tables).collect()

    hits = Counter(row["visitor"] for row in entries if row["visitor"] is not None)
    assert sorted(row[:2] for row in result) == sorted(hits.items())
    assert all(0 <= row.robot_score <= 1 for row in result)
    if is_large:
        scores = {row.visitor: row.robot_score for row in result}
        holdout_scores = defaultdict(list)
        for label in read_table_rows(tables, "visitor_labels"):
            if (
                label["reviewed_on"] >= LABELS_HELD_OUT_FROM
                and label["visitor"] in scores
            ):
                holdout_scores[label["is_robot"]].append(scores[label["visitor"]])
        auc = (
            np.sign(
                np.subtract.outer(holdout_scores[True], holdout_scores[False])
            ).mean()
            + 1
        ) / 2
        assert auc >= 0.85
        assert float(capsys.readouterr().err.split()[-1]) == pytest.approx(
            auc, abs=0.001
        )


@pytest.fixture
def crawlers_and_readers():
    robot_entries = [
        entry(f"bot{i}", url, request="HEAD")
        for i in range(6)
        for url in ("/robots.txt", "/x/") * 5
    ]
    human_entries = [
        entry(f"person{i}", url)
        for i in range(12)
        for url in ("/", "/logo.png", f"/{i % 3}.html")
    ]
    return robot_entries + human_entries


def test_training_excludes_holdout_labels_and_single_class_gives_equal_scores(
    spark, tmp_path, crawlers_and_readers
):
    labels = [
        ("person1", False, BEFORE_HOLDOUT),
        ("bot2", None, BEFORE_HOLDOUT),
        ("never seen", True, BEFORE_HOLDOUT),
    ]
    labels += [("bot1", True, LABELS_HELD_OUT_FROM)]
    tables_dir = write_tables(
        tmp_path, log_entries=crawlers_and_readers, visitor_labels=labels
    )

    assert {
        row.robot_score
        for row in models.robot_visitor_scores(spark, tables_dir).collect()
    } == {0.5}


def test_report_without_robots_prefers_labels_over_scores(
    spark, tmp_path, crawlers_and_readers
):
    labels = {
        "bot0": False,
        "bot1": True,
        "bot2": True,
        "bot3": True,
        "bot4": True,
        "person0": True,
    }
    labels |= {f"person{i}": False for i in range(1, 9)} | {"person9": None}
    rows = [*crawlers_and_readers, entry(None, "/")]
    tables_dir = write_tables(
        tmp_path,
        log_entries=rows,
        visitor_labels=[(*item, BEFORE_HOLDOUT) for item in labels.items()],
    )

    human_entries = [
        row
        for row in rows
        if not labels.get(row["visitor"]) and row["visitor"] != "bot5"
    ]
    expected_df = top_report(create_entries_df(spark, human_entries), 5)
    assert collect_rows(
        models.daily_top_report_without_robots(spark, tables_dir)
    ) == collect_rows(expected_df)


def test_auc_counts_tied_scores_as_half(spark):
    scores_df = create_df(
        spark,
        [("a", 0.9), ("b", 0.5), ("c", 0.5), ("d", 0.1)],
        "visitor string, robot_score double",
    )
    labels_df = create_df(
        spark,
        [("a", True), ("b", True), ("c", False), ("d", False)],
        "visitor string, is_robot boolean",
    )

    assert collect_rows(evaluate_robot_scores(scores_df, labels_df)) == [
        (2, 2, 3.5 / 4)
    ]


def test_segments_are_compact_and_converged(spark, tables, entries, is_large):
    result = models.visitor_segments(spark, tables).collect()

    flags_by_visitor = defaultdict(list)
    for row in entries:
        is_error = 400 <= (row["status_code"] or 0) <= 599
        flags_by_visitor[row["visitor"]].append(
            (brute_force.is_page(row["url"]), is_error, row["request"] == "HEAD")
        )
    active = {
        visitor: flags
        for visitor, flags in flags_by_visitor.items()
        if visitor is not None and len(flags) >= 5
    }
    profiles = [
        (visitor, len(flags), *np.mean(flags, 0)) for visitor, flags in active.items()
    ]
    assert sorted(row[:5] for row in result) == sorted(profiles)
    assert {row.segment for row in result} == set(range(5))
    if is_large:
        features = np.array([(np.log(row.hits), *row[2:5]) for row in result])
        features = (features - features.mean(0)) / features.std(0)
        segments = np.array([row.segment for row in result])
        centroids = np.array(
            [features[segments == segment].mean(0) for segment in range(5)]
        )
        assert ((features - centroids[segments]) ** 2).sum() <= 0.55 * (
            features**2
        ).sum()
        assert (
            ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
        ).mean() >= 0.9


@pytest.mark.parametrize("urls", [("/",), ("/", "/logo.png")])
def test_visitors_with_identical_features_share_a_segment(spark, urls):
    rows = [entry(f"{url}{i}", url) for url in urls for i in range(4)] * 5

    result = (
        segment_visitors(create_entries_df(spark, rows))
        .select("page_share", "segment")
        .distinct()
        .collect()
    )

    assert len(result) == len({row.segment for row in result}) == len(urls)


def test_forecast_outperforms_mean_baseline(spark, tables, entries, is_large):
    result = sorted(models.hourly_traffic_forecast(spark, tables).collect())

    hits = Counter(
        (row["logged_at"] - ENTRIES_HELD_OUT_FROM) // HOUR
        for row in entries
        if row["logged_at"]
    )
    assert [row[:2] for row in result] == [
        (ENTRIES_HELD_OUT_FROM + hour * HOUR, hits[hour]) for hour in range(168)
    ]
    assert all(0 <= row.forecast_hits < float("inf") for row in result)
    if is_large:
        baseline = np.mean([hits[hour] for hour in range(-672, 0)])
        actual, forecast = np.array([row[1:] for row in result]).T
        assert (
            np.abs(forecast - actual).mean() <= 0.6 * np.abs(baseline - actual).mean()
        )


def test_forecast_ignores_outages_spikes_and_holdout_data(spark):
    def expected_hits(ts):
        return {9: 2, 15: 4}.get(ts.hour, 0) // (2 if ts.weekday() >= 5 else 1)

    history = [ENTRIES_HELD_OUT_FROM + hour * HOUR for hour in range(-24 * 35, 0)]
    rows = [
        entry(logged_at=ts)
        for ts in history
        if ts.day != 1
        for _ in range(expected_hits(ts))
    ]
    rows += [
        entry(logged_at=history[300]),
        entry(logged_at=ENTRIES_HELD_OUT_FROM),
    ] * 200

    result = forecast_hourly_hits(
        create_entries_df(spark, rows), ENTRIES_HELD_OUT_FROM.date()
    ).collect()

    assert [row.forecast_hits for row in result] == pytest.approx(
        [expected_hits(row.hour_start) for row in result]
    )


def test_forecast_uses_old_history_and_is_robust_to_clock_resets(spark):
    old_timestamps = [
        ENTRIES_HELD_OUT_FROM + (9 - 24 * days) * HOUR for days in range(36, 50)
    ] * 25
    reset_timestamps = [
        ENTRIES_HELD_OUT_FROM + (3 - 24 * days) * HOUR for days in range(1000, 1021)
    ]
    entries_df = create_entries_df(
        spark, [entry(logged_at=ts) for ts in old_timestamps + reset_timestamps]
    )

    result = forecast_hourly_hits(entries_df, ENTRIES_HELD_OUT_FROM.date()).collect()

    assert [row.forecast_hits for row in result] == pytest.approx(
        [25 * (row.hour_start.hour == 9) for row in result]
    )


def test_next_page_prediction_outperforms_popularity_baseline(
    spark, tables, entries, is_large, capsys
):
    result = models.next_page_prediction(spark, tables).collect()

    transitions = brute_force.transitions(entries)
    training = [row for row in transitions if row[2] < ENTRIES_HELD_OUT_FROM]
    target_counts = Counter(target for _, target, _ in training)
    assert sorted(row[:2] for row in result) == sorted(
        Counter(source for source, _, _ in training).items()
    )
    for source, _, next_urls in result:
        assert 1 <= len(next_urls) == len(set(next_urls)) <= 3
        assert source not in next_urls and all(
            url in target_counts for url in next_urls
        )

    predicted = {row.from_url: row.next_urls for row in result}
    holdout = [
        row[:2]
        for row in transitions
        if row[2] >= ENTRIES_HELD_OUT_FROM and row[0] in predicted
    ]
    hit_rate = np.mean([target in predicted[source] for source, target in holdout])
    assert float(capsys.readouterr().err.split()[-1]) == pytest.approx(hit_rate)
    if is_large:
        top_targets = sorted(target_counts, key=lambda url: (-target_counts[url], url))[
            :3
        ]
        assert hit_rate >= 2 * np.mean([target in top_targets for _, target in holdout])


def test_recommendations_outperform_popularity_baseline(
    spark, tables, entries, is_large
):
    result = models.page_recommendations(spark, tables).collect()

    train_urls = defaultdict(set)
    holdout_urls = defaultdict(set)
    for view in brute_force.page_views(entries):
        (train_urls if view["logged_at"] < ENTRIES_HELD_OUT_FROM else holdout_urls)[
            view["visitor"]
        ].add(view["url"])
    url_ranking = brute_force.ranking(
        (None, url) for urls in train_urls.values() for url in urls
    )
    ranked_candidates = [
        url
        for rank, url in sorted(
            (rank, url) for _, url, _, rank in url_ranking if rank > 50
        )
    ]
    candidates = set(ranked_candidates)
    seen_counts = {
        visitor: len(urls & candidates) for visitor, urls in train_urls.items()
    }
    assert sorted(row[:2] for row in result) == sorted(
        item for item in seen_counts.items() if item[1] >= 2
    )

    model_hits = baseline_hits = 0
    for visitor, _, recommended in result:
        unseen = [url for url in ranked_candidates if url not in train_urls[visitor]]
        assert (
            len(recommended)
            == len(set(recommended).intersection(unseen))
            == min(5, len(unseen))
        )
        model_hits += not holdout_urls[visitor].isdisjoint(recommended)
        baseline_hits += not holdout_urls[visitor].isdisjoint(unseen[:5])
    if is_large:
        assert model_hits >= 1.2 * baseline_hits > 0


def test_recommendations_are_limited_to_remaining_unseen_pages(spark, tmp_path):
    top_urls = [f"/top/{i}.html" for i in range(50)]
    tail_urls = [f"/{name}/{name}.html" for name in "abcdefg"] + ["x/"]
    urls_by_visitor = {f"fan{i}": top_urls for i in range(4)}
    urls_by_visitor |= {
        "all": tail_urls,
        "most": tail_urls[2:],
        "two": tail_urls[:2],
        "": tail_urls[:1],
    }
    rows = [
        entry(visitor, url) for visitor, urls in urls_by_visitor.items() for url in urls
    ]

    result = models.page_recommendations(
        spark, write_tables(tmp_path, log_entries=rows)
    ).collect()

    assert sorted(map(tuple, result)) == [
        ("all", 8, []),
        ("most", 6, tail_urls[:2]),
        ("two", 2, tail_urls[2:7]),
    ]


def test_only_anomalous_days_are_flagged_with_their_reason(spark):
    rng = random.Random(9)

    def make_entries(visitor, urls, seconds_apart=90, day=0, **fields):
        timestamps = (
            NOON + dt.timedelta(day, seconds_apart * step) for step in range(len(urls))
        )
        return [entry(visitor, url, ts, **fields) for url, ts in zip(urls, timestamps)]

    def sample_browsing_urls():
        return [
            f"/{page}.{ext}"
            for page in rng.sample(range(99), rng.randint(1, 5))
            for ext in ("html", "png")
        ]

    rows = [
        row
        for i in range(150)
        for row in make_entries(f"person{i}", sample_browsing_urls())
    ]
    rows += make_entries("scanner", sample_browsing_urls(), day=1)
    rows += make_entries(
        "scanner", [f"/admin{i}.php" for i in range(40)], status_code=404
    )
    rows += make_entries("scraper", [f"/{i}.html" for i in range(60)])
    rows += make_entries("stuck", ["/status.json"] * 50)
    rows += make_entries("flood", [f"/{i}.png" for i in range(60)], seconds_apart=0)
    rows += [
        entry(None),
        entry("vague", None, status_code=None, bytes_sent=None),
        entry("timeless", logged_at=None),
    ]

    result_df = unusual_days(create_entries_df(spark, rows)).select(
        "visitor", "reason", "unusual_days", "active_days"
    )

    assert sorted(collect_rows(result_df)) == [
        ("flood", "bursting", 1, 1),
        ("scanner", "scanning", 1, 2),
        ("scraper", "scraping", 1, 1),
        ("stuck", "repeating", 1, 1),
    ]


def test_anomalous_visitors_are_rare_and_mostly_robots(spark, large_tables):
    flagged = {
        row.visitor
        for row in models.unusual_visitor_days(spark, large_tables).collect()
    }

    labels = [
        label
        for label in read_table_rows(large_tables, "visitor_labels")
        if label["is_robot"] is not None
    ]
    flagged_labels = [
        label["is_robot"] for label in labels if label["visitor"] in flagged
    ]
    assert len(flagged_labels) < 0.1 * len(labels)
    assert np.mean(flagged_labels) > 0.75
