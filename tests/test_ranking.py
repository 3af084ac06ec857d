"""Test the counting, ranking and pairing operators and the report built on them."""

import random

import pytest

from hitboard import tuning
from hitboard.analytics.report import (
    paired_rankings,
    register_paired_view,
    report_from_view,
    top_report,
)
from hitboard.operators.pairing import align_by_rank, pair_by_rank
from hitboard.operators.ranking import (
    collect_top_n,
    count_within,
    rank_within,
    top_n_within,
)
from hitboard.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows

MONDAY, TUESDAY = "20240212", "20240213"
URLS_BY_DAY_AND_VISITOR = {
    (MONDAY, "ann"): ["/1", "/1", "/2", "/3"],
    (MONDAY, "bob"): ["/1", "/1", "/2"],
    (MONDAY, "cat"): ["/1", "/4"],
    (MONDAY, "dan"): ["/5"],
    (MONDAY, "eve"): ["/6"],
    (MONDAY, "fay"): ["/6"],
    (TUESDAY, "fay"): ["/3"],
}
EXPECTED_REPORT = [
    (MONDAY, 1, "/1", 5, "ann", 4),
    (MONDAY, 2, "/2", 2, "bob", 3),
    (MONDAY, 2, "/6", 2, "bob", 3),
    (MONDAY, 3, None, None, "cat", 2),
    *(
        (MONDAY, 4, url, 1, visitor, 1)
        for url in ("/3", "/4", "/5")
        for visitor in ("dan", "eve", "fay")
    ),
    (TUESDAY, 1, "/3", 1, "fay", 1),
]
HITS_SCHEMA = "day string, visitor string, url string"


@pytest.fixture
def hits(spark):
    return create_df(
        spark,
        [
            (day, visitor, url)
            for (day, visitor), urls in URLS_BY_DAY_AND_VISITOR.items()
            for url in urls
        ],
        HITS_SCHEMA,
    )


@pytest.fixture
def skewed_pairs():
    rng = random.Random(1)
    values = [None, "", "a", "A", "a ", *(f"v{i}" for i in range(300))]
    return [
        (rng.choice((1, 1, 2, None)), values[int(len(values) * rng.random() ** 4)])
        for _ in range(3000)
    ]


def test_ties_share_a_rank_and_leave_a_gap(hits):
    monday_rows = [
        ("/1", 5, 1),
        ("/2", 2, 2),
        ("/6", 2, 2),
        ("/3", 1, 4),
        ("/4", 1, 4),
        ("/5", 1, 4),
    ]
    ranked_df = rank_within(hits, "url")

    assert ranked_df.dtypes == [
        ("day", "string"),
        ("url", "string"),
        ("count", "bigint"),
        ("daily_rank", "int"),
    ]
    assert_rows_equal(
        ranked_df, [*((MONDAY, *row) for row in monday_rows), (TUESDAY, "/3", 1, 1)]
    )


def test_top_n_returns_top_value_per_day(hits):
    assert_rows_equal(
        top_n_within(hits, "visitor", 1),
        [(MONDAY, "ann", 4, 1), (TUESDAY, "fay", 1, 1)],
    )


@pytest.mark.parametrize("broadcast_bytes", [tuning.BROADCAST_BYTES.default, 0])
def test_ranking_supports_arbitrary_column_and_partition_key(
    spark, set_limit, skewed_pairs, broadcast_bytes
):
    set_limit(tuning.BROADCAST_BYTES, broadcast_bytes)
    set_limit(tuning.TASK_ROWS, 20)
    df = create_df(spark, skewed_pairs, "month int, product string")

    assert_rows_equal(
        rank_within(df, "product", key="month"), brute_force.ranking(skewed_pairs)
    )


@pytest.mark.parametrize("n", [-1, 0, 7, 60, 10**12])
def test_top_n_matches_full_ranking_filtered_by_rank(spark, skewed_pairs, n):
    df = create_df(spark, skewed_pairs, "day int, url string")

    assert_rows_equal(
        top_n_within(df, "url", n),
        [row for row in brute_force.ranking(skewed_pairs) if row[3] <= n],
    )


def test_top_n_prunes_columns_and_reduces_rows_before_each_shuffle(spark, small_tables):
    plan = get_physical_plan(
        top_n_within(read_table(spark, small_tables, "log_entries"), "url", 5)
    )

    assert "ReadSchema: struct<day:string,url:string>" in plan
    assert "partial_count" in plan
    assert plan.count("5, Partial") == 2


@pytest.mark.parametrize("n", [0, 2, 4])
def test_report_is_sorted_and_cross_joins_ties(hits, n):
    assert collect_rows(top_report(hits, n)) == [
        row for row in EXPECTED_REPORT if row[1] <= n
    ]


def test_tiled_join_produces_same_pairs(hits, set_limit):
    set_limit(tuning.STRIPE_ROWS, 1)
    paired_df = paired_rankings(hits)

    assert "_row" in get_physical_plan(paired_df)
    assert_rows_equal(paired_df, EXPECTED_REPORT)


@pytest.mark.parametrize("max_rank", [None, 3])
def test_paired_rankings_scan_input_once(spark, hits, max_rank):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    paired_df = paired_rankings(
        hits.mapInArrow(count_rows, HITS_SCHEMA), max_rank=max_rank
    )

    assert_rows_equal(
        paired_df,
        [row for row in EXPECTED_REPORT if max_rank is None or row[1] <= max_rank],
    )
    assert row_counter.value == hits.count()


def test_pairs_columns_of_different_types_without_broadcast(
    spark, set_limit, skewed_pairs
):
    rows = [
        (month, product, i % 37 or None)
        for i, (month, product) in enumerate(skewed_pairs)
    ]
    df = create_df(spark, rows, "month int, item string, side int")
    columns = ("item", "side")
    expected = collect_rows(
        pair_by_rank(
            *(rank_within(df, column, "month") for column in columns), *columns, "month"
        )
    )
    set_limit(tuning.BROADCAST_BYTES, 0)
    set_limit(tuning.TASK_ROWS, 20)
    set_limit(tuning.STRIPE_ROWS, 2)

    assert_rows_equal(paired_rankings(df, columns, "month"), expected)
    assert_rows_equal(
        paired_rankings(df, columns, "month", 20),
        [row for row in expected if row[1] <= 20],
    )


@pytest.mark.parametrize("stripe_rows", [tuning.STRIPE_ROWS.default, 1])
def test_null_values_pair_but_null_days_do_not(spark, set_limit, stripe_rows):
    set_limit(tuning.STRIPE_ROWS, stripe_rows)
    df = create_df(
        spark,
        [(None, "ann", "/1"), (MONDAY, None, None), (TUESDAY, "", "")],
        HITS_SCHEMA,
    )

    assert_rows_equal(
        paired_rankings(df),
        [
            (None, 1, "/1", 1, None, None),
            (None, 1, None, None, "ann", 1),
            (MONDAY, 1, None, 1, None, 1),
            (TUESDAY, 1, "", 1, "", 1),
        ],
    )


def test_pair_by_rank_joins_arbitrary_rankings_and_preserves_types(spark):
    pages_df = create_df(
        spark,
        [(7, "/1", 300, 1), (7, "/2", 200, 2)],
        "week int, page string, count int, daily_rank int",
    )
    users_df = create_df(
        spark,
        [(7, 41, 30, 1), (7, 42, 20, 2)],
        "week int, user bigint, count int, daily_rank int",
    )
    paired_df = pair_by_rank(pages_df, users_df, "page", "user", key="week")

    assert paired_df.dtypes[2:] == [
        ("page", "string"),
        ("page_count", "int"),
        ("user", "bigint"),
        ("user_count", "int"),
    ]
    assert_rows_equal(paired_df, [(7, 1, "/1", 300, 41, 30), (7, 2, "/2", 200, 42, 20)])


def test_aligned_rankings_contain_each_value_once(hits):
    aligned_df = align_by_rank(
        top_n_within(hits, "url", 9), top_n_within(hits, "visitor", 9), "url", "visitor"
    )

    assert_rows_equal(
        aligned_df.filter(aligned_df.day == MONDAY).select(
            "daily_rank", "tie_place", "url", "visitor"
        ),
        [
            (1, 1, "/1", "ann"),
            (2, 1, "/2", "bob"),
            (2, 2, "/6", None),
            (3, 1, None, "cat"),
            (4, 1, "/3", "dan"),
            (4, 2, "/4", "eve"),
            (4, 3, "/5", "fay"),
        ],
    )


def test_report_from_view_handles_identifiers_that_need_quoting(spark, hits):
    view = "top; of `today`"
    columns = ("the page", "select")
    renamed_df = hits.withColumnsRenamed({"url": columns[0], "visitor": columns[1]})
    register_paired_view(renamed_df.limit(1), view, columns, max_rank=1)
    register_paired_view(renamed_df, view, columns)

    assert collect_rows(report_from_view(spark, view, 3, columns)) == [
        row for row in EXPECTED_REPORT if row[1] <= 3
    ]
    assert (
        collect_rows(report_from_view(spark, view, columns=columns)) == EXPECTED_REPORT
    )


def test_report_from_view_rejects_n_above_max_rank(spark, hits):
    register_paired_view(hits, "shallow", max_rank=2)

    assert collect_rows(report_from_view(spark, "shallow", 1)) == [
        row for row in EXPECTED_REPORT if row[1] == 1
    ]
    with pytest.raises(ValueError, match="ends at rank 2"):
        report_from_view(spark, "shallow", 3)


def test_collect_top_n_breaks_ties_by_value(spark):
    scores_df = create_df(
        spark,
        [(1, "c", 2), (1, "b", 2), (1, "a", 1), (1, "d", 3), (2, "a", 0)],
        "k int, v string, s int",
    )

    assert_rows_equal(
        collect_top_n(scores_df, "k", "v", ["s"], 3, "best"),
        [(1, ["d", "b", "c"]), (2, ["a"])],
    )


@pytest.mark.parametrize("column", ["day", "count", "DAILY_RANK"])
def test_rejects_colliding_column_name(hits, column):
    with pytest.raises(ValueError, match="collide"):
        count_within(hits, column)


def test_rejects_pairing_column_with_itself(hits):
    with pytest.raises(ValueError, match="collide"):
        top_report(hits, columns=("url", "url"))


@pytest.mark.parametrize("n", ["5", 2.5, True, None])
def test_rejects_non_integer_n(hits, n):
    with pytest.raises(ValueError, match="whole number"):
        top_report(hits, n)
