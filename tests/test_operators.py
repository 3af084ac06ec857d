"""Test the skew-resistant joins and window operators against naive reference implementations."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from hitboard import tuning
from hitboard.operators.as_of import count_as_of
from hitboard.operators.cooccurrence import find_top_cooccurrences
from hitboard.operators.joins import lookup_join, tiled_join
from hitboard.operators.ranges import lookup_best_range
from hitboard.operators.sequences import with_position, with_previous
from tests import brute_force
from tests.made_up import NOON
from tests.support import (
    assert_rows_equal,
    with_row_counter,
    create_df,
    get_physical_plan,
)


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("is_broadcast", [True, False])
def test_lookup_join_returns_same_rows_when_broadcast_or_salted(
    spark, set_limit, many_partitions, how, is_broadcast
):
    set_limit(tuning.BROADCAST_BYTES, 1000 if is_broadcast else 100)
    set_limit(tuning.TASK_ROWS, 200)
    rows = [
        (key, i)
        for i, key in enumerate([1] * 2000 + [None] * 1000 + [9] * 1000 + [2, 3])
    ]
    names = {1: "one", 2: "two", 4: "four", None: "none"}
    lookup_df = create_df(spark, names.items(), "key int, name string")

    joined_df = lookup_join(
        create_df(spark, rows, "key bigint, number int"), lookup_df, ["key"], how
    )

    (join_node,) = (
        node
        for node in get_physical_plan(joined_df).splitlines()
        if "Join" in node and "_other_key" in node
    )
    assert ("Broadcast" in join_node, "_salt" in join_node) == (
        is_broadcast,
        not is_broadcast,
    )
    expected = {
        "inner": [(*row, names[row[0]]) for row in rows if row[0] in names],
        "left": [(*row, names.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in names],
        "left_anti": [row for row in rows if row[0] not in names],
    }
    assert_rows_equal(joined_df, expected[how])


def test_lookup_join_distributes_identical_rows_across_partitions(
    spark, set_limit, many_partitions
):
    set_limit(tuning.BROADCAST_BYTES, 0)
    set_limit(tuning.TASK_ROWS, 500)
    duplicates_df = spark.range(20_000, numPartitions=40).select(
        (col("id") * 0).alias("key")
    )

    joined_df = lookup_join(
        duplicates_df,
        create_df(spark, [(0, "hot")], "key bigint, name string"),
        ["key"],
    )

    assert max_partition_size(joined_df) < 8_000


def test_lookup_join_evaluates_expensive_input_once(spark, set_limit):
    set_limit(tuning.BROADCAST_BYTES, 0)
    input_df, row_counter = with_row_counter(spark.range(100))

    joined_df = lookup_join(
        input_df.groupBy(expr("id % 2 AS key")).count(),
        create_df(spark, [(0,)], "key bigint"),
        ["key"],
    )

    assert_rows_equal(joined_df, [(0, 50)])
    assert row_counter.value == 100


@pytest.mark.parametrize("outer", [False, True])
def test_tiled_join_matches_standard_join_and_distributes_hot_key(
    spark, set_limit, outer
):
    set_limit(tuning.STRIPE_ROWS, 10)
    left_df = create_df(
        spark, enumerate([1] * 100 + [2, 2, 3, None]), "a int, key int"
    ).select("key", "a")
    right_df = create_df(
        spark, enumerate([1] * 80 + [2, 4, None]), "b int, key int"
    ).select("key", "b")

    joined_df = tiled_join(left_df, right_df, ["key"], outer)

    assert_rows_equal(
        joined_df, left_df.join(right_df, "key", "full" if outer else "inner").collect()
    )
    assert max_partition_size(joined_df) < 100 * 80 / 3


@pytest.fixture
def long_groups():
    rng = random.Random(2)
    timestamps = rng.sample(range(900), 500)
    return [
        (rng.choice(("hot", "hot", "hot", None, "a", "b", f"rare{ts}")), ts)
        for ts in timestamps
    ]


def test_previous_row_across_block_boundaries(spark, many_partitions, long_groups):
    result_df = with_previous(
        create_df(spark, long_groups, "who string, at int"), ["who"], ["at"]
    )

    expected = [
        (
            key,
            ts,
            max(
                (
                    other_ts
                    for other_key, other_ts in long_groups
                    if other_key == key and other_ts < ts
                ),
                default=None,
            ),
        )
        for key, ts in long_groups
    ]
    assert_rows_equal(result_df.select("who", "at", "previous.at"), expected)
    assert max_partition_size(result_df) < len(long_groups) / 6


def test_position_across_block_boundaries(spark, many_partitions, long_groups):
    result_df = with_position(
        create_df(spark, long_groups, "who string, at int"), ["who"], ["at"]
    )

    expected = [
        (
            key,
            ts,
            sum(
                other_key == key and other_ts <= ts
                for other_key, other_ts in long_groups
            ),
        )
        for key, ts in long_groups
    ]
    assert_rows_equal(result_df, expected)


def test_range_lookup_handles_nested_overlapping_and_inverted_ranges(spark):
    rng = random.Random(4)
    bounds = [
        (low, low + rng.randint(-5, 40)) for low in rng.choices(range(-10, 150), k=30)
    ] + [(255, 999), (0, 0)]
    base_ranges = [
        (low, high, (high - low) * 100 + i) for i, (low, high) in enumerate(bounds)
    ]

    for ranges in (base_ranges, [*base_ranges, (0, 255, 10**6)]):
        result_df = lookup_best_range(
            spark.range(256),
            "id",
            create_df(spark, ranges, "low bigint, high bigint, choice int"),
            bits=8,
        )
        expected = [
            (
                point,
                min(
                    (choice for low, high, choice in ranges if low <= point <= high),
                    default=None,
                ),
            )
            for point in range(256)
        ]
        assert_rows_equal(result_df, expected)


def test_count_as_of_uses_revision_effective_at_event_time(spark):
    rng = random.Random(5)
    timestamps = [NOON + dt.timedelta(hours=6 * step) for step in range(20)]
    revisions = [
        (key, ts, f"{key}{ts}") for key in "ab" for ts in rng.sample(timestamps[2:], 5)
    ]
    events = [
        (
            rng.choice("aabc"),
            rng.choice(timestamps) + dt.timedelta(0, 0, rng.randint(-1, 1)),
        )
        for _ in range(600)
    ]

    counts_df = count_as_of(
        create_df(spark, events, "key string, moment timestamp_ntz"),
        create_df(
            spark, revisions, "key string, moment timestamp_ntz, revision string"
        ),
        "key",
    )

    def get_revision_as_of(key, ts):
        return max(
            (row for row in revisions if row[0] == key and row[1] <= ts),
            default=(None,) * 3,
        )[2]

    expected = Counter(
        (key, ts.date(), get_revision_as_of(key, ts)) for key, ts in events
    )
    assert_rows_equal(
        counts_df.groupBy("key", "date", "revision").sum("count"),
        [(*key, n) for key, n in expected.items()],
    )


def test_count_as_of_preaggregates_hot_key_even_on_revision_date(spark):
    events = [
        ("hot", NOON + dt.timedelta(seconds=step / 2)) for step in range(-3600, 3600)
    ]
    revisions_df = create_df(
        spark,
        [("hot", NOON, "new")],
        "key string, moment timestamp_ntz, revision string",
    )

    counts_df = count_as_of(
        create_df(spark, events, "key string, moment timestamp_ntz"),
        revisions_df,
        "key",
    )

    minutes_without_revision = 59
    events_in_revision_minute = 120
    assert counts_df.count() == minutes_without_revision + events_in_revision_minute


def test_cooccurrences_avoid_pair_explosion_for_huge_basket(spark):
    items_df = spark.range(200_000).withColumnRenamed("id", "product")
    huge_basket_df = items_df.selectExpr("-1L AS basket", "product")
    # These baskets are also large, and all but two items in each are unique to that basket.
    other_baskets_df = items_df.selectExpr(
        "product div 50 AS basket", "if(product % 50 < 2, product, -product) AS product"
    )

    result_df = find_top_cooccurrences(
        huge_basket_df.union(other_baskets_df), ["basket"], "product", n=3
    )

    first_items = range(0, 200_000, 50)
    assert_rows_equal(
        result_df,
        [
            (*pair, 2, 1, 2)
            for item in first_items
            for pair in permutations((item, item + 1))
        ],
    )


@pytest.mark.parametrize("small_basket", [100, 5, 0])
def test_top_cooccurrences_are_exact_for_any_basket_size_threshold(
    spark, set_limit, small_basket
):
    set_limit(tuning.SMALL_BASKET_ITEMS, small_basket)
    set_limit(tuning.STRIPE_ROWS, 20)
    rng = random.Random(6)
    sizes = [rng.randint(1, 6) for _ in range(150)] + [40, 60, 60, 90, 150]
    rows = [
        (basket, int(70 * rng.random() ** 2.5))
        for basket, size in enumerate(sizes)
        for _ in range(size)
    ]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)

    result_df = find_top_cooccurrences(
        create_df(spark, rows, "basket int, product int"), ["basket"], "product", n=3
    )

    expected = [
        (
            item,
            other_item,
            pair_count,
            rank,
            sum(item in items for items in baskets.values()),
        )
        for item, other_item, pair_count, rank in brute_force.ranking(
            pair for items in baskets.values() for pair in permutations(items, 2)
        )
        if pair_count >= 2 and rank <= 3
    ]
    assert_rows_equal(result_df, expected)
