"""Test MaxScore top-k search against brute-force scoring of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from hitboard.llm import plans
from hitboard.llm.max_score import ShardIndex, quantize, top_k_search
from tests.support import assert_matches_sql, assert_rows_equal, create_df

VECTORS_SCHEMA = "vec_id bigint, vector array<int>, score string"


def brute_force_top_k(queries, vectors, k):
    def filter_valid_vectors(rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector, _ in rows
            if None not in (vec_id, vector, *(vector or ()))
        ]

    for query_id, query in set(filter_valid_vectors(queries)):
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in filter_valid_vectors(vectors)
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        )


@pytest.mark.parametrize(("k", "shard_vectors"), [(5, 40), (5, 1000), (400, 40)])
def test_top_k_matches_brute_force_with_ties_zeros_and_negative_scores(
    spark, k, shard_vectors
):
    rng = random.Random(k)
    vectors = [rng.choices((-9, -1, 0, 0, 0, 1, 2, 7), k=6) for _ in range(150)] + [
        [3, 0, 0, 1, 0, 0]
    ] * 75
    vectors += [[0] * 6, [], [-4], [1] * 9, None, [1, None, 1]]
    rows = [(vec_id, vector, "clash") for vec_id, vector in enumerate(vectors)]
    rows += [rows[0], (None, [9] * 6, None)]
    queries = rows[::10] + rows[-8:]

    result_df = top_k_search(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        k,
        shard_vectors,
        block_queries=9,
    )

    assert_rows_equal(result_df, brute_force_top_k(queries, rows, k))


def test_skips_most_postings_of_low_impact_terms():
    rng = np.random.default_rng(0)
    inverse_frequency = np.arange(1, 41) ** 2
    vectors = (
        (rng.random((5000, 40)) < 20 / inverse_frequency)
        * rng.integers(1, 4, (5000, 40))
        * inverse_frequency
    )
    query = np.isin(np.arange(40), [0, 1, 2, 3, 4, 38]).astype(np.int64)
    index = ShardIndex(np.arange(5000), vectors, k=10)

    _, scores = index.search(query, own_id=-1)

    assert scores.tolist() == sorted(vectors @ query, reverse=True)[:10]
    assert index.weights_read < 0.1 * np.count_nonzero(vectors * query)


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        ShardIndex(np.arange(1), np.array([[2**40]]), k=1).search(
            np.array([2**40]), own_id=5
        )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    cases = {
        (0.5, -0.0001): [512, -1],
        (float("nan"),): None,
        (1.0, float("-inf")): None,
        (None,): None,
        None: None,
    }

    quantized_df = create_df(spark, enumerate(cases), "at int, x array<float>").select(
        "at", quantize(col("x"))
    )

    assert_rows_equal(quantized_df, enumerate(cases.values()))


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_df(spark, [(1, [1], None)], VECTORS_SCHEMA)

    assert (
        top_k_search(empty_df, single_row_df)
        .union(top_k_search(single_row_df, empty_df))
        .union(top_k_search(single_row_df, single_row_df))
        .collect()
        == []
    )


def test_plan_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        plans.nearest_vectors(spark, small_tables),
        small_tables,
        plans.NEAREST_VECTORS_SQL,
    )
