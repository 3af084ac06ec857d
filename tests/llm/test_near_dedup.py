"""Test b-bit MinHash deduplication against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from hitboard.llm import plans
from hitboard.llm.minhash import MinHash, estimate_similarity
from hitboard.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    brute_force_connected_components,
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import assert_rows_equal, read_table_rows


def shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_near_dedup(rows, shingle_size):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    components = brute_force_connected_components(
        len(rows),
        lambda a, b: shingle_sets[a]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )
    return [
        (row[0], len(shingle_set), rows[root][0], row == rows[root])
        for row, shingle_set, root in zip(rows, shingle_sets, components, strict=True)
    ]


def test_matches_brute_force_for_cluster_spanning_many_tiles(spark, large_plans):
    base_text = generate_prose(1, 100)
    words = [f"w{number}" for number in range(200)]
    cluster_texts = [
        replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(120)
    ]
    chain_texts = [
        " ".join(words[start : start + 46]) for start in (0, 5, 10, 15, 21, 26)
    ]
    long_text = generate_prose(2, 30_000)
    rows = [
        *enumerate(
            [
                *cluster_texts,
                *chain_texts,
                long_text,
                replace_random_words(long_text, 0, 900),
                *[chain_texts[0]] * 60,
            ]
        ),
        *edge_case_rows(generate_prose(3, 20)),
    ]

    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), shingle_words=2, tile_documents=6
    )

    expected = brute_force_near_dedup(rows, 2)
    # A five-word shift gives a Jaccard similarity of exactly 0.8; a six-word shift falls below that threshold.
    assert [component for _, _, component, _ in expected[120:126]] == [120] * 4 + [
        124
    ] * 2
    assert_rows_equal(groups_df, expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(4, 200)
    rows = [
        (None, text),
        (7, replace_random_words(text, 0, 2)),
        *[(5, text.lower())] * 2,
        (8, "a b"),
        (9, None),
        (10, ""),
    ]

    assert_rows_equal(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in rows[3:]],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("shared", "own"), [(0, 50), (4, 2), (8, 1), (400, 50), (400, 200)]
)
def test_similarity_estimate_is_unbiased_and_near_duplicates_pass_both_filters(
    shared, own
):
    minhash = MinHash(1, 0.8)
    similarity = shared / (shared + 2 * own)
    texts_by_side = [
        [
            " ".join(f"{pair}.{side * (i >= shared)}.{i}" for i in range(shared + own))
            for pair in range(300)
        ]
        for side in "ab"
    ]
    (_, left_bands, left_signatures), (_, right_bands, right_signatures) = (
        minhash.sketch(pa.array(texts)) for texts in texts_by_side
    )

    estimates = np.diag(estimate_similarity(left_signatures, right_signatures))

    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.01)
        and estimates.std() < 0.05
    )
    if similarity >= 0.8:
        assert (left_bands == right_bands).any(axis=1).all() and (
            estimates >= minhash.least_estimate
        ).all()


def test_plan_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]

    assert_rows_equal(
        plans.near_duplicates(spark, small_tables), brute_force_near_dedup(rows, 2)
    )
