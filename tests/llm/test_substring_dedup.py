"""Tests for substring deduplication against a brute-force count of every n-gram."""

import itertools
import re
from collections import Counter

import pyarrow as pa
import pytest

from hitboard.llm import plans, substring_dedup
from hitboard.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan


def brute_force_substring_dedup(rows, width):
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            i + offset
            for i, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for offset in range(width)
        }
        leading_whitespace, *tokens = re.split(
            r"(?<!\S)(?=\S)", text or "", flags=re.ASCII
        )
        deduped_text = leading_whitespace + "".join(
            token for i, token in enumerate(tokens) if i not in removed
        )
        spans = [
            list(span)
            for is_removed, span in itertools.groupby(
                range(len(words)), removed.__contains__
            )
            if is_removed
        ]
        yield doc_id, deduped_text, len(words), len(removed), [
            (span[0], len(span)) for span in spans
        ]


@pytest.mark.parametrize(("width", "counters_per_window"), [(7, 6), (7, 0.01), (1, 1)])
def test_result_is_exact_for_any_sketch_size(spark, width, counters_per_window):
    passage = generate_prose(0, 12).split()
    texts = [
        f" {generate_prose(seed, 9)}\n\n{' '.join(passage[: seed % 13])}\t{generate_prose(-seed - 99, 3)}"
        for seed in range(1, 80)
    ]
    # Windows must not cross document boundaries.
    halves = [" ".join(passage[:4]), " ".join(passage[4:8])]
    rows = [
        *enumerate(
            [*texts, *halves, "la " * 8, "lo " * 7, generate_prose(500, 40_000)]
        ),
        *edge_case_rows(generate_prose(501, 7)),
    ]

    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), width, counters_per_window, chunk_bytes=30_000
    )

    assert_rows_equal(result_df, brute_force_substring_dedup(rows, width))
    assert (
        get_physical_plan(result_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 2
    )


def test_sketch_filters_out_nearly_all_unique_windows():
    chunk = pa.table({"doc_id": [0], "text": [generate_prose(0, 50_000)], "chunk": [0]})

    sketch = substring_dedup._build_sketch_increments(chunk, 35, shards=1)
    candidates = substring_dedup._estimate_duplicates(sketch, 6)

    assert candidates["payload"].nbytes < 0.01 * sketch["payload"].nbytes


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_handles_input_without_a_full_window(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, rows)),
        brute_force_substring_dedup(rows, 50),
    )


def test_plan_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        plans.repeated_passages(spark, small_tables),
        small_tables,
        plans.REPEATED_PASSAGES_SQL,
    )
