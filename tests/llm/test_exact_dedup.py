"""Test block-based exact deduplication against grouping by the full text."""

from pyspark.sql.functions import collect_list, expr, inline, struct

from hitboard.llm import plans
from hitboard.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    assign_text_ids,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    create_documents_df,
    edge_case_rows,
    generate_prose,
)
from tests.support import assert_matches_sql, assert_rows_equal


def test_duplicate_groups_match_grouping_by_text(spark):
    # Cover texts that differ only in length, block order or last byte, plus one heavily duplicated text.
    similar_texts = [
        "abcd" * num_blocks + suffix
        for num_blocks in range(10)
        for suffix in ("", "a", "ABCD")
    ] + ["abcdwxyz", "wxyzabcd"]
    rows = [
        *enumerate(similar_texts + ["the same über and over"] * 400),
        *edge_case_rows("twice"),
    ]

    marked_df = mark_exact_duplicates(create_documents_df(spark, rows), block_bytes=4)

    expected = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (doc_id, text, "key", keep_id, len(group_ids), doc_id == keep_id)
        )
    assert_rows_equal(
        marked_df.select("doc_id", "text", "key", "keep_id", "group_size", "kept"),
        expected,
    )


def test_hash_collisions_get_distinct_text_ids(spark):
    texts_df = spark.range(300_000).selectExpr("id AS key", "md5(string(id)) AS text")
    hash_groups_df = texts_df.groupBy(expr("hash(binary(text))")).agg(
        collect_list(struct("key", "text")).alias("rows")
    )
    collisions_df = hash_groups_df.filter("size(rows) > 1").select(inline("rows"))

    text_ids = [row.name for row in assign_text_ids(collisions_df, 64).collect()]

    assert len(set(text_ids)) == len(text_ids) > 1


def test_deduplicates_long_texts_and_preserves_columns(spark):
    long_text = generate_prose(0, 2000) * 500
    rows = [
        (1, long_text),
        (2, long_text),
        (2, long_text),
        (3, long_text + "."),
        (4, "Case"),
        (5, "case"),
        (6, None),
        (0, ""),
    ]

    deduplicated_df = drop_exact_duplicates(
        create_documents_df(spark, rows), fold_case=False, block_bytes=2**20
    )

    assert_rows_equal(
        deduplicated_df, [(*rows[i], *CONFLICTING_COLUMNS) for i in (1, 3, 4, 5, 6)]
    )


def test_handles_empty_input(spark):
    assert (
        mark_exact_duplicates(create_documents_df(spark, []))
        .select("keep_id", "group_size", "kept")
        .collect()
        == []
    )


def test_plan_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        plans.exact_duplicates(spark, small_tables),
        small_tables,
        plans.EXACT_DUPLICATES_SQL,
    )
