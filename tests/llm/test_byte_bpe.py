"""Test prefix-table encoding against tiktoken, and decoding against the original bytes."""

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from hitboard.llm import plans
from hitboard.llm.byte_bpe import (
    decode_documents,
    encode_documents,
    encode_for_editing,
    reencode_documents,
)
from hitboard.llm.prefix_bpe import SPLIT_PATTERN, PrefixEncoder, read_vocabulary
from hitboard.llm.segments import SegmentEncoder, get_tokenizer_path
from tests.llm.made_up import create_documents_df, edge_case_rows, generate_prose
from tests.support import assert_rows_equal, create_df, read_table_rows

FRAGMENTS = (
    "a",
    "aa",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    ".",
    ",",
    "'s",
    "'",
    "0",
    "é",
    "語",
    " ",
    "　",
    "\x1c",
)
text_strategy = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.text()
)
examples = settings(max_examples=300, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(get_tokenizer_path(plans.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PrefixEncoder(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@examples
@given(batch=st.lists(text_strategy, min_size=1, max_size=4))
def test_encoding_matches_tiktoken_on_cache_hits_and_misses(
    encoder, expected_ids, batch
):
    caching_encoder = SegmentEncoder(
        lambda segments: [encoder.encode(segment) for segment in segments]
    )
    caching_encoder.encode(pa.array(batch[:1]))

    ids, offsets = caching_encoder.encode(pa.array(batch))

    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == list(map(expected_ids, batch))


@examples
@given(head=text_strategy, old=text_strategy, new=text_strategy, tail=text_strategy)
def test_incremental_prefix_table_matches_full_rebuild(
    encoder, expected_ids, head, old, new, tail
):
    before = head + old + tail
    after = head + new + tail

    table = encoder.table(after, before, encoder.table(before))

    assert table == encoder.table(after) and encoder.ids_from_table(
        after, table
    ) == expected_ids(after)


def test_prefix_table_encodes_every_prefix(encoder, expected_ids):
    word = "aaaaaaainternationalizationsssss"

    table = encoder.table(word)

    assert all(
        encoder.ids_from_table(word[:end], table) == expected_ids(word[:end])
        for end in range(len(word) + 1)
    )


def test_reencodes_only_bytes_near_edit(encoder):
    before = f"{generate_prose(0, 500)} unbelievable {generate_prose(1, 500)}"
    # A real table is never all zeros, so this sentinel shows which entries were reused.
    sentinel_table = [0] * len(before.encode())

    table = encoder.table(
        before.replace("unbelievable", "unbelievers"), before, sentinel_table
    )

    assert np.count_nonzero(table) == len("ers")


def test_encode_decode_round_trip_preserves_bytes(spark, vocabulary, expected_ids):
    rows = [
        *edge_case_rows("twice"),
        (1, generate_prose(0, 50_000)),
        (2, "ab" * 5000),
        (3, " " * 3000 + "x"),
    ]

    result_df = decode_documents(
        encode_documents(create_documents_df(spark, rows), vocabulary), vocabulary
    )

    assert_rows_equal(
        result_df,
        [
            (doc_id, pack_token_ids(expected_ids(text or "")), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_reencodes_appended_text_from_stored_prefix_tables(
    spark, vocabulary, expected_ids
):
    rows = [*edge_case_rows("walk"), (1, "they'")]
    encoded_df = encode_for_editing(create_documents_df(spark, rows), vocabulary)

    reencoded_df = reencode_documents(
        encoded_df.withColumn("new_text", expr("text || 'll go'")), vocabulary
    )

    expected = [
        (doc_id, pack_token_ids(expected_ids(f"{text or ''}ll go")))
        for doc_id, text in rows
    ]
    assert_rows_equal(reencoded_df.select("doc_id", "ids"), expected)


def test_handles_empty_input_and_null_ids_and_rejects_unknown_ids(spark, vocabulary):
    def decode(ids):
        return (
            decode_documents(
                create_df(spark, [(1, ids)], "doc_id int, ids binary"), vocabulary
            )
            .first()
            .decoded
        )

    assert encode_documents(create_documents_df(spark, []), vocabulary).collect() == []
    assert decode(None) == b""
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode(pack_token_ids([10**6]))


def test_plan_returns_expected_digests(spark, small_tables, expected_ids):
    expected = []
    for row in read_table_rows(small_tables, "documents"):
        ids = expected_ids(row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))

    assert_rows_equal(plans.byte_bpe_digests(spark, small_tables), expected)
