"""Test the layout planner in isolation, and that sequence packing places every token exactly once."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hitboard.llm import plans
from hitboard.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from hitboard.llm.packing_plan import nonnegative_least_squares, plan_layouts
from hitboard.llm.segments import get_tokenizer_path
from tests.llm.made_up import create_documents_df, edge_case_rows, generate_prose
from tests.support import create_df, read_table_rows


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(plans.PACKING_TOKENIZER)


def expected_pieces(path, rows, window):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, plans.END_ID],
            "<u4",
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, min(window, len(ids) - start), len(ids), ids[
                start : start + window
            ].tobytes()


def validated_sequence_lengths(pieces, window):
    """Return sequence lengths after asserting that IDs and offsets are contiguous and no sequence exceeds ``window``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 30)).astype(float)
    target = rng.integers(0, 100, 12).astype(float)

    solution = nonnegative_least_squares(matrix, target)

    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-6).all()
        and np.allclose(neg_gradient[solution > 0], 0, atol=1e-6)
    )


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    layouts = plan_layouts({51: 6000, 27: 6000, 26: 6000, 23: 12_000, 50: 6000}, 100)

    assert sorted(layouts) == [((50, 27, 23), 6000), ((51, 26, 23), 6000)]


@pytest.mark.parametrize(
    ("median", "pieces"), [(3, 10**5), (200, 10**4), (650, 300), (650, 10**6)]
)
def test_layouts_use_every_piece_once_with_little_padding(median, pieces):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 1, pieces).astype(int) % 2048
        + 1
    )
    histogram = Counter(lengths.tolist())

    layouts = plan_layouts(histogram, 2048)

    packed_histogram = Counter()
    for layout in layouts:
        assert sum(layout.lengths) <= 2048 and layout.repeats > 0
        packed_histogram.update(
            {
                length: count * layout.repeats
                for length, count in Counter(layout.lengths).items()
            }
        )
    assert packed_histogram == histogram
    assert sum(layout.repeats for layout in layouts) <= 1.015 * lengths.sum() / 2048 + 1


@pytest.mark.parametrize("by_word", [True, False])
def test_sequences_contain_every_token_exactly_once(spark, path, by_word):
    texts = (
        [generate_prose(seed, seed % 40) for seed in range(100)]
        + ["same length"] * 100
        + [generate_prose(0, 5000), "ΟΔΟΣ. é ́,"]
    )
    rows = [*enumerate(texts), *edge_case_rows("twice")]

    packed_df = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, rows), path, plans.END_ID, 64, by_word
        ),
        64,
    )

    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(path, rows, 64)
    )
    assert np.mean(validated_sequence_lengths(pieces, 64)) > 62
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=0, window=64).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.doc_id in sequence.doc_ids
        )
        assert sequence.ids[4 * sum(sequence.lengths) :] == bytes(
            4 * (64 - sum(sequence.lengths))
        )


def test_splits_pieces_that_cannot_be_packed_together(spark, path):
    rows = [
        *((doc_id, "the " * 34) for doc_id in range(300)),
        (300, "the " * 98),
        (301, "short"),
    ]

    pieces = pack_pieces(
        tokenize_and_split(create_documents_df(spark, rows), path, plans.END_ID, 64), 64
    ).collect()

    assert np.mean(validated_sequence_lengths(pieces, 64)) > 62
    reassembled_ids = defaultdict(bytes)
    for piece in sorted(pieces):
        assert (4 * piece.start, 4 * piece.length) == (
            len(reassembled_ids[piece.doc_id]),
            len(piece.ids),
        )
        reassembled_ids[piece.doc_id] += piece.ids
    assert reassembled_ids == {
        unsplit[0]: unsplit[4] for unsplit in expected_pieces(path, rows, 1000)
    }


def test_handles_empty_input(spark, path):
    assert (
        pack_pieces(
            tokenize_and_split(create_documents_df(spark, []), path, plans.END_ID)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack_pieces(create_df(spark, [(length,)], "length int"), 64)


def test_plan_returns_expected_manifest(spark, small_tables, path):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]

    pieces = plans.packing_manifest(spark, small_tables).collect()

    expected = [
        (*piece[:3], zlib.crc32(piece[4]), piece[3])
        for piece in expected_pieces(path, rows, 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert np.mean(validated_sequence_lengths(pieces, 2048)) > 0.98 * 2048
