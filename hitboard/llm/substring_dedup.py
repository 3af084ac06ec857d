"""Exact substring deduplication with a count-min sketch prefilter.

1. Each chunk of documents sketches its word windows. The sketch for a large corpus does not fit on
   one machine, so it is sharded by hash, and a chunk sends each shard only its sparse increments:
   four bytes per window. Each shard merges them into its counters and reports back to each chunk
   which of its windows have an estimated count of two or more. Count-min never underestimates.
2. Only these candidates are grouped exactly, by a 128-bit digest of their words, which eliminates
   false positives caused by counter collisions.
3. Each chunk removes the words covered by its confirmed duplicate windows.

Duplicates within a chunk are confirmed locally, so even a passage that appears in every document
reaches a shard only about once per chunk. Nothing is broadcast or collected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hitboard.llm.arrays import (
    mix64,
    sizes_to_offsets,
    pack_rows,
    concat_ranges,
    row_sums,
    run_offsets,
    unpack_rows,
)
from hitboard.llm.documents import partition_into_chunks, select_texts
from hitboard.llm.words import Words, hash_strings, hash_windows, split_words

_SKETCH_DEPTH = 3
_MESSAGE_SCHEMA = "shard int, chunk int, payload binary"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, length: bigint>>"
# ``start`` is a word offset within the chunk. Locally confirmed windows are sent only so other chunks can match them.
_CANDIDATE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("start", "<i4")])
_CONFIRMED_MARKER = -1


class _Windows(NamedTuple):
    """The sliding windows of a chunk, stored as start offsets and word hashes."""

    starts: np.ndarray
    codes: np.ndarray
    word_hashes: np.ndarray
    width: int

    def digests(self, hash_index: int) -> np.ndarray:
        return hash_windows(self.word_hashes[hash_index][self.codes], self.width)[
            self.starts
        ]


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    counters_per_window: float = 6,
    chunk_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and the removed ``spans`` for each row.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing
    whitespace are removed if it is part of a ``window_words``-word window that also occurs elsewhere,
    in the same document or another. All occurrences are removed, so duplicate rows all become empty.
    Texts shorter than one window are unchanged. Spans use zero-based word offsets.

    ``counters_per_window`` scales the width of each sketch row, and ``chunk_bytes`` bounds task
    memory. Neither affects the result. Larger chunks produce fewer, longer messages, which pays off
    from about a terabyte of text.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    chunked_docs, shards = partition_into_chunks(select_texts(docs), chunk_bytes)
    chunks = chunked_docs.groupBy("chunk")

    sketches = chunks.applyInArrow(
        lambda chunk: _build_sketch_increments(chunk, window_words, shards),
        _MESSAGE_SCHEMA,
    )
    estimated = sketches.groupBy("shard").applyInArrow(
        lambda shard: _estimate_duplicates(shard, counters_per_window), _MESSAGE_SCHEMA
    )
    candidates = chunks.cogroup(estimated.groupBy("chunk")).applyInArrow(
        lambda chunk, responses: _find_duplicate_candidates(
            chunk, responses, window_words, shards
        ),
        f"{_MESSAGE_SCHEMA}, settled boolean",
    )
    confirmed = candidates.groupBy("shard").applyInArrow(
        _confirm_duplicate_starts, _MESSAGE_SCHEMA
    )
    return chunks.cogroup(confirmed.groupBy("chunk")).applyInArrow(
        lambda chunk, responses: _remove_duplicate_windows(
            chunk, responses, window_words
        ),
        _RESULT_SCHEMA,
    )


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort rows so word offsets are consistent across passes, since shuffle order is nondeterministic."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_windows(chunk: pa.Table, width: int) -> _Windows:
    words = split_words(_sort_chunk(chunk)["text"])
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.per_text - width + 1, 0)
    )
    return _Windows(starts, words.codes, hash_strings(words.distinct), width)


def _compute_sketch_addresses(digests: np.ndarray, shards: int) -> np.ndarray:
    """Pack each window's shard id into the upper 32 bits and the hash that selects its counters into the lower 32."""
    return ((digests >> 32) * shards >> 32) << 32 | digests & 0xFFFFFFFF


def _build_shard_messages(
    chunk: pa.Table, shards: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Build one message row per run of values with the same destination shard."""
    offsets = run_offsets(shards)
    return pa.table(
        {
            "shard": shards[offsets[:-1]].astype(np.int32),
            "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
            "payload": pack_rows(values, offsets),
        }
    )


def _build_responses(
    messages: pa.Table, values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Table:
    """Build responses that return the values selected by ``mask`` to the chunks that sent them."""
    counts = row_sums(mask, offsets)
    payload = pack_rows(values[mask], sizes_to_offsets(counts))
    return (
        messages.select(["shard", "chunk"])
        .append_column("payload", payload)
        .filter(counts > 0)
    )


def _build_sketch_increments(chunk: pa.Table, width: int, shards: int) -> pa.Table:
    """Build a chunk's sketch increments, capped at two per address since that is enough to flag a duplicate."""
    addresses = np.sort(
        _compute_sketch_addresses(_build_windows(chunk, width).digests(0), shards)
    )
    addresses = np.concatenate(
        [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
    )
    return _build_shard_messages(chunk, addresses >> 32, addresses.astype("<u4"))


def _estimate_duplicates(sketches: pa.Table, counters_per_window: float) -> pa.Table:
    increments, offsets = unpack_rows(sketches["payload"], "<u4")
    width = int(len(increments) * counters_per_window) + 1
    is_candidate = np.ones(len(increments), bool)
    for odd_multiplier in mix64(np.arange(_SKETCH_DEPTH, dtype=np.uint64)) | 1:
        buckets = ((increments * odd_multiplier >> 32) * width >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        is_candidate &= counters[buckets] > 1
    return _build_responses(sketches, increments, offsets, is_candidate)


def _find_duplicate_candidates(
    chunk: pa.Table, responses: pa.Table, width: int, shards: int
) -> pa.Table:
    """Emit each distinct candidate once, plus the start offsets of windows duplicated within the chunk."""
    increments, offsets = unpack_rows(responses["payload"], "<u4")
    candidate_addresses = (
        np.repeat(responses["shard"].to_numpy().astype(np.uint64), np.diff(offsets))
        << 32
        | increments
    )
    windows = _build_windows(chunk, width)
    high = windows.digests(0)
    is_candidate = pc.is_in(
        _compute_sketch_addresses(high, shards), pa.array(candidate_addresses)
    ).to_numpy(zero_copy_only=False)
    candidates = np.rec.fromarrays(
        [
            high[is_candidate],
            windows.digests(1)[is_candidate],
            windows.starts[is_candidate],
        ],
        _CANDIDATE_DTYPE,
    )

    order, group_offsets = _group_by_digest(candidates)
    counts = np.diff(group_offsets)
    distinct = candidates[order[group_offsets[:-1]]]
    distinct["start"][counts > 1] = _CONFIRMED_MARKER
    confirmed_starts = candidates["start"][order[np.repeat(counts > 1, counts)]]
    parts = {
        False: _build_shard_messages(
            chunk, _compute_sketch_addresses(distinct["high"], shards) >> 32, distinct
        ),
        True: _build_shard_messages(
            chunk,
            np.full(len(confirmed_starts), chunk["chunk"][0].as_py()),
            confirmed_starts,
        ),
    }
    return pa.concat_tables(
        part.append_column("settled", pa.repeat(is_confirmed, len(part)))
        for is_confirmed, part in parts.items()
    )


def _group_by_digest(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort candidates by digest, and the offsets of equal-digest groups in that order."""
    order = np.lexsort((candidates["low"], candidates["high"]))
    return order, run_offsets(candidates[["high", "low"]][order])


def _confirm_duplicate_starts(messages: pa.Table) -> pa.Table:
    requests = messages.filter(pc.invert(messages["settled"]))
    candidates, offsets = unpack_rows(requests["payload"], _CANDIDATE_DTYPE)
    order, group_offsets = _group_by_digest(candidates)
    is_duplicate = np.empty(len(candidates), bool)
    is_duplicate[order] = np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
    confirmed = _build_responses(
        requests,
        candidates["start"],
        offsets,
        is_duplicate & (candidates["start"] != _CONFIRMED_MARKER),
    )
    return pa.concat_tables(
        [confirmed, messages.filter(messages["settled"]).select(confirmed.column_names)]
    )


def _remove_duplicate_windows(
    chunk: pa.Table, responses: pa.Table, width: int
) -> pa.Table:
    chunk = _sort_chunk(chunk)
    words = split_words(chunk["text"])
    starts, _ = unpack_rows(responses["payload"], "<i4")
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + width] -= 1
    removal_mask = np.cumsum(coverage_deltas[:-1]) > 0
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text": _remove_words(chunk["text"], removal_mask),
            "n_words": words.per_text,
            "n_removed": row_sums(removal_mask, words.offsets),
            "spans": _build_removed_spans(words, removal_mask),
        }
    )


def _remove_words(texts: pa.ChunkedArray, removal_mask: np.ndarray) -> pa.Array:
    """Split at the start of each word and each text, then drop the segments of words in ``removal_mask``."""
    content, offsets = unpack_rows(texts, np.uint8)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[:-1] & ~is_space[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    keep_mask = is_space[boundaries[:-1]]
    keep_mask[~keep_mask] = ~removal_mask
    sizes = np.diff(boundaries)
    new_offsets = sizes_to_offsets(sizes * keep_mask)[
        np.searchsorted(boundaries, offsets)
    ]
    return pack_rows(content[np.repeat(keep_mask, sizes)], new_offsets, pa.string())


def _build_removed_spans(words: Words, removal_mask: np.ndarray) -> pa.Array:
    boundaries = np.union1d(run_offsets(removal_mask), words.offsets)
    is_removed = removal_mask[boundaries[:-1]]
    starts = boundaries[:-1][is_removed]
    lengths = np.diff(boundaries)[is_removed]
    offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([relative_starts, lengths], ["start", "length"]),
    )
