"""The words of a batch of texts, and windows of consecutive words, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hitboard.llm.arrays import to_contiguous, mix64, sizes_to_offsets, row_sums


class Words(NamedTuple):
    """Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Cut texts at blanks, tabs, line ends, vertical tabs and form feeds, and at nothing else."""
    pieces = pc.ascii_split_whitespace(to_contiguous(texts))
    words = pieces.flatten()
    offsets = pieces.offsets.to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = sizes_to_offsets(row_sums(is_word, offsets))
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Two independent 64-bit hashes of every string, as an array of two rows."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<u8")
        .reshape(-1, 2)
        .T.copy()
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of ``hashes[i:i + width]`` for every ``i`` at which a whole window begins."""
    return mix64(_fold_windows(hashes, width, lambda left, right: mix64(left) + right))


def factorize_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Like ``hash_windows``, but small integers that are equal only for equal windows of this array."""

    def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left << 32 | right, return_inverse=True)[1]

    return _fold_windows(codes.astype(np.int64), width, number_pairs)


def _fold_windows(
    values: np.ndarray, width: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Double the span that each value stands for; the last two halves overlap to make up the width."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = join(values[:-step], values[step:])
        span += step
    return values
