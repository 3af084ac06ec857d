"""b-bit MinHash of word shingles (Li and König, 2010), for use inside tasks."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitboard.llm.arrays import unique_per_row, mix64, sizes_to_offsets, concat_ranges
from hitboard.llm.words import (
    Words,
    hash_strings,
    hash_windows,
    factorize_windows,
    split_words,
)

_NUM_PERMUTATIONS = 256
_BITS_PER_HASH = 2
_LOW_BIT_MASK = 0x5555555555555555
SIGNATURE_LONGS = _NUM_PERMUTATIONS * _BITS_PER_HASH // 64

# A pair exactly at the threshold shares no band with less than this probability, and its estimate
# may fall short by this many standard deviations. More similar pairs are far safer still.
_BAND_MISS_PROBABILITY = 1e-5
_ESTIMATE_DEVIATIONS = 5


class MinHash:
    """Sketches and tests for a Jaccard similarity of at least ``threshold``.

    A text's set holds its distinct runs of ``shingle_words`` words, with A to Z lower-cased. A
    shorter text is a single shingle, and a text without words has the empty set.
    """

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self._width = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self.band_rows = max(
            rows
            for rows in range(1, _NUM_PERMUTATIONS + 1)
            if rows == 1
            or (1 - threshold**rows) ** (_NUM_PERMUTATIONS // rows)
            < _BAND_MISS_PROBABILITY
        )
        chance = 2**-_BITS_PER_HASH
        agreement = chance + (1 - chance) * threshold
        deviation = math.sqrt(agreement * (1 - agreement) / _NUM_PERMUTATIONS) / (
            1 - chance
        )
        self.least_estimate = threshold - _ESTIMATE_DEVIATIONS * deviation

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the size of its set, a row of band keys and a packed signature."""
        words = split_words(pc.ascii_lower(texts))
        padded, starts, offsets = self._lay_out(
            words, hash_strings(words.distinct)[0][words.codes]
        )
        shingles, _, offsets = unique_per_row(
            hash_windows(padded, self._width)[starts], offsets
        )
        minima = _compute_minhashes(shingles.astype(np.uint32), offsets)

        bands = _NUM_PERMUTATIONS // self.band_rows
        band_keys = (
            minima[:, : bands * self.band_rows]
            .reshape(len(minima), bands, self.band_rows)
            .sum(axis=2)
        )
        low_bits = (minima & (2**_BITS_PER_HASH - 1)).reshape(
            len(minima), SIGNATURE_LONGS, 64 // _BITS_PER_HASH
        )
        signatures = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, _BITS_PER_HASH, dtype=np.uint64), axis=2
        )
        return np.diff(offsets), band_keys.view(np.int64), signatures

    def full_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sets as values and offsets, numbered without hashing: equal numbers are equal shingles."""
        words = split_words(pc.ascii_lower(texts))
        padded, starts, offsets = self._lay_out(words, words.codes + 1)
        shingles, _, offsets = unique_per_row(
            factorize_windows(padded, self._width)[starts], offsets
        )
        return shingles, offsets

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )

    def _lay_out(
        self, words: Words, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words' values with short texts filled up by zeros, where shingles begin, and each text's offsets."""
        lengths = np.where(
            words.per_text > 0, np.maximum(words.per_text, self._width), 0
        )
        beginnings = sizes_to_offsets(lengths)
        padded = np.zeros(beginnings[-1], values.dtype)
        padded[concat_ranges(beginnings[:-1], words.per_text)] = values
        shingles = np.maximum(lengths - self._width + 1, 0)
        return (
            padded,
            concat_ranges(beginnings[:-1], shingles),
            sizes_to_offsets(shingles),
        )


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The estimated Jaccard similarity of each of some signatures with each of some others.

    Different minima share their low bits by chance, and that share of the agreements is taken off.
    """
    differing = np.zeros((len(left), len(right)), np.int16)
    for position in range(SIGNATURE_LONGS):
        difference = left[:, position, None] ^ right[None, :, position]
        differing += np.bitwise_count((difference | difference >> 1) & _LOW_BIT_MASK)
    chance = 2**-_BITS_PER_HASH
    return (1 - differing / _NUM_PERMUTATIONS - chance) / (1 - chance)


def _compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each set's minimum under every permutation, scrambled so that low bits are independent between them."""
    seeds = mix64(np.arange(_NUM_PERMUTATIONS, dtype=np.uint64))
    filled = np.diff(offsets) > 0
    starts = offsets[:-1][filled]
    permuted = np.empty_like(shingles)
    found = np.empty((_NUM_PERMUTATIONS, len(starts)), np.uint32)
    for odd_factor, row in zip(seeds.astype(np.uint32) | 1, found, strict=True):
        np.minimum.reduceat(
            np.multiply(shingles, odd_factor, out=permuted), starts, out=row
        )
    minima = np.zeros((len(filled), _NUM_PERMUTATIONS), np.uint64)
    minima[filled] = found.T
    return mix64(minima + seeds)
