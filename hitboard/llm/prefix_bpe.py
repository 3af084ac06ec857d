"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible, i.e.
unchanged when re-encoded in isolation. So of all tokens ending at a given byte, exactly one is
compatible with the last token of the preceding prefix. A table of each prefix's last token therefore
gives the encoding of any prefix by backtracking, and stays valid for any text with the same leading bytes.

Bytes are represented as Latin-1 strings, one character per byte, for the Aho-Corasick automaton to search.
"""

from __future__ import annotations

import base64
import itertools
import math
import os
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import regex

# Pre-tokenization pattern for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PAIRS = 400_000


class Vocabulary(NamedTuple):
    """The ``ranks`` of all tokens, and the final merge pair (``halves``) of each token reachable by merging."""

    ranks: dict[str, int]
    halves: dict[int, tuple[int, int]]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tiktoken rank file: each line holds a token in base64 and its rank, which is also its id."""
    with open(path, "rb") as rank_file:
        fields = [line.split() for line in rank_file if line.strip()]
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in fields
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    last_merges = {rank: _last_merge(token, ranks) for token, rank in ranks.items()}
    merge_pairs = {rank: pair for rank, pair in last_merges.items() if pair}
    if any(
        part > rank and part in merge_pairs
        for rank, pair in merge_pairs.items()
        for part in pair
    ):
        raise ValueError(
            f"{path} ranks a token before its parts, so it is not a list of merges"
        )
    return Vocabulary(ranks, merge_pairs)


class PrefixEncoder:
    """BPE encoder that, like tiktoken, encodes each split-pattern match independently, without special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks, self._halves = vocabulary
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            if len(token) == 1 or rank in self._halves:
                self._automaton.add_word(token, (rank, len(token)))
        self._automaton.make_automaton()
        self._longest = max(map(len, self._ranks))
        self._verdicts: dict[int, bool] = {}

    def encode(self, text: str) -> list[int]:
        ids = []
        for piece in self._pieces(text):
            ids += self._read_back(piece, self._extend(piece, []))
        return ids

    def table(
        self, text: str, previous_text: str = "", previous_table: Sequence[int] = ()
    ) -> list[int]:
        """Return the last token of every byte prefix of each piece.

        Given a previous version of the text and its table, reuse the entries for the unchanged text
        before and after the edit.
        """
        pieces = self._pieces(text)
        previous_pieces = self._pieces(previous_text)
        prefix_count = _common_prefix_length(pieces, previous_pieces)
        suffix_count = _common_prefix_length(
            pieces[:prefix_count:-1], previous_pieces[:prefix_count:-1]
        )
        prefix_bytes = sum(map(len, pieces[:prefix_count]))
        table = list(previous_table[:prefix_bytes])
        partial_bytes = (
            _common_prefix_length(pieces[prefix_count], previous_pieces[prefix_count])
            if prefix_count < min(len(pieces), len(previous_pieces))
            else 0
        )
        for piece in pieces[prefix_count : len(pieces) - suffix_count]:
            table += self._extend(
                piece, list(previous_table[prefix_bytes : prefix_bytes + partial_bytes])
            )
            partial_bytes = 0
        table += previous_table[
            len(previous_table) - sum(map(len, pieces[len(pieces) - suffix_count :])) :
        ]
        return table

    def ids_from_table(self, text: str, table: Sequence[int]) -> list[int]:
        ids, start = [], 0
        for piece in self._pieces(text):
            ids += self._read_back(piece, table[start : start + len(piece)])
            start += len(piece)
        return ids

    def _pieces(self, text: str) -> list[str]:
        pieces = self._split(text)
        return (
            pieces
            if text.isascii()
            else [piece.encode().decode("latin-1") for piece in pieces]
        )

    def _extend(self, piece: str, last_tokens: list[int]) -> list[int]:
        """Extend ``last_tokens``, the table for any prefix of ``piece``, in place to cover the whole piece."""
        pair_cache = self._verdicts
        position = len(last_tokens)
        for end, (token, size) in self._automaton.iter(
            piece, max(position - self._longest, 0)
        ):
            if end != position:
                continue
            if size <= end:
                pair_key = last_tokens[end - size] << 32 | token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[end - size], token
                    )
                if not is_compatible:
                    continue
            last_tokens.append(token)
            position += 1
        return last_tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing adjacent merges in reverse order."""
        rank_limit = math.inf
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], math.inf)
            >= rank_limit
        ):
            left_merge_rank, right_merge_rank = (
                token if token in self._halves else -1 for token in (left, right)
            )
            if left_merge_rank > right_merge_rank:
                rank_limit, left = left, self._halves[left][1]
            elif right_merge_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False

    def _read_back(self, piece: str, last_tokens: Sequence[int]) -> list[int]:
        # A piece found in the vocabulary is emitted as a single token, even if it is unreachable by merging.
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]


def _last_merge(token: str, ranks: dict[str, int]) -> tuple[int, int] | None:
    parts = list(token)
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, math.inf), index)
            for index, (a, b) in enumerate(itertools.pairwise(parts))
        )
        if rank == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return len(os.path.commonprefix([left, right]))
