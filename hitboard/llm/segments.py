"""Per-worker caching of encoded words, for tokenizers that never merge across word boundaries.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, so training code
can read them directly with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from hitboard.llm.arrays import pack_rows, unpack_rows

TOKEN_ID = np.dtype("<u4")

_MAX_CACHED_BYTES = 2**26
_SEGMENTS_PER_CALL = 4096
# Possible lead bytes of a UTF-8 encoded whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across the tasks of a job."""

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]):
        self._slot = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> Any:
        state = self._slot.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]


class SegmentEncoder:
    """Encodes texts segment by segment, caching segments up to a fixed size limit without eviction.

    A segment starts at a space before a word, or at a period or comma after a letter.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_all = encode_all
        self._cache = pa.table(
            {"segment": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        segments, segment_offsets = _split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        ids, offsets = unpack_rows(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), TOKEN_ID
        )
        return ids, offsets[segment_offsets]

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._cache["segment"], distinct_segments)
        hit_indices = match_indices.drop_null().to_numpy()
        is_miss = np.ones(len(distinct_segments), bool)
        is_miss[hit_indices] = False
        misses = distinct_segments.filter(is_miss)
        batches = (
            misses.slice(start, _SEGMENTS_PER_CALL)
            for start in range(0, len(misses), _SEGMENTS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            [pack_rows(*encode_whole(batch, self._encode_all)) for batch in batches],
            pa.binary(),
        )
        new_ids = new_ids.combine_chunks()

        all_ids = pa.concat_arrays(
            [*self._cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        if (
            len(misses)
            and self._cache.nbytes + misses.nbytes + new_ids.nbytes <= _MAX_CACHED_BYTES
        ):
            self._cache = pa.concat_tables(
                [self._cache, pa.table({"segment": misses, "ids": new_ids})]
            )
        order = np.empty(len(distinct_segments), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_miss)])] = np.arange(
            len(distinct_segments)
        )
        return all_ids.take(order)


def encode_whole(
    texts: pa.Array, encode_all: Callable[[list[str]], Iterable[Sequence[int]]]
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts without segmenting them, and return the token ids and offsets."""
    encoded = pa.array(
        encode_all(texts.to_numpy(zero_copy_only=False).tolist()), pa.list_(pa.uint32())
    )
    return encoded.flatten().to_numpy().astype(
        TOKEN_ID
    ), encoded.offsets.to_numpy().astype(np.int64)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    content, offsets = unpack_rows(texts, np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    space_indices = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[content[space_indices + 1]]
    before_punctuation = np.flatnonzero(
        (content[1:] == ord(".")) | (content[1:] == ord(","))
    )
    is_boundary[before_punctuation + 1] = _IS_LETTER[content[before_punctuation]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_rows(content, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
