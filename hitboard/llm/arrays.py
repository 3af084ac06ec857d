"""Executor-side helpers for ragged arrays, stored as flat NumPy ``values`` and row start ``offsets``."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 64


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value in each."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in itertools.pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
    # The Python worker outlives its task, so release this memory for the executor's next stage.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts, and the new offsets. Sorts ``values`` in place."""
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        values[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def pack_rows(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers far more cheaply than a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        arrow_type or pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a non-null binary or string column. Mostly zero-copy."""
    column = to_contiguous(column).cast(pa.large_binary())
    _, byte_offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed
