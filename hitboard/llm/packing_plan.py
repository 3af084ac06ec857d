"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

Planning cost depends only on the window size, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Binning lengths into at most this many classes limits the least-squares problem to about 5,600 combinations.
_MAX_LENGTH_CLASSES = 256


class Layout(NamedTuple):
    """A packing pattern: the piece ``lengths`` in a sequence and the number of sequences that use it."""

    lengths: tuple[int, ...]
    repeats: int


def plan_with_splits(
    histogram: Mapping[int, int], window: int, max_padding: float
) -> tuple[dict[int, tuple[int, ...]], list[Layout]]:
    """Return the part sizes for each length that must be split, and the layouts for the resulting pieces.

    Splits are rarely needed, but some inputs pack poorly, e.g. many pieces just over half a window.
    While padding exceeds the ``max_padding`` fraction plus one sequence, a half, quarter, eighth, etc.
    of a window is split off each length in an underfilled layout, since those sizes pack without padding.
    """
    split_sizes = [window >> shift for shift in range(window.bit_length())]
    parts_by_length = {length: (length,) for length in histogram}

    def split_part(part: int) -> tuple[int, ...]:
        split_size = next(size for size in split_sizes if size <= part)
        return (
            (split_size, part - split_size)
            if part in lengths_to_split and split_size < part
            else (part,)
        )

    while True:
        counts: Counter = Counter()
        for length, parts in parts_by_length.items():
            for part in parts:
                counts[part] += histogram[length]
        layouts = plan_layouts(counts, window)
        num_sequences = sum(repeats for _, repeats in layouts)
        padding = sum(
            (1 - sum(lengths) / window) * repeats for lengths, repeats in layouts
        )
        lengths_to_split = {
            part
            for lengths, _ in layouts
            if sum(lengths) < (1 - max_padding) * window
            for part in lengths
        }
        refined_parts = {
            length: (*parts[:-1], *split_part(parts[-1]))
            for length, parts in parts_by_length.items()
        }
        if (
            padding <= max_padding * num_sequences + 1
            or refined_parts == parts_by_length
        ):
            return {
                length: parts
                for length, parts in parts_by_length.items()
                if len(parts) > 1
            }, layouts
        parts_by_length = refined_parts


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Return layouts that fit the window and together use every piece in the histogram exactly once.

    Enumerate all combinations of up to three length classes that fill the window, then use non-negative
    least squares to fit their repeat counts to the histogram. The counts are rounded and capped by the
    available pieces. Remaining pieces are packed greedily, with no limit on pieces per sequence.
    """
    if any(not 0 < length <= window for length in histogram):
        raise ValueError(f"every length must lie between 1 and {window}")
    remaining = +Counter(histogram)
    num_classes = min(window, _MAX_LENGTH_CLASSES)
    lengths_by_class: list[list[int]] = [[] for _ in range(num_classes + 1)]
    for length in sorted(remaining, reverse=True):
        lengths_by_class[-(-length * num_classes // window)].append(length)

    combinations = exact_fit_combinations(num_classes)
    packing_matrix = np.zeros((num_classes + 1, len(combinations)))
    np.add.at(packing_matrix, (combinations, np.arange(len(combinations))[:, None]), 1)
    class_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in lengths_by_class],
        float,
    )
    solution = nonnegative_least_squares(packing_matrix[1:], class_counts[1:])

    layouts = []
    for index in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        slots = [lengths_by_class[size] for size in combinations[index] if size]
        layouts += _fill_slots(slots, int(solution[index] + 0.5), remaining)
    return layouts + list(_pack_greedily(+remaining, window))


def exact_fit_combinations(total: int) -> np.ndarray:
    """Return all descending triples of non-negative integers that sum to ``total``; 0 marks an empty slot."""
    return np.array(
        [
            (total - middle - smallest, middle, smallest)
            for smallest in range(total // 3 + 1)
            for middle in range(smallest, (total - smallest) // 2 + 1)
        ]
    )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    is_free = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = np.where(
            is_free, 0, (target - matrix[:, is_free] @ solution[is_free]) @ matrix
        )
        if neg_gradient.max() <= tolerance:
            break
        is_free[neg_gradient.argmax()] = True
        while True:
            columns = matrix[:, is_free]
            current = solution[is_free]
            optimum = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (optimum >= 0).all():
                solution[is_free] = optimum
                break
            # Step toward the unconstrained optimum until the first variable reaches zero, then fix it at zero.
            max_steps = np.divide(
                current,
                current - optimum,
                out=np.full(len(optimum), np.inf),
                where=optimum < 0,
            )
            solution[is_free] = np.maximum(
                current + max_steps.min() * (optimum - current), 0
            )
            blocking_index = np.flatnonzero(is_free)[max_steps.argmin()]
            solution[blocking_index], is_free[blocking_index] = 0, False
    return solution


def _fill_slots(
    slots: list[list[int]], repeats: int, remaining: Counter
) -> Iterator[Layout]:
    """Fill each slot with its longest available length, for ``repeats`` sequences or until a slot is exhausted."""
    while repeats:
        lengths: list[int] = []
        for candidates in slots:
            length = next(
                (
                    length
                    for length in candidates
                    if remaining[length] > lengths.count(length)
                ),
                None,
            )
            if length is None:
                return
            lengths.append(length)
        layout = _allocate_layout(lengths, repeats, remaining)
        repeats -= layout.repeats
        yield layout


def _pack_greedily(remaining: Counter, window: int) -> Iterator[Layout]:
    """Build each layout from the longest pieces that fit, and repeat it while enough pieces remain."""
    available_lengths = sorted(remaining)
    while available_lengths:
        lengths: list[int] = []
        capacity, end = window, len(available_lengths)
        while end := bisect.bisect_right(available_lengths, capacity, hi=end):
            end -= 1
            count = min(
                remaining[available_lengths[end]], capacity // available_lengths[end]
            )
            lengths += [available_lengths[end]] * count
            capacity -= available_lengths[end] * count
        yield _allocate_layout(lengths, remaining[lengths[0]], remaining)
        for length in set(lengths):
            if not remaining[length]:
                available_lengths.remove(length)


def _allocate_layout(
    lengths: list[int], max_repeats: int, remaining: Counter
) -> Layout:
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in required.items())
    )
    remaining.subtract({length: count * repeats for length, count in required.items()})
    return Layout(tuple(lengths), repeats)
