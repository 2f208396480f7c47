"""Compact window generation and exact comparison of aligned passages. These functions run on executors.

The Cartesian tree of a sequence has the minimum at its root and the trees of the two sides as subtrees. A node
covers a range (left, centre, right), and every subsequence within it that includes the centre has the centre's value
as its min-hash. One compact window represents all of them. For n tokens, about 2n / (w + 1) nodes are wide enough
to contain a subsequence of w tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from plumecast.llm.arrays import (
    lengths_to_offsets,
    mix64,
    ranges,
    positions_to_rows,
    run_starts,
    sliding_min,
)

LOW_32_MASK = np.uint64((1 << 32) - 1)
WINDOW_BATCH_SIZE = 4096


def cartesian_nodes(
    values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left, centre and right indices of the nodes spanning at least ``width`` values, from left to right.

    Each value must store its position in its low 32 bits. These nodes are the sliding-window minima for that width.
    A node extends to the nearest smaller value on each side, which is an ancestor and therefore also wide enough.
    """
    minima = sliding_min(values, width)
    nodes = minima[run_starts(minima)]
    centres = (nodes & LOW_32_MASK).view(np.int64)
    left = np.append(centres, -1)[_nearest_smaller(nodes)] + 1
    right = (
        np.append(centres[::-1], len(values))[_nearest_smaller(nodes[::-1])][::-1] - 1
    )
    return left, centres, right


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, n_hashes: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the compact windows over the hashed tokens of several texts, once per hash function.

    A window has the ``row`` of its text, its min-hash as ``signature``, its ``centre``, and the range from ``start``
    to ``end`` in which its subsequences of ``width`` tokens begin. Ties for the minimum go to the leftmost token.
    """
    # The zero sentinel before each text is smaller than any token, so no window crosses a text boundary.
    padded = np.insert(tokens, offsets, 0)
    sentinel_positions = offsets + np.arange(len(offsets))
    positions = np.arange(len(padded), dtype=np.uint64) | (1 << 32)
    positions[sentinel_positions] = sentinel_positions
    for seed in mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1:
        left, centre, right = cartesian_nodes(
            padded * seed & ~LOW_32_MASK | positions, width
        )
        row = positions_to_rows(centre, sentinel_positions)
        text_start = sentinel_positions[row] + 1
        windows = {
            "row": row,
            "signature": mix64(padded[centre] + seed).view(np.int64),
            "centre": centre - text_start,
            "start": np.maximum(left, centre - width + 1) - text_start,
            "end": np.minimum(centre, right - width + 1) + 1 - text_start,
        }
        yield {name: values[centre >= text_start] for name, values in windows.items()}


def echoes(
    tokens: np.ndarray, offsets: np.ndarray, width: int, min_distance: int
) -> np.ndarray:
    """Return the starts of windows whose token multiset occurs at least ``min_distance`` earlier in the same text."""
    n_starts = np.diff(offsets) - width + 1
    starts = ranges(offsets[:-1], n_starts)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
    salts = np.repeat(np.arange(len(n_starts), dtype=np.uint64), n_starts)
    codes = pc.dictionary_encode(
        prefix_sums[starts + width] - prefix_sums[starts] + salts
    ).indices.to_numpy()
    first_occurrence = starts[run_starts(np.maximum.accumulate(codes))]
    return starts[starts - first_occurrence[codes] >= min_distance]


def aligned_jaccard(
    tokens_a: np.ndarray, tokens_b: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute the token-set Jaccard similarity of two sequences' aligned windows at each start position."""
    similarity = np.ones(len(starts))
    mismatched = np.flatnonzero(window_sums(tokens_a != tokens_b, starts, width))
    for batch_start in range(0, len(mismatched), WINDOW_BATCH_SIZE):
        indices = mismatched[batch_start : batch_start + WINDOW_BATCH_SIZE]
        windows_a, windows_b = (
            sliding_window_view(tokens, width)[starts[indices]]
            for tokens in (tokens_a, tokens_b)
        )
        union_size = _count_distinct(np.hstack([windows_a, windows_b]))
        similarity[indices] = (
            _count_distinct(windows_a) + _count_distinct(windows_b) - union_size
        ) / union_size
    return similarity


def window_sums(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[starts + width] - prefix_sums[starts]


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's nearest smaller value to the left (-1 if none) using pointer jumping."""
    active = np.arange(len(values))
    nearest = active - 1
    while len(
        active := active[
            (nearest[active] >= 0) & (values[nearest[active]] > values[active])
        ]
    ):
        nearest[active] = nearest[nearest[active]]
    return nearest
