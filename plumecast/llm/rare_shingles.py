"""Prefix filtering for passages: similar passages share one of their rarest shingles. Runs on the executors.

Sets of sizes a and b with Jaccard similarity t overlap in at least t (a + b) / (1 + t) elements. Under a global
ordering, the suffix starting at the first shared element is therefore at least that long. The filter has no false
negatives, and with the rarest shingles first, a frequent line only pairs passages that contain little else.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from plumecast.llm.compact_windows import WINDOW_BATCH_SIZE

ROUNDING_TOLERANCE = 1e-9


def find_anchors(
    tokens: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    width: int,
    similarity: float,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield anchors: repeated tokens that could be the rarest one a window at ``starts`` shares with a similar window.

    Each anchor has its position (``centre``), the range of window starts (``start`` to ``end``), the windows' set
    ``size``, and the maximum set size of a match for which it could be the rarest shared token (``largest``).
    """
    if not len(starts):
        return
    repeated = np.flatnonzero(counts > 1)
    order = np.concatenate(
        [
            np.flatnonzero(counts <= 1),
            repeated[np.lexsort((tokens[repeated], counts[repeated]))],
        ]
    )
    ranks = np.empty(len(order), np.int32)
    sorted_tokens = tokens[order]
    ranks[order] = np.arange(len(order))
    for offset in range(0, len(starts), WINDOW_BATCH_SIZE):
        batch_starts = starts[offset : offset + WINDOW_BATCH_SIZE]
        window_ranks = np.sort(sliding_window_view(ranks, width)[batch_starts], axis=1)
        window_tokens = sorted_tokens[window_ranks]
        is_distinct = np.ones(window_ranks.shape, bool)
        is_distinct[:, 1:] = window_tokens[:, 1:] != window_tokens[:, :-1]
        suffix_sizes = np.cumsum(is_distinct[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
        min_overlap = np.ceil(
            similarity * suffix_sizes[:, :1] - ROUNDING_TOLERANCE
        ).astype(np.int32)
        rows, cols = np.nonzero(
            is_distinct
            & (suffix_sizes >= min_overlap)
            & (window_ranks >= len(order) - len(repeated))
        )
        sizes = suffix_sizes[rows, 0]
        max_sizes = np.minimum(
            suffix_sizes[rows, cols] * (1 + 1 / similarity)
            - sizes
            + ROUNDING_TOLERANCE,
            width,
        ).astype(np.int32)
        anchors = {
            "centre": order[window_ranks[rows, cols]],
            "size": sizes,
            "largest": max_sizes,
            "start": batch_starts[rows],
        }
        aggregations = [("largest", "max"), ("start", "min"), ("start", "max")]
        merged = (
            pa.table(anchors)
            .group_by(["centre", "size"], use_threads=False)
            .aggregate(aggregations)
        )
        yield {
            "centre": merged["centre"].to_numpy(),
            "start": merged["start_min"].to_numpy(),
            "end": merged["start_max"].to_numpy() + 1,
            "size": merged["size"].to_numpy(),
            "largest": merged["largest_max"].to_numpy(),
        }
