"""Candidate pruning for high-frequency anchors. Runs on the executors.

Two passages only need to be joined on the rarest shingle they share. A match at an anchor therefore lies within the
surrounding span of shingles that are no rarer, plus the few words that match beyond an edit at either end. If that
span is too short to remove, or is already removed, only a candidate with the same words beyond it can remove anything.
A probe selects those words as a join key, so candidates are found by an equi-join instead of an all-pairs comparison.
"""

from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa

from plumecast.llm.arrays import lengths_to_offsets, mix64, ranges, positions_to_rows

# Two word ranges, each given by its offset from the anchor and its length.
PROBE_FIELDS = ("before", "n_before", "after", "n_after")


class ShingleContext:
    """Shingles and their counts for a batch of texts. ``is_fresh`` marks those with no earlier copy in any window."""

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        counts: np.ndarray,
        width: int,
        shingle_words: int,
    ):
        self.tokens = tokens
        self.bounds = bounds
        self.counts = counts
        self.width = width
        self.shingle_words = shingle_words
        self.min_words = width + shingle_words - 1
        # A match that extends beyond this radius from its anchor already meets the minimum length within it.
        self.radius = 2 * width + self.min_words
        order = np.argsort(tokens, kind="stable")
        self.is_fresh = np.ones(len(tokens), bool)
        self.is_fresh[order[1:]] = (np.diff(tokens[order]) != 0) | (
            np.diff(order) >= width
        )

    def is_plain(self, centres: np.ndarray) -> np.ndarray:
        """Return a mask of the anchors whose nearby windows contain no duplicate shingles."""
        rows = positions_to_rows(centres, self.bounds)
        cum_duplicates = lengths_to_offsets(~self.is_fresh)
        lows = np.maximum(centres - self.radius, self.bounds[rows])
        return (
            cum_duplicates[np.minimum(centres + self.radius + 1, self.bounds[rows + 1])]
            == cum_duplicates[lows]
        )

    def contexts(
        self, centres: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Hash each anchor's comparison context, returning zero where it extends beyond the available text."""
        rows = positions_to_rows(centres, self.bounds)
        lows = starts - self.shingle_words
        highs = ends + self.min_words
        positions = ranges(lows, highs - lows)
        offsets = (positions - np.repeat(centres, highs - lows)).view(np.uint64)
        hashes = np.add.reduceat(
            mix64(self.tokens.take(positions, mode="clip") + offsets),
            lengths_to_offsets(highs - lows)[:-1],
        )
        return hashes.view(np.int64) * (
            (lows >= self.bounds[rows]) & (highs <= self.bounds[rows + 1])
        )

    def is_between_equals(
        self, anchors: dict[str, np.ndarray], similarity: float
    ) -> np.ndarray:
        """Flag redundant anchors: those between two nearby anchors with the same context, whose matches cover theirs.

        Only applies to runs with so few distinct shingles that similar windows must have identical shingle sets.
        """
        eligible = np.flatnonzero(anchors["size"] < similarity * (anchors["size"] + 1))
        centres, starts, ends = (
            anchors[name][eligible] for name in ("centre", "start", "end")
        )
        rows = positions_to_rows(centres, self.bounds)
        contexts = self.contexts(centres, starts, ends)
        group_keys = np.array(
            [rows, (centres - self.bounds[rows]) // self.min_words, contexts]
        )
        order = np.lexsort([centres, *group_keys])
        is_redundant = np.zeros(len(anchors["size"]), bool)
        same_as_previous = (np.diff(group_keys[:, order]) == 0).all(axis=0) & (
            contexts[order[1:]] != 0
        )
        is_redundant[eligible[order[1:-1]]] = (
            same_as_previous[:-1] & same_as_previous[1:]
        )
        return is_redundant

    def stretches(
        self,
        anchors: dict[str, np.ndarray],
        is_seen: np.ndarray,
        in_query: np.ndarray,
        similarity: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's first and last word offsets from its anchor, and its shortfall from the minimum length.

        A span with no shortfall is clipped to the windows adjacent to the anchor's own. ``is_seen`` marks shingles
        that occur earlier, and ``in_query`` marks those in a query window, i.e. one searching for a source passage.
        """
        centres = anchors["centre"][:, None]
        offsets = np.arange(-self.radius, self.radius + 1)
        rows = positions_to_rows(centres, self.bounds)
        positions = centres + offsets
        in_bounds = (positions >= self.bounds[rows]) & (
            positions < self.bounds[rows + 1]
        )
        positions = positions.clip(0, len(self.tokens) - 1)
        is_rarer = self.counts[positions] < self.counts[centres] + (
            self.tokens[positions] < self.tokens[centres]
        )
        can_share = in_bounds & is_seen[positions] & ~(is_rarer & in_query[positions])

        n_shared = _sliding_sums(can_share, self.width)
        n_unshared = _sliding_sums(
            in_bounds & ~can_share & self.is_fresh[positions], self.width
        )
        n_union = n_unshared + np.where(
            anchors["is_plain"][:, None], self.width, np.maximum(n_shared, 1)
        )
        can_start = n_shared >= similarity * n_union

        # Merge similar windows into one match when their words are adjacent or overlap.
        gaps = np.cumsum(
            ~_covered_positions(can_start, self.min_words)[:, : len(offsets)],
            axis=1,
            dtype=np.int32,
        )
        in_span = (
            can_share
            & _covered_positions(can_start, self.width)
            & (gaps == gaps[:, self.radius, None])
        )
        first, last = _first_and_last_offsets(in_span, offsets)
        lacking = np.maximum(self.width - (last - first + 1), 0)

        starts = centres + offsets[: can_start.shape[1]]
        distance = self.min_words + self.shingle_words
        can_start &= (starts >= anchors["start"][:, None] - distance) & (
            starts < anchors["end"][:, None] + distance
        )
        first, last = _first_and_last_offsets(
            in_span
            & (_covered_positions(can_start, self.width) | (lacking > 0)[:, None]),
            offsets,
        )
        return first, last + self.shingle_words - 1, lacking

    def probes(
        self,
        centres: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        lacking: np.ndarray,
        is_kept: np.ndarray,
    ) -> pa.ListArray:
        """Build the probes for each span. A candidate must match at least one to remove a word marked ``is_kept``."""
        word_positions = centres + (self.shingle_words - 1) * positions_to_rows(
            centres, self.bounds
        )
        max_distance = self.shingle_words + 1
        kept = np.concatenate(
            [[-max_distance], np.flatnonzero(is_kept), [len(is_kept) + max_distance]]
        )
        next_idx = np.searchsorted(kept, word_positions + first)
        distances = np.clip(
            [
                word_positions + first - kept[next_idx - 1],
                kept[next_idx] - word_positions - last,
            ],
            0,
            max_distance,
        )
        constraints = zip(lacking.tolist(), *distances.tolist())
        overhangs = [
            least_overhangs(*constraint, self.shingle_words)
            for constraint in constraints
        ]
        n_probes = np.array([len(pairs) for pairs in overhangs], np.int64)
        left, right = (
            np.array([pair for pairs in overhangs for pair in pairs], np.int64)
            .reshape(-1, 2)
            .T
        )

        # Skip the word adjacent to the span, which may be the edit, unless the match ends on it.
        n_before = left - (left > 1)
        n_after = right - (right > 1)
        before = (np.repeat(first, n_probes) - left) * (left > 0)
        after = (np.repeat(last, n_probes) + 1 + right - n_after) * (right > 0)
        probes = pa.StructArray.from_arrays(
            list(np.int32([before, n_before, after, n_after])), PROBE_FIELDS
        )
        return pa.ListArray.from_arrays(np.int32(lengths_to_offsets(n_probes)), probes)


@cache
def least_overhangs(
    lacking: int, to_kept_before: int, to_kept_after: int, reach: int
) -> list[tuple[int, int]]:
    """Return the minimal (left, right) word overhangs that make a match long enough and let it remove a kept word.

    A two-word overhang is an edit followed by a matching word, so it does not imply a one-word overhang.
    """

    def is_sufficient(left: int, right: int) -> bool:
        return (
            min(left, right) >= 0
            and left + right >= lacking
            and (left >= to_kept_before or right >= to_kept_after)
        )

    def shrink(overhang: int) -> int:
        return 0 if overhang == 2 else overhang - 1

    return [
        (left, right)
        for left, right in product(range(reach + 1), repeat=2)
        if is_sufficient(left, right)
        and not is_sufficient(shrink(left), right)
        and not is_sufficient(left, shrink(right))
    ]


def _sliding_sums(mask: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.cumsum(np.pad(mask, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
    return prefix_sums[:, width:] - prefix_sums[:, :-width]


def _covered_positions(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by the windows that start where ``start_mask`` is set."""
    return (
        _sliding_sums(np.pad(start_mask, ((0, 0), (width - 1, width - 1))), width) > 0
    )


def _first_and_last_offsets(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mask = mask | (offsets == 0)
    return offsets[mask.argmax(axis=1)], offsets[::-1][mask[:, ::-1].argmax(axis=1)]
