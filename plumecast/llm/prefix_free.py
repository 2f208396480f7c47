"""Prefix-free parsing, and the order of suffixes that follows from it. These steps run inside tasks.

A trigger is a window of bytes that its rolling hashes single out. A phrase runs from the start of one trigger to the
end of the next. No trigger lies inside a phrase, so no suffix of a phrase that is longer than a trigger is a prefix of
another. Two suffixes of the text are therefore ordered by the rest of their first phrase, which the suffix array of the
dictionary tells, and on a tie by the phrases that follow, which the suffix array of the parse tells.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plumecast.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    ranges,
    positions_to_rows,
    sliding_min,
)

HASHED_BYTES = 8
ROW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parse so fine that every string of ``min_length`` bytes holds a whole phrase after its first byte.

    A window is a trigger if the smallest of its 8-byte rolling hashes is its first or its last. That depends on the
    window alone, and unlike a hash modulo p it never leaves more than ``max_gap`` bytes between two triggers.
    """

    min_length: int

    def __post_init__(self) -> None:
        if self.max_gap < 1:
            raise ValueError(f"Repeats must be at least {HASHED_BYTES + 3} bytes long")

    @property
    def max_gap(self) -> int:
        return (self.min_length - HASHED_BYTES) // 3

    @property
    def trigger_length(self) -> int:
        return self.max_gap + HASHED_BYTES

    def triggers(self, hashes: np.ndarray) -> np.ndarray:
        narrow = hashes.astype(np.uint32)
        smallest = sliding_min(narrow, self.max_gap + 1)
        return np.flatnonzero(
            (smallest == narrow[: len(smallest)]) | (smallest == narrow[self.max_gap :])
        )

    def occurrences(
        self, data: np.ndarray, bounds: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, ...]:
        """Assign each string of ``min_length`` bytes to the first whole phrase after its first byte.

        For each phrase that begins from low to before high: its hash, and the start and end of the piece of text that
        holds its strings. Pieces depend on their text alone, not on where a batch or this range happens to end.
        """
        origin = max(low - self.max_gap, 0)
        hashes = rolling_hashes(data[origin : high + self.min_length])
        triggers = self.triggers(hashes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        phrases = sums[triggers[1:] + self.max_gap + 1] - sums[triggers[:-1]]

        anchors = origin + triggers[:-1]
        rows = positions_to_rows(anchors, bounds)
        starts = np.maximum(np.concatenate([[origin], anchors])[:-1], bounds[rows])
        ends = np.minimum(anchors, bounds[rows + 1] - self.min_length + 1)
        used = (starts < ends) & (low <= anchors) & (anchors < high)
        return (
            phrases.view(np.int64)[used],
            starts[used],
            ends[used] + self.min_length - 1,
        )

    def suffix_order(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The suffix array of some pieces of text, for the suffixes of at least ``min_length`` bytes.

        Each piece must hold the strings of one occurrence, so that these suffixes all begin in its first phrase.
        """
        triggers = self.triggers(rolling_hashes(data))
        inside = (
            triggers + self.trigger_length
            <= bounds[positions_to_rows(triggers, bounds) + 1]
        )
        starts = np.union1d(bounds[:-1], triggers[inside])
        pieces = positions_to_rows(starts, bounds)
        ends = np.minimum(
            np.append(starts[1:], len(data)) + self.trigger_length, bounds[pieces + 1]
        )
        phrase_bounds = np.searchsorted(starts, bounds)
        openers = phrase_bounds[:-1]

        parse = rank_strings(data, starts, ends)
        parse_ranks = rank_suffixes(parse, phrase_bounds[pieces + 1])

        _, examples, entry_of_piece = np.unique(
            parse[openers], return_index=True, return_inverse=True
        )
        entries = openers[examples]
        n_own = starts[entries + 1] - starts[entries]
        dictionary_ranks = rank_strings(
            data, ranges(starts[entries], n_own), np.repeat(ends[entries], n_own)
        )

        n_suffixes = np.diff(bounds) - self.min_length + 1
        by_first_phrase = dictionary_ranks[
            ranges(lengths_to_offsets(n_own)[entry_of_piece], n_suffixes)
        ]
        by_later_phrases = np.repeat(parse_ranks[openers + 1], n_suffixes)
        return ranges(bounds[:-1], n_suffixes)[
            np.argsort(by_first_phrase * len(parse) + by_later_phrases)
        ]

    def repeated_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The positions, ascending, whose suffix shares ``min_length`` bytes with a neighbour in the suffix array."""
        order = self.suffix_order(data, bounds)
        same = _equals_next(sliding_window_view(data, self.min_length), order)
        return np.sort(order[np.append(same, False) | np.append(False, same)])


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    return mix64(sliding_uint64(data)[: max(len(data) - HASHED_BYTES + 1, 0)])


def rank_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The lexicographic ranks of short strings of the data. Equal strings share a rank."""
    lengths = ends - starts
    width = int(lengths.max())
    strings = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    masks = np.tri(width + 1, width, -1, dtype=np.uint8)
    for low in range(0, len(strings), ROW_BATCH_SIZE):
        strings[low : low + ROW_BATCH_SIZE] *= masks[
            lengths[low : low + ROW_BATCH_SIZE]
        ]
    order = np.argsort(strings.view(f"S{width}").ravel(), kind="stable")
    ranks = np.empty(len(order), np.int64)
    ranks[order] = lengths_to_offsets(~_equals_next(strings, order))
    return ranks


def rank_suffixes(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ranks of the suffixes of several sequences, by prefix doubling. ``ends`` tells where each one stops."""
    positions = np.arange(len(symbols))
    ranks = symbols
    covered = 1
    while covered < (ends - positions).max():
        following = np.where(
            positions + covered < ends,
            ranks.take(positions + covered, mode="clip") + 1,
            0,
        )
        _, ranks = np.unique(
            ranks * (len(symbols) + 1) + following, return_inverse=True
        )
        covered *= 2
    return ranks


def _equals_next(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row of bytes but the last, in the given order, whether the next one is the same."""
    same = np.zeros(len(order) - 1, bool)
    for low in range(0, len(same), ROW_BATCH_SIZE):
        rows = strings[order[low : low + ROW_BATCH_SIZE + 1]]
        same[low : low + ROW_BATCH_SIZE] = (rows[1:] == rows[:-1]).all(axis=1)
    return same
