"""Encode texts as numeric arrays: word hashes, word shingle hashes and normalized code points.

The functions are vectorized over a batch of texts. They return the values as one flat array, with ``offsets`` marking
where each text's values start and end.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumecast.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIER,
    lengths_to_offsets,
    to_byte_buffer,
    sliding_uint64,
    mix64,
    ranges,
)

SHINGLE_WORDS = 5
SPACE = ord(" ")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase the texts and split them on whitespace, dropping empty tokens."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values if non_empty.all() else tokens.values.filter(non_empty)
    ), lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits by summing its 8-byte blocks, each mixed with its distance to the end of the word."""
    data, offsets = to_byte_buffer(words)
    n_blocks = (np.diff(offsets) + 7) >> 3
    block_offsets = lengths_to_offsets(n_blocks)
    starts = 8 * np.arange(block_offsets[-1]) + np.repeat(
        offsets[:-1] - 8 * block_offsets[:-1], n_blocks
    )
    remaining_bytes = (np.repeat(offsets[1:], n_blocks) - starts).astype(np.uint64)
    blocks = sliding_uint64(data)[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(blocks + remaining_bytes * MIX_MULTIPLIER)),
        ]
    )
    return np.diff(prefix_sums[block_offsets])


def rolling_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` word hashes."""
    n_shingles = max(len(word_hashes) - size + 1, 0)
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(size):
        shingles *= GOLDEN_RATIO_64
        shingles += word_hashes[offset : offset + n_shingles]
    return mix64(shingles)


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles of ``size`` words. Shorter texts, including empty ones, are padded to one shingle."""
    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = hash_words(words)
    n_shingles = np.diff(padded_offsets) - size + 1
    return rolling_shingles(padded, size)[
        ranges(padded_offsets[:-1], n_shingles)
    ], lengths_to_offsets(n_shingles)


class Alphabet:
    """Normalizes texts to lowercase runs of token characters, each followed by a single space."""

    def __init__(self, is_token_char: Callable[[str], bool]):
        self._matters = is_token_char
        self._folded = np.zeros(0, np.uint32)

    def fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized code points, the per-text offsets and each code point's position in its source text."""
        code_points = np.frombuffer(
            " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        self._learn_up_to(int(code_points.max(initial=SPACE)))
        normalized = self._folded.take(code_points)
        keep_mask = normalized != SPACE
        keep_mask[1:] |= normalized[:-1] != SPACE
        positions = np.flatnonzero(keep_mask)
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        offsets = np.searchsorted(positions, text_starts)
        return (
            normalized.take(positions),
            offsets,
            positions - np.repeat(text_starts[:-1], np.diff(offsets)),
        )

    def _learn_up_to(self, max_code_point: int) -> None:
        if max_code_point >= len(self._folded):
            characters = map(chr, range(len(self._folded), max_code_point + 1))
            new_entries = [
                ord(character.lower()[0]) if self._matters(character) else SPACE
                for character in characters
            ]
            self._folded = np.concatenate(
                [self._folded, np.array(new_entries, np.uint32)]
            )
