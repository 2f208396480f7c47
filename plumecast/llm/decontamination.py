"""Benchmark decontamination by approximate string matching with a q-gram filter.

By the q-gram lemma, a passage of m characters that occurs with at most k edits keeps at least m + 1 - q(k + 1) of its
q-grams intact, on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal
bands, and only bands that reach this threshold are aligned. The filter has no false negatives.

Corpus and benchmark are both normalized to lowercase letters and digits, with other character runs replaced by a space.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_uint64,
    iter_chunks,
    ranges,
    positions_to_rows,
    run_starts,
)
from plumecast.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    with_document_key,
    stored,
    sanitized_text,
)
from plumecast.llm.tokens import Alphabet

MAX_Q = 8
MAX_HITS_AT_ONCE = 1 << 18
ALIGNED_AT_ONCE = 1 << 11
SCAN_PORTION = 1 << 20


class ContaminationConfig(NamedTuple):
    """Matching parameters for contamination detection.

    Items longer than ``passage_chars`` are split into equal passages that are matched independently, so partial leaks
    are detected too. ``edit_rate`` is the maximum edit distance as a fraction of passage length. Items shorter than
    ``min_chars`` are inconclusive and are skipped. About ``block_passages`` passages are indexed at a time, which
    limits memory use without affecting results.
    """

    edit_rate: float = 0.1
    passage_chars: int = 256
    min_chars: int = 20
    block_passages: int = 20_000


class Passage(NamedTuple):
    item_id: int | None
    symbols: np.ndarray
    budget: int

    @property
    def q(self) -> int:
        """The largest q, up to ``MAX_Q``, for which the edit budget guarantees at least one intact q-gram."""
        return min(MAX_Q, len(self.symbols) // (self.budget + 1))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``contaminated`` flag, matched item count and ``leaks``.

    ``benchmark`` has an integer ``item_id`` and a ``text``; null, short and duplicate items are ignored. Each leak is
    the best match of one passage (the earliest on ties): the item, end character offset, passage length and edit
    distance. Null and empty texts are never flagged, and an empty benchmark flags nothing.
    """
    corpus = with_document_key(docs)
    leak = F.struct("item_id", "end", "length", "edits")
    leaks = (
        _find_leaks(corpus, benchmark, matching)
        .groupBy("doc")
        .agg(F.collect_list(leak).alias("leaks"))
    )
    return (corpus.select("doc").join(leaks, "doc", "left")).select(
        "doc.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size(F.array_distinct("leaks.item_id")), F.lit(0)).alias(
            "n_items"
        ),
        F.coalesce(F.sort_array("leaks"), F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all input columns."""
    corpus = with_document_key(docs)
    contaminated_keys = stored(
        _find_leaks(corpus, benchmark, matching).select("doc").distinct()
    )
    return corpus.join(broadcast_if_small(contaminated_keys), "doc", "anti").select(
        "row.*"
    )


def banded_alignments(
    patterns: np.ndarray, lengths: np.ndarray, budgets: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Align each pattern within its text window. Return the minimum edit distance and its earliest end offset.

    Patterns and windows are padded rows. The band has one diagonal per offset at which a padded pattern fits its
    window. An alignment that exceeds its edit budget stops early and reports a distance of budget + 1.
    """
    band_width = windows.shape[1] - patterns.shape[1] + 1
    min_edits = budgets + 1
    ends = np.zeros_like(lengths)
    active, patterns, windows = (
        np.arange(len(lengths)),
        patterns.T.copy(),
        windows.T.copy(),
    )
    edits = np.zeros((band_width, len(active)), np.int16)
    gap_costs = np.arange(band_width, dtype=np.int16)[:, None]
    for prefix_len in range(1, len(patterns) + 1):
        costs = edits + (
            windows[prefix_len - 1 : prefix_len - 1 + band_width]
            != patterns[prefix_len - 1]
        )
        np.minimum(costs[:-1], edits[1:] + 1, out=costs[:-1])
        edits = np.minimum.accumulate(costs - gap_costs) + gap_costs
        within_budget = edits.min(axis=0) <= budgets[active]
        is_complete = lengths[active] == prefix_len
        if not (still_active := within_budget & ~is_complete).all():
            is_match = within_budget & is_complete
            min_edits[active[is_match]] = edits[:, is_match].min(axis=0)
            ends[active[is_match]] = edits[:, is_match].argmin(axis=0) + prefix_len
            if not len(active := active[still_active]):
                break
            patterns, windows, edits = (
                matrix.compress(still_active, axis=1)
                for matrix in (patterns, windows, edits)
            )
    return min_edits, ends


class GramIndex:
    """Hash index over the q-grams of passages with the same q. Collisions can only increase a band's hit count."""

    def __init__(self, passages: Sequence[Passage]):
        self._q = passages[0].q
        self._item_ids = pa.array([passage.item_id for passage in passages], pa.int64())
        self._lengths = lengths = np.array(
            [len(passage.symbols) for passage in passages]
        )
        self._budgets = budgets = np.array([passage.budget for passage in passages])
        self._needed = lengths + 1 - self._q * (budgets + 1)
        self._reach = int((lengths + budgets).max())
        self._bin_bits = int(budgets.max()).bit_length()

        n_grams = lengths - self._q + 1
        self._slot_bits = int(n_grams.sum()).bit_length() + 2
        symbols = np.concatenate([passage.symbols for passage in passages])
        self._patterns = np.zeros((len(passages), lengths.max()), np.uint32)
        self._patterns[np.arange(lengths.max()) < lengths[:, None]] = symbols
        slots = self._slots(symbols)[ranges(lengths_to_offsets(lengths)[:-1], n_grams)]
        self._n_entries = np.bincount(slots, minlength=1 << self._slot_bits).astype(
            np.int32
        )
        self._first_entry = lengths_to_offsets(self._n_entries).astype(np.int32)
        # Adding a text position to an entry gives the passage index in the high 32 bits and the diagonal in the low 32.
        base_offsets = np.repeat(
            (np.arange(len(passages)) << 32) + self._reach, n_grams
        )
        self._entries = (base_offsets - ranges(np.zeros_like(n_grams), n_grams))[
            np.argsort(slots)
        ]

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        hashes = sliding_uint64(symbols.astype(np.uint8)) << (64 - 8 * self._q)
        hashes *= GOLDEN_RATIO_64
        hashes >>= 64 - self._slot_bits
        return hashes.view(np.int64)

    def occurrences(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Find the best match of each passage in each text. A band is aligned against every text it overlaps."""
        passage_ids, starts = self._bands(symbols)
        margin = self._budgets.max()
        max_length = self._patterns.shape[1]
        starts = starts - margin
        window_size = (2 << self._bin_bits) + 2 * margin + max_length - 1
        first_rows, last_rows = positions_to_rows(
            np.clip([starts, starts + window_size - 1], 0, len(symbols) - 1), bounds
        )
        n_rows = last_rows - first_rows + 1
        rows = ranges(first_rows, n_rows)
        passage_ids = np.repeat(passage_ids, n_rows)
        starts = np.repeat(starts, n_rows)

        edits, ends = np.zeros((2, len(rows)), np.int64)
        for chunk_start in range(0, len(rows), ALIGNED_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + ALIGNED_AT_ONCE)
            positions = starts[chunk, None] + np.arange(window_size)
            ids = passage_ids[chunk]
            in_bounds = (positions >= bounds[rows[chunk], None]) & (
                positions < bounds[rows[chunk] + 1, None] - 1
            )
            windows = symbols.take(positions, mode="clip") * in_bounds
            pattern_args = (self._patterns[ids], self._lengths[ids], self._budgets[ids])
            edits[chunk], ends[chunk] = banded_alignments(*pattern_args, windows)

        ends = np.minimum(starts + ends, bounds[rows + 1] - 1)
        order = np.lexsort(
            (ends, edits, pair_keys := rows * len(self._lengths) + passage_ids)
        )
        best = order[run_starts(pair_keys[order])]
        best = best[edits[best] <= self._budgets[passage_ids[best]]]
        return {
            "row": rows[best],
            "item_id": self._item_ids.take(passage_ids[best]),
            "end": ends[best],
            "length": self._lengths[passage_ids[best]],
            "edits": edits[best],
        }

    def _bands(self, symbols: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return the bands that reach their passage's hit threshold as two rows: passage index and lowest diagonal.

        A band is two adjacent bins, each wider than any edit budget. Text with too many hits to fit in memory is
        split in half recursively, with enough overlap to contain a full match.
        """
        hits = self._hits(
            symbols,
            limit=MAX_HITS_AT_ONCE if len(symbols) > 4 * self._reach else np.inf,
        )
        if hits is None:
            mid = len(symbols) // 2
            left = symbols[: mid + self._reach]
            right = symbols[mid:]
            return np.hstack(
                [self._bands(left, offset), self._bands(right, offset + mid)]
            )
        bins = np.sort(hits) >> self._bin_bits
        lag = int(self._needed.min()) - 1
        candidate_bins = np.unique(
            bins[np.flatnonzero(bins[lag:] - bins[: max(len(bins) - lag, 0)] <= 1)]
        )
        hit_counts = np.searchsorted(bins, candidate_bins + 2) - np.searchsorted(
            bins, candidate_bins
        )
        passage_ids, diagonals = np.divmod(candidate_bins << self._bin_bits, 1 << 32)
        return np.array([passage_ids, diagonals + offset - self._reach])[
            :, hit_counts >= self._needed[passage_ids]
        ]

    def _hits(self, symbols: np.ndarray, limit: float) -> np.ndarray | None:
        if len(symbols) > limit:
            return None
        slots = self._slots(symbols)
        counts = self._n_entries.take(slots)
        positions = np.flatnonzero(counts > 0)
        counts = counts.take(positions)
        if counts.sum() > limit:
            return None
        entries = ranges(self._first_entry.take(slots.take(positions)), counts)
        return self._entries.take(entries) + np.repeat(positions, counts)


def _find_leaks(
    corpus: DataFrame, benchmark: DataFrame, matching: ContaminationConfig
) -> DataFrame:
    """Find passage matches by scanning the corpus once per benchmark block, without shuffling the corpus."""
    if not 0 <= matching.edit_rate < 1:
        raise ValueError("The edit rate must be at least 0 and below 1")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text().alias("text")
    )
    passages = stored(
        items.mapInArrow(
            partial(_split_into_passages, matching), "item_id BIGINT, symbols BINARY"
        ).distinct()
    )
    n_blocks = max(1, ceil(passages.count() / matching.block_passages))
    schema = f"doc {KEY_TYPE}, item_id BIGINT, end BIGINT, length BIGINT, edits BIGINT"

    def scan_block(block_id: int) -> DataFrame:
        block = passages.filter(
            F.pmod(F.xxhash64("item_id", "symbols"), F.lit(n_blocks)) == block_id
        ).toArrow()
        return stored(
            corpus.select("doc", "text").mapInArrow(
                partial(_scan, block, matching.edit_rate), schema
            )
        )

    return reduce(DataFrame.unionByName, map(scan_block, range(n_blocks)))


def _split_into_passages(
    matching: ContaminationConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    alphabet = Alphabet(str.isalnum)
    for batch in iter_chunks(batches, "text"):
        symbols, bounds, _ = alphabet.fold(batch["text"])
        rows, passages = [], []
        for row, (start, end) in enumerate(pairwise(bounds)):
            item = symbols[start:end][:-1]
            if len(item) >= max(matching.min_chars, 1):
                parts = np.array_split(item, ceil(len(item) / matching.passage_chars))
                rows += [row] * len(parts)
                passages += [part.tobytes() for part in parts]
        item_ids = batch["item_id"].take(pa.array(rows, pa.int64()))
        yield pa.record_batch(
            {"item_id": item_ids, "symbols": pa.array(passages, pa.binary())}
        )


def _scan(
    block: pa.Table, edit_rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    passages_by_q: dict[int, list[Passage]] = {}
    for item_id, raw in zip(block["item_id"].to_pylist(), block["symbols"].to_pylist()):
        pattern = np.frombuffer(raw, np.uint32)
        passage = Passage(item_id, pattern, int(edit_rate * len(pattern) + 1e-9))
        passages_by_q.setdefault(passage.q, []).append(passage)
    indexes = [GramIndex(passages) for passages in passages_by_q.values()]
    alphabet = Alphabet(str.isalnum)

    for batch in iter_chunks(batches, "text", SCAN_PORTION):
        symbols, bounds, char_offsets = alphabet.fold(batch["text"])
        for index in indexes:
            matches = index.occurrences(symbols, bounds)
            docs = batch["doc"].take(matches.pop("row"))
            yield pa.record_batch(
                {"doc": docs, **matches, "end": char_offsets[matches["end"] - 1] + 1}
            )
