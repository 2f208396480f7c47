"""Near-duplicate passage removal using MinHash over compact windows.

Texts are tokenized into word shingles. For each of several hash functions, a text's compact windows group its passages
by MinHash. Each window is linked to the first window in the corpus with the same signature, so the number of links is
linear rather than quadratic in the number of copies. An interval join then finds the start positions where enough links
to the same source location overlap, and those candidates are verified on their shingles. Repetition within a text,
which can produce one window per word in junk data, is resolved before any shuffle.

The first occurrence of a signature may share only a fragment and so mask the true source. All shingles are therefore
counted wherever a signature occurs more than twice. A passage there that still retains a previously seen shingle is
compared with progressively more occurrences of its rarest shingles, until it is removed or they are exhausted. Other
content in the corpus thus does not reduce recall. A frequent passage that is too short to remove, or is already
removed, is compared only with occurrences that also have the surrounding words a further match would require.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunks,
    mix64,
    ranges,
    positions_to_rows,
    run_starts,
)
from plumecast.llm.compact_windows import (
    aligned_jaccard,
    compact_windows,
    echoes,
    window_sums,
)
from plumecast.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    join_texts,
    with_document_key,
    stored,
)
from plumecast.llm.crowded_anchors import PROBE_FIELDS, ShingleContext
from plumecast.llm.rare_shingles import find_anchors
from plumecast.llm.spans import find_covered_ranges, merge_spans, assign_group_ids
from plumecast.llm.tallies import (
    BLOCK_BYTES,
    lookup_counts,
    map_with_repeats,
    number_blocks,
)
from plumecast.llm.tokens import (
    SHINGLE_WORDS,
    hash_words,
    rolling_shingles,
    split_words,
)
from plumecast.operators.skew import MAX_BROADCAST_ROWS, join_many
from plumecast.sources.files import run_with_scratch_cleanup

ROUNDING = 1e-12
# Size ratio between consecutive tiers of a shingle's source anchors.
TIER_GROWTH = 32
# Shingles below this count are rare enough to compare all of their occurrences.
CROWDED_FROM = TIER_GROWTH
ANCHORS_AT_ONCE = 256

WORDS = f"doc {KEY_TYPE}, words BINARY, echoes ARRAY<STRUCT<start: INT, end: INT>>, block BIGINT"
REGIONS = f"region BIGINT, doc {KEY_TYPE}, start INT, words BINARY, block BIGINT"
COUNTED = f"doc {KEY_TYPE}, start INT, words BINARY, places ARRAY<INT>, counts ARRAY<BIGINT>, is_later ARRAY<BOOLEAN>"
INTERVALS = f"doc {KEY_TYPE}, source {KEY_TYPE}, shift INT, start INT, end INT"
INTERVAL_NAMES = ["doc", "source", "shift", "start", "end"]
ANCHORS = f"shingle BIGINT, count BIGINT, doc {KEY_TYPE}, centre INT, start INT, end INT, size INT, largest INT"
HOLDERS = f"{ANCHORS}, is_plain BOOLEAN, context BIGINT"
PROBE = f"STRUCT<{', '.join(f'{name}: INT' for name in PROBE_FIELDS)}>"
SEEKERS = (
    f"{ANCHORS}, is_plain BOOLEAN, probes ARRAY<{PROBE}>, near_start INT, near_end INT"
)
MATCHES = f"doc {KEY_TYPE}, start INT, end INT, source {KEY_TYPE}, similarity DOUBLE"

# Record layouts for counting windows and shingles. Documents with a null id sort first.
DOC_FIELDS = {"has_id": bool, "doc_id": np.int64, "variant": np.int64}
PLACE_FIELDS = dict.fromkeys(("centre", "start", "end"), np.int32)
WINDOW_ENTRY = np.dtype(
    [("key", np.int64), ("count", np.int64), *DOC_FIELDS.items(), *PLACE_FIELDS.items()]
)
SHINGLE_ENTRY = np.dtype([("key", np.int64), ("count", np.int64), ("region", np.int64)])


class PassageMatchConfig(NamedTuple):
    """Matching settings: two runs of ``min_words`` words match if their shingle sets reach the Jaccard ``similarity``.

    Candidates must agree on as many of the ``n_hashes`` MinHashes as do with probability ``recall`` at that similarity.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    n_hashes: int = 6
    recall: float = 0.99

    @property
    def width(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def agreeing_hashes(self) -> int:
        n, p = self.n_hashes, self.similarity
        pmf = [comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return max(
            (k for k in range(1, n + 1) if sum(pmf[k:]) >= self.recall), default=1
        )


def remove_repeated_passages(
    docs: DataFrame, likeness: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove near-duplicate passages, keeping the first occurrence.

    Returns one row per document: ``doc_id``, ``has_repeat``, ``n_passages``, ``n_removed_words``, ``passages`` and
    ``text``.

    A passage is removed if it matches an earlier one, either in a document with a lower id or earlier in the same
    document. It is reported with its ``start`` and ``end`` word offsets, the lowest ``source_id`` and the highest
    ``similarity`` found. It spans the first to the last shingle shared with its source, extends over matching words
    past an adjacent edit, and is at least ``min_words`` long. Shorter texts are left unchanged, and a null text becomes
    an empty string. ``has_repeat`` is also true for source documents.
    """
    if likeness.width < 1:
        raise ValueError("A passage must be at least one shingle long")
    corpus = with_document_key(docs).select("doc", "text")
    spans = run_with_scratch_cleanup(
        docs.sparkSession, lambda: stored(_find_repeated_passages(corpus, likeness))
    )
    sources = spans.selectExpr("explode(spans.source) AS doc").distinct()
    involved = spans.join(sources, "doc", "full").withColumn("is_involved", F.lit(True))
    if spans.select(F.explode("spans.start")).count() <= MAX_BROADCAST_ROWS:
        involved = F.broadcast(involved)
    passages_expr = "transform(spans, s -> (s.start, s.end, s.source.doc_id AS source_id, s.similarity))"
    remove_udf = F.arrow_udf(_remove_word_spans, "STRING")
    return (
        corpus.join(involved, "doc", "left")
        .withColumn(
            "text",
            F.coalesce(
                remove_udf(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"),
                "text",
            ),
        )
        .withColumn("passages", F.coalesce(F.expr(passages_expr), F.array()))
        .selectExpr(
            "doc.doc_id",
            "is_involved IS NOT NULL AS has_repeat",
            "bigint(size(passages)) AS n_passages",
            "aggregate(passages, 0L, (n, passage) -> n + passage.end - passage.start) AS n_removed_words",
            "passages",
            "text",
        )
    )


def _find_repeated_passages(
    corpus: DataFrame, likeness: PassageMatchConfig
) -> DataFrame:
    assign_blocks = partial(number_blocks, "words", BLOCK_BYTES)
    words = stored(
        corpus.mapInArrow(
            lambda batches: assign_blocks(_hash_words(likeness, batches)), WORDS
        )
    )
    intervals = run_with_scratch_cleanup(
        corpus.sparkSession, lambda: stored(_find_linked_intervals(words, likeness))
    )
    self_matches = words.select("doc", F.inline("echoes")).selectExpr(
        "doc",
        "start",
        f"end + {likeness.min_words - 1} AS end",
        "doc AS source",
        "1D AS similarity",
    )
    candidates = intervals.filter("source IS NOT NULL").drop("words")
    removed = stored(
        _merge_matches(
            _verify_candidates(candidates, words, likeness).unionByName(self_matches)
        )
    )
    unresolved = intervals.filter("source IS NULL").select("doc", "start", "words")
    regions = run_with_scratch_cleanup(
        corpus.sparkSession,
        lambda: stored(_count_region_shingles(unresolved, likeness)),
    )
    return _add_anchor_matches(removed, regions, words, likeness)


def _merge_matches(matches: DataFrame) -> DataFrame:
    return merge_spans(matches, source=F.min("source"), similarity=F.max("similarity"))


def _find_linked_intervals(words: DataFrame, likeness: PassageMatchConfig) -> DataFrame:
    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return map(_window_entries, _build_windows(likeness, batches))

    def build_intervals(
        block: pa.RecordBatch, repeated: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        windows = pa.concat_batches(list(_build_windows(likeness, [block])))
        for intervals in _interval_join(
            likeness, _link_to_first(windows, repeated, likeness.min_words)
        ):
            yield intervals.append_column(
                "words", _extract_unresolved_words(block, intervals, likeness.min_words)
            )

    return map_with_repeats(
        words,
        WINDOW_ENTRY,
        build_entries,
        build_intervals,
        f"{INTERVALS}, words BINARY",
    )


def _extract_unresolved_words(
    texts: pa.RecordBatch, intervals: pa.RecordBatch, min_words: int
) -> pa.Array:
    """Slice the words of each interval with a null source while its text is in memory. Others get an empty value."""
    doc_idx, _ = assign_group_ids(
        *pa.concat_arrays([texts["doc"], intervals["doc"]]).flatten()
    )
    (words, bounds), start, end = (
        to_byte_buffer(texts["words"]),
        intervals["start"].to_numpy(),
        intervals["end"].to_numpy(),
    )
    lengths = (end - start + min_words - 1) * intervals["source"].is_null().to_numpy(
        zero_copy_only=False
    )
    selected = words.view(np.uint32)[
        ranges(bounds[doc_idx[len(texts) :]] // 4 + start, lengths)
    ]
    buffers = [
        None,
        pa.py_buffer(np.int32(4 * lengths_to_offsets(lengths))),
        pa.py_buffer(selected),
    ]
    return pa.Array.from_buffers(pa.binary(), len(intervals), buffers)


def _window_entries(windows: pa.RecordBatch) -> np.ndarray:
    ids, variants = windows["doc"].flatten()
    location = [
        ids.is_valid(),
        ids.fill_null(0),
        variants,
        *(windows[name] for name in PLACE_FIELDS),
    ]
    return np.rec.fromarrays(
        [windows["signature"], np.ones(len(windows), np.int64), *location], WINDOW_ENTRY
    )


def _link_to_first(
    windows: pa.RecordBatch, repeated: np.ndarray, min_words: int
) -> pa.RecordBatch:
    """Link each window with a repeated signature to its first occurrence, given by ``source`` and ``shift``.

    The common range of start positions is empty unless the two are in different documents or ``min_words`` apart.
    """
    indices, first = lookup_counts(windows["signature"].to_numpy(), repeated)
    entries = _window_entries(windows := windows.take(indices))
    shift = entries["centre"] - first["centre"]
    is_disjoint = np.any(
        [shift >= min_words, *(entries[name] != first[name] for name in DOC_FIELDS)],
        axis=0,
    )
    source = [
        pa.array(first["doc_id"].copy(), mask=~first["has_id"]),
        first["variant"].copy(),
    ]
    links = {
        **{name: windows[name] for name in ("doc", "start", "end")},
        "source": pa.StructArray.from_arrays(source, ["doc_id", "variant"]),
        "shift": shift,
        "is_crowded": first["count"] > 2,
        "common_start": np.maximum(entries["start"], first["start"] + shift),
        "common_end": np.minimum(entries["end"], first["end"] + shift) * is_disjoint,
    }
    return pa.record_batch(links)


def _with_shift(links: DataFrame, min_words: int) -> DataFrame:
    """Add ``shift`` and ``is_apart``. Heavily overlapping passages match trivially, so a repeat needs ``is_apart``."""
    is_apart = F.expr(f"doc > source.doc OR doc = source.doc AND shift >= {min_words}")
    return links.withColumn("shift", F.expr("centre - source.centre")).withColumn(
        "is_apart", is_apart
    )


def _interval_join(
    likeness: PassageMatchConfig, links: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield candidate ranges of start positions, where enough links with the same source and shift overlap.

    Positions with enough shared signatures, at least one of which occurs more than twice, may have or be a masked
    source. Their ranges are also yielded, with a null source.
    """
    start, end, common_start, common_end = (
        links[name].to_numpy()
        for name in ("start", "end", "common_start", "common_end")
    )
    doc_idx, doc_rows = assign_group_ids(*links["doc"].flatten())
    weights = 1 + likeness.n_hashes * links["is_crowded"].to_numpy(zero_copy_only=False)
    docs, lows, highs = find_covered_ranges(
        doc_idx, start, end, weights, likeness.n_hashes + likeness.agreeing_hashes
    )
    if len(docs):
        docs, lows, highs = find_covered_ranges(
            docs, lows, highs + likeness.min_words, np.ones_like(lows), 1
        )
        null_columns = [
            pa.nulls(len(docs), links[name].type) for name in ("source", "shift")
        ]
        keys = links["doc"].take(doc_rows[docs])
        yield pa.record_batch(
            [keys, *null_columns, lows, highs - likeness.min_words], INTERVAL_NAMES
        )

    votes = np.int32(common_start < common_end)
    pair_idx, pair_rows = assign_group_ids(
        pa.array(doc_idx), *links["source"].flatten(), links["shift"]
    )
    hit_pairs, hit_starts, _ = find_covered_ranges(
        pair_idx, common_start, common_end, votes, likeness.agreeing_hashes
    )

    # Verify links together only if their passages overlap. Merging distant links would verify all text between them.
    pairs, lows, highs = find_covered_ranges(
        pair_idx, common_start, common_end + likeness.min_words, votes, 1
    )
    selected = np.unique(
        positions_to_rows((hit_pairs << 32) + hit_starts, (pairs << 32) + lows)
    )
    pair_keys = links.select(["doc", "source", "shift"]).take(
        pair_rows[pairs[selected]]
    )
    yield pa.record_batch(
        [*pair_keys.columns, lows[selected], highs[selected] - likeness.min_words],
        INTERVAL_NAMES,
    )


def _verify_candidates(
    candidates: DataFrame, words: DataFrame, likeness: PassageMatchConfig
) -> DataFrame:
    """Verify candidates against their sources, slicing after each join to avoid copying a long source per passage.

    Slices are padded by one shingle on each side, within the bounds of both texts, so no match is truncated at an edit.
    """

    def slice_words(start: str, column: str = "words") -> Column:
        return F.expr(
            f"substring({column}, 4 * ({start}) + 1, 4 * (end - start + {likeness.min_words - 1}))"
        )

    n_starts = f"int(length(words) DIV 4) - {likeness.min_words - 1}"
    with_source = (
        join_texts(candidates, words.selectExpr("doc AS source", "words"), "source")
        .withColumn(
            "start", F.expr(f"greatest(start - {likeness.shingle_words}, shift, 0)")
        )
        .withColumn(
            "end", F.expr(f"least(end + {likeness.shingle_words}, {n_starts} + shift)")
        )
    )
    return (
        stored(
            with_source.withColumn("theirs", slice_words("start - shift")).drop("words")
        )
        .join(words, "doc")
        .withColumn("end", F.expr(f"least(end, {n_starts})"))
        .select(
            "doc",
            "source",
            "start",
            slice_words("0", "theirs").alias("theirs"),
            slice_words("start").alias("own"),
        )
        .mapInArrow(partial(_verify, likeness), MATCHES)
    )


def _count_region_shingles(
    intervals: DataFrame, likeness: PassageMatchConfig
) -> DataFrame:
    """Return each region's words with the positions (``places``) and ``counts`` of shingles repeated in the regions.

    ``is_later`` flags the shingles that occur in an earlier region. Regions with too many unique shingles to match are
    dropped.
    """

    def build_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_chunks(batches, "words"):
            tokens, bounds = _build_shingles(*to_byte_buffer(batch["words"]), likeness)
            region_ids = np.repeat(batch["region"].to_numpy(), np.diff(bounds))
            yield np.rec.fromarrays(
                [tokens.view(np.int64), np.ones_like(region_ids), region_ids],
                SHINGLE_ENTRY,
            )

    def select_candidate_regions(
        block: pa.RecordBatch, repeated: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        tokens, bounds = _build_shingles(*to_byte_buffer(block["words"]), likeness)
        indices, first = lookup_counts(tokens.view(np.int64), repeated)
        rows = positions_to_rows(indices, bounds)
        offsets = np.int32(np.searchsorted(indices, bounds))
        is_later = block["region"].to_numpy()[rows] > first["region"]
        counted = block.select(["doc", "start", "words"])
        columns = {
            "places": np.int32(indices - bounds[rows]),
            "counts": first["count"].copy(),
            "is_later": is_later,
        }
        for name, values in columns.items():
            counted = counted.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        for batch in iter_chunks([counted.filter(np.diff(offsets) > 0)], "words"):
            _, bounds, _, starts = _shingles_with_counts(batch, likeness)
            yield batch.take(np.unique(positions_to_rows(starts, bounds)))

    regions = intervals.orderBy("doc", "start").select(
        F.monotonically_increasing_id().alias("region"), "*"
    )
    blocks = stored(
        regions.mapInArrow(partial(number_blocks, "words", BLOCK_BYTES), REGIONS)
    )
    return map_with_repeats(
        blocks, SHINGLE_ENTRY, build_entries, select_candidate_regions, COUNTED
    )


def _add_anchor_matches(
    removed: DataFrame,
    regions: DataFrame,
    words: DataFrame,
    likeness: PassageMatchConfig,
) -> DataFrame:
    """Extend the removed spans with passages that match any earlier occurrence of an anchor.

    Source anchors are tried in tiers of increasing size, so a passage with many sources is removed after only a few.
    """

    def find_query_anchors(search_regions: DataFrame) -> DataFrame:
        with_spans = search_regions.join(removed.hint("merge"), "doc", "left")
        return stored(
            with_spans.mapInArrow(partial(_extract_query_anchors, likeness), SEEKERS)
        )

    def add_tier_matches(tier: int) -> DataFrame:
        candidates = stored(
            _anchored_intervals(
                queries, sources.filter(F.col("tier") == tier), words, likeness
            )
        )
        doc_keys = stored(
            candidates.selectExpr("explode(array(doc, source)) AS doc").distinct()
        )
        matches = _verify_candidates(
            candidates,
            stored(words.join(broadcast_if_small(doc_keys), "doc", "semi")),
            likeness,
        )
        return stored(
            _merge_matches(
                removed.select("doc", F.inline("spans")).unionByName(matches)
            )
        )

    queries, pending_regions = find_query_anchors(regions), regions
    sources = run_with_scratch_cleanup(
        words.sparkSession,
        lambda: stored(_find_earlier_source_anchors(queries, regions, likeness)),
    )
    for iteration, (tier,) in enumerate(
        sorted(sources.select("tier").distinct().collect())
    ):
        if iteration:
            untried_shingles = (
                sources.filter(F.col("tier") >= tier).select("shingle").distinct()
            )
            matchable = queries.filter("probes IS NULL OR size(probes) > 0").join(
                untried_shingles, "shingle", "semi"
            )
            pending_docs = broadcast_if_small(
                stored(matchable.select("doc").distinct())
            )
            if pending_docs.isEmpty():
                break
            queries = find_query_anchors(
                pending_regions := stored(
                    pending_regions.join(pending_docs, "doc", "semi")
                )
            )
        removed = run_with_scratch_cleanup(
            words.sparkSession, partial(add_tier_matches, tier)
        )
    return removed


def _find_earlier_source_anchors(
    wanted: DataFrame, regions: DataFrame, likeness: PassageMatchConfig
) -> DataFrame:
    """Return the source anchors that precede a query anchor with the same shingle, each with its ``tier``.

    Anchors in a tier are deduplicated by ``context``, since the first matches everything the others match.
    """
    last_queries = stored(
        wanted.groupBy("shingle").agg(F.max(F.struct("doc", "centre")).alias("seeker"))
    )
    sources = stored(
        regions.mapInArrow(partial(_extract_source_anchors, likeness), HOLDERS)
        .join(broadcast_if_small(last_queries), "shingle")
        .filter(
            f"seeker.doc > doc OR seeker.doc = doc AND seeker.centre - centre >= {likeness.min_words}"
        )
        .withColumn(
            "tier",
            F.expr(
                f"int(log({TIER_GROWTH}, 1 + count * (xxhash64(doc) / pow(2, 64) + 0.5D)))"
            ),
        )
        .drop("seeker", "count")
    )
    keys = ["tier", "shingle", "is_plain", "size", "largest"]
    location = ["doc", *PLACE_FIELDS]
    deduped = (
        sources.filter("context != 0")
        .groupBy(*keys, "context")
        .agg(F.min(F.struct(*location)).alias("place"))
    )
    return deduped.select(*keys, "place.*").unionByName(
        sources.filter("context = 0").select(*keys, *location)
    )


def _anchored_intervals(
    wanted: DataFrame,
    holders: DataFrame,
    words: DataFrame,
    likeness: PassageMatchConfig,
) -> DataFrame:
    """Return candidate start ranges for anchor pairs with the same shingle, compatible sizes and matching probes."""
    queries, sources = _expand_probes(wanted, holders, words)
    min_size = (
        f"if(is_plain, largest, int(ceil({likeness.similarity - ROUNDING}D * size)))"
    )
    join_keys = ["shingle", "is_plain", "beyond"]
    pairs = join_many(
        queries.withColumn(
            "source_size", F.expr(f"explode(sequence({min_size}, largest))")
        ),
        sources.selectExpr(
            *join_keys,
            "size AS source_size",
            "(doc, centre, start, end, largest) AS source",
        ),
        [*join_keys, "source_size"],
    )
    overlap = {
        "start": "greatest(start, source.start + shift)",
        "end": "least(end, source.end + shift)",
    }
    return (
        _with_shift(pairs, likeness.min_words)
        .withColumns({name: F.expr(value) for name, value in overlap.items()})
        .filter("is_apart AND size <= source.largest AND start < end")
        .groupBy(
            "doc",
            F.col("source.doc").alias("source"),
            "shift",
            F.expr(f"start DIV {4 * likeness.min_words}"),
        )
        .agg(
            F.min(F.least("start", "near_start")).alias("start"),
            F.max(F.greatest("end", "near_end")).alias("end"),
        )
        .select(INTERVAL_NAMES)
    )


def _expand_probes(
    wanted: DataFrame, holders: DataFrame, words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode query and source anchors to one row per probe of their shingle, hashing the probed words as ``beyond``.

    ``beyond`` is zero where a query anchor requires no surrounding words.
    """
    keys = ["shingle", "is_plain"]
    skips_probing = F.expr(
        "exists(probes, p -> p.n_before + p.n_after = 0) IS NOT FALSE"
    )
    queries = (
        wanted.filter(skips_probing)
        .drop("count", "probes")
        .withColumn("beyond", F.expr("0L"))
    )
    sources = holders.withColumn("beyond", F.expr("0L"))
    probe_queries = wanted.filter(~skips_probing & (F.size("probes") > 0)).drop("count")
    if probe_queries.isEmpty():
        return queries, sources

    probes = (
        probe_queries.select(*keys, F.explode("probes"))
        .groupBy(*keys)
        .agg(F.collect_set("col").alias("probes"))
    )
    probe_sources = holders.join(probes, keys).withColumn("seeks", F.lit(False))
    anchors = stored(
        probe_queries.withColumn("seeks", F.lit(True)).unionByName(
            probe_sources, allowMissingColumns=True
        )
    )
    texts = words.select("doc", "words").join(
        broadcast_if_small(stored(anchors.select("doc").distinct())), "doc", "semi"
    )
    in_bounds = "filter(probes, p -> centre + p.before >= 0 AND 4 * (centre + p.after + p.n_after) <= length(words))"
    slices = ", ".join(
        f"substring(words, 4 * (centre + p.{side}) + 1, 4 * p.n_{side})"
        for side in ("before", "after")
    )
    hashes = F.expr(f"transform({in_bounds}, p -> xxhash64(p, {slices}))")
    probed = stored(
        anchors.join(texts, "doc").withColumn("beyond", hashes).drop("words", "probes")
    )
    probed = probed.withColumn("beyond", F.explode("beyond"))
    return (
        queries.unionByName(probed.filter("seeks").select(queries.columns)),
        sources.unionByName(probed.filter("NOT seeks").select(sources.columns)),
    )


def _hash_words(
    likeness: PassageMatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts of at least ``min_words`` as 4-byte word hashes, with the start ranges of their self-repeats."""
    for batch in iter_chunks(batches, "text"):
        words, bounds = split_words(batch["text"])
        long_enough = np.diff(bounds) >= likeness.min_words
        buffers = [
            None,
            pa.py_buffer(4 * bounds.astype(np.int32)),
            pa.py_buffer(hash_words(words).astype(np.uint32)),
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers).filter(
            long_enough
        )

        tokens, bounds = _build_shingles(*to_byte_buffer(packed), likeness)
        repeats = echoes(tokens, bounds, likeness.width, likeness.min_words)
        runs = run_starts(repeats - np.arange(len(repeats)))
        starts = np.int32(
            repeats[runs] - bounds[positions_to_rows(repeats[runs], bounds)]
        )
        spans = pa.record_batch(
            {
                "start": starts,
                "end": starts + np.int32(np.diff(runs, append=len(repeats))),
            }
        )
        per_text = pa.ListArray.from_arrays(
            np.int32(np.searchsorted(repeats[runs], bounds)), spans.to_struct_array()
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].filter(long_enough),
                "words": packed,
                "echoes": per_text,
            }
        )


def _build_shingles(
    words: np.ndarray, bounds: np.ndarray, likeness: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and their row offsets for texts encoded as four bytes per word."""
    shingles = rolling_shingles(
        mix64(words.view(np.uint32).astype(np.uint64)), likeness.shingle_words
    )
    n_tokens = np.diff(bounds) // 4 - likeness.shingle_words + 1
    return shingles[ranges(bounds[:-1] // 4, n_tokens)], lengths_to_offsets(n_tokens)


def _build_windows(
    likeness: PassageMatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "words"):
        tokens, bounds = _build_shingles(*to_byte_buffer(batch["words"]), likeness)
        spans, is_original = batch["echoes"].flatten(), np.ones(len(tokens), bool)
        starts, ends = (field.to_numpy() for field in spans.flatten())
        is_original[
            ranges(
                bounds[batch["echoes"].value_parent_indices().to_numpy()] + starts,
                ends - starts,
            )
        ] = False
        n_original = lengths_to_offsets(is_original)
        for windows in compact_windows(
            tokens, bounds, likeness.width, likeness.n_hashes
        ):
            offsets = bounds[windows["row"]]
            positions = {
                name: np.int32(windows[name]) for name in ("centre", "start", "end")
            }
            columns = {
                "signature": windows["signature"],
                "doc": batch["doc"].take(windows["row"]),
                **positions,
            }
            has_original = (
                n_original[offsets + windows["end"]]
                > n_original[offsets + windows["start"]]
            )
            yield pa.record_batch(columns).filter(has_original)


def _shingles_with_counts(
    regions: pa.RecordBatch, likeness: PassageMatchConfig
) -> tuple[np.ndarray, ...]:
    """Return the shingles, row offsets, counts, and starts of the passages with few enough unique shingles to match."""
    tokens, bounds = _build_shingles(*to_byte_buffer(regions["words"]), likeness)
    counts = np.ones(len(tokens), np.int64)
    counts[_repeated_positions(regions, bounds)] = (
        regions["counts"].flatten().to_numpy()
    )
    starts = ranges(bounds[:-1], np.diff(bounds) - likeness.width + 1)
    max_unique = (1 - likeness.similarity + ROUNDING) * likeness.width
    return (
        tokens,
        bounds,
        counts,
        starts[window_sums(counts == 1, starts, likeness.width) <= max_unique],
    )


def _repeated_positions(regions: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    return (
        bounds[regions["places"].value_parent_indices().to_numpy()]
        + regions["places"].flatten().to_numpy()
    )


def _seen_earlier(
    regions: pa.RecordBatch, tokens: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the shingles that also occur earlier, in the same region or another."""
    salts = np.repeat(np.arange(len(regions), dtype=np.uint64), np.diff(bounds))
    is_repeat = np.ones(len(tokens), bool)
    is_repeat[
        run_starts(
            np.maximum.accumulate(
                pc.dictionary_encode(tokens + salts).indices.to_numpy()
            )
        )
    ] = False
    is_repeat[_repeated_positions(regions, bounds)] |= (
        regions["is_later"].flatten().to_numpy(zero_copy_only=False)
    )
    return is_repeat


def _retained_shingle_mask(
    regions: pa.RecordBatch, bounds: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Return a mask of the shingles not contained in any of the removed ``spans``."""
    lengths = np.diff(bounds)
    is_retained = np.ones(bounds[-1], bool)
    spans = regions["spans"].flatten()
    rows = regions["spans"].value_parent_indices().to_numpy()
    offsets = regions["start"].to_numpy()[rows]
    lows = np.clip(spans.field("start").to_numpy() - offsets, 0, lengths[rows])
    highs = np.clip(
        spans.field("end").to_numpy() - offsets - shingle_words + 1, lows, lengths[rows]
    )
    is_retained[ranges(bounds[rows] + lows, highs - lows)] = False
    return is_retained


def _extract_source_anchors(
    likeness: PassageMatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all anchors of the counted regions. Repetitive text has many identical ones, which share a ``context``."""
    for batch in iter_chunks(batches, "words"):
        tokens, bounds, counts, starts = _shingles_with_counts(batch, likeness)
        shingle_ctx = ShingleContext(
            tokens, bounds, counts, likeness.width, likeness.shingle_words
        )
        for anchors in find_anchors(
            tokens, counts, starts, likeness.width, likeness.similarity
        ):
            is_hot = counts[anchors["centre"]] >= CROWDED_FROM
            context = np.zeros(len(anchors["centre"]), np.int64)
            repetitive = is_hot & (anchors["size"] < likeness.width)
            context[repetitive] = shingle_ctx.contexts(
                *(anchors[name][repetitive] for name in PLACE_FIELDS)
            )
            anchors |= {
                "is_plain": is_hot & shingle_ctx.is_plain(anchors["centre"]),
                "context": context,
            }
            yield _anchor_rows(batch, shingle_ctx, anchors)


def _extract_query_anchors(
    likeness: PassageMatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the previously seen anchors of passages that still have a repeated shingle outside the removed ``spans``.

    A hot (high-frequency) anchor gets ``probes``, once for ``is_plain`` sources and once for the rest. A segment that
    needs a probe can still be part of a neighbour's match, so its starts are verified with those of nearby anchors.
    """
    for batch in iter_chunks(batches, "words"):
        tokens, bounds, counts, starts = _shingles_with_counts(batch, likeness)
        is_seen = _seen_earlier(batch, tokens, bounds)
        is_retained_repeat = is_seen & _retained_shingle_mask(
            batch, bounds, likeness.shingle_words
        )
        starts = starts[window_sums(is_retained_repeat, starts, likeness.width) > 0]
        if not (
            parts := list(
                find_anchors(
                    tokens, counts, starts, likeness.width, likeness.similarity
                )
            )
        ):
            continue
        anchors = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        shingle_ctx = ShingleContext(
            tokens, bounds, counts, likeness.width, likeness.shingle_words
        )
        has_earlier = is_seen[anchors["centre"]]
        is_hot = counts[anchors["centre"]] >= CROWDED_FROM
        is_covered = shingle_ctx.is_between_equals(
            anchors, likeness.similarity - ROUNDING
        )
        rare = np.flatnonzero(has_earlier & ~is_hot)
        hot = np.flatnonzero(has_earlier & is_hot & ~is_covered)
        selected = np.concatenate(
            [rare, hot, hot[anchors["largest"][hot] == likeness.width]]
        )
        anchors = {name: values[selected] for name, values in anchors.items()}
        anchors["is_plain"] = np.arange(len(selected)) >= len(rare) + len(hot)

        n_started = np.cumsum(
            np.bincount(starts + likeness.width, minlength=len(tokens) + likeness.width)
        )
        in_query = n_started[likeness.width :] > n_started[: -likeness.width]
        retained_words = _retained_shingle_mask(
            batch, to_byte_buffer(batch["words"])[1] // 4, 1
        )
        probes = [
            pa.nulls(
                len(rare), pa.list_(pa.struct(dict.fromkeys(PROBE_FIELDS, pa.int32())))
            )
        ]
        for low in range(len(rare), len(selected), ANCHORS_AT_ONCE):
            part = {
                name: values[low : low + ANCHORS_AT_ONCE]
                for name, values in anchors.items()
            }
            first, last, missing = shingle_ctx.stretches(
                part, is_seen, in_query, likeness.similarity - ROUNDING
            )
            probes.append(
                shingle_ctx.probes(part["centre"], first, last, missing, retained_words)
            )
        anchors["probes"] = pa.concat_arrays(probes)
        nearby_ranges = _probed_starts_near(
            anchors, bounds, likeness.min_words + likeness.width
        )
        yield _anchor_rows(batch, shingle_ctx, anchors | nearby_ranges)


def _probed_starts_near(
    anchors: dict, bounds: np.ndarray, distance: int
) -> dict[str, np.ndarray]:
    """Return, for each anchor, the range of starts within ``distance`` whose anchors need probing, or null if none."""
    probes = anchors["probes"].flatten()
    parents = anchors["probes"].value_parent_indices().to_numpy()
    is_probed = anchors["probes"].is_valid().to_numpy(zero_copy_only=False)
    is_probed[
        parents[
            probes.field("n_before").to_numpy() + probes.field("n_after").to_numpy()
            == 0
        ]
    ] = False
    starts = np.unique(
        ranges(anchors["start"], (anchors["end"] - anchors["start"]) * is_probed)
    )
    rows = positions_to_rows(anchors["centre"], bounds)
    lows = np.searchsorted(
        starts, np.maximum(anchors["start"] - distance, bounds[rows])
    )
    highs = np.searchsorted(
        starts, np.minimum(anchors["end"] + distance, bounds[rows + 1])
    )
    endpoints = {
        "near_start": np.append(starts, 0)[lows],
        "near_end": np.append(0, starts + 1)[highs],
    }
    return {
        name: np.ma.array(values, mask=lows == highs)
        for name, values in endpoints.items()
    }


def _anchor_rows(
    regions: pa.RecordBatch, shingle_ctx: ShingleContext, anchors: dict
) -> pa.RecordBatch:
    """Build a record batch of anchors with their shingle, document key and document-relative positions."""
    rows = positions_to_rows(centres := anchors["centre"], shingle_ctx.bounds)
    offsets = regions["start"].to_numpy()[rows] - shingle_ctx.bounds[rows]
    position_fields = anchors.keys() & {*PLACE_FIELDS, "near_start", "near_end"}
    positions = {
        name: pa.array((anchors[name] + offsets).astype(np.int32))
        for name in position_fields
    }
    shingles = {
        "shingle": shingle_ctx.tokens[centres].view(np.int64),
        "count": shingle_ctx.counts[centres],
    }
    return pa.record_batch(
        {**shingles, "doc": regions["doc"].take(rows), **anchors, **positions}
    )


def _verify(
    likeness: PassageMatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each run of overlapping windows that meet the similarity threshold, trimmed to the matching words."""
    for batch in iter_chunks(batches, "own"):
        (words, bounds), (source_words, _) = to_byte_buffer(
            batch["own"]
        ), to_byte_buffer(batch["theirs"])
        tokens, token_bounds = _build_shingles(words, bounds, likeness)
        source_tokens, _ = _build_shingles(source_words, bounds, likeness)
        salts = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(token_bounds))
        is_shared = pc.is_in(tokens + salts, pa.array(source_tokens + salts)).to_numpy(
            zero_copy_only=False
        )

        # Prune windows with too many distinct shingles missing from the source, as they cannot reach the threshold.
        unmatched = np.flatnonzero(~is_shared)
        is_new = np.zeros(len(tokens), bool)
        is_new[
            unmatched[np.unique((tokens + salts)[unmatched], return_index=True)[1]]
        ] = True
        starts = ranges(token_bounds[:-1], np.diff(token_bounds) - likeness.width + 1)
        max_unmatched = (1 - likeness.similarity + ROUNDING) * likeness.width
        starts = starts[window_sums(is_new, starts, likeness.width) <= max_unmatched]
        similarity = aligned_jaccard(tokens, source_tokens, starts, likeness.width)
        is_match = similarity >= likeness.similarity - ROUNDING
        if not is_match.any():
            continue

        starts = starts[is_match]
        shared = np.flatnonzero(is_shared)
        rows = positions_to_rows(starts, token_bounds)
        runs = np.flatnonzero(
            (np.diff(rows, prepend=-1) > 0)
            | (np.diff(starts, prepend=0) > likeness.min_words)
        )
        first = shared[np.searchsorted(shared, starts[runs])]
        last = shared[
            np.searchsorted(shared, np.maximum.reduceat(starts, runs) + likeness.width)
            - 1
        ]
        is_equal = words.view(np.uint32) == source_words.view(np.uint32)
        low = bounds[rows[runs]] // 4
        high = bounds[rows[runs] + 1] // 4
        word_offset = low - token_bounds[rows[runs]]
        steps = np.arange(1, likeness.shingle_words + 1)
        first -= _match_extension_length(
            is_equal, (first + word_offset)[:, None] - steps, low, high
        )
        last += _match_extension_length(
            is_equal,
            (last + word_offset + likeness.shingle_words - 1)[:, None] + steps,
            low,
            high,
        )
        matched = batch.select(["doc", "source", "start"]).take(rows[runs])
        offsets = matched["start"].to_numpy() - token_bounds[rows[runs]]
        matches = {
            "doc": matched["doc"],
            "start": np.int32(offsets + first),
            "end": np.int32(offsets + last + likeness.shingle_words),
            "source": matched["source"],
            "similarity": np.maximum.reduceat(similarity[is_match], runs),
        }
        yield pa.record_batch(matches).filter(last - first + 1 >= likeness.width)


def _match_extension_length(
    is_equal: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Count the words that extend each match: one edit plus the matching words after it, or zero if none follow."""
    can_extend = (
        (places >= low[:, None])
        & (places < high[:, None])
        & is_equal.take(places, mode="clip")
    )
    n_matching = np.logical_and.accumulate(can_extend[:, 1:], axis=1).sum(axis=1)
    return n_matching + (n_matching > 0)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, including their trailing whitespace."""

    def remove_passages(text: str, passages: list[dict]) -> str:
        words = re.findall(r"\S+\s*", text)
        for passage in reversed(passages):
            del words[passage["start"] : passage["end"]]
        return text[: len(text) - len(text.lstrip())] + "".join(words)

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [passages and remove_passages(text, passages) for text, passages in rows],
        pa.string(),
    )
