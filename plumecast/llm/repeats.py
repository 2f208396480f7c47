"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

The corpus is parsed map-side, and an aggregation counts the phrases in its dictionary. Suffixes that share their
first ``min_length`` bytes also share their first complete phrase. The corpus suffix array can therefore be split into
independent partitions by that phrase, and a phrase that occurs once needs no sorting.

Repetitive text reduces the work further: occurrences with identical context are deduplicated before sorting, using
two independent 64-bit hashes. Only the bytes of distinct contexts are shuffled, and each task sorts their suffixes
using the suffix arrays of its dictionary and its parse.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    to_byte_buffer,
    map_groups,
    positions_to_rows,
    run_starts,
)
from plumecast.llm.corpus import KEY_TYPE, with_document_key, stored
from plumecast.llm.prefix_free import PrefixFreeParser
from plumecast.llm.spans import find_covered_ranges, map_documents, assign_group_ids
from plumecast.operators.skew import join_lookup
from plumecast.sources.files import run_with_scratch_cleanup

MIN_LENGTH = 200
MAX_PIECES_PER_PHRASE = 1 << 14
PARSE_CHUNK_BYTES = 1 << 16

SPAN_SCHEMA = f"doc {KEY_TYPE}, start INT, end INT"
KEPT_BYTES = """binary(array_join(zip_with(
    array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
    (low, high) -> string(substring(bytes, low + 1, high - low))), ''))"""


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces: int = MAX_PIECES_PER_PHRASE,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_bytes``, the removed UTF-8 byte ``spans`` and the ``kept`` bytes.

    A byte is removed if it is covered by a substring of ``min_length`` bytes that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including overlapping ones, and a span may split a multi-byte
    character. Substrings never cross document boundaries, so null, empty and short texts are unchanged.

    A phrase with more than ``max_pieces`` distinct contexts is spread across tasks. This affects only the query plan.
    """
    parser = PrefixFreeParser(min_length)
    corpus = with_document_key(docs).select(
        "doc", F.col("text").cast("binary").alias("bytes")
    )
    spans = run_with_scratch_cleanup(
        docs.sparkSession, lambda: stored(_find_repeats(corpus, parser, max_pieces))
    )
    return (
        corpus.join(spans, "doc", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc.doc_id",
            "bigint(length(bytes)) AS n_bytes",
            "spans",
            f"{KEPT_BYTES} AS kept",
        )
    )


def _find_repeats(
    corpus: DataFrame, parser: PrefixFreeParser, max_pieces: int
) -> DataFrame:
    """Find each document's repeated ``spans``. A piece is the text covering one phrase occurrence's substrings.

    Every piece of a repeated phrase is initially counted as fully repeated. Unique pieces are then cancelled with a
    negative weight, and only the parts that suffix sorting finds to be repeated are added back.
    """
    phrases = corpus.mapInArrow(partial(_parse, parser, False), "phrase BIGINT")
    repeated_phrases = stored(
        phrases.groupBy("phrase").count().filter("count > 1").drop("count")
    )
    parsed = corpus.mapInArrow(
        partial(_parse, parser, True), f"phrase BIGINT, digest BIGINT, {SPAN_SCHEMA}"
    )
    occurrences = stored(parsed.join(repeated_phrases, "phrase", "semi"))

    first_doc = F.struct(
        F.first("doc.doc_id").alias("doc_id"), F.first("doc.variant").alias("variant")
    ).alias("doc")
    first_span = (F.first(name).alias(name) for name in ("start", "end"))
    pieces = stored(
        occurrences.groupBy("phrase", "digest").agg(
            first_doc, *first_span, F.expr("count(*) = 1 AS alone")
        )
    )
    weighted_spans = (
        occurrences.selectExpr("doc", "start", "end", "1 AS weight")
        .union(pieces.filter("alone").selectExpr("doc", "start", "end", "-1"))
        .union(
            _find_partial_repeats(corpus, pieces, parser, max_pieces).selectExpr(
                "doc", "start", "end", "1"
            )
        )
    )
    return map_documents(
        weighted_spans,
        _sum_spans,
        f"doc {KEY_TYPE}, spans ARRAY<STRUCT<start: INT, end: INT>>",
    )


def _find_partial_repeats(
    corpus: DataFrame, pieces: DataFrame, parser: PrefixFreeParser, max_pieces: int
) -> DataFrame:
    """Find the repeated span in each unique piece. Its substrings all overlap, so there is at most one."""
    flags = pieces.groupBy("phrase").agg(
        F.expr("any(alone) AS open"), F.expr(f"count(*) > {max_pieces} AS crowded")
    )
    pending_phrases = stored(flags.filter("open").drop("open"))
    piece_ranges = F.sort_array(
        F.collect_list(F.struct("start", "end", "phrase", "alone", "crowded"))
    ).alias("wanted")
    piece_bytes = stored(
        corpus.join(
            stored(
                join_lookup(pieces, pending_phrases, ["phrase"])
                .groupBy("doc")
                .agg(piece_ranges)
            ),
            "doc",
        )
        .select("doc", "bytes", F.inline("wanted"))
        .selectExpr(
            "phrase",
            "doc",
            "start",
            "alone",
            "crowded",
            "substring(bytes, start + 1, end - start) AS piece",
        )
    )
    spans = map_groups(
        piece_bytes.filter("NOT crowded"),
        "phrase",
        partial(_sort_pieces, parser),
        SPAN_SCHEMA,
    )
    if not pending_phrases.filter("crowded").isEmpty():
        spans = spans.union(
            _find_hot_phrase_repeats(piece_bytes.filter("crowded"), parser.min_length)
        )
    return stored(spans)


def _find_hot_phrase_repeats(hot_pieces: DataFrame, min_length: int) -> DataFrame:
    """Find repeated spans for phrases with too many pieces for one task by aggregating over substring hashes."""
    substrings = hot_pieces.withColumn(
        "place", F.expr(f"explode(sequence(0, length(piece) - {min_length}))")
    ).selectExpr(
        "phrase",
        f"xxhash64(substring(piece, place + 1, {min_length})) AS digest",
        "doc",
        "start",
        "place",
        "alone",
    )
    repeated = stored(
        substrings.groupBy("phrase", "digest").count().filter("count > 1").drop("count")
    )
    return (
        join_lookup(substrings.filter("alone"), repeated, ["phrase", "digest"])
        .groupBy("doc", "start")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
        .selectExpr("doc", "start + low", f"start + high + {min_length}")
    )


def _parse(
    parser: PrefixFreeParser, with_pieces: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_byte_buffer(batch["bytes"])
        raw = data.tobytes()
        for chunk_start in range(0, len(data), PARSE_CHUNK_BYTES):
            phrases, starts, ends = parser.occurrences(
                data, offsets, chunk_start, chunk_start + PARSE_CHUNK_BYTES
            )
            columns = {"phrase": phrases}
            if with_pieces:
                rows = positions_to_rows(starts, offsets)
                pieces = [
                    raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
                ]
                columns |= {
                    "digest": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, pieces), np.uint64
                    ).view(np.int64),
                    "doc": batch["doc"].take(rows),
                    "start": np.int32(starts - offsets[rows]),
                    "end": np.int32(ends - offsets[rows]),
                }
            yield pa.record_batch(columns)


def _sort_pieces(
    parser: PrefixFreeParser, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    data, offsets = to_byte_buffer(block["piece"])
    repeated = parser.repeated_starts(data, offsets)
    bounds = np.searchsorted(repeated, offsets)
    rows = np.flatnonzero(
        (bounds[:-1] < bounds[1:]) & block["alone"].to_numpy(zero_copy_only=False)
    )
    shifts = block["start"].to_numpy()[rows] - offsets[rows]
    starts = shifts + repeated[bounds[rows]]
    ends = shifts + repeated[bounds[rows + 1] - 1] + parser.min_length
    yield pa.record_batch(
        {
            "doc": block["doc"].take(rows),
            "start": np.int32(starts),
            "end": np.int32(ends),
        }
    )


def _sum_spans(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    group_ids, group_rows = assign_group_ids(*block["doc"].flatten())
    group_ids, starts, ends = find_covered_ranges(
        group_ids,
        *(block[name].to_numpy() for name in ("start", "end", "weight")),
        depth=1,
    )
    group_starts = run_starts(group_ids)
    flat_spans = pa.record_batch({"start": starts, "end": ends}).to_struct_array()
    spans = pa.ListArray.from_arrays(
        np.int32([*group_starts, len(flat_spans)]), flat_spans
    )
    yield pa.record_batch(
        {"doc": block["doc"].take(group_rows[group_ids[group_starts]]), "spans": spans}
    )
