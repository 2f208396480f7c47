"""Jaccard similarity self-join of a corpus on word n-grams, using MinHash locality-sensitive hashing (LSH).

1. Deduplicate documents with identical n-gram sets, keeping a copy count for each set.
2. Shuffle the sets by MinHash band hash. Sets that share a band hash form a bucket.
3. Assign each candidate pair to the first band in which it collides, so it is verified once, on the full sets.

Candidate pairs are never materialized as rows. Each task compares one bounded tile of a bucket and returns, for each
member, its match count and one edge that preserves its cluster's connectivity. An oversized bucket is split into
blocks, with one tile per pair of blocks. Before splitting, its members are compared with a central pivot. Jaccard
distance satisfies the triangle inequality, so members within half the maximum distance of the pivot form a clique and
need no pairwise comparison. A large group of near-identical documents therefore takes linear time.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil, log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunks,
    map_groups,
    mix64,
    chunk_slices,
    ranges,
    run_starts,
)
from plumecast.llm.components import connected_components, find_local_roots
from plumecast.llm.corpus import (
    KEY_TYPE,
    broadcast_if_small,
    join_texts,
    with_document_key,
    stored,
)
from plumecast.llm.tokens import SHINGLE_WORDS, hash_shingles
from plumecast.operators.skew import join_lookup
from plumecast.sources.files import run_with_scratch_cleanup

# When sizing blocks, a set's load is its n-gram count, with this value as the lower bound.
MIN_LOAD = 1024
COLUMN_BATCH_SIZE = 2048
ROUNDING_TOLERANCE = 1e-12


class SimilarityConfig(NamedTuple):
    """Similarity join settings. Two texts match if their n-gram Jaccard similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. ``max_hashes`` caps the signature length. ``block_size`` is the number of sets per block and does not
    affect which pairs match.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    recall: float = 0.9999
    max_hashes: int = 128
    block_size: int = 1024

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that meet the recall target to limit false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(self.max_hashes, 0, -1):
            bands = (
                1
                if self.threshold == 1
                else log(1 - self.recall) / log1p(-max(self.threshold**rows, 1e-300))
            )
            if ceil(bands) * rows <= self.max_hashes:
                return ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at this threshold"
        )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``keep``.

    ``n_links`` is the number of other documents it matches, including exact duplicates. A class is a connected
    component of the match graph. Its document with the lowest id provides the ``class_id`` and is marked ``keep``.

    A text shorter than one n-gram only matches texts with the same words. Null, empty and blank texts are treated
    as duplicates of each other.
    """
    corpus = with_document_key(docs)
    pivot_threshold = (1 + similarity.threshold) / 2
    clusters = run_with_scratch_cleanup(
        docs.sparkSession,
        lambda: stored(_cluster_documents(corpus, similarity, pivot_threshold)),
    )
    return clusters.select(
        "doc.doc_id",
        F.col("head.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        "keep",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document that ``jaccard_join`` keeps from each cluster, with all its original columns.

    Match counts are not needed here, so pairwise comparison is skipped among all documents that match a pivot,
    not just those within half the maximum distance of it.
    """
    corpus = with_document_key(docs)

    def find_duplicates() -> DataFrame:
        return stored(
            _cluster_documents(corpus, similarity, similarity.threshold)
            .filter("NOT keep")
            .select("doc")
        )

    duplicates = run_with_scratch_cleanup(docs.sparkSession, find_duplicates)
    return corpus.join(broadcast_if_small(duplicates), "doc", "anti").select("row.*")


def _cluster_documents(
    corpus: DataFrame, similarity: SimilarityConfig, pivot_threshold: float
) -> DataFrame:
    compute_signatures = partial(
        _compute_minhash_signatures, similarity.shingle_words, *similarity.banding()
    )
    texts = corpus.select("doc", "text")
    signatures = stored(
        texts.mapInArrow(
            compute_signatures,
            f"doc {KEY_TYPE}, digest BINARY, size BIGINT, bands ARRAY<BIGINT>",
        )
    )
    by_signature = signatures.groupBy("digest", "size", "bands")
    unique_sets = stored(
        by_signature.agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
    )

    links = _find_links(unique_sets, texts, similarity, pivot_threshold)
    components = connected_components(
        links.select("digest", "leader")
    ).withColumnRenamed("node", "digest")
    clustered_sets = stored(
        unique_sets.join(components, "digest", "left")
        .join(
            links.groupBy("digest").agg(F.sum("n_links").alias("n_links")),
            "digest",
            "left",
        )
        .withColumns(
            {
                "leader": F.expr("nvl(leader, digest)"),
                "n_links": F.expr("copies - 1 + nvl(n_links, 0)"),
            }
        )
        .drop("size", "bands")
    )
    clusters = stored(
        clustered_sets.groupBy("leader").agg(
            F.min("doc").alias("head"), F.sum("copies").alias("class_size")
        )
    )
    cluster_lookup = stored(
        join_lookup(clustered_sets, clusters, ["leader"]).select(
            "digest", "head", "class_size", "n_links"
        )
    )
    return join_lookup(
        signatures.select("doc", "digest"), cluster_lookup, ["digest"]
    ).selectExpr("doc", "head", "class_size", "n_links", "doc = head AS keep")


def _find_links(
    unique_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    pivot_threshold: float,
) -> DataFrame:
    """Return edges from a set's ``digest`` to a connected ``leader``, each with a partial ``n_links`` count."""
    band_entries = unique_sets.selectExpr(
        "digest", f"greatest(size, {MIN_LOAD}) AS load", "explode(bands) AS bucket"
    )
    bucket_stats = band_entries.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("load").alias("bucket_load")
    )
    members = stored(
        join_lookup(
            band_entries, stored(bucket_stats.filter("n > 1").drop("n")), ["bucket"]
        )
    )
    candidates = stored(unique_sets.join(members.select("digest"), "digest", "semi"))
    texts = stored(
        texts.join(broadcast_if_small(candidates.select("doc", "digest")), "doc").drop(
            "doc"
        )
    )

    block_load = similarity.block_size * MIN_LOAD
    tiles = members.filter(f"bucket_load <= {block_load}").selectExpr(
        "digest", "bucket", "bucket AS tile", "0 AS side"
    )
    oversized = members.filter(f"bucket_load > {block_load}")
    if oversized.isEmpty():
        unassigned = candidates.withColumn("clique", F.lit(None).cast("binary"))
        return stored(
            _compare_tiles(tiles.join(unassigned, "digest"), texts, similarity)
        )

    cliques = _find_cliques(oversized, texts, similarity, pivot_threshold)
    candidates = stored(candidates.join(cliques, "digest", "left"))
    tiles = tiles.unionByName(
        _split_into_tiles(stored(oversized.join(cliques, "digest", "left")), block_load)
    )
    clique_sizes = stored(
        candidates.filter("clique IS NOT NULL")
        .groupBy("clique")
        .agg(F.sum("copies").alias("total"))
    )
    clique_links = join_lookup(candidates, clique_sizes, ["clique"]).selectExpr(
        "digest", "total - copies AS n_links", "clique AS leader"
    )
    return stored(
        _compare_tiles(tiles.join(candidates, "digest"), texts, similarity).unionByName(
            clique_links
        )
    )


def _find_cliques(
    oversized: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    pivot_threshold: float,
) -> DataFrame:
    """Assign members of oversized buckets to their pivot's clique if their similarity to it meets ``pivot_threshold``.

    A member's pivot is the most central set it shares a bucket with, where centrality is the total load of a set's
    oversized buckets. The pivot's digest is the clique id.
    """

    @F.arrow_udf("DOUBLE")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            _ngram_sets(left, similarity.shingle_words),
            _ngram_sets(right, similarity.shingle_words),
        )
        scores = [
            (len(a) + len(b) - (n_union := len(_sorted_unique(np.concatenate([a, b])))))
            / n_union
            for a, b in pairs
        ]
        return pa.array(scores, pa.float64())

    centrality = oversized.groupBy("digest").agg(
        F.sum("bucket_load").alias("centrality")
    )
    most_central = F.max(F.struct("centrality", "digest")).alias("pivot")
    pivots = stored(
        oversized.join(centrality, "digest").groupBy("bucket").agg(most_central)
    )
    assignments = (
        join_lookup(oversized, pivots, ["bucket"])
        .groupBy("digest")
        .agg(F.max("pivot").digest.alias("clique"))
    )
    members = stored(assignments.join(texts, "digest"))
    pivot_texts = texts.toDF("pivot_text", "clique")
    text_pairs = join_texts(members, pivot_texts, "clique", similarity.block_size)
    return stored(
        text_pairs.filter(jaccard("text", "pivot_text") >= pivot_threshold).select(
            "digest", "clique"
        )
    )


def _split_into_tiles(oversized: DataFrame, block_load: int) -> DataFrame:
    """Hash-partition each bucket into blocks with one tile per block pair, skipping pairs within its largest clique."""
    clique_loads = oversized.groupBy("bucket", "bucket_load", "clique").agg(
        F.expr("sum(if(clique IS NULL, 0, load)) AS load")
    )
    layouts = clique_loads.groupBy("bucket", "bucket_load").agg(
        F.max(F.struct("load", "clique")).alias("core")
    )
    layouts = layouts.selectExpr(
        "bucket",
        "core.clique AS core",
        f"ceil(core.load / {block_load}) AS n_inner",
        f"ceil((bucket_load - core.load) / {block_load}) AS n_outer",
    )
    return (
        join_lookup(oversized, stored(layouts.filter("n_outer > 0")), ["bucket"])
        .selectExpr(
            "digest",
            "bucket",
            "if(clique = core, n_outer + pmod(xxhash64(digest), n_inner), pmod(xxhash64(digest), n_outer)) AS block",
            "explode(sequence(0, n_outer + if(clique = core, 0, n_inner) - 1)) AS other",
        )
        .selectExpr(
            "digest",
            "bucket",
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "int(sign(block - other)) AS side",
        )
    )


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the matches in each tile, prefiltering on signatures so only texts in a candidate pair are shuffled."""

    def filter_candidates(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left, right = _candidate_pairs(block, similarity.threshold)
        yield block.filter(
            np.bincount(np.concatenate([left, right]), minlength=len(block)) > 0
        )

    tiles = tiles.select(
        "tile", "side", "bucket", "digest", "size", "copies", "clique", "bands"
    )
    candidates = map_groups(
        tiles, "tile", filter_candidates, tiles.schema.toNullable().toDDL()
    )
    verify = partial(_verify, similarity)
    return map_groups(
        candidates.join(texts, "digest"),
        "tile",
        verify,
        "digest BINARY, n_links BIGINT, leader BINARY",
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for chunk in chunk_slices(texts):
        ngrams, offsets = hash_shingles(texts[chunk], size)
        yield from (
            _sorted_unique(ngrams[start:end]) for start, end in pairwise(offsets)
        )


def _compute_minhash_signatures(
    size: int, n_bands: int, n_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's n-gram set digest, set size and MinHash band hashes.

    The n-gram hashes are already uniformly distributed, so multiplying by an odd number suffices as a permutation.
    """
    multipliers = (
        mix64(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)) >> 32 | 1
    ).astype(np.uint32)
    for batch in iter_chunks(batches, "text"):
        ngrams, ngram_offsets = hash_shingles(batch["text"], size)
        hashes32 = ngrams.astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, ngram_offsets[:-1])
                for multiplier in multipliers
            ]
        )
        bands = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        for row in minhashes.reshape(n_rows, n_bands, -1):
            bands = mix64(bands + row)
        ngram_sets = [
            _sorted_unique(ngrams[start:end]) for start, end in pairwise(ngram_offsets)
        ]
        band_offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_bands
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "digest": pa.array(
                    [
                        hashlib.sha256(ngram_set).digest()[:16]
                        for ngram_set in ngram_sets
                    ]
                ),
                "size": pa.array(map(len, ngram_sets), pa.int64()),
                "bands": pa.ListArray.from_arrays(
                    band_offsets, bands.T.ravel().view(np.int64)
                ),
            }
        )


def _candidate_pairs(
    block: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the candidate pairs in each tile.

    Rows are paired across a tile's two blocks, or within the block if there is only one. Pairs that collided in an
    earlier band, share a clique or differ too much in size to meet the threshold are excluded.
    """
    tile, side, bucket, size = (
        block[name].to_numpy() for name in ("tile", "side", "bucket", "size")
    )
    clique = pc.dictionary_encode(block["clique"]).indices.fill_null(-1).to_numpy()
    bands = block["bands"].flatten().to_numpy().reshape(len(block), -1)

    row_indices = np.arange(len(block))
    n_following = np.searchsorted(tile, tile, side="right") - row_indices - 1
    left = np.repeat(row_indices, n_following)
    right = ranges(row_indices + 1, n_following)
    is_candidate = (side[left] == -side[right]) & (bucket[left] == bucket[right])
    is_candidate &= (clique[left] < 0) | (clique[left] != clique[right])
    left = left[is_candidate]
    right = right[is_candidate]
    is_candidate = np.minimum(size[left], size[right]) >= (
        threshold - ROUNDING_TOLERANCE
    ) * np.maximum(size[left], size[right])

    bucket_band = (bands == bucket[:, None]).argmax(axis=1)
    for band in range(bucket_band.max()):
        left = left[is_candidate]
        right = right[is_candidate]
        is_candidate = (bucket_band[left] <= band) | (
            bands[left, band] != bands[right, band]
        )
    return left[is_candidate], right[is_candidate]


def _verify(
    similarity: SimilarityConfig, block: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    left, right = _candidate_pairs(block, similarity.threshold)
    ngram_sets = list(_ngram_sets(block["text"], similarity.shingle_words))
    n_shared = np.zeros(len(left))
    for start, end in pairwise([*run_starts(block["tile"].to_numpy()), len(block)]):
        pairs = slice(*np.searchsorted(left, [start, end]))
        n_shared[pairs] = _intersection_sizes(ngram_sets[start:end])[
            left[pairs] - start, right[pairs] - start
        ]

    size = block["size"].to_numpy()
    copies = block["copies"].to_numpy()
    is_match = n_shared >= (similarity.threshold - ROUNDING_TOLERANCE) * (
        size[left] + size[right] - n_shared
    )
    left, right = left[is_match], right[is_match]
    n_links = np.bincount(left, copies[right], len(block)) + np.bincount(
        right, copies[left], len(block)
    )
    roots = find_local_roots(block["digest"], left, right)
    columns = {
        "digest": block["digest"],
        "n_links": n_links.astype(np.int64),
        "leader": roots,
    }
    yield pa.record_batch(columns).filter(n_links > 0)


def _intersection_sizes(ngram_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are valid, because n-grams that occur in a single set are skipped.
    """
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    counts = np.diff(run_starts(ngrams[order]), append=len(ngrams))
    row_indices = np.repeat(np.arange(len(ngram_sets)), list(map(len, ngram_sets)))[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    col_indices = np.repeat(np.arange(len(counts)), counts)

    overlaps = np.zeros((len(ngram_sets), len(ngram_sets)))
    for start in range(0, len(counts), COLUMN_BATCH_SIZE):
        chunk = slice(*np.searchsorted(col_indices, [start, start + COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(ngram_sets), min(COLUMN_BATCH_SIZE, len(counts) - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
