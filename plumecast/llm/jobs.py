"""Jobs that run each operator with its production parameters on the full ``documents`` table of a data directory."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    passages,
    quality,
    repeats,
    secrets,
    similarity,
)
from plumecast.llm.corpus import read_documents
from plumecast.sources.tables import read_table


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the ``labels`` table.

    The documents have no URLs, so ``source`` is used as the host and ``lang`` as the path.
    """
    labels = read_table(spark, data_dir, "labels")
    return quality.score_quality(
        read_documents(spark, data_dir),
        labels,
        host=F.col("source"),
        path=F.col("lang"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using ``source`` as the file path."""
    docs = read_documents(spark, data_dir)
    path = F.col("source")
    forest = secrets.train_forest(secrets.build_seed_findings(docs, path))
    return secrets.scan_secrets(docs, forest, path).select(
        "doc_id", "n_secrets", "findings", "redacted"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of an earlier passage."""
    return passages.remove_repeated_passages(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    models = language.train_models(docs.filter("NOT held_out"))
    return language.identify_language(docs, models).drop("text", "lang")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which items of the ``benchmark`` table each document contains."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings. Return per-document removal counts and a digest of the remainder."""
    return repeats.remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the known licenses that match all or part of each document."""
    return licenses.scan_licenses(
        read_documents(spark, data_dir), licenses.known_licenses(spark)
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its similarity links."""
    return similarity.jaccard_join(read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document. Return its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary(vocabulary_path)
    return bpe.encode_documents(
        read_documents(spark, data_dir),
        vocabulary,
        n_tokens=bpe.N_TOKENS,
        ids_sha256=bpe.DerivedColumn(
            pa.string(), lambda ids: sha256(ids.astype("<u4")).hexdigest()
        ),
        decoded_sha256=bpe.DerivedColumn(
            pa.string(), lambda ids: sha256(vocabulary.decode(ids).encode()).hexdigest()
        ),
    )
