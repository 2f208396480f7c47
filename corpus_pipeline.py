"""Corpus pipeline from raw documents to token ids: language ID, deduplication, decontamination, redaction and BPE.

Each stage consumes the previous stage's output. All but the last return exactly the columns of ``documents``.
Null is treated as a regular value in every column except ``text``, and every stage accepts an empty table.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.llm import bpe, decontamination, language, secrets, similarity
from plumecast.llm.corpus import DOCUMENT_COLUMNS, read_documents, stored
from plumecast.sources.files import run_with_scratch_cleanup
from plumecast.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled rows, set ``lang`` to the detected language, and drop the rejected rows.

    Null and empty texts are rejected. If no row is labelled, every text containing a letter is kept as ``und``.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.keep_known_languages(docs, language.train_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, taken from the document with the lowest id."""
    return similarity.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null texts are kept and repeated rows are deduplicated."""
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in each text and update ``n_chars``. All rows are kept; those without secrets are unchanged."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    path = F.col("source")
    scanned = secrets.scan_secrets(
        docs, secrets.train_forest(secrets.build_seed_findings(docs, path)), path
    )
    redacted = {
        "text": F.coalesce("redacted", "text"),
        "n_chars": F.coalesce(F.char_length("redacted"), "n_chars"),
    }
    return scanned.withColumns(redacted).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded ``text``. A null text has no tokens."""
    vocabulary = bpe.Vocabulary()
    decoded = bpe.DerivedColumn(pa.string(), vocabulary.decode)
    return bpe.encode_documents(
        docs, vocabulary, n_tokens=bpe.N_TOKENS, ids=bpe.IDS, text=decoded
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir))
        return docs

    return run_with_scratch_cleanup(spark, run_stages)
