"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier gives each text a log likelihood ratio of high versus low quality. That ratio updates a prior
estimated from other documents on the same site: the host's positive rate is shrunk toward the corpus rate, and the
path's rate toward the host's. The shrinkage at each level is estimated from the variance between hosts and between
paths, so a three-page site stays close to its parent's rate while a million-page site relies on its own.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plumecast.llm.arrays import to_byte_buffer, chunk_slices, run_starts, sum_by_row
from plumecast.llm.corpus import (
    sample_by_hash,
    stored,
    use_small_batches,
    sanitized_text,
)
from plumecast.llm.tokens import hash_words, rolling_shingles, split_words
from plumecast.operators.skew import join_lookup

# Byte classes whose frequencies are used as features. All other bytes are lowercase letters, spaces or non-ASCII.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
SHORT_WORD_BYTES = 3
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 30
MAX_PRIOR_STRENGTH = 1e6


class Classifier(NamedTuple):
    """A linear model mapping features to a log likelihood ratio, with the positive rate of its training sample."""

    weights: list[float]
    offset: float
    good_share: float

    def evidence(self, features: Column) -> Column:
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.offset),
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host name (without ``www.``) and top-level directory. Both are null for a malformed URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Return one row per input row with its ``quality`` (the probability of high quality) and a ``keep`` flag.

    The output also has ``doc_id``, ``host``, ``path``, the classifier-only ``text_score``, and the site posteriors
    ``host_prior`` and ``path_prior``. These are leave-one-out estimates: each other row on the site contributes its
    label, or its text score if unlabelled. Rows without a host or path are grouped into one separate site.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); null labels are ignored and conflicting ones averaged. The
    classifier is fitted on at most ``max_training_rows`` of them, sampled by hash. If all labels are equal, its log
    likelihood ratio is 0. A text without words has quality 0, and the ``min_quality`` threshold is inclusive.
    """
    use_small_batches(docs.sparkSession)
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    site_cols = [
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    ]
    features_udf = F.arrow_udf(_extract_features, "ARRAY<FLOAT>")
    featurized = docs.select(
        "doc_id", *site_cols, features_udf(sanitized_text()).alias("signals")
    )
    featurized = stored(featurized.join(doc_labels, "doc_id", "left"))

    classifier = _fit(featurized, max_training_rows)
    scored = (
        featurized.withColumn("evidence", classifier.evidence(F.col("signals")))
        .withColumn("text_score", _posterior(F.lit(classifier.good_share)))
        .withColumn("good", F.coalesce("label", "text_score"))
    )
    return (
        _with_site_priors(scored)
        .withColumn("quality", _posterior(F.col("path_prior")))
        .withColumn("keep", F.col("quality") >= min_quality)
        .select(
            "doc_id",
            "host",
            "path",
            "text_score",
            "host_prior",
            "path_prior",
            "quality",
            "keep",
        )
    )


def _posterior(prior: Column) -> Column:
    """Update ``prior`` with the row's log likelihood ratio using Bayes' rule."""
    posterior = 1 / (1 + (1 - prior) / prior * F.exp(-F.col("evidence")))
    return F.when(F.col("signals").isNotNull(), posterior).otherwise(0.0)


def _with_site_priors(scored: DataFrame) -> DataFrame:
    """Add host and path priors. Site totals use partial aggregation and are joined back with hot keys salted."""
    path_stats = stored(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("path_n"),
            F.sum("good").alias("path_good"),
            F.expr("sum(good * good) AS row_squares"),
        )
    )
    host_stats = stored(
        path_stats.groupBy("host").agg(
            F.sum("path_n").alias("host_n"),
            F.sum("path_good").alias("host_good"),
            F.sum("row_squares").alias("row_squares"),
            F.count("*").alias("n_paths"),
            F.expr("sum(pow(path_good, 2) / path_n) AS path_squares"),
            F.expr("sum(pow(path_n, 2)) / sum(path_n) AS path_size"),
        )
    )
    totals = (
        host_stats.selectExpr(
            "sum(host_n) AS n",
            "sum(host_good) AS good",
            "count(*) AS n_hosts",
            "sum(n_paths) AS n_paths",
            "sum(row_squares) AS row_squares",
            "sum(path_squares) AS path_squares",
            "sum(pow(host_good, 2) / host_n) AS host_squares",
            "pow(sum(host_good), 2) / sum(host_n) AS corpus_squares",
            "sum(path_size) AS path_size",
            "sum(pow(host_n, 2)) / sum(host_n) AS host_size",
        )
        .fillna(0)
        .first()
    )
    corpus_prior = (totals.good + 1) / (totals.n + 2)
    host_strength = _prior_strength(
        totals,
        totals.host_squares,
        totals.n_hosts,
        totals.host_size,
        totals.corpus_squares,
        n_parents=1,
    )
    path_strength = _prior_strength(
        totals,
        totals.path_squares,
        totals.n_paths,
        totals.path_size,
        totals.host_squares,
        totals.n_hosts,
    )

    def posterior(level: str, prior: Column, strength: float) -> Column:
        return (F.col(f"{level}_good") - F.col("good") + strength * prior) / (
            F.col(f"{level}_n") - 1 + strength
        )

    site_stats = join_lookup(
        path_stats.drop("row_squares"),
        host_stats.select("host", "host_n", "host_good"),
        ["host"],
    )
    return (
        join_lookup(scored, stored(site_stats), ["host", "path"])
        .withColumn("host_prior", posterior("host", F.lit(corpus_prior), host_strength))
        .withColumn("path_prior", posterior("path", F.col("host_prior"), path_strength))
    )


def _prior_strength(
    totals: Row,
    group_squares: float,
    n_groups: int,
    group_size: float,
    parent_squares: float,
    n_parents: int,
) -> float:
    """Estimate the effective sample size of a level's beta prior by the method of moments.

    Between-group variance is derived from the sum of squares in excess of sampling noise. If there is no excess,
    groups are shrunk to their parent with the maximum strength.
    """
    if n_groups <= n_parents or totals.n <= n_groups:
        return MAX_PRIOR_STRENGTH
    within_var = (totals.row_squares - group_squares) / (totals.n - n_groups)
    between_var = (
        group_squares - parent_squares - (n_groups - n_parents) * within_var
    ) / (totals.n - group_size)
    mean = totals.good / totals.n
    return (
        min(max(mean * (1 - mean) / between_var - 1, 1.0), MAX_PRIOR_STRENGTH)
        if between_var > 0
        else MAX_PRIOR_STRENGTH
    )


def _fit(featurized: DataFrame, max_rows: int) -> Classifier:
    """Fit an L2-penalised logistic regression by Newton's method, then subtract the sample's prior log odds."""
    labelled = featurized.filter("label IS NOT NULL AND signals IS NOT NULL")
    sample = (
        sample_by_hash(labelled, max_rows, F.xxhash64("doc_id", "signals"))
        .select("signals", "label")
        .toArrow()
    )
    labels = sample["label"].to_numpy()
    positive_rate = float((labels.sum() + 1) / (len(labels) + 2))
    if len(np.unique(labels)) < 2:
        return Classifier([], 0.0, positive_rate)

    features = (
        pc.list_flatten(sample["signals"])
        .to_numpy()
        .astype(float)
        .reshape(len(labels), -1)
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (
            design.T * predicted * (1 - predicted)
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - RIDGE_PENALTY * weights
        )
    coefficients = weights[:-1] / scale
    intercept = (
        weights[-1] - coefficients @ mean - np.log(positive_rate / (1 - positive_rate))
    )
    return Classifier(coefficients.tolist(), float(intercept), positive_rate)


def _extract_features(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_extract_chunk_features(texts[chunk]) for chunk in chunk_slices(texts)]
    )


def _extract_chunk_features(texts: pa.Array) -> pa.Array:
    """Compute vocabulary-free length, byte class, word length and repetition features. Null for texts without words."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES, start=1):
        byte_to_class[list(class_bytes)] = class_id
    n_rows = len(texts)
    n_classes = len(BYTE_CLASSES) + 1
    data, byte_offsets = to_byte_buffer(texts)
    bin_ids = np.repeat(
        np.arange(n_rows) * n_classes, np.diff(byte_offsets)
    ) + byte_to_class.take(data)
    class_counts = np.bincount(bin_ids, minlength=n_rows * n_classes).reshape(
        n_rows, n_classes
    )

    words, word_offsets = split_words(texts)
    n_words = np.maximum(np.diff(word_offsets), 1)
    lengths = pc.binary_length(words).to_numpy()
    hashes = hash_words(words)
    word_rows = np.repeat(np.arange(n_rows), np.diff(word_offsets))

    def repetition_ratio(size: int) -> np.ndarray:
        shingles = rolling_shingles(hashes, size)
        start_rows = word_rows[: len(shingles)]
        keys = np.sort(
            ((start_rows << 40) | (shingles >> 24).view(np.int64))[
                start_rows == word_rows[size - 1 :]
            ]
        )
        return (
            np.bincount(np.delete(keys, run_starts(keys)) >> 40, minlength=n_rows)
            / n_words
        )

    features = np.column_stack(
        [
            np.log(n_words),
            n_words**-0.5,
            np.sqrt(
                class_counts[:, 1:] / np.maximum(np.diff(byte_offsets), 1)[:, None]
            ),
            np.log1p(sum_by_row(lengths, word_offsets) / n_words),
            sum_by_row(lengths <= SHORT_WORD_BYTES, word_offsets) / n_words,
            repetition_ratio(1),
            repetition_ratio(3),
        ]
    )
    offsets = np.arange(n_rows + 1, dtype=np.int32) * features.shape[1]
    return pa.ListArray.from_arrays(
        offsets,
        features.astype(np.float32).ravel(),
        mask=pa.array(np.diff(word_offsets) == 0),
    )
