"""Secret detection and redaction: high-recall patterns find candidates and a random forest drops false positives.

The forest is trained on labelled findings: rows of ``value``, the text ``before`` and ``after`` it, the document's
``path`` and ``is_secret``. ``list_candidates`` produces rows for manual review, and ``build_seed_findings`` labels an
initial set automatically. Spark ML fits the forest. Its trees are then sent to the executors as arrays, so each
document is scanned, classified and redacted map-side, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plumecast.llm import secret_candidates as cues
from plumecast.llm.corpus import (
    sample_by_hash,
    stored,
    use_small_batches,
    sanitized_text,
    with_struct_fields,
)
from plumecast.llm.secret_candidates import Featurizer, find_candidates
from plumecast.llm.secret_examples import generate_synthetic_findings
from plumecast.sources.files import new_scratch_path, scratch_scope
from plumecast.sources.tables import create_local_df

MASK = "[SECRET]"
CANDIDATE_COLUMNS = ("value", "before", "after", "path")
FINDINGS_SCHEMA = (
    "value STRING, before STRING, after STRING, path STRING, is_secret BOOLEAN"
)
SCAN_SCHEMA = """findings ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE, is_secret: BOOLEAN>>,
    n_secrets BIGINT, redacted STRING"""


@dataclass(frozen=True)
class SecretForest:
    """A random forest as flat node arrays, plus the dictionary for the coverage feature. Leaves point to themselves."""

    dictionary: list[str]
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    secret_shares: np.ndarray

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        rows = np.arange(len(feature_matrix))[:, None]
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while True:
            goes_right = (
                feature_matrix[rows, self.features[nodes]] > self.thresholds[nodes]
            )
            nodes, parents = self.children[nodes, goes_right.astype(int)], nodes
            if np.array_equal(nodes, parents):
                return self.secret_shares[nodes].mean(axis=1)


def list_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path``."""
    use_small_batches(docs.sparkSession)
    inputs = docs.select(
        F.col("doc_id").cast("bigint"),
        _or_empty(path).alias("path"),
        sanitized_text().alias("text"),
    )
    return inputs.mapInArrow(
        _extract_candidates,
        "doc_id BIGINT, path STRING, start BIGINT, value STRING, before STRING, after STRING",
    )


def build_seed_findings(docs: DataFrame, path: Column) -> DataFrame:
    """Build an initial training set by labelling unambiguous candidates with rules and adding synthetic examples."""
    value, before = F.col("value"), F.col("before")
    looks_random = (
        (F.length(value) >= 16)
        & value.rlike("^[A-Za-z0-9+/]+$")
        & value.rlike(r"\d[A-Za-z]+\d")
    )
    heuristic_label = (
        F.when(value.rlike(f"(?i){cues.EXAMPLE_WORDS}"), False)
        .when(value.rlike(rf"^(?:{cues.ISSUER_PREFIXES})(?=.*\d)[\w.-]{{16,}}$"), True)
        .when(before.rlike(cues.ASSIGNED_TO_SECRET), F.when(looks_random, True))
        .when(
            value.rlike(f"^(?:{cues.ISSUER_PREFIXES})")
            | before.rlike(f"(?i){cues.SECRET_WORDS}|://"),
            None,
        )
        .when(
            value.rlike(r"^(?:[\d/_-]+|[A-Z_]+|[a-z/_-]+)$")
            | before.rlike(rf"(?i){cues.HARMLESS_WORDS}\W*$"),
            False,
        )
    )
    labelled = (
        list_candidates(docs, path)
        .select(*CANDIDATE_COLUMNS, heuristic_label.alias("is_secret"))
        .dropna()
    )
    return labelled.unionByName(
        create_local_df(
            docs.sparkSession, list(generate_synthetic_findings()), FINDINGS_SCHEMA
        )
    )


def train_forest(
    findings: DataFrame,
    max_per_class: int = 5_000,
    n_trees: int = 40,
    max_depth: int = 12,
    dictionary_size: int = 20_000,
    seed: int = 42,
) -> SecretForest:
    """Fit the forest on at most ``max_per_class`` distinct findings from each class, sampled by hash.

    Findings with a null value or label are ignored; raises ``ValueError`` if none remain. The dictionary is built from
    the most frequent context words in the sample, so it reflects the languages of the corpus.
    """
    spark = findings.sparkSession
    columns = [_or_empty(F.col(name)).alias(name) for name in CANDIDATE_COLUMNS]
    label = F.col("is_secret").cast("int").alias("label")
    labelled = findings.dropna(subset=["value", "is_secret"]).select(*columns, label)
    with scratch_scope(spark):
        labelled = stored(
            labelled.distinct().withColumn(
                "draw", F.xxhash64(*CANDIDATE_COLUMNS, "label", F.lit(seed))
            )
        )
        positives, negatives = (
            sample_by_hash(
                labelled.where(f"label = {class_id}"), max_per_class, F.col("draw")
            )
            for class_id in (1, 0)
        )
        sample = stored(positives.union(negatives))
        if sample.isEmpty():
            raise ValueError("There are no labelled findings to learn from")

        dictionary = _most_common_words(sample, dictionary_size)
        featurizer = Featurizer(dictionary)

        @F.arrow_udf("ARRAY<DOUBLE>")
        def extract_features(*fields: pa.Array) -> pa.Array:
            vectors = [
                np.array(featurizer(*row), float)
                for row in zip(*(field.to_pylist() for field in fields))
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        featurized = stored(
            sample.select(
                "draw", "label", extract_features(*CANDIDATE_COLUMNS).alias("features")
            )
        )
        # Spark ML bootstraps per partition, so fix the partitioning and row order to be reproducible across clusters.
        ordered = featurized.coalesce(1).sortWithinPartitions("draw")
        training = ordered.withColumn("features", array_to_vector("features"))
        model = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
            maxMemoryInMB=32,
        ).fit(training)
        model.save(model_path := new_scratch_path(spark))
        return _forest_from_nodes(spark.read.parquet(f"{model_path}/data"), dictionary)


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: Column, threshold: float = 0.5
) -> DataFrame:
    """Add ``findings``, ``n_secrets`` and ``redacted`` columns to every input row.

    Each finding has a candidate's ``start`` and ``end`` character offsets, its ``probability``, and whether that meets
    the threshold (``is_secret``). The value itself is omitted. ``redacted`` is the text with each secret masked, or
    null if there are no secrets, including for null and empty texts. A null path is treated as an empty string.
    """
    featurizer = Featurizer(forest.dictionary)

    def scan_document(text: str, doc_path: str) -> dict:
        candidates = find_candidates(text)
        vectors = [featurizer(c.value, c.before, c.after, doc_path) for c in candidates]
        probabilities = (
            forest.probabilities(np.array(vectors, float)).tolist()
            if candidates
            else []
        )
        findings = [
            {
                "start": c.start,
                "end": c.start + len(c.value),
                "probability": p,
                "is_secret": p >= threshold,
            }
            for c, p in zip(candidates, probabilities)
        ]
        bounds = [
            pos
            for finding in findings
            if finding["is_secret"]
            for pos in (finding["start"], finding["end"])
        ]
        segments = (
            text[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        )
        return {
            "findings": findings,
            "n_secrets": len(bounds) // 2,
            "redacted": MASK.join(segments) if bounds else None,
        }

    scan_type = to_arrow_type(StructType.fromDDL(SCAN_SCHEMA))

    @F.arrow_udf(SCAN_SCHEMA)
    def secret_scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(map(scan_document, texts.to_pylist(), paths.to_pylist())), scan_type
        )

    return with_struct_fields(docs, secret_scan(sanitized_text(), _or_empty(path)))


def _or_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _extract_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = [
            (row, *c)
            for row, text in enumerate(batch["text"].to_pylist())
            for c in find_candidates(text)
        ]
        if candidates:
            rows, *fields = map(pa.array, zip(*candidates))
            metadata = batch.select(["doc_id", "path"]).take(rows)
            yield pa.record_batch(
                [*metadata.columns, *fields],
                [*metadata.column_names, *cues.Candidate._fields],
            )


def _most_common_words(findings: DataFrame, limit: int) -> list[str]:
    pattern = rf"\b[a-z]{{{cues.MIN_WORD_LETTERS},15}}\b"
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(pattern), 0
    )
    counts = (
        findings.select(F.explode(words).alias("word"))
        .groupBy("word")
        .count()
        .where("count > 1")
    )
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(limit)]


def _forest_from_nodes(saved_nodes: DataFrame, dictionary: list[str]) -> SecretForest:
    """Convert the node table of a saved Spark ML forest to arrays."""
    table = saved_nodes.select("treeID", "nodeData.*").selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "nvl(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "if(leftChild < 0, 0, leftChild - id) AS to_left",
        "if(rightChild < 0, 0, rightChild - id) AS to_right",
        "nvl(1 - try_divide(impurityStats[0], aggregate(impurityStats, 0D, (sum, n) -> sum + n)), 0D) AS share",
    )
    nodes = table.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_id, feature, threshold, left_offset, right_offset, probability = (
        col.to_numpy() for col in nodes.columns
    )
    children = np.arange(len(nodes))[:, None] + np.column_stack(
        [left_offset, right_offset]
    )
    return SecretForest(
        dictionary,
        np.flatnonzero(node_id == 0),
        feature,
        threshold,
        children,
        probability,
    )
