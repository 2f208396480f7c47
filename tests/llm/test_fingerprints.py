import pytest
from pyspark.sql import functions as F

from plumecast.llm.fingerprints import (
    LARGEST_HASH,
    containment,
    fingerprint_documents,
    merge,
    resemblance,
    sketch,
)
from tests.llm.support import create_df, uses_python_udf, with_conflicting_columns

PAIR_SCHEMA = "a STRING, b STRING"


def test_sketch_contains_all_shingle_hashes_below_threshold(spark, prose):
    words = prose.words(3_000)
    docs = create_df(spark, [(1, " ".join(words))])
    all_hashes, sampled_hashes = docs.select(
        sketch(F.col("text"), 1), sketch(F.col("text"), 0.1)
    ).first()
    assert len(all_hashes) == len(
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    )
    assert sampled_hashes == [
        value for value in all_hashes if value <= 0.1 * LARGEST_HASH
    ]
    assert len(sampled_hashes) == pytest.approx(300, rel=0.2)


def test_estimates_containment_for_texts_of_very_different_lengths(spark, prose):
    excerpt = prose.text(1_000)
    book = f"{prose.text(100_000)} {excerpt} {prose.text(100_000)}"
    queries = [
        excerpt,
        f"{excerpt} {prose.text(1_000, 'west')}",
        prose.text(1_000, "west"),
    ]
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    actual = (
        create_df(spark, [(query, book) for query in queries], PAIR_SCHEMA)
        .select(containment(a, b), resemblance(a, b))
        .collect()
    )
    assert sorted(row[0] for row in actual) == [0, pytest.approx(0.5, abs=0.1), 1]
    assert all(row[1] < 0.01 for row in actual)


def test_merged_sketch_equals_sketch_of_shingle_union(spark, prose):
    pairs = [
        (prose.text(length_a), prose.text(length_b))
        for length_a in (0, 3, 7, 400)
        for length_b in (1, 6, 300)
    ]
    a, b = F.col("a"), F.col("b")
    result = create_df(spark, pairs, PAIR_SCHEMA).select(
        merge(sketch(a), sketch(b)), sketch(a, 1), sketch(b, 1)
    )
    for merged, hashes_a, hashes_b in result.collect():
        all_hashes = sorted({*hashes_a, *hashes_b})
        assert merged == (
            [value for value in all_hashes if value <= LARGEST_HASH / 8]
            or all_hashes[:1]
        )


def test_handles_edge_case_rows(spark):
    texts = [None, "", " \n", "Two words", "two  WORDS ", "two others", "two others"]
    docs = with_conflicting_columns(create_df(spark, [(None, text) for text in texts]))
    result = fingerprint_documents(docs)
    actual = result.collect()
    fingerprints = [
        next(row.fingerprint for row in actual if row.text == text) for text in texts
    ]
    assert len(actual) == 7 and list(map(fingerprints.index, fingerprints)) == [
        0,
        0,
        0,
        3,
        3,
        5,
        5,
    ]
    assert all(row.fingerprint == f"{row.sketch[0]:016x}" for row in actual)
    assert (
        not uses_python_udf(result) and fingerprint_documents(docs.limit(0)).isEmpty()
    )
