from collections import Counter
from math import log2

import numpy as np
import pytest

from plumecast.llm import jobs, language
from tests.llm.support import (
    SYLLABLES,
    TextGenerator,
    collect_by_id,
    create_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def training_rows():
    generator = TextGenerator(1)
    return [
        (lang, generator.text(generator.randint(2, 40), lang))
        for lang in SYLLABLES
        for _ in range(600)
    ]


@pytest.fixture(scope="module")
def models(spark, training_rows):
    edge_case_rows = [
        (None, "ignored"),
        ("north", None),
        ("north", ""),
        ("digits", "123"),
    ]
    return language.train_models(
        with_conflicting_columns(
            create_df(spark, training_rows + edge_case_rows, LABELLED_SCHEMA)
        )
    )


def extract_char_ngrams(text: str) -> list[str]:
    padded = f"\0\0 {text} "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            ngram for line in training_texts for ngram in extract_char_ngrams(line)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(ngram_counts.values())
        discount = min(
            max(
                count_of_counts[1]
                / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                0.5,
            ),
            0.9,
        )
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -sum(log2(probability(ngram)) for ngram in extract_char_ngrams(text)) / len(
        extract_char_ngrams(text)
    )


def test_cross_entropy_matches_reference_implementation(
    spark, prose, training_rows, models
):
    texts = [prose.text(8), f"{prose.text(8)} qxk a"]
    north_texts = [text for lang, text in training_rows if lang == "north"]
    for row in language.identify_language(
        create_df(spark, enumerate(texts)).coalesce(1), models
    ).collect():
        assert row.lang_pred == "north"
        assert row.cross_entropy == pytest.approx(
            reference_cross_entropy(north_texts, row.text), rel=1e-3
        )


def test_pruned_models_respect_size_limit_and_stay_normalized(spark, training_rows):
    pruned_models = language.train_models(
        create_df(spark, training_rows, LABELLED_SCHEMA), max_grams=300
    )
    assert 0 < sum(len(model.shares[2].hashes) for model in pruned_models) <= 300
    context = np.frombuffer(" ka\0".encode("utf-16-le"), np.uint64)
    for model in pruned_models:
        assert np.exp2(
            -model.bits(context | np.arange(1 << 16, dtype=np.uint64) << 48)
        ).sum() == pytest.approx(1)


def test_does_not_prune_ngrams_within_size_limit(spark, training_rows):
    ngram_count = len(
        {
            (lang, ngram)
            for lang, text in training_rows
            for ngram in extract_char_ngrams(text)
        }
    )
    unpruned_models = language.train_models(
        create_df(spark, training_rows, LABELLED_SCHEMA), max_grams=ngram_count
    )
    assert sum(len(model.shares[3].hashes) for model in unpruned_models) == ngram_count


def test_rejects_unknown_languages_at_target_false_rejection_rate(
    spark, prose, training_rows
):
    strict_models = language.train_models(
        create_df(spark, training_rows, LABELLED_SCHEMA), false_rejections=0.1
    )
    known_rows = [
        (lang, prose.text(prose.randint(2, 40), lang))
        for lang in SYLLABLES
        for _ in range(400)
    ]
    unknown_rows = [
        ("other", "Съешь же ещё этих мягких булок"),
        ("other", "Quick zephyrs blow, vexing daft Jim"),
    ]
    predictions = language.identify_language(
        create_df(spark, known_rows + unknown_rows, LABELLED_SCHEMA), strict_models
    ).collect()
    assert all(
        row.rejected if row.lang == "other" else row.lang_pred == row.lang
        for row in predictions
    )
    assert 0.02 < sum(row.rejected for row in predictions) / len(predictions) < 0.16


def test_rejects_only_unknown_language_across_training_set_sizes(spark, prose):
    clean_rows = [
        (lang, prose.text(prose.randint(5, 40), lang))
        for _ in range(15_000)
        for lang in ("north", "south")
    ]
    docs = create_df(
        spark,
        clean_rows + [("west", prose.text(30, "west")) for _ in range(100)],
        LABELLED_SCHEMA,
    )
    for n_rows in (4_000, len(clean_rows)):
        trained_models = language.train_models(
            create_df(spark, clean_rows[:n_rows], LABELLED_SCHEMA)
        )
        rejected = (
            language.identify_language(docs, trained_models)
            .filter("rejected")
            .collect()
        )
        assert Counter(row.lang for row in rejected) == {"west": 100}


def test_handles_edge_case_rows(spark, prose, models):
    long_text = prose.text(300_000, "west")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = ²?"),
        (None, long_text),
        (4, "𝒜"),
        *[(5, "GLIZIO!")] * 2,
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    actual = language.identify_language(docs, models).orderBy("doc_id").collect()
    assert [model.lang for model in models] == list(SYLLABLES)
    predictions = [(row.lang_pred, row.score, row.rejected) for row in actual]
    assert predictions[:4] == [("west", 1, False), *[("und", 0, True)] * 3]
    assert (
        actual[4].lang_pred in SYLLABLES
        and actual[5] == actual[6]
        and actual[5].lang_pred == "south"
    )
    assert language.identify_language(docs.limit(0), models).isEmpty()


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    empty_models = language.train_models(create_df(spark, [], LABELLED_SCHEMA))
    actual = collect_by_id(
        language.identify_language(
            create_df(spark, [(1, "kaki"), (2, "?")]), empty_models
        )
    )
    assert [
        (actual[doc_id].lang_pred, actual[doc_id].rejected) for doc_id in (1, 2)
    ] == [("und", False), ("und", True)]


def test_identifies_and_accepts_held_out_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        jobs.language_id(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        sum(row.lang_pred == row.lang and not row.rejected for row in rows)
        >= 0.99 * len(rows)
        > 200
    )
