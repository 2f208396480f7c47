import numpy as np
import pytest

from plumecast.llm import passages
from plumecast.llm.compact_windows import aligned_jaccard, cartesian_nodes
from plumecast.llm.passages import PassageMatchConfig, remove_repeated_passages
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns


def get_removed_word_positions(row) -> set[int]:
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


def find_repeated_word_positions(texts: dict, n_words: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by an n-gram with an earlier, non-overlapping occurrence."""
    first_seen, covered = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, covered[doc_id] = text.lower().split(), set()
        for start in range(len(words) - n_words + 1):
            ngram = " ".join(words[start : start + n_words])
            if first_seen.setdefault(ngram, (doc_id, start)) <= (
                doc_id,
                start - n_words,
            ):
                covered[doc_id].update(range(start, start + n_words))
    return covered


def test_cartesian_nodes_with_min_width_match_recursive_reference():
    def build_reference_nodes(values, left, right):
        if right - left + 1 < 12:
            return []
        root = left + int(values[left : right + 1].argmin())
        return [
            *build_reference_nodes(values, left, root - 1),
            (left, root, right),
            *build_reference_nodes(values, root + 1, right),
        ]

    for n_distinct in (3, 50, 1 << 30):
        values = (
            np.random.default_rng(1).integers(n_distinct, size=400, dtype=np.uint64)
            << 32
        )
        values |= np.arange(400, dtype=np.uint64)
        assert list(zip(*cartesian_nodes(values, 12))) == build_reference_nodes(
            values, 0, 399
        )


def test_aligned_jaccard_compares_windows_as_sets():
    first, second = np.random.default_rng(1).integers(9, size=(2, 60))
    second[20:40] = first[20:40]
    window_pairs = [(set(first[i : i + 8]), set(second[i : i + 8])) for i in range(53)]
    assert aligned_jaccard(first, second, np.arange(53), 8).tolist() == [
        len(a & b) / len(a | b) for a, b in window_pairs
    ]


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark, prose):
    passage = prose.words(50)
    long_passage = prose.words(200)
    lightly_edited = [
        word if pos % 45 != 22 else "changed" for pos, word in enumerate(long_passage)
    ]
    heavily_edited = [
        word if pos % 10 else "other" for pos, word in enumerate(long_passage)
    ]
    repeated_text = prose.text(70)
    texts = {
        1: f"one {' '.join(passage)} two {' '.join(long_passage)}",
        2: f" Before.\n{' '.join(passage).upper()}\n\nAfter it. ",
        3: f"{prose.text(30)} short {' '.join(passage[:49])} stop {prose.text(30)}",
        4: f"start {' '.join(lightly_edited)} end",
        5: " ".join(heavily_edited),
        6: f"{repeated_text} again {repeated_text}",
    }
    actual = collect_by_id(remove_repeated_passages(create_df(spark, texts.items())))
    expected_changes = {
        2: " Before.\nAfter it. ",
        4: "start end",
        6: f"{repeated_text} again ",
    }
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == texts | expected_changes
    assert {doc_id for doc_id, row in actual.items() if row.has_repeat} == {1, 2, 4, 6}
    assert list(map(tuple, actual[2].passages)) == [(1, 51, 1, 1.0)]
    assert (
        actual[4].n_removed_words == 200 and 0.8 <= actual[4].passages[0].similarity < 1
    )


def test_detects_exact_duplicates_when_earlier_fragments_cover_all_signatures(
    spark, prose
):
    texts = []
    for _ in range(10):
        passage = prose.words(50)
        fragments = [passage[:38], passage[12:]] * 12
        texts += [
            f"{prose.text(50, 'west')} {' '.join(words)} {prose.text(50, 'west')}"
            for words in fragments
        ]
        texts += [" ".join(passage), f"{' '.join(passage)} and more"]
    texts = dict(enumerate(texts))
    actual = collect_by_id(
        remove_repeated_passages(
            create_df(spark, texts.items()), PassageMatchConfig(n_hashes=2)
        )
    )
    assert {
        doc_id: get_removed_word_positions(row) for doc_id, row in actual.items()
    } == find_repeated_word_positions(texts, 50)


def test_detects_near_duplicates_despite_earlier_partial_matches(spark, prose):
    texts, source_ids = [], {}
    for _ in range(30):
        passage = prose.words(60)
        fragments = [
            passage[:20],
            passage[20:40],
            passage[40:],
            passage[:36],
            passage[24:],
        ] * 3
        texts += [
            f"{prose.text(50, 'west')} {' '.join(words)} {prose.text(50, 'west')}"
            for words in fragments
        ]
        # Add the original passage and a synthetic near-duplicate.
        texts += [
            " ".join(passage),
            " ".join([*passage[:30], "changed", *passage[31:]]),
        ]
        source_ids[len(texts) - 1] = len(texts) - 2
    actual = collect_by_id(remove_repeated_passages(create_df(spark, enumerate(texts))))
    removed = {
        doc_id: [passage[:3] for passage in row.passages]
        for doc_id, row in actual.items()
        if row.passages
    }
    assert len(removed) == len(source_ids)
    assert removed == {
        doc_id: [(0, 60, source_id)] for doc_id, source_id in source_ids.items()
    }


def test_edit_near_boundary_does_not_shorten_match_below_min_length(spark, prose):
    texts = []
    for pos in (1, 2, 3, 4, 47, 48, 49, 50):
        passage = prose.words(52)
        # Build a synthetic near-duplicate by replacing one word.
        near_duplicate = [*passage[:pos], "changed", *passage[pos + 1 :]]
        texts += [" ".join(passage), f"before {' '.join(near_duplicate)} after"]
    actual = collect_by_id(remove_repeated_passages(create_df(spark, enumerate(texts))))
    assert [actual[i].text for i in sorted(actual)] == [
        "before after" if i % 2 else text for i, text in enumerate(texts)
    ]


def test_deduplicates_sample_passages_and_preserves_unique_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    exact_matches = find_repeated_word_positions(texts, 50)
    partial_matches = find_repeated_word_positions(texts, 24)
    actual = collect_by_id(remove_repeated_passages(docs))
    removed = {
        doc_id: get_removed_word_positions(row) for doc_id, row in actual.items()
    }
    masked_texts = {
        doc_id: " ".join(
            f"{doc_id}:{pos}" if pos in removed[doc_id] else word
            for pos, word in enumerate(text.split())
        )
        for doc_id, text in texts.items()
    }
    assert not any(find_repeated_word_positions(masked_texts, 50).values())
    assert sum(
        len(exact_matches[doc_id] - removed[doc_id]) for doc_id in texts
    ) < 0.01 * sum(map(len, exact_matches.values()))
    assert all(
        actual[doc_id].text == text
        for doc_id, text in texts.items()
        if not partial_matches[doc_id]
    )


def test_handles_edge_case_rows(spark, prose):
    shared_text = prose.text(60)
    long_text = prose.text(200_000)
    unique_text = prose.text(60)
    rows = [
        (1, None),
        (2, ""),
        (None, shared_text),
        (3, f"{long_text} {shared_text}"),
        (4, unique_text),
        (4, unique_text),
        (5, "la " * 300),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    actual = {
        doc_id: row.text
        for doc_id, row in collect_by_id(remove_repeated_passages(docs)).items()
    }
    assert actual == {
        1: "",
        2: "",
        None: shared_text,
        3: f"{long_text} ",
        4: unique_text,
        5: "la " * 50,
    }
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_skips_source_lookup_for_first_occurrence_containing_repeated_line(
    spark, prose, monkeypatch
):
    def spy_anchored_intervals(queries_df, *args):
        queried_ids.update(row.doc.doc_id for row in queries_df.collect())
        return original_fn(queries_df, *args)

    line = prose.text(20)
    queried_ids = set()
    original_fn = passages._anchored_intervals
    original_text = f"{prose.text(60)} {line} {prose.text(60)}"
    earlier_text = f"{prose.text(60, 'west')} {line} {prose.text(60, 'west')}"
    monkeypatch.setattr(passages, "_anchored_intervals", spy_anchored_intervals)
    actual = collect_by_id(
        remove_repeated_passages(
            create_df(spark, enumerate([earlier_text] * 3 + [original_text] * 3))
        )
    )
    assert [actual[i].text for i in range(6)] == [
        earlier_text,
        "",
        "",
        original_text,
        "",
        "",
    ]
    assert not queried_ids


def test_finds_sources_across_blocks(spark, prose, monkeypatch):
    shared_texts = [prose.text(60) for _ in range(5)]
    texts = {
        i: f"{prose.text(60, 'west')} in{i} {shared_texts[i % 5]} out{i}"
        for i in range(30)
    }
    monkeypatch.setattr(passages, "BLOCK_BYTES", 1000)
    actual = collect_by_id(
        remove_repeated_passages(create_df(spark, reversed(texts.items())).coalesce(2))
    )
    assert {
        doc_id: get_removed_word_positions(row) for doc_id, row in actual.items()
    } == find_repeated_word_positions(texts, 50)
    assert all(
        passage.source_id == doc_id % 5
        for doc_id, row in actual.items()
        for passage in row.passages
    )


@pytest.fixture
def n_pairs(monkeypatch) -> list[int]:
    """Record the number of anchor pairs produced by each join, before filtering."""

    def spy_join_many(*args):
        counts.append((pairs := original_join(*args)).count())
        return pairs

    counts, original_join = [], passages.join_many
    monkeypatch.setattr(passages, "join_many", spy_join_many)
    return counts


def pad_with_unique_words(words: list[str], doc_id: int) -> list[str]:
    """Pad both sides of `words` with synthetic words unique to this document."""
    return [
        *(f"in{doc_id}.{pos}" for pos in range(20)),
        *words,
        *(f"out{doc_id}.{pos}" for pos in range(20)),
    ]


def test_common_line_below_min_length_is_paired_only_when_context_matches(
    spark, prose, n_pairs
):
    line = prose.words(46)
    texts = [pad_with_unique_words(line, i) for i in range(200)]
    matching_positions = {
        (3, 150): [18, 67],
        (90, 160): [67, 68, 69],
        (120, 170): [16, 17, 18],
        (5, 180): [67],
    }
    for (source_id, target_id), positions in matching_positions.items():
        for pos in positions:
            texts[target_id][pos] = texts[source_id][pos]
    actual = collect_by_id(
        remove_repeated_passages(create_df(spark, enumerate(map(" ".join, texts))))
    )
    removed = {
        doc_id: [passage[:3] for passage in row.passages]
        for doc_id, row in actual.items()
        if row.passages
    }
    assert removed == {150: [(18, 68, 3)], 160: [(20, 70, 90)], 170: [(16, 66, 120)]}
    assert sum(n_pairs) < 100 * len(texts)


def test_removed_common_passage_is_not_paired_again_for_adjacent_repeat(
    spark, prose, n_pairs
):
    passage = prose.words(60)
    phrases = [prose.words(5, "west") for _ in range(200)]
    texts = [
        pad_with_unique_words(
            [*phrases[i - 1], f"a{i}", *passage, f"b{i}", *phrases[i]], i
        )
        for i in range(200)
    ]
    texts = dict(enumerate(map(" ".join, texts)))
    actual = collect_by_id(remove_repeated_passages(create_df(spark, texts.items())))
    assert {
        doc_id: get_removed_word_positions(row) for doc_id, row in actual.items()
    } == find_repeated_word_positions(texts, 50)
    assert sum(n_pairs) < 100 * len(texts)


def test_single_word_runs_do_not_cause_join_explosion(spark, n_pairs):
    texts = dict(
        enumerate(
            " ".join(pad_with_unique_words(["la"] * (120 if i else 10), i))
            for i in range(12)
        )
    )
    actual = collect_by_id(remove_repeated_passages(create_df(spark, texts.items())))
    assert {
        doc_id: get_removed_word_positions(row) for doc_id, row in actual.items()
    } == find_repeated_word_positions(texts, 50)
    assert sum(n_pairs) < 2000 * len(texts)


def test_broadcasts_small_set_of_removed_passages_to_avoid_shuffling_texts(
    spark, prose
):
    session = spark.newSession()
    shared_text = prose.text(60)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = remove_repeated_passages(
        create_df(session, enumerate([shared_text, shared_text]))
    )
    assert "BroadcastHashJoin" in result._jdf.queryExecution().executedPlan().toString()
    assert {doc_id: row.text for doc_id, row in collect_by_id(result).items()} == {
        0: shared_text,
        1: "",
    }
