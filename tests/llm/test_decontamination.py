import re

import numpy as np
import pytest

from plumecast.llm import decontamination
from plumecast.llm.decontamination import (
    GramIndex,
    ContaminationConfig,
    Passage,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, by full dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "q", "q" + text[index]]) + text[index + 1 :]
        )
    return text


def normalise_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def test_detected_leaks_match_brute_force_alignment(spark, prose):
    items = [prose.text(n_words) for n_words in (5, 6, 8, 12, 16, 22)]
    texts = [
        f"{prose.text(prose.randint(0, 6))} {apply_random_edits(prose, item, len(item) * edit_pct // 100)} {prose.text(edit_pct % 4)}"
        for item in items
        for edit_pct in (0, 5, 9, 10, 11, 13, 16, 30)
    ]
    expected = {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_substring_edit_distance(item, normalise_text(text)))
        <= len(item) // 10
    }
    benchmark = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    for config in (ContaminationConfig(), ContaminationConfig(block_passages=2)):
        rows = find_contamination(
            create_df(spark, enumerate(texts)), benchmark, config
        ).collect()
        assert {
            (row.doc_id, leak.item_id): leak.edits for row in rows for leak in row.leaks
        } == expected
    assert 20 < len(expected) < len(texts)


@pytest.mark.parametrize("change", ["", "q", "q{}"])
def test_ngram_filter_keeps_matches_with_worst_case_edit_spacing(
    prose, monkeypatch, change
):
    monkeypatch.setattr(decontamination, "MAX_HITS_AT_ONCE", 64)
    for length in range(20, 257, 7):
        item, max_edits = prose.text(80).replace(" ", "z")[:length], length // 10
        step = length // (max_edits + 1)
        edit_positions = range(step, step * max_edits + 1, step)
        edited = "".join(
            change.format(c) if n in edit_positions else c
            for n, c in enumerate(item, 1)
        )
        text = to_code_points(
            f"{prose.text(length, 'west')}{edited}{prose.text(length, 'west')} "
        )
        matches = GramIndex([Passage(1, to_code_points(item), max_edits)]).occurrences(
            text, np.array([0, len(text)])
        )
        assert len(matches["edits"]) == 1


def test_ignores_case_and_punctuation_and_detects_excerpts_of_long_items(spark, prose):
    item, long_item = prose.text(30), prose.text(400)
    reformatted = "Quiz:  " + item.upper().replace(" ", ",\n")
    split_item_rows = [(3, "a " + item[:90]), (4, item[90:] + " b")]
    rows = [(1, reformatted + "?!"), (2, long_item[500:1100]), *split_item_rows]
    docs = create_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    results = collect_by_id(
        find_contamination(
            docs, create_df(spark, [(7, item), (8, long_item)], BENCHMARK_SCHEMA)
        )
    )
    assert [tuple(leak) for leak in results[1].leaks] == [
        (7, len(reformatted), len(item), 0)
    ]
    assert [results[doc_id].n_items for doc_id in (2, 3, 4)] == [1, 0, 0]


def test_handles_edge_case_rows(spark, prose):
    item = prose.text(30)
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (None, item),
        (4, item),
        (4, item),
        (5, f"{prose.text(400_000)} {item}"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    benchmark = create_df(
        spark,
        [(1, None), (2, ""), (3, "yes"), (4, item), (4, item), (None, item)],
        BENCHMARK_SCHEMA,
    )
    results = collect_by_id(find_contamination(docs, benchmark))
    assert {doc_id: row.n_items for doc_id, row in results.items()} == {
        1: 0,
        2: 0,
        3: 0,
        None: 2,
        4: 2,
        5: 2,
    }
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and set(collect_by_id(clean_docs)) == {
        1,
        2,
        3,
    }
    assert find_contamination(docs, benchmark.limit(0)).filter("contaminated").isEmpty()
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
