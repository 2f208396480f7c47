from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from plumecast.llm.arrays import lengths_to_offsets
from plumecast.llm.prefix_free import PrefixFreeParser, rolling_hashes
from plumecast.llm.repeats import remove_repeats
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns


def brute_force_repeats(texts: dict, min_length: int) -> dict:
    """Compute each document's removed spans and remaining bytes by counting all substrings of `min_length` bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        raw[i : i + min_length]
        for raw in encoded.values()
        for i in range(len(raw) - min_length + 1)
    )
    results = {}
    for doc_id, raw in encoded.items():
        removal_mask = bytearray(len(raw))
        for i in range(len(raw) - min_length + 1):
            if counts[raw[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(raw)), removal_mask.__getitem__
            )
            if is_removed
        ]
        results[doc_id] = [(span[0], span[-1] + 1) for span in spans], bytes(
            b for b, is_removed in zip(raw, removal_mask) if not is_removed
        )
    return results


def collect_results(result) -> dict:
    return {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_id(result).items()
    }


def make_repetitive_texts(prose) -> dict:
    source = prose.text(400)
    texts = [
        "a" * 700,
        "a" * 200,
        "ab" * 101,
        "\0" * 230,
        "語" * 150,
        "é" + "b" * 199,
        "ж" + "b" * 199,
        source,
        source,
    ]
    for _ in range(60):
        slices = [
            (prose.randrange(len(source)), prose.choice([20, 60, 170, 190, 210, 400]))
            for _ in range(3)
        ]
        texts.append(
            "".join(
                source[start : start + size] + prose.text(prose.randint(0, 8))
                for start, size in slices
            )
        )
    texts += ["".join(prose.choices("ab", weights=[30, 1], k=900)) for _ in range(6)]
    boundary_text = prose.text(90, "west")
    texts += [
        f"{delimiter}{part}{delimiter}"
        for part in (boundary_text[:200], boundary_text[201:400])
        for delimiter in "<["
    ]
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("min_length", "max_pieces"), [(200, 10_000), (200, 3), (23, 10_000)]
)
def test_removed_substrings_match_brute_force(spark, prose, min_length, max_pieces):
    texts = make_repetitive_texts(prose)
    result = remove_repeats(create_df(spark, texts.items()), min_length, max_pieces)
    assert collect_results(result) == brute_force_repeats(texts, min_length)


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_results(remove_repeats(docs)) == brute_force_repeats(
        dict(docs.select("doc_id", "text").collect()), 200
    )


@pytest.mark.parametrize("min_length", [11, 40, 200])
def test_prefix_free_parse_yields_sorted_suffix_order(prose, min_length):
    parser = PrefixFreeParser(min_length)
    raw = "".join(make_repetitive_texts(prose).values()).encode()[:12_000]
    text = np.frombuffer(raw, np.uint8)
    assert np.diff(parser.triggers(rolling_hashes(text))).max() <= parser.max_gap

    _, starts, ends = parser.occurrences(text, np.array([0, len(text)]), 0, len(text))
    chunks = [raw[start:end] for start, end in zip(starts, ends)]
    data = b"".join(chunks)
    order = parser.suffix_order(
        np.frombuffer(data, np.uint8), lengths_to_offsets(list(map(len, chunks)))
    )
    substrings = [data[start : start + min_length] for start in order]
    assert substrings == sorted(
        raw[start : start + min_length] for start in range(len(raw) - min_length + 1)
    )


def test_handles_edge_case_rows(spark, prose):
    shared_text = prose.text(60)
    unique_text = prose.text(60)
    texts = {
        1: None,
        2: "",
        None: shared_text,
        3: unique_text,
        4: f"{prose.text(60_000)} {shared_text}",
        5: unique_text[:150] + "|",
    }
    docs = with_conflicting_columns(
        create_df(spark, [*texts.items(), (3, unique_text)])
    )
    assert collect_results(remove_repeats(docs)) == brute_force_repeats(texts, 200)
    assert remove_repeats(docs.limit(0)).isEmpty()


def test_rows_with_same_id_and_different_text_are_separate_documents(spark, prose):
    shared_text = prose.text(60)
    result = remove_repeats(
        create_df(spark, [(1, f"<{shared_text}"), (1, f"[[{shared_text}")])
    )
    assert sorted(bytes(row.kept) for row in result.collect()) == [b"<", b"[["]
