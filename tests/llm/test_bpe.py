import hashlib
import os
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from plumecast.llm import bpe, jobs
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *[" ", "  ", "\n", "\r\n", "\t", " ", "　", "\x1c", "\x85", "\0"],
    *[
        "'",
        "'s",
        "'ll",
        "s",
        "re",
        "a",
        "the",
        "12",
        "0",
        "!",
        "...",
        "é",
        "語",
        "😀",
        "�",
    ],
    *["<|endoftext|>", "<|endof", "text|>"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def one_pass():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("leaf_chars", [7, 100, 700])
def test_merged_leaves_match_single_pass_encoding_for_any_split(
    prose, vocabulary, one_pass, leaf_chars
):
    for _ in range(25):
        text = "".join(
            prose.choice(EDGE_CASE_FRAGMENTS) * prose.choice([1] * 60 + [2, 3, 9, 401])
            for _ in range(300)
        )
        leaves = [
            vocabulary.encode(leaf) for leaf in bpe.split_into_leaves(text, leaf_chars)
        ]
        assert bpe.merge_leaf_encodings(leaves, vocabulary).tolist() == one_pass(text)


def test_merge_window_expands_past_long_repeated_sequences(vocabulary, one_pass):
    for text in (
        "x" + "a" * 70_001,
        "." + " " * 70_001 + "x",
        "ab" * 9_001,
        "7" * 5_003,
        "語" * 4_001,
    ):
        leaves = [
            vocabulary.encode(leaf) for leaf in bpe.split_into_leaves(text, 1_000)
        ]
        assert bpe.merge_leaf_encodings(leaves, vocabulary).tolist() == one_pass(text)


def test_round_trips_edge_case_rows(spark, prose, one_pass):
    vocabulary = bpe.Vocabulary()
    long_text = prose.text(40_000)
    rows = [
        (1, None),
        (2, ""),
        (None, long_text[:70_000]),
        (3, long_text),
        (3, long_text),
        (3, long_text[::-1]),
        (4, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    decoded = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary), vocabulary
    ).collect()
    assert len(decoded) == 6
    assert {(row.doc_id, row.text): row.ids for row in decoded} == {
        (doc_id, text or ""): one_pass(text) for doc_id, text in rows
    }
    assert bpe.encode_documents(docs.limit(0), vocabulary).isEmpty()


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, one_pass):
    rows = [
        (1, None),
        (2, [*one_pass("a"), -1, None, 10**6, *one_pass("b")]),
        (3, one_pass("語")[:1]),
    ]
    decoded = collect_by_id(
        bpe.decode_documents(
            create_df(spark, rows, "doc_id BIGINT, ids ARRAY<INT>"), bpe.Vocabulary()
        )
    )
    assert [decoded[doc_id].text for doc_id in (1, 2, 3)] == ["", "ab", "�"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_job_digests_match_single_pass_encoding(spark, sample_dir, one_pass):
    results = collect_by_id(jobs.bpe_round_trip(spark, sample_dir))
    for doc_id, text in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        ids = one_pass(text)
        digests = (
            hashlib.sha256(raw).hexdigest()
            for raw in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        assert tuple(results[doc_id]) == (doc_id, len(ids), *digests)
