"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively halved, ignoring word boundaries, until the leaves are short. Spark distributes the leaves
across the cluster and encodes them in parallel. Adjacent halves are then merged bottom-up: a window around the
boundary is re-encoded, and doubled until both of its ends match the existing tokens.

The result equals a single pass over the whole text. A token sequence is a valid BPE encoding if and only if each
adjacent pair is, and pre-tokenization depends on a few characters on either side; the matching ends exceed both spans.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumecast.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    iter_chunks,
    map_groups,
)
from plumecast.llm.corpus import KEY_TYPE, with_document_key, use_small_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
LEAF_CHARS = 1 << 15
MIN_MATCHING_TOKENS = 32

# Pre-tokenization regex that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a vocabulary file. The others map to U+0100 and up, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    The file is read once on the driver and serialized with the tasks. If no path is given, the default vocabulary in
    the ``TOKENIZER_DIR`` directory is used.
    """

    def __init__(self, path: str | None = None):
        self._json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        spec = json.loads(self._json)
        _require_plain_byte_level(spec)
        escaped = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(escaped)
        }
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        for token, token_id in spec["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.__getitem__, token))
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._spellings = pa.array([*token_bytes, b""], pa.binary())
        self.begins_character = np.array(
            [not b"\x80" <= data[:1] <= b"\xbf" for data in token_bytes]
        )
        self.agreeing_tokens = MIN_MATCHING_TOKENS + 2 * max(
            (len(token.encode()) for token in self._added), default=0
        )
        self._for_leaves = self._for_runs = None

    def encode(self, text: str) -> np.ndarray:
        """Encode a leaf or a window in one pass.

        A window only exceeds the leaf size inside a very long repeated pattern. The faster ``tiktoken`` encoder cannot
        handle such input, so it falls back to ``tokenizers``.
        """
        if len(text) > LEAF_CHARS:
            if self._for_runs is None:
                self._for_runs = tokenizers.Tokenizer.from_str(self._json)
                self._for_runs.no_truncation()
                self._for_runs.no_padding()
            return np.array(
                self._for_runs.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.int32,
            )
        if self._for_leaves is None:
            added_ids = set(self._added.values())
            ranks = {
                token: i
                for i, token in enumerate(self._spellings.to_pylist())
                if token and i not in added_ids
            }
            self._for_leaves = tiktoken.Encoding(
                "leaves",
                pat_str=WORD_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=self._added,
            )
        return self._for_leaves.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        data, _ = to_byte_buffer(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        return str(data, "utf-8", "replace")


class DerivedColumn(NamedTuple):
    """An output column computed from each document's token ids."""

    arrow_type: pa.DataType
    compute: Callable[[np.ndarray], object]


IDS = DerivedColumn(pa.list_(pa.int32()), np.asarray)
N_TOKENS = DerivedColumn(pa.int64(), len)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    **columns: DerivedColumn,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and token ``ids``. A null or empty text has no tokens.

    Special tokens are not added, but any that appear in the text are encoded to their ids. A text of up to
    ``leaf_chars`` characters is a single leaf and is encoded without a shuffle; the value only affects the query plan.

    Pass ``columns`` to return derived columns instead of ``ids``. They are computed in the worker that holds the ids,
    because ids are larger than the text and expensive to send to another Python worker.
    """
    corpus, columns = with_document_key(docs).select("doc", "text"), columns or {
        "ids": IDS
    }
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **{name: column.arrow_type for name, column in columns.items()},
        }
    )

    def build_output_batch(
        keys: pa.Array, encodings: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        column_values = (
            list(map(column.compute, encodings)) for column in columns.values()
        )
        return pa.record_batch([keys.field("doc_id"), *column_values], schema=schema)

    def encode_short_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "text"):
            yield build_output_batch(
                batch["doc"], list(map(vocabulary.encode, batch["text"].to_pylist()))
            )

    def merge_leaves(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_indices in _rows_by_document(batch):
            ids = merge_leaf_encodings(
                [batch["ids"][row].values.to_numpy() for row in row_indices], vocabulary
            )
            yield build_output_batch(batch["doc"].take(row_indices[:1]), [ids])

    is_leaf = F.char_length("text") <= leaf_chars
    leaf_key_schema = f"tree BIGINT, doc {KEY_TYPE}, leaf_no BIGINT"
    leaves = (
        corpus.where(~is_leaf)
        .select(F.xxhash64("doc").alias("tree"), "doc", "text")
        .mapInArrow(
            partial(_split_documents, leaf_chars), f"{leaf_key_schema}, text STRING"
        )
        .repartition("tree", "leaf_no")
        .mapInArrow(
            partial(_encode_leaves, vocabulary), f"{leaf_key_schema}, ids ARRAY<INT>"
        )
    )
    spark_schema = from_arrow_schema(schema)
    merged = map_groups(leaves, "tree", merge_leaves, spark_schema)
    return (
        corpus.where(is_leaf)
        .mapInArrow(encode_short_documents, spark_schema)
        .union(merged)
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column. Null ids decode to an empty string."""
    use_small_batches(encoded.sparkSession)
    return encoded.withColumn("text", _decode_column(F.col("ids"), vocabulary))


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text evenly into a power-of-two number of ordered leaves of at most ``leaf_chars`` characters."""
    n_leaves = 1 << (max(len(text) - 1, 0) // leaf_chars).bit_length()
    return [
        text[start:end]
        for start, end in pairwise(
            i * len(text) // n_leaves for i in range(n_leaves + 1)
        )
    ]


def merge_leaf_encodings(
    leaves: Sequence[np.ndarray], vocabulary: Vocabulary
) -> np.ndarray:
    """Recursively merge leaf encodings into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_encodings(
        merge_leaf_encodings(leaves[:middle], vocabulary),
        merge_leaf_encodings(leaves[middle:], vocabulary),
        vocabulary,
    )


def _merge_encodings(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    ids = np.concatenate([left, right])
    margin = vocabulary.agreeing_tokens
    lookback = lookahead = 2 * margin
    while True:
        start = max(len(left) - lookback, 0)
        end = min(len(left) + lookahead, len(ids))
        while start > 0 and not vocabulary.begins_character[ids[start]]:
            start -= 1
        while end < len(ids) and not vocabulary.begins_character[ids[end]]:
            end += 1
        old_ids = ids[start:end]
        new_ids = vocabulary.encode(vocabulary.decode(old_ids))
        left_matches = start == 0 or np.array_equal(new_ids[:margin], old_ids[:margin])
        right_matches = end == len(ids) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[end:]])
        lookback = lookback if left_matches else 2 * lookback
        lookahead = lookahead if right_matches else 2 * lookahead


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    is_plain = (
        model["type"] == "BPE"
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or model.get("dropout"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
    )
    merge_ids = (
        [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
        if is_plain
        else []
    )
    if not is_plain or merge_ids != sorted(set(merge_ids)):
        raise ValueError(
            "Only plain byte-level BPE vocabularies with ids in the order of their merges are supported"
        )


def _split_documents(
    leaf_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch["text"]):
            leaves = split_into_leaves(text.as_py(), leaf_chars)
            keys = batch.drop_columns("text").take([row] * len(leaves))
            yield keys.append_column(
                "leaf_no", pa.array(range(len(leaves)))
            ).append_column("text", pa.array(leaves))


def _encode_leaves(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "text"):
        encodings = [vocabulary.encode(text) for text in batch["text"].to_pylist()]
        yield batch.drop_columns("text").append_column(
            "ids", pa.array(encodings, IDS.arrow_type)
        )


def _rows_by_document(leaves: pa.RecordBatch) -> Iterable[list[int]]:
    """Return each document's row indices in leaf order. Groups by the full key, since key hashes can collide."""
    indices_by_doc: dict[tuple, list[int]] = {}
    keys = leaves["doc"].to_pylist()
    for row in np.argsort(leaves["leaf_no"].to_numpy()).tolist():
        indices_by_doc.setdefault(tuple(keys[row].values()), []).append(row)
    return indices_by_doc.values()


def _decode_column(ids: Column, vocabulary: Vocabulary) -> Column:
    @F.arrow_udf("STRING")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [
                vocabulary.decode(flat_ids[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    return decode_ids(ids)
