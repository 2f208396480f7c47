"""Find duplicate hashes in a corpus when the overhead of one row per hash would dominate the computation.

Consecutive rows are grouped into blocks. Each block pre-aggregates its hash counts and shuffles them as packed binary
to buckets that compute the totals, so a hash is sent once per block regardless of its frequency. Only duplicate hashes
are sent back.

Counts are stored in structured arrays with the hash as ``key``, its ``count``, and extra fields that identify its
first occurrence.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.llm.arrays import lengths_to_offsets, to_byte_buffer, run_starts
from plumecast.llm.corpus import stored

BLOCK_BYTES = 3 << 20
PACKED_ENTRIES_SCHEMA = "block BIGINT, bucket INT, entries BINARY"


def number_blocks(
    column: str, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``block`` id that groups consecutive rows into blocks of about ``size`` bytes of ``column``."""
    base_block_id = TaskContext.get().partitionId() << 32
    n_bytes = 0
    for batch in batches:
        offsets = n_bytes + lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy()
        )
        n_bytes = offsets[-1]
        yield batch.append_column(
            "block", pa.array(base_block_id + offsets[:-1] // size)
        )


def map_with_repeats(
    df: DataFrame,
    entry_dtype: np.dtype,
    extract_entries: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block that has duplicate keys, passing those keys' counts across all blocks.

    ``df`` must already be materialized.
    """

    def count_per_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunks in groupby(
            _split_by_block(batches), lambda chunk: chunk["block"][0].as_py()
        ):
            local_counts = _aggregate_counts(
                np.frombuffer(
                    b"".join(part.tobytes() for part in extract_entries(chunks)),
                    entry_dtype,
                )
            )
            buckets, packed = _pack(
                local_counts,
                np.int32(((local_counts["key"] >> 32) + (1 << 31)) * n_buckets >> 32),
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(packed), block_id),
                    "bucket": buckets,
                    "entries": packed,
                }
            )

    def find_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            combined = pa.concat_batches(batches)
            data, offsets = to_byte_buffer(combined["entries"])
            totals = _aggregate_counts(entries := data.view(entry_dtype))
            positions, duplicates = lookup_counts(
                entries["key"], totals.compress(totals["count"] > 1)
            )
            source_blocks = np.repeat(
                combined["block"].to_numpy(), np.diff(offsets) // entry_dtype.itemsize
            )
            block_ids, packed = _pack(duplicates, source_blocks[positions])
            yield pa.record_batch({"block": block_ids, "entries": packed})

    def process_block(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
        duplicates = np.frombuffer(
            b"".join(packed_counts["entries"].to_pylist()), entry_dtype
        )
        results = (
            func(pa.concat_batches(block.to_batches()), duplicates)
            if len(duplicates)
            else []
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    n_buckets = max(df.select("block").distinct().count(), 1)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    partial_counts = df.mapInArrow(
        count_per_block, PACKED_ENTRIES_SCHEMA
    ).repartitionById(n_buckets, "bucket")
    duplicate_counts = stored(
        partial_counts.mapInArrow(find_duplicates, "block BIGINT, entries BINARY")
    )
    return (
        df.groupBy("block")
        .cogroup(duplicate_counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def lookup_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the ``keys`` found in ``counts`` and the matching entry for each."""
    query_keys, known_keys = (
        pa.array(np.ascontiguousarray(array)) for array in (keys, counts["key"])
    )
    match_indices = pc.index_in(query_keys, known_keys).fill_null(-1).to_numpy()
    positions = np.flatnonzero(match_indices >= 0)
    return positions, counts.take(match_indices[positions])


def _split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [*run_starts(batch["block"].to_numpy()), len(batch)]
            )
        )


def _aggregate_counts(entries: np.ndarray) -> np.ndarray:
    """Sum the counts per key, keeping the entry whose extra fields sort first. The result is sorted by key."""
    order = np.argsort(keys := np.ascontiguousarray(entries["key"]))
    starts = run_starts(keys := keys[order])
    counts = np.add.reduceat(entries["count"].take(order), starts)
    for name in entries.dtype.names[2:]:
        if len(order) > len(starts):
            values = entries[name].take(order)
            is_min = values == np.repeat(
                np.minimum.reduceat(values, starts), np.diff(starts, append=len(order))
            )
            order, starts = order[is_min], run_starts(keys := keys[is_min])
    aggregated = entries.take(order[starts])
    aggregated["count"] = counts
    return aggregated


def _pack(entries: np.ndarray, destinations: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Pack consecutive entries with the same destination into one binary payload. Return (destinations, payloads)."""
    starts = run_starts(destinations)
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(entries)) * entries.itemsize),
        pa.py_buffer(entries.tobytes()),
    ]
    return destinations[starts], pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).cast(pa.binary())
