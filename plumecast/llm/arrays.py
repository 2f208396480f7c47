"""Helpers for processing Arrow batches in bounded-size chunks, and numpy utilities shared by several operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_SIZE = 1 << 18

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield row slices covering about ``size`` bytes of a string column, or ``size`` elements of a list column."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(values).to_numpy(), dtype=np.int64)
    for start, end in pairwise([*run_starts(end_offsets // size), len(values)]):
        yield slice(int(start), int(end))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch[column], size)
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by a numeric key. The caller must bound each group's size.

    For millions of tiny groups, this is much cheaper than one Python call per group.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            step = max(1, len(batch) * 2 * CHUNK_SIZE // max(batch.nbytes, 1))
            for chunk in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                keys = chunk[key].to_numpy()
                last_group_start = int(run_starts(keys)[-1])
                if last_group_start or (
                    pending and pending[-1][key][0].as_py() != keys[0]
                ):
                    yield from func(
                        pa.concat_batches([*pending, chunk[:last_group_start]])
                    )
                    pending = []
                pending.append(chunk[last_group_start:])
        if pending:
            yield from func(pa.concat_batches(pending))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a column without nulls, and the offsets of its row boundaries."""
    _, offset_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each element as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values), "<u8", padded, strides=values.itemsize)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective bit mixer."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= MIX_MULTIPLIER
    mixed ^= mixed >> 29
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every full sliding window by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
