"""Utilities for spans: half-open intervals of positions within documents."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm.arrays import map_groups, run_starts


def merge_spans(spans: DataFrame, **aggregations: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a ``spans`` array sorted in ascending order.

    The input has ``doc``, ``start`` and ``end`` columns. Each aggregation is computed per merged span and added as
    a struct field.
    """
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    fields = {"start": F.min("start"), "end": F.max("end"), **aggregations}
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("doc", "run")
        .agg(*(field.alias(name) for name, field in fields.items()))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("spans"))
    )


def map_documents(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to record batches, keeping all rows of a document in the same batch."""
    return map_groups(
        df.withColumn("doc_hash", F.xxhash64("doc")), "doc_hash", func, schema
    )


def assign_group_ids(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by the given columns and return each row's group id and a representative row index per group."""
    group_ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes = pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        group_ids = (
            pc.dictionary_encode(group_ids << 32 | codes)
            .indices.to_numpy()
            .astype(np.int64)
        )
    representatives = np.zeros(group_ids.max() + 1, np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return group_ids, representatives


def find_covered_ranges(
    group_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    weights: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, start and end of each maximal range with weighted coverage of at least ``depth``, sorted."""
    endpoints = np.concatenate([(group_ids << 32) + starts, (group_ids << 32) + ends])
    order = np.argsort(endpoints)
    unique_indices = run_starts(endpoints[order])
    is_covered = (
        np.cumsum(
            np.add.reduceat(np.concatenate([weights, -weights])[order], unique_indices)
        )
        >= depth
    )
    boundary_groups, boundaries = np.divmod(
        endpoints[order[unique_indices[np.diff(is_covered, prepend=False)]]], 1 << 32
    )
    return (
        boundary_groups[::2],
        boundaries[::2].astype(np.int32),
        boundaries[1::2].astype(np.int32),
    )
