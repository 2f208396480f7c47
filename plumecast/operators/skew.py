"""Skew-aware shuffles and joins that stay parallel when a single key holds a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.functions.sql import with_columns, quoted
from plumecast.session import get_shuffle_partitions, estimate_partitions

MAX_BROADCAST_ROWS = 200_000

# Target rows per task after repartitioning by key, since an aggregate may hold state for every input value.
GATHERED_ROWS_PER_TASK = 250_000


def partitions_for_rows(n_rows: int) -> int:
    """Return the number of partitions needed to hold ``n_rows`` at the target rows per task."""
    return math.ceil(n_rows / GATHERED_ROWS_PER_TASK)


def partition_by(rows: DataFrame, keys: Sequence[str], min_tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` at full parallelism. A window over the same keys reuses this shuffle.

    AQE coalesces partitions by compressed size, which leaves most cores idle for rows as narrow as these.
    Coalescing is allowed only when the session has far more shuffle partitions than its cores and the data require.
    The partition count scales with the data to keep partition sizes bounded.
    """
    spark = rows.sparkSession
    columns = [quoted(key) for key in keys]
    shuffle_partitions = get_shuffle_partitions(spark)
    required_partitions = max(min_tasks, estimate_partitions(rows))
    if shuffle_partitions > 4 * max(
        required_partitions, spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*columns)
    return rows.repartition(max(shuffle_partitions, required_partitions), *columns)


@dataclass(frozen=True)
class KeySkewStats:
    """Skew statistics for a table: the largest key's row count, the hot key hashes and the minimum task count.

    A key is hot if it has over twice the rows of an average partition, so there are fewer hot keys than partitions.
    """

    keys: Sequence[str]
    largest: int
    hot: Sequence[int]
    min_tasks: int = 1

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], weight: str = "1") -> Self:
        """Compute the statistics in one pass over the keys. For pre-aggregated input, ``weight`` is the row count."""
        shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
        top_n = max(shuffle_partitions, 4 * estimate_partitions(rows))
        counts = (
            with_columns(rows, _key=_hash_keys(keys))
            .rollup("_key")
            .agg(F.expr(f"sum({weight}) AS count"))
        )
        top_counts = dict(counts.orderBy(F.desc("count")).take(top_n + 1))
        n_rows = top_counts.pop(None, 0)
        min_tasks = partitions_for_rows(n_rows)
        hot_threshold = 2 * n_rows // max(shuffle_partitions, min_tasks)
        hot_keys = [key for key, n in top_counts.items() if n > hot_threshold]
        if len(hot_keys) == top_n:
            # The row count is far higher than the size estimate suggests, so keys outside the top N may also be hot.
            hot_keys = [
                key
                for key, _ in counts.filter(
                    f"_key IS NOT NULL AND count > {hot_threshold}"
                ).collect()
            ]
        return cls(keys, max(top_counts.values(), default=0), hot_keys, min_tasks)

    def is_hot(self) -> str:
        return (
            f"{_hash_keys(self.keys)} IN ({', '.join(f'{key}L' for key in self.hot)})"
            if self.hot
            else "false"
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and sort within partitions, salting hot keys by input file split.

        Partial aggregation with large per-key state, such as value counts and sketches, does not reduce the data when
        a task sees only a few rows per key. Co-locating the rows first makes it effective.
        """
        if self.hot:
            n_partitions = max(
                get_shuffle_partitions(rows.sparkSession), self.min_tasks
            )
            partition_id = f"int(pmod({_hash_keys(self.keys)}, {n_partitions})) + if({self.is_hot()}, spark_partition_id(), 0)"
            partitioned = (
                with_columns(rows, _task=partition_id)
                .repartitionById(n_partitions, "_task")
                .drop("_task")
            )
        else:
            partitioned = partition_by(rows, self.keys, self.min_tasks)
        return partitioned.sortWithinPartitions(*map(quoted, self.keys))


def _hash_keys(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table, with one row per key, onto rows whose join keys may be heavily skewed.

    Both inputs should be materialized. The lookup is counted first and broadcast if it is small. Otherwise hot keys
    are salted by input file split, and their lookup rows are replicated for each salt value.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    n_salts = f"if({KeySkewStats.of(rows, keys).is_hot()}, {4 * get_shuffle_partitions(rows.sparkSession)}, 1)"
    salted = with_columns(rows, salt=f"pmod(spark_partition_id(), {n_salts})")
    replicated = with_columns(lookup, salt=f"explode(sequence(0, {n_salts} - 1))")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two materialized tables of distinct rows, either of which may have heavily skewed join keys.

    Each side's hot keys are salted by row hash, and the other side's matching rows are replicated for each salt value.
    """

    def salt_hot_keys(
        df: DataFrame, other: DataFrame, skew: KeySkewStats, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        n_salts = f"if({skew.is_hot()}, {get_shuffle_partitions(df.sparkSession)}, 1)"
        return (
            with_columns(
                df, **{salt_col: f"pmod({_hash_keys(df.columns)}, {n_salts})"}
            ),
            with_columns(other, **{salt_col: f"explode(sequence(0L, {n_salts} - 1))"}),
        )

    left_skew = KeySkewStats.of(left, keys)
    right_skew = KeySkewStats.of(right, keys)
    left, right = salt_hot_keys(left, right, left_skew, "_left_block")
    right, left = salt_hot_keys(right, left, right_skew, "_right_block")
    return left.join(right, [*keys, "_left_block", "_right_block"]).drop(
        "_left_block", "_right_block"
    )
