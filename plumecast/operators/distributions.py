"""Exact order statistics from value counts.

Sensor values repeat often, so aggregating to value counts greatly reduces the data while keeping every statistic
exact. High-cardinality groups are split into range buckets and their joins are salted, so that no single task
has to hold or sort an entire group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import inf
from typing import Self

from pyspark.sql import DataFrame

from plumecast.functions.numeric import EDGE_TOLERANCE
from plumecast.functions.sql import (
    any_of,
    array,
    with_columns,
    aliased_columns,
    struct,
    aggregate_by,
)
from plumecast.operators.series import add_running_totals
from plumecast.operators.skew import (
    KeySkewStats,
    join_lookup,
    partition_by,
    partitions_for_rows,
)
from plumecast.operators.variables import melt, decode_variable_names
from plumecast.sources.files import materialize

MAX_VALUES_PER_TASK = 200_000

# Monotonic log-scale bucket ID, about 0.02% wide, nulls first. The offset keeps every double's logarithm positive.
VALUE_SLAB = """CASE WHEN value IS NULL THEN -1000000000L WHEN value = 0 THEN 0L
    ELSE bigint(signum(value)) * floor((ln(abs(value)) + 746) * 4096) END"""

FENCE_WIDTH = 3


@dataclass(frozen=True)
class ValueCounts:
    """A frequency table with one row per group and distinct ``value`` (null for missing).

    ``sides`` names the count columns, one per sample. ``crowded`` is true if any group is too large for one task.
    If ``variable`` is a grouping column, it holds an index into ``variables``.
    """

    table: DataFrame
    groups: tuple[str, ...]
    sides: tuple[str, ...]
    crowded: bool
    variables: tuple[str, ...] = ()
    min_tasks: int = 1

    @classmethod
    def of(
        cls,
        table: DataFrame,
        groups: Sequence[str],
        sides: Sequence[str] = ("n",),
        max_group_size: float = inf,
    ) -> Self:
        """Materialize the counts for reuse and check whether any group has too many values for one task.

        The check is skipped if the known upper bound ``max_group_size`` is low enough. Counts take only a few bytes
        each on disk, so sort parallelism is based on row count rather than file size.
        """
        counts_df = materialize(table)
        oversized_groups = aggregate_by(counts_df, groups, size="count(*)").filter(
            f"size > {MAX_VALUES_PER_TASK}"
        )
        is_skewed = (
            max_group_size > MAX_VALUES_PER_TASK and not oversized_groups.isEmpty()
        )
        return cls(
            counts_df,
            tuple(groups),
            tuple(sides),
            is_skewed,
            min_tasks=partitions_for_rows(counts_df.count()),
        )

    def _by_group(self) -> DataFrame:
        return partition_by(self.table, self.groups, self.min_tasks)

    def with_names(self, result: DataFrame) -> DataFrame:
        """Replace variable indices with their names in a result derived from these counts."""
        return (
            decode_variable_names(result, self.variables) if self.variables else result
        )

    def cumulative(self) -> DataFrame:
        """Add the non-null running count ``<side>_so_far``, its ``<side>_total``, and the next value ``following``."""
        weights = {side: f"nvl2(value, {side}, 0L)" for side in self.sides}
        if self.crowded:
            return add_running_totals(
                self.table, self.groups, ["value"], weights, VALUE_SLAB
            )
        return add_running_totals(self._by_group(), self.groups, ["value"], weights)

    def attach(self, per_group: DataFrame, how: str = "inner") -> DataFrame:
        """Join the counts to ``per_group``, which has one row per group, on the grouping columns."""
        if self.crowded:
            return join_lookup(self.table, materialize(per_group), self.groups, how)
        return self._by_group().join(
            per_group.hint("shuffle_hash"), list(self.groups), how
        )

    def quantiles(self, steps: Sequence[int], denominator: int) -> DataFrame:
        """Return a ``quantiles`` array per group for the first sample, linearly interpolated at ``step / denominator``.

        Ranks use integer arithmetic, so a quantile that falls on an observed value equals that value exactly.
        """
        side = self.sides[0]
        ranked = replace(
            self,
            table=self.table.filter(f"value IS NOT NULL AND {side} > 0"),
            sides=(side,),
        ).cumulative()
        rank_conditions, quantiles = [], []
        for step in steps:
            position = f"({side}_total - 1) * {step}"
            rank = f"{position} DIV {denominator}"
            fraction = f"({position} % {denominator} / {denominator})"
            delta = f"if({rank} + 1 = {side}_so_far, coalesce(following - value, 0), 0)"
            rank_conditions.append(f"{side}_so_far - {rank} BETWEEN 1 AND {side}")
            quantiles.append(
                f"max(if({rank_conditions[-1]}, value + {delta} * {fraction}, NULL))"
            )
        return aggregate_by(
            ranked.filter(any_of(rank_conditions)),
            self.groups,
            quantiles=array(quantiles),
        )


def count_values(
    rows: DataFrame,
    keys: Sequence[str],
    variables: Mapping[str, str],
    sides: Mapping[str, str] | None = None,
    skew_stats: KeySkewStats | None = None,
    partner: str | None = None,
) -> ValueCounts:
    """Compute value counts for all variables at once. ``sides`` maps each count column to its filter condition.

    Rows are first repartitioned by key, splitting hot keys. Without ``skew_stats``, the keys are scanned for skew.
    If a ``partner`` expression is given, each value also gets summary statistics of it over the same rows.
    """
    sides = sides or {"n": "true"}
    filtered = rows.filter(any_of(sides.values()))
    skew_stats = skew_stats or (KeySkewStats.of(filtered, keys) if keys else None)
    flags = {
        f"_in_{side}": f"if({condition}, 1, 0)" for side, condition in sides.items()
    }
    extra_cols = flags
    aggregates = {side: f"sum(_in_{side})" for side in sides}
    if partner:
        summary = struct(
            {
                name: f"{name}(_partner)"
                for name in ("count", "avg", "var_pop", "min", "max")
            }
        )
        extra_cols = flags | {"_partner": partner}
        aggregates = aggregates | {"partner": summary}
    melted = melt(
        with_columns(
            skew_stats.gather(filtered) if skew_stats else filtered, **extra_cols
        ),
        [*keys, *extra_cols],
        variables,
    )
    counts_df = aggregate_by(melted, [*keys, "variable", "value"], **aggregates)
    counts = ValueCounts.of(
        counts_df,
        [*keys, "variable"],
        list(sides),
        skew_stats.largest if skew_stats else inf,
    )
    return replace(counts, variables=tuple(variables))


def describe(counts: ValueCounts) -> DataFrame:
    """Compute exact descriptive statistics and IQR outlier counts for each group with non-null values.

    Moments are centred on the median, which is always within one standard deviation of the mean, to avoid
    catastrophic cancellation at large offsets. Skewness is bias-corrected.
    """
    n = counts.sides[0]
    quartiles = counts.quantiles([1, 2, 3], 4).select(
        *counts.groups,
        *aliased_columns(
            q1="quantiles[0]", median_value="quantiles[1]", q3="quantiles[2]"
        ),
    )
    iqr_margin = f"{FENCE_WIDTH} * (q3 - q1)"
    is_extreme = f"value < q1 - {iqr_margin} - {EDGE_TOLERANCE}D OR value > q3 + {iqr_margin} + {EDGE_TOLERANCE}D"
    aggregated = aggregate_by(
        with_columns(
            counts.attach(quartiles).filter("value IS NOT NULL"),
            offset="value - median_value",
        ),
        counts.groups,
        n_values=f"sum({n})",
        n_distinct="count(*)",
        min_value="min(value)",
        q1="max(q1)",
        median_value="max(median_value)",
        q3="max(q3)",
        max_value="max(value)",
        n_extreme=f"sum(if({is_extreme}, {n}, 0))",
        m1=f"sum({n} * offset) / sum({n})",
        m2=f"sum({n} * offset * offset) / sum({n})",
        m3=f"sum({n} * offset * offset * offset) / sum({n})",
    )
    variance = "(m2 - m1 * m1)"
    third_moment = "(m3 - 3 * m1 * m2 + 2 * m1 * m1 * m1)"
    bias_correction = "sqrt(double(n_values) * (n_values - 1)) / (n_values - 2)"
    stats = with_columns(
        aggregated,
        extreme_pct="100 * n_extreme / n_values",
        mean_value="median_value + m1",
        std_value=f"sqrt({variance} * try_divide(n_values, n_values - 1))",
        skew_value=f"""CASE WHEN n_values < 3 THEN NULL WHEN n_distinct = 1 THEN 0D
            ELSE try_divide({third_moment}, pow({variance}, 1.5D)) * {bias_correction} END""",
    )
    return counts.with_names(stats.drop("m1", "m2", "m3"))
