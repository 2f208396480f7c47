"""Approximate profiling and drift metrics using fixed-size sketches, for data too large for exact value counts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumecast.functions.clock import Calendar
from plumecast.functions.divergence import tally, total
from plumecast.functions.numeric import bin_by_edges
from plumecast.functions.sql import (
    array,
    with_columns,
    double,
    aliased_columns,
    over,
    string,
    aggregate_by,
    explode_records,
)
from plumecast.operators.distributions import ValueCounts
from plumecast.operators.drift import ENOUGH_VALUES, cumulative_distances, with_psi
from plumecast.operators.skew import KeySkewStats
from plumecast.operators.variables import finite_values, melt, decode_variable_names
from plumecast.settings import DRIFT_LIMITS, PERIODS, DriftLimits
from plumecast.sources.files import materialize

# KLL sketch size (entries per level). Gives a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# Number of evenly spaced quantiles used to approximate a distribution.
SKETCH_POINTS = 2000

# The HyperLogLog distinct-count sketch has 2^14 registers, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Two-stage aggregation: the number of partitions per first-stage group, and the merge function for each aggregate.
MERGE_FAN_IN = 500
MERGED_BY = {
    "count": "sum",
    "count_if": "sum",
    "sum": "sum",
    "min": "min",
    "max": "max",
    "kll_sketch_agg_double": "kll_merge_agg_double",
    "hll_sketch_agg": "hll_union_agg",
}


def quantile_sketch(value: str, size: int = QUANTILE_SKETCH_SIZE) -> str:
    return f"kll_sketch_agg_double({value}, {size})"


def sketch_quantiles(sketch: str, probabilities: Sequence[float]) -> str:
    """Return SQL for an array of approximate quantiles from a non-empty sketch. Each is an observed value."""
    return (
        f"kll_sketch_get_quantile_double({sketch}, {array(map(double, probabilities))})"
    )


def aggregate_in_two_stages(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate keys present in nearly every partition in two stages, so no single task merges all their sketches."""
    bucketed = with_columns(rows, bundle=f"spark_partition_id() DIV {MERGE_FAN_IN}")
    merge_exprs = {
        name: f"{MERGED_BY[sql.partition('(')[0]]}({name})"
        for name, sql in aggregates.items()
    }
    return aggregate_by(
        aggregate_by(bucketed, [*keys, "bundle"], **aggregates), keys, **merge_exprs
    )


def approx_profile(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact count, min and max, plus approximate quartiles and distinct count, per key and column."""
    aggregates, records = {}, []
    for i, (column, value) in enumerate(finite_values(columns).items()):
        metrics = {
            "n_values": f"count({value})",
            "min_value": f"min({value})",
            "max_value": f"max({value})",
            "ranks": quantile_sketch(value),
            "hashes": f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {DISTINCT_SKETCH_BITS})",
        }
        aggregates |= {f"{name}_{i}": sql for name, sql in metrics.items()}
        records.append(
            {"variable": string(column), **{name: f"{name}_{i}" for name in metrics}}
        )

    skew = KeySkewStats.of(rows, keys)
    # Shuffle raw rows for small keys, whose sketches would be just as large. Pre-aggregate hot keys map-side.
    per_key = aggregate_by(
        replace(skew, hot=()).gather(rows.filter(f"NOT ({skew.is_hot()})")),
        keys,
        **aggregates,
    )
    if skew.hot:
        per_key = per_key.unionByName(
            aggregate_in_two_stages(rows.filter(skew.is_hot()), keys, **aggregates)
        )
    sketches = explode_records(per_key, keys, records).filter("n_values > 0")
    estimates = with_columns(
        with_columns(sketches, quartiles=sketch_quantiles("ranks", [0.25, 0.5, 0.75])),
        q1="quartiles[0]",
        median_value="quartiles[1]",
        q3="quartiles[2]",
        n_distinct="least(hll_sketch_estimate(hashes), n_values)",
    )
    return estimates.drop("ranks", "hashes", "quartiles")


def _values_by_period(
    rows: DataFrame, columns: Sequence[str], periods: Calendar
) -> DataFrame:
    with_period = with_columns(
        rows.filter(periods.since(periods.names[0])), period=periods.name_of()
    )
    return melt(with_period, ["period"], finite_values(columns)).filter(
        "value IS NOT NULL"
    )


def _build_sketches(
    rows: DataFrame,
    columns: Sequence[str],
    periods: Calendar,
    probabilities: Sequence[float],
) -> DataFrame:
    """Build one summary row per period and column, materialized because sketch results depend on merge order."""
    sketches = aggregate_in_two_stages(
        _values_by_period(rows, columns, periods),
        ["period", "variable"],
        n="count(*)",
        low="min(value)",
        high="max(value)",
        ranks=quantile_sketch("value"),
    )
    return materialize(
        with_columns(sketches, points=sketch_quantiles("ranks", probabilities)).drop(
            "ranks"
        )
    )


def approx_psi(
    rows: DataFrame,
    columns: Sequence[str],
    periods: Calendar = PERIODS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Compute PSI across all rows from exact bin counts, using approximate reference quantiles as bin edges."""
    reference, n_bins = periods.names[0], limits.bins
    sketches = _build_sketches(
        rows.filter(periods.within(reference)),
        columns,
        periods,
        [k / n_bins for k in range(1, n_bins)],
    )
    edges = with_columns(
        sketches, edges="concat(array(low), points, array(high))"
    ).select(
        "variable",
        "edges",
        *aliased_columns(inner="array_except(points, array(low, high))"),
    )
    # Safe to broadcast: the edges table has one row per column regardless of input size.
    values = _values_by_period(rows, columns, periods).join(
        F.broadcast(edges.drop("edges")), "variable"
    )
    binned = with_columns(
        values, bin_no=bin_by_edges("value", "inner", n_bins - 1, tolerance=0.0)
    )
    bin_counts = aggregate_by(
        binned, ["variable", "period"], batch_bins=tally("bin_no", n_bins)
    )
    reference_bins_expr = (
        f"max(if(period = {string(reference)}, batch_bins, NULL)) {over(['variable'])}"
    )
    with_reference = with_columns(bin_counts, reference_bins=reference_bins_expr)
    with_totals = with_columns(
        with_reference, n_reference=total("reference_bins"), n_batch=total("batch_bins")
    )
    psi_scores = with_psi(
        with_totals.filter(f"period != {string(reference)} AND {ENOUGH_VALUES}"), limits
    )
    with_edges = psi_scores.join(F.broadcast(edges.drop("inner")), "variable")
    return decode_variable_names(with_edges, columns).withColumnRenamed(
        "period", "batch"
    )


def approx_distances(
    rows: DataFrame, columns: Sequence[str], periods: Calendar = PERIODS
) -> DataFrame:
    """Estimate Kolmogorov-Smirnov and Wasserstein distances across all rows in a single scan.

    Each CDF's error is bounded by the sketch's rank error plus ``0.5 / SKETCH_POINTS``, so ``ks`` is accurate to
    about 0.0013 and ``wasserstein`` to about ``0.0013 * value_range``.
    """
    sketches = _build_sketches(
        rows,
        columns,
        periods,
        [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)],
    )
    point_counts = aggregate_by(
        with_columns(sketches, value="explode(points)"),
        ["variable", "value"],
        **{period: f"count_if(period = {string(period)})" for period in periods.names},
    )
    distances = cumulative_distances(
        ValueCounts(point_counts, ("variable",), periods.names, crowded=False)
    )
    reference = sketches.filter(f"period = {string(periods.names[0])}").select(
        "variable",
        *aliased_columns(n_reference="n", reference_low="low", reference_high="high"),
    )
    sample_stats = sketches.join(reference, "variable").select(
        "variable",
        "n_reference",
        *aliased_columns(
            batch="period",
            n_batch="n",
            value_range="greatest(high, reference_high) - least(low, reference_low)",
        ),
    )
    estimates = distances.select("variable", "batch", "ks", "wasserstein")
    return decode_variable_names(
        sample_stats.filter(ENOUGH_VALUES).join(estimates, ["variable", "batch"]),
        columns,
    )
