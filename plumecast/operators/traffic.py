"""Traffic, error and latency metrics for the forecast service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumecast.functions.clock import day_and_week_windows
from plumecast.functions.sql import (
    with_columns,
    aliased_columns,
    over,
    aggregate_by,
    explode_records,
)
from plumecast.operators.distributions import ValueCounts
from plumecast.operators.sketches import (
    quantile_sketch,
    sketch_quantiles,
    aggregate_in_two_stages,
)

# Client errors (4xx) are caused by the caller and do not count as service errors.
IS_ERROR = "status_code >= 500"

RECENT_CALLS = 1000
LATENCY_SKETCH_SIZE = 2048


def instance_metrics(calls: DataFrame, recent_calls: int = RECENT_CALLS) -> DataFrame:
    """Compute totals since startup and latency percentiles over the most recent calls for each service instance.

    Spark pushes rank limits of up to 1000 down to each scan task, which avoids a full sort of a busy instance's calls.
    """
    keys = ["instance_id"]
    totals = aggregate_by(
        calls,
        keys,
        n_calls="count(*)",
        n_errors=f"count_if({IS_ERROR})",
        error_rate=f"count_if({IS_ERROR}) / count(*)",
        availability=f"1 - count_if({IS_ERROR}) / count(*)",
        uptime_seconds="double(cast(max(ts) - min(booted_at) AS DECIMAL(20, 6)))",
    )
    totals = with_columns(
        totals,
        calls_per_minute="if(uptime_seconds > 0, 60 * n_calls / uptime_seconds, 0D)",
    )
    ranked = with_columns(
        calls, recency=f"row_number() {over(keys, 'ts DESC, call_id DESC')}"
    )
    latencies = aggregate_by(
        ranked.filter(f"recency <= {recent_calls}"),
        keys,
        p50_ms="percentile(latency_ms, array(0.5D, 0.95D))[0]",
        p95_ms="percentile(latency_ms, array(0.5D, 0.95D))[1]",
        max_ms="max(latency_ms)",
    )
    return totals.join(latencies, keys)


def call_totals(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the call count, error count and mean latency per key."""
    return aggregate_by(
        calls,
        keys,
        n_calls="count(*)",
        n_errors=f"count_if({IS_ERROR})",
        mean_ms="avg(latency_ms)",
    )


def latency_rollup(calls: DataFrame) -> DataFrame:
    """Compute daily and weekly totals and approximate latency percentiles per endpoint."""
    group_keys = ["endpoint", "window_days", "window_start"]
    totals = aggregate_in_two_stages(
        explode_records(
            calls, ["endpoint", "status_code", "latency_ms"], day_and_week_windows("ts")
        ),
        group_keys,
        n_calls="count(*)",
        n_errors=f"count_if({IS_ERROR})",
        total_ms="sum(latency_ms)",
        max_ms="max(latency_ms)",
        ranks=quantile_sketch("latency_ms", LATENCY_SKETCH_SIZE),
    )
    latency_cols = aliased_columns(
        mean_ms="total_ms / n_calls",
        max_ms="max_ms",
        p50_ms="percentiles[0]",
        p95_ms="percentiles[1]",
    )
    estimates = with_columns(totals, percentiles=sketch_quantiles("ranks", [0.5, 0.95]))
    return estimates.select(*group_keys, "n_calls", "n_errors", *latency_cols)


def count_latencies(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count calls and errors per key and distinct latency. Unlike percentiles, these counts are additive."""
    latencies = calls.withColumnRenamed("latency_ms", "value")
    return aggregate_by(
        latencies, [*keys, "value"], n="count(*)", n_errors=f"count_if({IS_ERROR})"
    )


def exact_latency_metrics(latency_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals and exact latency percentiles per key from any union of :func:`count_latencies` results."""
    counts = ValueCounts.of(
        aggregate_by(
            latency_counts, [*keys, "value"], n="sum(n)", n_errors="sum(n_errors)"
        ),
        keys,
    )
    totals = aggregate_by(
        counts.table,
        keys,
        n_calls="sum(n)",
        n_errors="sum(n_errors)",
        availability="1 - sum(n_errors) / sum(n)",
        mean_ms="sum(n * value) / sum(n)",
        max_ms="max(value)",
    )
    percentiles = counts.quantiles([50, 95], 100).select(
        *keys, *aliased_columns(p50_ms="quantiles[0]", p95_ms="quantiles[1]")
    )
    return totals.join(percentiles, list(keys))
