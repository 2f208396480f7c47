"""Exact drift metrics between a reference distribution and later batches.

All four metrics use the same value counts, where the first count column is the reference and the rest are batches.
Each returns one row per group and non-empty batch; a metric is null if either sample has fewer than 2 values.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from plumecast.functions.clock import Calendar
from plumecast.functions.divergence import (
    jensen_shannon,
    kolmogorov_tail,
    padded,
    population_stability,
    tally,
    total,
    traffic_light,
)
from plumecast.functions.numeric import (
    bin_by_edges,
    equal_width_bin,
    order_by_score_desc,
)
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
from plumecast.operators.distributions import ValueCounts, count_values
from plumecast.operators.skew import join_lookup
from plumecast.operators.variables import finite_values, melt, decode_variable_names
from plumecast.settings import DRIFT_LIMITS, PERIODS, DriftLimits
from plumecast.sources.files import materialize

ENOUGH_VALUES = "n_reference >= 2 AND n_batch >= 2"


def count_by_period(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    periods: Calendar = PERIODS,
) -> ValueCounts:
    """Count the finite values of each column, with one count column per period of ``ts``."""
    return count_values(
        rows,
        keys,
        finite_values(columns),
        {name: periods.within(name) for name in periods.names},
    )


def _unpivot_batches(
    counts: ValueCounts, rows: DataFrame, get_fields: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Unpivot to one row per input row and batch, with the counts in ``in_reference`` and ``in_batch``."""
    reference, *batches = counts.sides
    records = (
        {"batch": string(b), "in_reference": reference, "in_batch": b, **get_fields(b)}
        for b in batches
    )
    return explode_records(rows, counts.groups, records)


def _collect_bins(bin_counts: DataFrame, groups: Sequence[str], bins: int) -> DataFrame:
    """Collect counts by ``bin_no`` (null for missing values) into two histogram arrays per group and batch."""
    collected = aggregate_by(
        bin_counts,
        [*groups, "batch"],
        has_rows="sum(in_batch) > 0",
        single_bin="max(bin_no) = 0",
        filled="sort_array(collect_list(nvl2(bin_no, struct(bin_no, in_reference, in_batch), NULL)))",
    )
    return with_columns(
        collected.filter("has_rows"),
        n_reference=total("filled.in_reference"),
        n_batch=total("filled.in_batch"),
        reference_bins=padded("filled.in_reference", bins),
        batch_bins=padded("filled.in_batch", bins),
    ).drop("has_rows", "filled")


def _inner_edges(counts: ValueCounts, limits: DriftLimits) -> DataFrame:
    """Return each group's inner bin edges: the distinct reference quantiles, excluding the lowest and highest."""
    dedup_expr = f"filter(quantiles, (edge, i) -> i = 0 OR edge - get(quantiles, i - 1) > {double(limits.edge_gap)})"
    cut_points = with_columns(
        counts.quantiles(range(limits.bins + 1), limits.bins), cuts=dedup_expr
    )
    return cut_points.select(
        *counts.groups,
        *aliased_columns(edges="slice(cuts, 2, greatest(size(cuts) - 2, 0))"),
    )


def _count_by_bin(counts: ValueCounts, edges: DataFrame, bins: int) -> DataFrame:
    binned = with_columns(
        counts.attach(edges, "left"), bin_no=bin_by_edges("value", "edges", bins - 1)
    )
    return aggregate_by(
        binned,
        [*counts.groups, "bin_no"],
        **{side: f"sum({side})" for side in counts.sides},
    )


def with_psi(histograms: DataFrame, limits: DriftLimits = DRIFT_LIMITS) -> DataFrame:
    """Replace the histograms ``reference_bins`` and ``batch_bins`` with their ``psi`` and its ``status``."""
    scored = with_columns(
        histograms,
        psi=f"if({ENOUGH_VALUES}, {population_stability('reference_bins', 'batch_bins')}, NULL)",
    )
    return with_columns(scored, status=traffic_light("psi", limits)).drop(
        "reference_bins", "batch_bins"
    )


def stability(counts: ValueCounts, limits: DriftLimits = DRIFT_LIMITS) -> DataFrame:
    """Compute the population stability index (PSI) and drift status over the reference's quantile bins.

    A reference with fewer than three distinct quantiles has a single bin, so its PSI is 0 regardless of drift.
    These rows are flagged as ``degenerate``.
    """
    bin_counts = _count_by_bin(counts, _inner_edges(counts, limits), limits.bins)
    histograms = _collect_bins(
        _unpivot_batches(counts, bin_counts, lambda _: {"bin_no": "bin_no"}),
        counts.groups,
        limits.bins,
    )
    scored = with_columns(
        with_psi(histograms, limits), degenerate=f"{ENOUGH_VALUES} AND single_bin"
    )
    return counts.with_names(scored.drop("single_bin"))


def cumulative_distances(
    counts: ValueCounts, limits: DriftLimits = DRIFT_LIMITS
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic and Wasserstein distance from the empirical CDFs."""
    reference, *batches = sides = counts.sides
    cdf = {side: f"{side}_so_far / greatest({side}_total, 1)" for side in sides}
    cdf_diffs = with_columns(
        counts.cumulative(),
        **{f"gap_{b}": f"abs({cdf[b]} - {cdf[reference]})" for b in batches},
    )
    aggregated = aggregate_by(
        cdf_diffs,
        counts.groups,
        **{side: f"sum({side})" for side in sides},
        **{f"n_{side}": f"max({side}_total)" for side in sides},
        **{f"sum_{side}": f"sum({side} * value)" for side in sides},
        **{f"ks_{batch}": f"max(gap_{batch})" for batch in batches},
        **{
            f"area_{batch}": f"sum(gap_{batch} * coalesce(following - value, 0))"
            for batch in batches
        },
    )

    def build_metric_exprs(batch: str) -> dict[str, str]:
        has_enough_values = f"least(n_{reference}, n_{batch}) >= 2"
        return {
            "n_reference": f"n_{reference}",
            "n_batch": f"n_{batch}",
            "ks": f"if({has_enough_values}, ks_{batch}, NULL)",
            "wasserstein": f"if({has_enough_values}, area_{batch}, NULL)",
            "mean_reference": f"try_divide(sum_{reference}, n_{reference})",
            "mean_batch": f"try_divide(sum_{batch}, n_{batch})",
        }

    metrics = (
        _unpivot_batches(counts, aggregated, build_metric_exprs)
        .filter("in_batch > 0")
        .drop("in_reference", "in_batch")
    )
    scaled = with_columns(
        metrics,
        z="ks * sqrt(double(n_reference) * n_batch / greatest(n_reference + n_batch, 1))",
    )
    with_p_value = with_columns(scaled, p_value=kolmogorov_tail("z")).drop("z")
    return counts.with_names(
        with_columns(with_p_value, significant=f"p_value < {limits.significance}D")
    )


def jensen_shannon_distance(
    counts: ValueCounts, limits: DriftLimits = DRIFT_LIMITS
) -> DataFrame:
    """Compute the Jensen-Shannon distance over equal-width bins spanning both the reference and the batch."""
    reference, *batches = counts.sides
    pooled_values = {
        batch: f"if({reference} + {batch} > 0, value, NULL)" for batch in batches
    }
    ranges = aggregate_by(
        counts.table,
        counts.groups,
        **{f"low_{batch}": f"min({value})" for batch, value in pooled_values.items()},
        **{f"high_{batch}": f"max({value})" for batch, value in pooled_values.items()},
    )
    unpivoted = _unpivot_batches(
        counts,
        counts.attach(ranges),
        lambda batch: {
            "value": "value",
            "low": f"low_{batch}",
            "high": f"high_{batch}",
        },
    )
    bin_counts = aggregate_by(
        with_columns(
            unpivoted.filter("in_reference + in_batch > 0"),
            bin_no=equal_width_bin("value", "low", "high", limits.bins),
        ),
        [*counts.groups, "batch", "bin_no"],
        in_reference="sum(in_reference)",
        in_batch="sum(in_batch)",
    )
    distance = f"if(single_bin, 0D, {jensen_shannon('reference_bins', 'batch_bins')})"
    metrics = with_columns(
        _collect_bins(bin_counts, counts.groups, limits.bins),
        js=f"if({ENOUGH_VALUES}, {distance}, NULL)",
    )
    return counts.with_names(metrics.drop("single_bin", "reference_bins", "batch_bins"))


def compute_drift_metrics(
    counts: ValueCounts, limits: DriftLimits = DRIFT_LIMITS
) -> DataFrame:
    """Join all four drift metrics and rank each batch's variables by PSI."""
    report = stability(counts, limits)
    for metric_fn in (cumulative_distances, jensen_shannon_distance):
        report = report.join(
            metric_fn(counts, limits).drop("n_reference", "n_batch"),
            [*counts.groups, "batch"],
        )
    partition_keys = [
        *(group for group in counts.groups if group != "variable"),
        "batch",
    ]
    return with_columns(
        report,
        rank_no=f"row_number() {over(partition_keys, order_by_score_desc('psi', 'variable'))}",
    )


def summarise_drift(psi_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the worst status, highest-PSI variable, and variables in alert or warning for each key and batch."""
    entry = "struct(-round(psi, 9) AS place, variable, psi, status)"
    ranked = aggregate_by(
        psi_scores,
        [*keys, "batch"],
        ranking=f"sort_array(collect_list(nvl2(psi, {entry}, NULL)))",
    )
    alerts, warnings = (
        f"filter(ranking, it -> it.status = '{status}').variable"
        for status in ("ALERT", "WARNING")
    )
    return ranked.select(
        *keys,
        "batch",
        *aliased_columns(
            status=f"CASE WHEN size({alerts}) > 0 THEN 'ALERT' WHEN size({warnings}) > 0 THEN 'WARNING' ELSE 'OK' END",
            max_psi="get(ranking, 0).psi",
            top_feature="get(ranking, 0).variable",
            alert_features=alerts,
            warning_features=warnings,
        ),
    )


def reference_bins(
    counts: ValueCounts, limits: DriftLimits = DRIFT_LIMITS, min_values: int = 2
) -> DataFrame:
    """Return the reference's quantile bins with counts and proportions, as the baseline for later drift checks."""
    reference = counts.sides[0]
    edges = materialize(_inner_edges(counts, limits))
    all_bins = with_columns(edges, bin_no="explode(sequence(0, size(edges)))")
    bin_counts = all_bins.join(
        _count_by_bin(counts, edges, limits.bins), [*counts.groups, "bin_no"], "left"
    )
    with_totals = with_columns(
        bin_counts, n_total=f"sum({reference}) {over(counts.groups)}"
    ).filter(f"n_total >= {min_values}")
    return counts.with_names(with_totals).select(
        *counts.groups,
        "bin_no",
        *aliased_columns(
            lower_edge="get(edges, bin_no - 1)",
            upper_edge="get(edges, bin_no)",
            n_values=f"coalesce({reference}, 0)",
            share=f"coalesce({reference}, 0) / n_total",
        ),
    )


class FrozenReference:
    """Materialized reference bins, reusable for drift checks on later batches or a stream."""

    def __init__(
        self, bins: DataFrame, keys: Sequence[str], limits: DriftLimits = DRIFT_LIMITS
    ):
        self.keys, self.limits = list(keys), limits
        collected = aggregate_by(
            bins,
            [*keys, "variable"],
            n_reference="sum(n_values)",
            bins="sort_array(collect_list(struct(bin_no, lower_edge, n_values)))",
        )
        histograms = with_columns(
            collected,
            edges="array_compact(bins.lower_edge)",
            reference_bins=padded("bins.n_values", limits.bins),
        )
        self._packed = materialize(histograms.drop("bins"))

    def tally(
        self, rows: DataFrame, columns: Sequence[str], batch_col: str
    ) -> DataFrame:
        """Build a histogram over the reference bins for each key, variable and value of ``batch_col``."""
        join_keys = [*self.keys, "variable"]
        variable_index = (
            f"int(array_position({array(map(string, columns))}, variable)) - 1"
        )
        edges = with_columns(self._packed, variable=variable_index).select(
            *join_keys, "edges"
        )
        with_edges = join_lookup(
            melt(rows, [*self.keys, batch_col], finite_values(columns)),
            edges,
            join_keys,
            "left",
        )
        binned = with_columns(
            with_edges, bin_no=bin_by_edges("value", "edges", self.limits.bins - 1)
        )
        histograms = aggregate_by(
            binned,
            [*join_keys, batch_col],
            batch_bins=tally("bin_no", self.limits.bins),
        )
        return decode_variable_names(histograms, columns)

    def stability(self, histograms: DataFrame) -> DataFrame:
        """Compute the PSI and drift status of each batch histogram."""
        joined = histograms.join(
            self._packed.drop("edges"), [*self.keys, "variable"], "left"
        )
        with_totals = with_columns(
            joined, n_reference="coalesce(n_reference, 0)", n_batch=total("batch_bins")
        )
        return with_psi(with_totals, self.limits)
