"""Distribution drift of channels and features between the reference period and the production batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.clock import Calendar
from plumecast.functions.sql import array, with_columns, quoted, string, aggregate_by
from plumecast.operators import drift, sketches
from plumecast.operators.distributions import ValueCounts, count_values
from plumecast.operators.features import FEATURES
from plumecast.operators.histograms import histogram
from plumecast.operators.variables import (
    finite_values,
    floating_point_columns,
    melt,
    decode_variable_names,
)
from plumecast.settings import (
    CHANNELS,
    DRIFT_LIMITS,
    SEGMENTS,
    SITE,
    STATION,
    DriftLimits,
)
from plumecast.sources.store import Workspace
from plumecast.sources.tables import read_table

DENSITY_BINS = 40


def _channel_counts(
    spark: SparkSession, data_dir: str, segments: Calendar
) -> ValueCounts:
    return drift.count_by_period(
        read_table(spark, data_dir, "readings"), SITE, CHANNELS, segments.periods
    )


def _feature_counts(
    spark: SparkSession, data_dir: str, keys: Sequence[str], segments: Calendar
) -> ValueCounts:
    rows = read_table(spark, data_dir, "feature_rows", spread=not keys)
    return drift.count_by_period(rows, keys, FEATURES, segments.periods)


def _select_channel_metrics(
    metrics: DataFrame, keys: Sequence[str], *metric_cols: str
) -> DataFrame:
    return metrics.selectExpr(
        *keys, "batch", "variable AS channel", "n_reference", "n_batch", *metric_cols
    )


def drift_psi(
    spark: SparkSession,
    data_dir: str,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Compute the population stability index (PSI) and drift status for each site, batch and channel."""
    return _select_channel_metrics(
        drift.stability(_channel_counts(spark, data_dir, segments), limits),
        SITE,
        "psi",
        "status",
    )


def drift_ks(
    spark: SparkSession,
    data_dir: str,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test for each site, batch and channel."""
    distances = drift.cumulative_distances(
        _channel_counts(spark, data_dir, segments), limits
    )
    return _select_channel_metrics(distances, SITE, "ks", "p_value", "significant")


def drift_wasserstein(
    spark: SparkSession, data_dir: str, segments: Calendar = SEGMENTS
) -> DataFrame:
    """Compute each channel's Wasserstein distance from the reference, in the channel's own unit."""
    distances = drift.cumulative_distances(_channel_counts(spark, data_dir, segments))
    return _select_channel_metrics(
        distances, SITE, "wasserstein", "mean_reference", "mean_batch"
    )


def drift_jensen_shannon(
    spark: SparkSession,
    data_dir: str,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Compute each channel's Jensen-Shannon distance, which ranges from 0 to 1 and is comparable across units."""
    return _select_channel_metrics(
        drift.jensen_shannon_distance(
            _channel_counts(spark, data_dir, segments), limits
        ),
        SITE,
        "js",
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Compute all four drift metrics against the reference for each model feature and batch, pooling all stations."""
    metric_cols = (
        "psi",
        "status",
        "degenerate",
        "ks",
        "p_value",
        "significant",
        "wasserstein",
        "js",
    )
    report = drift.compute_drift_metrics(
        _feature_counts(spark, data_dir, [], segments), limits
    )
    return report.selectExpr(
        "batch",
        "variable AS feature",
        *metric_cols,
        "mean_reference",
        "mean_batch",
        "rank_no",
    )


def drift_summary(
    spark: SparkSession,
    data_dir: str,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Report the overall status, most drifted feature and features in alert or warning for each site and batch."""
    return drift.summarise_drift(
        drift.stability(_feature_counts(spark, data_dir, SITE, segments), limits), SITE
    )


def psi_by_batch(
    spark: SparkSession,
    data_dir: str,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Pivot PSI to one row per station and feature, with one column per batch."""
    counts = _feature_counts(spark, data_dir, STATION, segments)
    psi_scores = drift.stability(counts, limits).withColumnRenamed(
        "variable", "feature"
    )
    pivot_exprs = {
        f"psi_{batch}": f"max(if(batch = {string(batch)}, psi, NULL))"
        for batch in segments.batches
    }
    pivoted = aggregate_by(
        psi_scores, [*STATION, "feature"], **pivot_exprs, max_psi="max(psi)"
    )
    stations = read_table(spark, data_dir, "feature_rows").select(*STATION).distinct()
    station_features = with_columns(
        stations, feature=f"explode({array(map(string, FEATURES))})"
    )
    return station_features.join(pivoted, [*STATION, "feature"], "left")


def freeze_reference_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Store each site's ``reference_bins``, so that later batches can be checked without reading the reference data."""
    readings = read_table(spark, data_dir, "readings")
    counts = count_values(
        readings,
        SITE,
        finite_values(CHANNELS),
        {"reference": segments.periods.within("reference")},
    )
    bins = drift.reference_bins(counts).withColumnRenamed("variable", "channel")
    return (
        Workspace.open(spark, output_dir, "bins").table("reference_bins").replace(bins)
    )


def density_by_period(
    spark: SparkSession, data_dir: str, segments: Calendar = SEGMENTS
) -> DataFrame:
    """Compute each feature's density histogram for the reference period and every batch, pooling all stations."""
    rows = read_table(spark, data_dir, "feature_rows").filter(
        segments.periods.since("reference")
    )
    values = melt(
        with_columns(rows, period_name=segments.periods.name_of()),
        ["period_name"],
        finite_values(FEATURES),
    )
    bins = histogram(values, ["period_name", "variable"], DENSITY_BINS)
    return decode_variable_names(bins, FEATURES).withColumnRenamed(
        "variable", "feature"
    )


def drift_by_year(rows: DataFrame, date_col: str, first_year: int) -> DataFrame:
    """Compute yearly PSI for any table's floating-point columns, using rows before ``first_year`` as the reference."""
    columns = floating_point_columns(rows)
    date_expr = quoted(date_col)
    is_reference = f"{date_expr} < '{first_year}-01-01'"
    counts = count_values(rows, [], finite_values(columns), {"reference": is_reference})
    reference = drift.FrozenReference(drift.reference_bins(counts, min_values=1), [])
    batch_rows = with_columns(
        rows.filter(f"NOT {is_reference}"), batch_year=f"year({date_expr})"
    )
    return reference.stability(reference.tally(batch_rows, columns, "batch_year"))


def drift_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check on a non-sensor table: order line items by shipping year."""
    psi_scores = drift_by_year(
        read_table(spark, data_dir, "lineitem"), "l_shipdate", 1998
    )
    return psi_scores.selectExpr(
        "batch_year AS ship_year",
        "variable AS variable_name",
        "n_reference",
        "n_batch",
        "psi",
        "status",
    )


def approx_drift_psi(
    spark: SparkSession,
    data_dir: str,
    segments: Calendar = SEGMENTS,
    limits: DriftLimits = DRIFT_LIMITS,
) -> DataFrame:
    """Compute PSI using approximate reference deciles as bin edges, pooling all stations."""
    psi_scores = sketches.approx_psi(
        read_table(spark, data_dir, "readings"), CHANNELS, segments.periods, limits
    )
    return _select_channel_metrics(psi_scores, [], "edges", "psi", "status")


def approx_drift_distances(
    spark: SparkSession, data_dir: str, segments: Calendar = SEGMENTS
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov and Wasserstein distances within a known error bound, pooling all stations."""
    distances = sketches.approx_distances(
        read_table(spark, data_dir, "readings"), CHANNELS, segments.periods
    )
    return _select_channel_metrics(distances, [], "value_range", "ks", "wasserstein")
