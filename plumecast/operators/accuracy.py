"""Forecast error metrics, reported in µg/m³ although models predict on the log scale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumecast.functions.clock import (
    day_and_week_windows,
    hours_since_epoch,
    hour_start,
)
from plumecast.functions.numeric import finite, relative_change
from plumecast.functions.sql import (
    with_columns,
    aliased_columns,
    over,
    aggregate_by,
    explode_records,
)
from plumecast.operators.hourly import latest_per_hour
from plumecast.settings import TARGET

# Percentage errors are meaningless near zero, so concentrations below this threshold are excluded from the MAPE.
MAPE_MIN_ACTUAL = 0.5

MIN_WINDOW_ROWS = 24


def with_errors(
    predictions: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Add ``actual``, ``predicted``, ``error`` and ``log_error`` from the log-scale ``label`` and prediction."""
    return with_columns(
        predictions,
        actual="expm1(label)",
        predicted=f"expm1({prediction_col})",
        error=f"exp(label) - exp({prediction_col})",
        log_error=f"label - {prediction_col}",
    )


def error_metrics(
    errors: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Compute MAE, RMSE, MAPE, R², bias and any extra ``aggregates`` per key.

    Log-scale MAE and RMSE are included if the input has a ``log_error`` column.
    """
    if "log_error" in errors.columns:
        aggregates |= {
            "mae_log": "avg(abs(log_error))",
            "rmse_log": "sqrt(avg(log_error * log_error))",
        }
    return aggregate_by(
        errors,
        keys,
        n_rows="count(error)",
        mae="avg(abs(error))",
        rmse="sqrt(avg(error * error))",
        mape=f"100 * avg(if(actual >= {MAPE_MIN_ACTUAL}D, abs(error) / actual, NULL))",
        r2="if(max(actual) > min(actual), 1 - try_divide(avg(error * error), var_pop(actual)), NULL)",
        bias="avg(error)",
        **aggregates,
    )


def with_degradation(segment_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``degradation``, the relative change in each segment's MAE from the validation MAE for the same key."""
    validation_mae = f"max(if(segment = 'validation', mae, NULL)) {over(keys)}"
    return with_columns(
        segment_metrics, degradation=relative_change("mae", validation_mae)
    )


def errors_by_window(
    errors: DataFrame, keys: Sequence[str], min_rows: int = MIN_WINDOW_ROWS
) -> DataFrame:
    """Compute error metrics per key for each calendar day and week, dropping windows with under ``min_rows`` rows."""
    windowed = explode_records(
        errors, [*keys, "actual", "error"], day_and_week_windows("ts")
    )
    window_keys = [*keys, "window_days", "window_start"]
    return (
        error_metrics(windowed, window_keys)
        .filter(f"n_rows >= {min_rows}")
        .select(*window_keys, "n_rows", "mae", "rmse", "r2")
    )


def pair_with_measurements(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join each forecast to the latest revision of the reading for its station and target hour.

    Adds ``actual`` and ``error``, which are null if there is no matching measurement.
    """
    actuals = latest_per_hour(readings, [TARGET]).select(
        "station_id", "hour", *aliased_columns(actual=finite(TARGET))
    )
    target_hour = hours_since_epoch("target_ts")
    joined = with_columns(forecasts, hour=target_hour).join(
        actuals, ["station_id", "hour"], "left"
    )
    hour_aligned = with_columns(
        joined, actual=f"if(target_ts = {hour_start('hour')}, actual, NULL)"
    )
    return with_columns(hour_aligned, error="actual - forecast").drop("hour")
