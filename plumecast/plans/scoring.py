"""Scoring jobs that apply the production model to stored requests and station histories.

Jobs that need the model accept a ``registry_dir`` to load it from that training registry instead of the
``model_versions`` table. They use the same features and forecast horizon that the model was trained with.
"""

from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.numeric import finite
from plumecast.functions.sql import (
    with_columns,
    aliased_columns,
    over,
    string,
    aggregate_by,
)
from plumecast.models.registry import ProductionModel, load_production_model
from plumecast.operators.accuracy import error_metrics
from plumecast.operators.features import (
    INPUT_CHANNELS,
    NEXT_DAY,
    add_features,
    build_hourly_features,
)
from plumecast.operators.filters import CountingFilter
from plumecast.operators.gates import count_impossible
from plumecast.operators.hourly import (
    summarise_continuity,
    densify,
    latest_per_hour,
    with_ts,
)
from plumecast.operators.series import HOURLY, SeriesSpec
from plumecast.settings import MISSING_CODE, ROW_KEY, STATION, TARGET, VALID_RANGES
from plumecast.sources.files import materialize
from plumecast.sources.observations import list_observations, parse_requests
from plumecast.sources.store import Workspace
from plumecast.sources.tables import read_table

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"

# The service assumes that callers send consecutive hours, so lags within a request are row-based, not time-based.
WITHIN_REQUEST = SeriesSpec(("request_id",), "seq")


def _parsed_requests(
    spark: SparkSession, data_dir: str, endpoint: str | None = None
) -> DataFrame:
    requests = read_table(spark, data_dir, "score_requests", spread=True)
    return materialize(
        parse_requests(
            requests.filter(f"endpoint = {string(endpoint)}") if endpoint else requests
        )
    )


def _forecast_latest(
    latest_df: DataFrame, history_length_col: str, model: ProductionModel
) -> DataFrame:
    """Add ``status``, ``missing_features`` and, if the status is 'ok', a forecast to each series' latest row."""
    status_df = with_columns(
        latest_df,
        status=f"""CASE WHEN {history_length_col} < {model.spec.history_hours} THEN 'too_short'
            WHEN {model.spec.is_complete()} THEN 'ok' ELSE 'incomplete' END""",
    )
    annotated_df = with_columns(
        status_df,
        missing_features=f"if(status = 'incomplete', {model.spec.missing()}, NULL)",
    )
    return with_columns(
        model.forecast(annotated_df),
        forecast="if(status = 'ok', forecast, NULL)",
        **model.forecast_times,
    )


def validate_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request body against the observation schema and report any rejection reason.

    Valid requests are written to ``observations`` as typed rows; invalid ones are written to ``quarantine`` unchanged.
    """
    parsed_df = _parsed_requests(spark, data_dir)
    Workspace.open(spark, output_dir, "requests").replace(
        observations=list_observations(parsed_df),
        quarantine=parsed_df.filter("reason IS NOT NULL").drop("observations"),
    )
    return parsed_df.select(
        "request_id",
        *aliased_columns(
            is_valid="reason IS NULL",
            reason="reason",
            n_observations="bigint(array_size(observations.ts))",
            first_ts="array_min(observations.ts)",
            last_ts="array_max(observations.ts)",
        ),
    )


def score_latest_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the latest observation of each single-forecast request, or report why the request was rejected.

    All results are written to ``answers``. Rejected requests and their reasons are also written to ``refused``.
    """
    model = load_production_model(spark, data_dir, registry_dir)
    parsed_df = _parsed_requests(spark, data_dir, SINGLE_ENDPOINT)
    lookback_df = list_observations(parsed_df).filter(
        f"seq > n_observations - {model.spec.history_hours}"
    )
    latest_df = add_features(lookback_df, WITHIN_REQUEST, model.spec).filter(
        "seq = n_observations"
    )
    response_exprs = {
        name: f"if(status = 'ok', {name}, NULL)"
        for name in (*model.forecast_times, "version_no", "forecast")
    }
    scored_df = _forecast_latest(latest_df, "n_observations", model).select(
        "request_id",
        "status",
        "missing_features",
        *aliased_columns(**response_exprs, reason="nullif(status, 'ok')"),
    )
    invalid_df = parsed_df.filter("reason IS NOT NULL").selectExpr(
        "request_id", "'invalid' AS status", "reason"
    )
    workspace = Workspace.open(spark, output_dir, "answers")
    responses = workspace.table("answers").replace(
        scored_df.unionByName(invalid_df, allowMissingColumns=True)
    )
    rejected_df = responses.filter("status != 'ok'").select(
        "request_id", "reason", "missing_features"
    )
    workspace.table("refused").replace(rejected_df)
    return responses.drop("reason")


def _forecast_every_observation(
    parsed_df: DataFrame, model: ProductionModel
) -> DataFrame:
    complete_df = add_features(
        list_observations(parsed_df), WITHIN_REQUEST, model.spec
    ).filter(model.spec.is_complete())
    dropped_count_expr = f"n_observations - count(*) {over(WITHIN_REQUEST.keys)}"
    return model.forecast(complete_df).select(
        "request_id",
        "seq",
        *aliased_columns(**model.forecast_times),
        "version_no",
        "forecast",
        *aliased_columns(n_dropped=dropped_count_expr),
    )


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score every observation with enough preceding history in each batch request.

    Results are written to ``forecasts``. Requests that are invalid or produce no forecast are written to ``refused``.
    """
    model = load_production_model(spark, data_dir, registry_dir)
    parsed_df = _parsed_requests(spark, data_dir, BATCH_ENDPOINT)
    workspace = Workspace.open(spark, output_dir, "batch-answers")
    forecasts = workspace.table("forecasts").replace(
        _forecast_every_observation(parsed_df, model)
    )
    reasons = parsed_df.select(
        "request_id", *aliased_columns(reason="coalesce(reason, 'no_complete_hour')")
    )
    workspace.table("refused").replace(reasons.join(forecasts, "request_id", "anti"))
    return forecasts


def backtest_batch_requests(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Evaluate each batch request's forecasts against the next-day actuals in the same request."""
    parsed_df = _parsed_requests(spark, data_dir, BATCH_ENDPOINT)
    forecasts = _forecast_every_observation(
        parsed_df, load_production_model(spark, data_dir, registry_dir)
    )
    actuals = aggregate_by(
        list_observations(parsed_df).withColumnRenamed("ts", "target_ts"),
        ["request_id", "target_ts"],
        actual=f"max_by(nullif({finite(TARGET)}, {MISSING_CODE}D), seq)",
    )
    errors = with_columns(
        forecasts.join(actuals, ["request_id", "target_ts"], "left"),
        error="actual - forecast",
    )
    metrics = error_metrics(errors, ["request_id"], n_forecasts="count(*)")
    return metrics.selectExpr(
        "request_id", "n_forecasts", "n_rows AS n_matched", "mae", "rmse", "bias"
    )


def audit_request_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit valid requests for missing hours, duplicate hours and out-of-range values, which scoring does not detect.

    Only scoring inputs are audited: the input channels and, for single-forecast requests, only the lookback window.
    """
    lookback_condition = f"endpoint != {string(SINGLE_ENDPOINT)} OR seq > n_observations - {NEXT_DAY.history_hours}"
    observations = list_observations(
        _parsed_requests(spark, data_dir), "endpoint"
    ).filter(lookback_condition)
    ranges = {
        channel: bounds
        for channel, bounds in VALID_RANGES.items()
        if channel in INPUT_CHANNELS
    }
    audit_df = summarise_continuity(
        observations, ["request_id"], impossible_values=count_impossible(ranges)
    )
    return with_columns(
        audit_df, trustworthy="absent_hours + repeated_hours + impossible_values = 0"
    )


def score_station_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Backfill forecasts for every station and hour that has all features.

    Gaps are not imputed, so later readings cannot leak into a forecast. The result replaces ``version_<n>/forecasts``,
    and the number of incomplete hours is written to ``version_<n>/dropped_rows``.
    """
    model = load_production_model(spark, data_dir, registry_dir)
    features = build_hourly_features(
        latest_per_hour(read_table(spark, data_dir, "readings"), INPUT_CHANNELS),
        model.spec,
    )
    completeness_filter = CountingFilter(
        features.select(*ROW_KEY, *model.spec.names), model.spec.is_complete()
    )
    scored_df = model.forecast(completeness_filter.rows).select(
        *STATION, *aliased_columns(**model.forecast_times), "version_no", "forecast"
    )
    workspace = Workspace.open(spark, output_dir, "backfill").child(
        f"version_{model.version_no}"
    )
    forecasts = workspace.table("forecasts").replace(scored_df)
    workspace.table("dropped_rows").replace(completeness_filter.report())
    return forecasts


def latest_station_forecast(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return each station's next-day forecast from its latest hour, or the reason it cannot be scored."""
    model = load_production_model(spark, data_dir, registry_dir)
    hourly_df = latest_per_hour(read_table(spark, data_dir, "readings"), INPUT_CHANNELS)
    return forecast_stations(hourly_df, model).drop("version_no")


def forecast_stations(hourly_df: DataFrame, model: ProductionModel) -> DataFrame:
    """Return each station's forecast from its latest hour, with the model version.

    Expects one row per station and hour. Only each station's most recent rows are shuffled; earlier rows are counted
    map-side.
    """
    lookback_hours = model.spec.history_hours
    station_key = f"struct({', '.join(STATION)})"
    recent_df = with_columns(
        hourly_df, place=f"row_number() {over(STATION, 'hour DESC')}"
    ).filter(f"place <= {lookback_hours}")
    with_age_df = recent_df.select(
        *STATION,
        "hour",
        *INPUT_CHANNELS,
        *aliased_columns(age=f"max(hour) {over(STATION)} - hour"),
    )
    latest_df = add_features(
        with_ts(densify(with_age_df.filter(f"age < {lookback_hours}"))),
        HOURLY,
        model.spec,
    ).filter("age = 0")
    # Wrapping the join key in a struct makes the join null-safe.
    hour_counts = aggregate_by(hourly_df, STATION, n_hours="count(*)").select(
        *aliased_columns(station=station_key), "n_hours"
    )
    latest_df = with_columns(latest_df, station=station_key).join(
        hour_counts, "station"
    )
    result_cols = ("status", "missing_features", "forecast", "version_no")
    return _forecast_latest(latest_df, "n_hours", model).select(
        *STATION, "n_hours", *model.forecast_times, *result_cols
    )
