"""Production pipeline for the station network: validate and merge new files, then forecast and monitor."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.sql import with_columns, aggregate_by
from plumecast.models.registry import load_production_model
from plumecast.operators.decisions import WATCH
from plumecast.operators.features import INPUT_CHANNELS
from plumecast.operators.hourly import with_hour
from plumecast.operators.skew import join_lookup
from plumecast.plans import features, ingestion, monitoring, scoring
from plumecast.session import run_concurrently
from plumecast.settings import (
    RETRAIN_POLICY,
    ROW_KEY,
    STATION,
    TRAILING_SEGMENTS,
    DriftLimits,
    GateLimits,
    RetrainPolicy,
    TrailingSegments,
)
from plumecast.sources.files import materialize
from plumecast.sources.store import Workspace
from plumecast.sources.tables import publish_table, read_table, create_local_df

# A routine file covers one day. Per-station samples are small, so their quantiles may differ only by rounding error.
DAILY_LIMITS = GateLimits(min_rows=24)
STATION_DRIFT_LIMITS = DriftLimits(edge_gap=1e-9)


def run_production_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    limits: GateLimits = DAILY_LIMITS,
    segments: TrailingSegments = TRAILING_SEGMENTS,
    drift_limits: DriftLimits = STATION_DRIFT_LIMITS,
    policy: RetrainPolicy = RETRAIN_POLICY,
) -> DataFrame:
    """Validate and merge new files, run forecasting and monitoring, and return a summary per station.

    Each station's last two weeks are compared with its own history, so any date range works. No model is trained.

    Writes ``gate`` (validation results and blocked files), ``ingest`` (merged history), ``forecasts`` (latest per
    station), ``monitor`` (metrics and decisions) and ``settings`` (run configuration). Other jobs can use
    ``output_dir`` as their ``data_dir``. Later runs and restarts validate and ingest only new files.
    """
    model = load_production_model(spark, data_dir, registry_dir)
    readings = read_table(spark, data_dir, "readings")
    files = read_table(spark, data_dir, "raw_files", spread=True)
    workspace = Workspace.open(spark, output_dir, "cycle")
    keys = list(STATION)

    gate_results = ingestion.gate_new_files(files, workspace.child("gate"), limits)
    valid_files = join_lookup(
        files, gate_results.filter("NOT blocked").select("file_id"), ["file_id"], "semi"
    )
    ingestion.publish_history(readings, valid_files, workspace)
    # Reading the history joins it with its corrections, so materialize it once for both consumers.
    hourly = with_hour(
        materialize(
            read_table(spark, workspace.root, "readings").select(
                *ROW_KEY, *INPUT_CHANNELS
            )
        )
    )

    def build_forecasts() -> DataFrame:
        return workspace.table("forecasts").replace(
            scoring.forecast_stations(hourly, model)
        )

    def build_features() -> DataFrame:
        rows = features.build(hourly, workspace.child("features"), spec=model.spec)
        publish_table(
            workspace, "feature_rows", workspace.child("features").table("features")
        )
        return rows

    forecasts, rows = run_concurrently(spark, [build_forecasts, build_features])
    rows, calendar = join_lookup(
        rows, forecasts.select(*keys, "base_ts"), keys
    ), segments.calendar("base_ts")
    decisions = monitoring.monitor(
        rows, model, keys, workspace.child("monitor"), calendar, drift_limits, policy
    )
    run_config = {
        "limits": limits,
        "segments": segments,
        "drift_limits": drift_limits,
        "policy": policy,
    }
    records = [
        {"setting": name, "value": json.dumps(asdict(value))}
        for name, value in run_config.items()
    ]
    workspace.table("settings", "json").replace(
        create_local_df(spark, records, "setting STRING, value STRING")
    )

    file_counts = aggregate_by(
        gate_results, keys, n_files="count(*)", n_blocked="count_if(blocked)"
    )
    stations = file_counts.join(forecasts, keys, "full").join(
        with_columns(decisions, n_batch="n_rows"), keys, "left"
    )
    count_defaults = dict.fromkeys(["n_files", "n_blocked", "n_hours", "n_batch"], 0)
    metric_cols = (
        "base_ts",
        "status",
        "forecast",
        "n_batch",
        "mae",
        "degradation",
        "max_psi",
        "decision",
    )
    summary = stations.fillna(
        {**count_defaults, "status": "too_short", "decision": WATCH}
    )
    return summary.select(*keys, "n_files", "n_blocked", "n_hours", *metric_cols)
