"""DuckDB SQL equivalents of the queries in :mod:`plumecast.plans.monitoring`."""

from plumecast.plans.common_sql import (
    HOURLY,
    PREDICTION,
    PRODUCTION_MODEL,
    finite,
    equal_width_bins,
    segment_of,
)
from plumecast.plans.drift_sql import DRIFT_SUMMARY

_MAE_AND_RMSE = "avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"
_R2 = "CASE WHEN min(actual) < max(actual) THEN 1 - avg(error * error) / var_pop(actual) END AS r2"
_METRICS = f"{_MAE_AND_RMSE}, 100 * avg(abs(error) / actual) FILTER (actual >= 0.5) AS mape, {_R2}, avg(error) AS bias"
_LOG_METRICS = (
    "avg(abs(label - p)) AS mae_log, sqrt(avg((label - p) * (label - p))) AS rmse_log"
)
_DEGRADATION = "mae / nullif(max(mae) FILTER (segment = 'validation') OVER (PARTITION BY site_id), 0) - 1"


def _errors(source: str, prediction_expr: str = PREDICTION) -> str:
    return f"""(SELECT *, {segment_of("ts")} AS segment, {prediction_expr} AS p, exp(label) - 1 AS actual,
        exp(p) - 1 AS predicted, exp(label) - exp(p) AS error FROM {source} WHERE ts >= '2004-03-10')"""


_PRODUCTION_ERRORS = _errors(f"feature_rows, {PRODUCTION_MODEL}")
_VALIDATION_ERRORS = (
    f"(SELECT *, error AS value FROM {_PRODUCTION_ERRORS} WHERE segment = 'validation')"
)
_SERVED = f"""(SELECT f.*, {finite("c6h6_gt")} AS actual, actual - forecast AS error
    FROM (SELECT DISTINCT * FROM forecast_log) f
    LEFT JOIN {HOURLY} h ON h.station_id = f.station_id AND h.ts = f.target_ts)"""

MONITOR_MODEL = f"""
WITH errors AS (
    SELECT site_id, segment AS batch, n_rows, mae, {_DEGRADATION} AS degradation
    FROM (SELECT site_id, segment, count(*) AS n_rows, {_MAE_AND_RMSE} FROM {_PRODUCTION_ERRORS} GROUP BY ALL))
SELECT errors.*, max_psi, CASE WHEN n_rows >= 200 THEN (max_psi >= 0.25) IS TRUE END AS has_drift,
    CASE WHEN n_rows >= 200 THEN (degradation > 0.25) IS TRUE END AS is_degraded,
    CASE WHEN has_drift AND is_degraded THEN 'REENTRENAR' WHEN n_rows < 200 OR has_drift THEN 'VIGILAR'
         WHEN is_degraded THEN 'REVISAR_DATOS' ELSE 'TODO_BIEN' END AS decision
FROM errors JOIN ({DRIFT_SUMMARY}) USING (site_id, batch)
"""

ERROR_BY_WINDOW = f"""
SELECT site_id, window_days, window_start, count(*) AS n_rows, {_MAE_AND_RMSE}, {_R2}
FROM (SELECT *, unnest([1, 7]) AS window_days, unnest([ts::DATE, date_trunc('week', ts)::DATE]) AS window_start
      FROM {_PRODUCTION_ERRORS} WHERE segment <> 'train')
GROUP BY 1, 2, 3 HAVING count(*) >= 24
"""

RESIDUAL_HISTOGRAM = f"""
SELECT bin_no, lower_edge, upper_edge, count(value) AS n_rows, avg(actual) AS mean_actual,
    avg(predicted) AS mean_predicted, (SELECT avg(error) FROM {_VALIDATION_ERRORS}) AS overall_bias
FROM {equal_width_bins(_VALIDATION_ERRORS, "segment", 60)} GROUP BY 1, 2, 3
"""

RECENT_FORECAST_OVERLAY = f"""
SELECT station_id, ts, (row_number() OVER (PARTITION BY station_id ORDER BY ts DESC))::INT AS recency, actual,
    predicted, error AS residual
FROM {_VALIDATION_ERRORS} QUALIFY recency <= 504
"""

PERSISTENCE_BASELINE_METRICS = f"""
SELECT site_id, segment, count(*) AS n_rows, {_METRICS}, {_LOG_METRICS}
FROM {_errors("feature_rows", "lag24")} GROUP BY site_id, segment
"""

COMPARE_MODEL_VERSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY segment ORDER BY round(mae, 9), version_no DESC) = 1 AS is_best
FROM (SELECT version_no, segment, count(*) AS n_rows, {_METRICS}, {_LOG_METRICS}
      FROM {_errors("feature_rows, model_versions")} GROUP BY version_no, segment)
"""

BACKTEST_FORECASTS = f"""
SELECT station_id, model_version, count(*) AS n_forecasts, count(error) AS n_matched, {_MAE_AND_RMSE},
    avg(error) AS bias
FROM {_SERVED} GROUP BY station_id, model_version
"""

PERFORMANCE_BY_SEGMENT = f"""
SELECT *, {_DEGRADATION} AS degradation
FROM (SELECT site_id, {segment_of("base_ts")} AS segment, count(*) AS n_pairs, min(base_ts) AS first_ts,
             max(base_ts) AS last_ts, {_METRICS}
      FROM {_SERVED} WHERE error IS NOT NULL AND base_ts >= '2004-08-16' GROUP BY 1, 2)
"""
