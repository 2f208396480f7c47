"""DuckDB SQL equivalents of the jobs in :mod:`plumecast.plans.training` that do not fit a model."""

from plumecast.operators.features import FEATURES
from plumecast.plans.common_sql import PREDICTION, PRODUCTION_MODEL, expand_template

PRODUCTION_MODEL_INFO = f"""
WITH errors AS (
    SELECT count(*) AS n_validation, avg(abs(error)) AS mae_validation, sqrt(avg(error * error)) AS rmse_validation,
        CASE WHEN min(label) < max(label) THEN 1 - avg(error * error) / var_pop(exp(label)) END AS r2_validation
    FROM (SELECT label, exp(label) - exp({PREDICTION}) AS error FROM feature_rows, {PRODUCTION_MODEL}
          WHERE ts >= '2004-08-16' AND ts < '2004-10-01'))
SELECT version_no, algorithm, registered_at, 'C6H6(GT)' AS target, 24 AS horizon_hours, true AS log_target,
    [24, 25, 48, 168] AS lag_hours, [3, 24] AS window_hours, [{expand_template("'@'", FEATURES)}] AS features,
    145 AS history_hours, errors.*
FROM {PRODUCTION_MODEL}, errors
"""

SELECT_MODEL = """
WITH finished AS (SELECT * FROM model_runs WHERE isfinite(mae_validation)),
baselines AS (SELECT experiment_id, arg_min(mae_validation, run_id) AS baseline_mae FROM finished
              WHERE contains(algorithm, 'baseline') GROUP BY experiment_id),
judged AS (
    SELECT *, CASE WHEN baseline_mae > 0 THEN 1 - mae_validation / baseline_mae END AS gain,
        CASE WHEN isfinite(mae_train) AND mae_train > 0 THEN mae_validation / mae_train - 1 ELSE 999 END AS worsening,
        list_filter([if(gain IS NULL, 'no_baseline', NULL), if(gain < 0.10, 'low_gain', NULL),
                     if(worsening > 0.60, 'overfit', NULL), if(mae_validation > 5, 'high_error', NULL)],
                    lambda reason: reason IS NOT NULL) AS reasons
    FROM finished LEFT JOIN baselines USING (experiment_id) WHERE NOT contains(algorithm, 'baseline'))
SELECT run_id, experiment_id, algorithm, gain, worsening, reasons, len(reasons) = 0 AS approved,
    approved AND row_number() OVER (PARTITION BY experiment_id ORDER BY len(reasons), mae_validation, run_id) = 1
        AS winner
FROM judged
"""

REGISTER_MODEL_VERSIONS = f"""
SELECT site_id, row_number() OVER history AS version_no, run_id, r.algorithm,
    coalesce(data_version, 'desconocido') AS data_version, mae_validation, gain,
    lead(run_id) OVER history IS NULL AS is_production
FROM ({SELECT_MODEL}) JOIN model_runs r USING (run_id) WHERE winner
WINDOW history AS (PARTITION BY site_id ORDER BY started_at, run_id)
"""
