"""DuckDB SQL equivalents of the jobs in :mod:`plumecast.plans.scoring`.

DuckDB's JSON reader accepts NaN and trailing commas and keeps the first value of a duplicate key. The observation
parser tests cover those cases.
"""

from plumecast.operators.features import FEATURES
from plumecast.plans.common_sql import (
    FORECAST,
    HAS_FEATURES,
    HOURLY,
    PRODUCTION_MODEL,
    expand_template,
    hours_between,
    count_out_of_range,
    densify_hourly,
    with_features,
)
from plumecast.settings import CHANNEL_LABELS, KEPT_CHANNELS

_LABELS = [CHANNEL_LABELS[channel] for channel in KEPT_CHANNELS]
_NUMBERS = ", ".join(
    f"""try_cast(item ->> '$."{CHANNEL_LABELS[c]}"' AS DOUBLE) AS {c}"""
    for c in KEPT_CHANNELS
)
_IS_INVALID_NUMBER = r"""CASE json_type(item, '$."@"')
    WHEN 'VARCHAR' THEN NOT regexp_full_match(item ->> '$."@"', '-?\d+(\.\d+)?')
    WHEN 'ARRAY' THEN true WHEN 'OBJECT' THEN true WHEN 'BOOLEAN' THEN true ELSE false END"""

# Select expressions that parse an observation from the JSON in ``item``.
OBSERVATION = rf"""
    CASE WHEN regexp_full_match(item ->> 'datetime', '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
         THEN try_cast(item ->> 'datetime' AS TIMESTAMP) END AS ts,
    {expand_template(_IS_INVALID_NUMBER, _LABELS, " OR ")} AS has_bad_number, {_NUMBERS}"""

_MISSING_FEATURES = f"""list_filter([{expand_template("if(@ IS NULL, '@', NULL)", sorted(FEATURES))}], lambda f: f IS NOT NULL)"""
_TIMES = "ts AS base_ts, ts + INTERVAL 24 HOUR AS target_ts"

_REQUESTS = f"""
WITH bodies AS (SELECT request_id, endpoint, try_cast(body AS JSON) AS document FROM score_requests),
lists AS (SELECT request_id, json_extract(document, '$.historial[*]') AS items FROM bodies),
items AS (SELECT request_id, i, json_type(item) AS kind, {OBSERVATION}
          FROM (SELECT request_id, generate_subscripts(items, 1) AS i, unnest(items) AS item FROM lists)),
checked AS (
    SELECT request_id, endpoint, n, first_ts, last_ts,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
             WHEN all_objects IS NOT TRUE THEN 'no_history' WHEN n_times < n THEN 'bad_time'
             WHEN any_bad_number THEN 'bad_number' END AS reason
    FROM bodies LEFT JOIN (
        SELECT request_id, count(*) AS n, count(ts) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts,
            bool_and(kind = 'OBJECT') AS all_objects, bool_or(has_bad_number) AS any_bad_number
        FROM items GROUP BY request_id) USING (request_id)),
observations AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, i) AS seq
                 FROM items JOIN checked USING (request_id) WHERE reason IS NULL),
featured AS {with_features("observations", "request_id", "seq")},
batch_forecasts AS (
    SELECT request_id, seq, {_TIMES}, version_no, {FORECAST} AS forecast,
        n - count(*) OVER (PARTITION BY request_id) AS n_dropped
    FROM featured, {PRODUCTION_MODEL} WHERE endpoint = '/predict/batch' AND {HAS_FEATURES})
"""

VALIDATE_SCORE_REQUESTS = f"""
{_REQUESTS}
SELECT request_id, reason IS NULL AS is_valid, reason, if(is_valid, n, NULL) AS n_observations,
    {expand_template("if(is_valid, @, NULL) AS @", ["first_ts", "last_ts"])}
FROM checked
"""

SCORE_LATEST_REQUESTS = f"""
{_REQUESTS},
newest AS (
    SELECT request_id, {_TIMES}, version_no, {FORECAST} AS forecast, {_MISSING_FEATURES} AS missing,
        CASE WHEN n < 145 THEN 'too_short' WHEN {HAS_FEATURES} THEN 'ok' ELSE 'incomplete' END AS outcome
    FROM featured, {PRODUCTION_MODEL} WHERE seq = n)
SELECT request_id, coalesce(outcome, 'invalid') AS status,
    if(outcome = 'incomplete', missing, NULL) AS missing_features,
    {expand_template("if(outcome = 'ok', @, NULL) AS @", ["base_ts", "target_ts", "version_no", "forecast"])}
FROM checked LEFT JOIN newest USING (request_id) WHERE endpoint = '/predict'
"""

SCORE_BATCH_REQUESTS = f"{_REQUESTS} SELECT * FROM batch_forecasts"

BACKTEST_BATCH_REQUESTS = f"""
{_REQUESTS},
measured AS (SELECT request_id, ts AS target_ts, nullif(c6h6_gt, -200) AS actual FROM observations
             QUALIFY row_number() OVER (PARTITION BY request_id, ts ORDER BY seq DESC) = 1)
SELECT request_id, count(*) AS n_forecasts, count(actual) AS n_matched, avg(abs(actual - forecast)) AS mae,
    sqrt(avg(pow(actual - forecast, 2))) AS rmse, avg(actual - forecast) AS bias
FROM batch_forecasts LEFT JOIN measured USING (request_id, target_ts) GROUP BY request_id
"""

AUDIT_REQUEST_HISTORIES = f"""
{_REQUESTS}
SELECT request_id, count(*) AS n_rows, {hours_between("min(h)", "max(h)")} + 1 - count(DISTINCT h) AS absent_hours,
    count(*) - count(DISTINCT h) AS repeated_hours,
    sum({count_out_of_range(["c6h6_gt", "temp_c", "rh", "ah"])})::BIGINT AS impossible_values,
    absent_hours + repeated_hours + impossible_values = 0 AS trustworthy
FROM (SELECT *, date_trunc('hour', ts) AS h FROM observations
      QUALIFY endpoint != '/predict' OR row_number() OVER (PARTITION BY request_id ORDER BY seq DESC) <= 145)
GROUP BY request_id
"""

SCORE_STATION_HOURS = f"""
SELECT station_id, {_TIMES}, version_no, {FORECAST} AS forecast
FROM {with_features(densify_hourly(HOURLY))}, {PRODUCTION_MODEL} WHERE {HAS_FEATURES}
"""

LATEST_STATION_FORECAST = f"""
SELECT station_id, n_hours, {_TIMES},
    CASE WHEN n_hours < 145 THEN 'too_short' WHEN {HAS_FEATURES} THEN 'ok' ELSE 'incomplete' END AS status,
    if(status = 'incomplete', {_MISSING_FEATURES}, NULL) AS missing_features,
    if(status = 'ok', {FORECAST}, NULL) AS forecast
FROM {with_features(densify_hourly(HOURLY))}
JOIN (SELECT station_id, max(ts) AS ts, count(*) AS n_hours FROM {HOURLY} GROUP BY station_id) USING (station_id, ts),
    {PRODUCTION_MODEL}
"""
