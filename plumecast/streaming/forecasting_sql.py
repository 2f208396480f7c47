"""DuckDB SQL queries that reproduce the final results of :mod:`plumecast.streaming.forecasting`."""

from plumecast.plans.common_sql import (
    FEATURE_LIST,
    FORECAST,
    HAS_FEATURES,
    PRODUCTION_MODEL,
    densify_hourly,
    deduplicate_hourly,
    with_features,
)
from plumecast.streaming.ingestion_sql import FIRST_ARRIVALS, ON_TIME_READINGS

STREAM_FEATURES = f"""
SELECT station_id, ts, {FEATURE_LIST} FROM {with_features(densify_hourly(deduplicate_hourly(ON_TIME_READINGS)))} WHERE {HAS_FEATURES}
"""

STREAM_SCORING = f"""
WITH firsts AS {FIRST_ARRIVALS},
history AS (
    SELECT a.station_id, a.ts, count(*) AS n_known
    FROM (SELECT *, ts - to_hours(unnest(range(1, 25) || [144])) AS needed FROM firsts) a
    JOIN firsts b ON b.station_id = a.station_id AND b.ts = a.needed
    WHERE (b.received_at, b.reading_id) < (a.received_at, a.reading_id) GROUP BY ALL)
SELECT station_id, ts AS base_ts, ts + INTERVAL 24 HOUR AS target_ts,
    if(n_known = 25 AND {HAS_FEATURES}, 'ok', 'incomplete') AS status, if(status = 'ok', {FORECAST}, NULL) AS forecast
FROM {with_features(densify_hourly("(SELECT * FROM firsts)"))} LEFT JOIN history USING (station_id, ts), {PRODUCTION_MODEL}
WHERE reading_id IS NOT NULL
"""

STREAM_LATE_LABELS = f"""
SELECT DISTINCT forecast_id, reading_id, f.station_id, target_ts, forecast, c6h6_gt AS actual,
    c6h6_gt - forecast AS residual
FROM forecast_log f JOIN {ON_TIME_READINGS} r ON r.station_id = f.station_id AND date_trunc('hour', r.ts) = target_ts
WHERE issued_at <= base_ts + INTERVAL 48 HOUR AND isfinite(c6h6_gt)
"""
