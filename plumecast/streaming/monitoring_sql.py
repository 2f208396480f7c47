"""DuckDB SQL queries that reproduce the final results of :mod:`plumecast.streaming.monitoring`."""

from plumecast.plans.common_sql import OUT_OF_RANGE_COUNT, hours_between
from plumecast.plans.drift_sql import build_drift_ctes
from plumecast.settings import CHANNELS
from plumecast.streaming.ingestion_sql import ON_TIME_READINGS

STREAM_REQUEST_METRICS = """
SELECT endpoint, date_trunc('hour', ts) AS window_start, count(*) AS n_calls,
    count(*) FILTER (status_code >= 500) AS n_errors, 1 - n_errors / n_calls AS availability,
    n_calls / 60 AS calls_per_minute, avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.5) AS p50_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms
FROM request_log GROUP BY 1, 2
"""

STREAM_QUALITY_WINDOWS = f"""
SELECT site_id, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(6 * k) AS window_start, count(*) AS n_rows,
    (count(*) - count(c6h6_gt)) / count(*) AS null_share, sum({OUT_OF_RANGE_COUNT})::BIGINT AS n_impossible,
    CASE WHEN n_impossible > 0 THEN 'hard' WHEN null_share > 0.10 THEN 'soft' ELSE 'ok' END AS status
FROM {ON_TIME_READINGS}, range(4) t(k) GROUP BY 1, 2
"""

_WEEK = """CASE WHEN ts >= '2004-10-01' THEN date_trunc('week', ts)::DATE::VARCHAR
    WHEN ts >= '2004-03-10' THEN 'reference' END"""

STREAM_DRIFT = f"""
{build_drift_ctes("readings", "site_id", CHANNELS, _WEEK)}
SELECT grp AS site_id, batch::DATE AS week_start, variable AS channel, n_batch AS n_values, psi, status
FROM psi WHERE psi IS NOT NULL
"""

STREAM_OUTAGES = f"""
WITH hours AS (SELECT station_id, date_trunc('hour', ts) AS h, bool_or(isfinite(c6h6_gt)) AS live
               FROM {ON_TIME_READINGS} GROUP BY 1, 2),
silences AS (
    SELECT station_id, h + INTERVAL 1 HOUR AS start_ts,
        coalesce(lead(h) OVER w - INTERVAL 1 HOUR, (SELECT max(h) FROM hours)) AS end_ts,
        lead(h) OVER w IS NULL AS ongoing
    FROM hours WHERE live WINDOW w AS (PARTITION BY station_id ORDER BY h))
SELECT station_id, start_ts, end_ts, {hours_between("start_ts", "end_ts")} + 1 AS n_hours, ongoing
FROM silences WHERE n_hours > 3
"""
