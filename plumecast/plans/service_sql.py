"""DuckDB SQL equivalents of the jobs in :mod:`plumecast.plans.service`."""

SERVICE_METRICS = """
SELECT instance_id, count(*) AS n_calls, count(*) FILTER (status_code >= 500) AS n_errors,
    n_errors / n_calls AS error_rate, 1 - error_rate AS availability,
    (epoch_us(max(ts)) - epoch_us(min(booted_at))) / 1e6 AS uptime_seconds,
    if(uptime_seconds > 0, 60 * n_calls / uptime_seconds, 0) AS calls_per_minute,
    quantile_cont(latency_ms, 0.5) FILTER (is_recent) AS p50_ms,
    quantile_cont(latency_ms, 0.95) FILTER (is_recent) AS p95_ms, max(latency_ms) FILTER (is_recent) AS max_ms
FROM (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY ts DESC, call_id DESC) <= 1000 AS is_recent
      FROM request_log)
GROUP BY instance_id
"""

PARSE_SERVICE_LOG = r"""
SELECT line_id, instance_id, try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S') AS ts, part.severity AS log_level,
    part.verb AS http_method, part.target AS endpoint, try_cast(part.code AS INT) AS status_code,
    try_cast(part.millis AS DOUBLE) AS latency_ms
FROM (SELECT *, regexp_extract(line_text,
        '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \| ([A-Z]+) * \| [^ ]+ \| ([A-Z]+) (/[^ ]*) -> (\d{3}) en (\d+\.\d+) ms$',
        ['stamp', 'severity', 'verb', 'target', 'code', 'millis']) AS part
      FROM service_log)
WHERE ts IS NOT NULL
"""
