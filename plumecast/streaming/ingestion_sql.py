"""DuckDB SQL queries that reproduce the final results of :mod:`plumecast.streaming.ingestion`."""

from plumecast.plans.common_sql import (
    HOURLY,
    READINGS,
    expand_template,
    deduplicate_hourly,
    sorted_list,
)
from plumecast.plans.ingestion_sql import GATE_PRODUCTION_BATCHES
from plumecast.plans.scoring_sql import OBSERVATION
from plumecast.settings import CHANNELS, KEPT_CHANNELS

ON_TIME_READINGS = (
    f"(SELECT * FROM {READINGS} WHERE received_at <= ts + INTERVAL 48 HOUR)"
)
FIRST_ARRIVALS = deduplicate_hourly(ON_TIME_READINGS, "received_at, reading_id")

STREAM_INGEST_MESSAGES = f"""
SELECT message_id, station_id,
    CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN ts IS NULL THEN 'bad_time'
         WHEN has_bad_number THEN 'bad_number' ELSE 'ok' END AS status,
    if(status = 'ok', ts, NULL) AS ts, {expand_template("if(status = 'ok', nullif(@, -200), NULL) AS @", KEPT_CHANNELS)}
FROM (SELECT *, {OBSERVATION}
      FROM (SELECT DISTINCT message_id, station_id, try_cast(payload AS JSON) AS item FROM sensor_messages))
"""

STREAM_GATE_DELIVERIES = f"""
SELECT file_id, (max(measured) FILTER (rule_code = 'R02'))::BIGINT AS n_rows,
    {sorted_list("rule_code", "hard AND NOT passed")} AS hard_failures,
    {sorted_list("rule_code", "NOT hard AND NOT passed")} AS soft_failures,
    CASE WHEN blocked THEN 'quarantined' WHEN bool_and(passed) THEN 'published' ELSE 'warned' END AS status,
    if(blocked, 0, n_rows) AS n_published
FROM ({GATE_PRODUCTION_BATCHES}) GROUP BY file_id, blocked
"""

STREAM_DEDUP_HOURS = f"SELECT station_id, ts, reading_id, received_at, {expand_template('@', CHANNELS)} FROM {FIRST_ARRIVALS}"

STREAM_UPSERT_HOURS = f"SELECT station_id, ts, reading_id, site_id, {expand_template('@', CHANNELS)} FROM {HOURLY}"
