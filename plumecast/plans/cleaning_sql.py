"""DuckDB reference queries for :mod:`plumecast.plans.cleaning`."""

from plumecast.plans.common_sql import (
    HOURLY,
    READINGS,
    expand_template,
    interpolate_cells,
    interpolate_grid,
    unpivot_columns,
    densify_hourly,
    sorted_list,
)
from plumecast.plans.quality_sql import QUALITY_GATES
from plumecast.settings import CHANNELS, KEPT_CHANNELS

CLEAN_READINGS = f"""
WITH gated AS (
    SELECT station_id, (max(measured) FILTER (rule_code = 'R02'))::BIGINT AS n_rows,
        {sorted_list("rule_code", "hard AND NOT passed")} AS input_failures
    FROM ({QUALITY_GATES}) WHERE stage = 'input' GROUP BY station_id),
admitted AS (SELECT * FROM {READINGS} WHERE station_id IN (SELECT station_id FROM gated WHERE len(input_failures) = 0)),
cleaned AS (
    SELECT station_id, ts, count(filled) - count(value) AS n_filled, bool_or(isinf(filled)) AS has_infinity,
        max(value) FILTER (channel = 'c6h6_gt') AS measured, max(filled) FILTER (channel = 'c6h6_gt') AS target
    FROM {interpolate_cells(unpivot_columns("admitted", KEPT_CHANNELS))} GROUP BY station_id, ts),
figures AS (
    SELECT station_id, sum(n_filled)::BIGINT AS filled_values, count(target) - count(measured) AS imputed_rows,
        count(target) AS trainable_rows, avg(target) AS target_mean,
        if(count(target) < 8000, ['R02'], []) || if(count(target) FILTER (has_infinity) > 0, ['R09'], [])
            AS output_failures
    FROM cleaned GROUP BY station_id)
SELECT station_id,
    CASE WHEN len(input_failures) > 0 THEN 'blocked_input' WHEN len(output_failures) > 0 THEN 'blocked_output'
         ELSE 'published' END AS status,
    coalesce(output_failures, input_failures) AS failed_rules, n_rows, filled_values, imputed_rows, trainable_rows,
    target_mean
FROM gated LEFT JOIN figures USING (station_id)
"""

DENSIFY_HOURLY_GRID = f"""
SELECT station_id, ts, reading_id, reading_id IS NULL AS is_added, {expand_template("@", CHANNELS)} FROM {densify_hourly(HOURLY)}
"""

FILL_SHORT_GAPS = f"SELECT * FROM {interpolate_grid(HOURLY)}"
