"""DuckDB SQL equivalents of the queries in :mod:`plumecast.plans.quality`."""

from plumecast.plans.common_sql import (
    HOURLY,
    OUT_OF_RANGE_COUNT,
    READINGS,
    expand_template,
    hours_between,
    unpivot_columns,
    densify_hourly,
    pearson,
    skewness,
    sorted_list,
)
from plumecast.settings import (
    ANALYSER,
    CHANNELS,
    KEPT_CHANNELS,
    SENSOR_ARRAY,
    VALID_RANGES,
)

_VALUES = expand_template("@", CHANNELS)
_FINITE_CELLS = (
    f"(SELECT * FROM {unpivot_columns('readings', CHANNELS)} WHERE isfinite(value))"
)
_RANGES = ", ".join(
    f"('{channel}', {low}, {high})" for channel, (low, high) in VALID_RANGES.items()
)


def _iqr_outliers(group_key: str) -> str:
    return f"""
    SELECT {group_key}, channel, count(*) AS n_values, q1, q3,
        count(*) FILTER (value < q1 - 3 * (q3 - q1) - 1e-9 OR value > q3 + 3 * (q3 - q1) + 1e-9) AS n_extreme,
        100 * n_extreme / n_values AS extreme_pct
    FROM {_FINITE_CELLS}
    JOIN (SELECT {group_key}, channel, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
          FROM {_FINITE_CELLS} GROUP BY ALL) USING ({group_key}, channel)
    GROUP BY {group_key}, channel, q1, q3"""


def _flagged_runs(source: str, group_key: str) -> str:
    """Build a gaps-and-islands query for runs of consecutive rows where ``flag`` is true.

    The running count of unflagged rows serves as the run ID.
    """
    return f"""
    SELECT station_id, {group_key}, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows, bool_or(outermost) AS at_edge
    FROM (SELECT *, count(*) FILTER (NOT flag) OVER w AS run,
                 lag(ts) OVER w IS NULL OR lead(ts) OVER w IS NULL AS outermost
          FROM {source} WINDOW w AS (PARTITION BY station_id, {group_key} ORDER BY ts))
    WHERE flag GROUP BY station_id, {group_key}, run"""


QUALITY_GATES = f"""
WITH figures AS (
    SELECT station_id, [NULL, count(*), count(*) - count(DISTINCT ts),
        {hours_between("min(ts)", "max(ts)")} + 1 - count(*), sum({OUT_OF_RANGE_COUNT}),
        (count(*) - count(c6h6_gt)) / count(*), (count(*) - count(DISTINCT (ts, {_VALUES}))) / count(*),
        count(*) - count(c6h6_gt), sum({expand_template("(isinf(@) IS TRUE)::INT", KEPT_CHANNELS, " + ")})] AS by_rule
    FROM {READINGS} GROUP BY station_id),
rules AS (SELECT 'input' AS stage, unnest([2, 3, 4, 5, 6, 7]) AS i UNION ALL SELECT 'output', unnest([2, 5, 8, 9]))
SELECT station_id, stage, 'R0' || i AS rule_code, i NOT IN (4, 6) AS hard, by_rule[i] AS measured,
    CASE i WHEN 2 THEN measured >= 8000 WHEN 6 THEN measured <= 0.10 WHEN 7 THEN measured <= 0.01
           ELSE measured = 0 END AS passed
FROM figures, rules
"""

DIAGNOSE_DATA_QUALITY = f"""
WITH stations AS (
    SELECT station_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) - count(DISTINCT (ts, {_VALUES})) AS duplicate_rows, count(*) - count(DISTINCT ts) AS repeated_times,
        {hours_between("min(ts)", "max(ts)")} + 1 - count(*) AS absent_hours,
        count(*) FILTER ({expand_template("@ IS NULL", SENSOR_ARRAY, " AND ")}) AS array_down_rows,
        sum({OUT_OF_RANGE_COUNT})::BIGINT AS impossible_values
    FROM {READINGS} GROUP BY station_id),
channels AS (
    SELECT station_id, channel, count(value) * 2 < count(*) AS sparse, {pearson("value", "c6h6_gt")} AS correlation
    FROM {unpivot_columns(READINGS, CHANNELS)} GROUP BY station_id, channel),
findings AS (
    SELECT station_id, coalesce(max(n_extreme) FILTER (channel = 'c6h6_gt'), 0) AS extreme_targets,
        {sorted_list("channel", "sparse")} AS sparse_channels,
        {sorted_list("channel", "channel <> 'c6h6_gt' AND abs(correlation) > 0.95")} AS leak_suspects
    FROM channels LEFT JOIN ({_iqr_outliers("station_id")}) USING (station_id, channel) GROUP BY station_id)
SELECT * FROM stations JOIN findings USING (station_id)
"""

MISSING_HOURS = f"""
SELECT station_id, ts, min(ts) OVER gap AS gap_start, count(*) OVER gap AS gap_hours
FROM (SELECT *, count(reading_id) OVER (PARTITION BY station_id ORDER BY ts) AS rows_before FROM {densify_hourly(HOURLY)})
WHERE reading_id IS NULL WINDOW gap AS (PARTITION BY station_id, rows_before)
"""

REPEATED_HOURS = f"""
SELECT station_id, date_trunc('hour', ts) AS ts, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids,
    count(DISTINCT [{_VALUES}]) AS n_versions, n_versions > 1 AS conflicting, max(reading_id) AS latest_reading_id
FROM {READINGS} GROUP BY 1, 2 HAVING count(*) > 1
"""

RANGE_VIOLATIONS = f"""
SELECT DISTINCT reading_id, channel, station_id, ts, value AS bad_value, if(value < low, 'low', 'high') AS side
FROM {unpivot_columns(READINGS, CHANNELS)} JOIN (VALUES {_RANGES}) ranges(channel, low, high) USING (channel)
WHERE value NOT BETWEEN low AND high
"""

NULL_RUNS = _flagged_runs(
    f"(SELECT station_id, ts, channel, value IS NULL AS flag FROM {unpivot_columns(HOURLY, CHANNELS)})",
    "channel",
)

NULL_PROFILE = f"""
SELECT station_id, channel, n_rows, n_null, 100 * n_null / n_rows AS null_pct, coalesce(n_runs, 0) AS n_runs,
    coalesce(longest_run, 0) AS longest_run,
    (row_number() OVER (PARTITION BY station_id ORDER BY n_null DESC, channel))::INT AS rank_no
FROM (SELECT station_id, channel, count(*) AS n_rows, count(*) - count(value) AS n_null
      FROM {unpivot_columns(HOURLY, CHANNELS)} GROUP BY ALL)
LEFT JOIN (SELECT station_id, channel, count(*) AS n_runs, max(n_rows) AS longest_run
           FROM ({NULL_RUNS}) GROUP BY ALL) USING (station_id, channel)
"""

INSTRUMENT_OUTAGES = f"""
WITH states AS (
    SELECT station_id, ts, if(channel IN ({expand_template("'@'", ANALYSER)}), 'analyser', 'sensor_array') AS instrument,
        count(value) = 0 AS flag, count(value) < count(*) AS any_null
    FROM {unpivot_columns(HOURLY, CHANNELS)} GROUP BY 1, 2, 3)
SELECT * EXCLUDE (lengths), n_all_null = n_any_null AS fails_together, coalesce(lengths, []) AS outage_lengths
FROM (SELECT station_id, instrument, count(*) AS n_rows, count(*) FILTER (flag) AS n_all_null,
             count(*) FILTER (any_null) AS n_any_null FROM states GROUP BY ALL)
LEFT JOIN (SELECT station_id, instrument, list(n_rows ORDER BY n_rows DESC) AS lengths
           FROM ({_flagged_runs("states", "instrument")}) GROUP BY ALL) USING (station_id, instrument)
"""

DESCRIBE_CHANNELS = f"""
SELECT site_id, channel, count(*) AS n_values, count(DISTINCT value) AS n_distinct, min(value) AS min_value,
    median(value) AS median_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    {skewness("value")} AS skew_value
FROM {_FINITE_CELLS} GROUP BY site_id, channel
"""

IQR_OUTLIERS = _iqr_outliers("site_id")

GATE_WITH_CALLER_RULES = f"""
WITH channels AS (
    SELECT station_id, channel, count(*) AS n_rows, count(*) - count(value) AS n_null,
        count(*) FILTER (value NOT BETWEEN low AND high) AS n_outside, count(*) FILTER (isfinite(value)) AS n_finite,
        count(DISTINCT value) FILTER (isfinite(value)) AS n_distinct
    FROM {unpivot_columns(READINGS, CHANNELS)} LEFT JOIN (VALUES {_RANGES}) ranges(channel, low, high) USING (channel)
    GROUP BY ALL),
offences AS (
    SELECT station_id, 'R05' AS rule_code, true AS hard, channel AS name, n_outside AS n FROM channels
    UNION ALL SELECT station_id, 'stuck', true, channel, if(n_finite >= 24 AND n_distinct = 1, n_finite, 0)
              FROM channels
    UNION ALL SELECT station_id, 'sparse', false, channel, if(n_null > n_rows / 2, n_null, 0)
              FROM channels WHERE channel <> 'nmhc_gt'
    UNION ALL SELECT station_id, 'off_hour', false, 'ts', count(*) FILTER (ts <> date_trunc('hour', ts))
              FROM readings GROUP BY station_id),
verdicts AS (
    SELECT station_id, rule_code, hard, max(n) = 0 AS passed, {sorted_list("name", "n > 0")} AS offending_columns,
        coalesce(list(n ORDER BY name) FILTER (n > 0), []) AS offence_counts
    FROM offences GROUP BY ALL)
SELECT *, bool_or(hard AND NOT passed) OVER (PARTITION BY station_id) AS blocked FROM verdicts
"""
