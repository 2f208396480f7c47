"""DuckDB SQL equivalents of the queries in :mod:`plumecast.plans.exploration`."""

from plumecast.plans.common_sql import (
    HOURLY,
    expand_template,
    interpolate_cells,
    finite,
    equal_width_bins,
    log1p,
    unpivot_columns,
    densify_hourly,
    pearson,
    rank_by,
    segment_of,
    skewness,
    with_features,
)
from plumecast.plans.exploration import CANDIDATE_FEATURES
from plumecast.settings import CHANNELS, SEGMENTS

_TARGETS = (
    "(SELECT site_id, ts, c6h6_gt AS value FROM readings WHERE isfinite(c6h6_gt))"
)
_RAW_AND_LOG_TARGETS = f"""(SELECT site_id, 'raw' AS value_scale, value FROM {_TARGETS}
    UNION ALL SELECT site_id, 'log', {log1p("value")} FROM {_TARGETS} WHERE value > -1)"""

DAILY_MEANS = f"""
SELECT station_id, ts::DATE AS on_date, count({finite("c6h6_gt")}) AS n_values, avg({finite("c6h6_gt")}) AS mean_value
FROM {densify_hourly(HOURLY)} GROUP BY 1, 2
"""

HOUR_OF_DAY_PROFILE = f"""
SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY round(mean_value, 9) DESC, hour_of_day) = 1 AS is_peak,
    row_number() OVER rising = 1 AS is_trough, mean_value / nullif(first(mean_value) OVER rising, 0) AS ratio_to_trough
FROM (SELECT site_id, hour(ts)::INT AS hour_of_day, count(*) AS n_values, avg(value) AS mean_value
      FROM {_TARGETS} GROUP BY 1, 2)
WINDOW rising AS (PARTITION BY site_id ORDER BY round(mean_value, 9), hour_of_day)
"""

WEEKDAY_PROFILE = f"""
SELECT *, 100 * (avg(mean_value) FILTER (is_weekend) OVER site
                 / nullif(avg(mean_value) FILTER (NOT is_weekend) OVER site, 0) - 1) AS weekend_change_pct
FROM (SELECT site_id, (isodow(ts) - 1)::INT AS day_of_week, count(*) AS n_values, avg(value) AS mean_value,
             isodow(ts) >= 6 AS is_weekend FROM {_TARGETS} GROUP BY 1, 2, 5)
WINDOW site AS (PARTITION BY site_id)
"""

SEGMENT_MEAN_SHIFT = f"""
SELECT site_id, channel, {expand_template("avg(x) FILTER (segment = '@') AS mean_@", SEGMENTS.names)},
    avg(x) FILTER (segment IN ('train', 'validation')) AS mean_reference,
    100 * (mean_batch3 / nullif(mean_reference, 0) - 1) AS change_pct
FROM (SELECT site_id, channel, {finite("value")} AS x, {segment_of("ts")} AS segment FROM {unpivot_columns("readings", CHANNELS)})
GROUP BY site_id, channel
"""

TARGET_CORRELATION = f"""
SELECT *, (abs(correlation) > 0.95) IS TRUE AS leak_suspect,
    {rank_by("abs(correlation)", "channel", "site_id")} AS rank_no
FROM (SELECT site_id, channel, count(*) FILTER (isfinite(value) AND isfinite(c6h6_gt)) AS n_pairs,
             {pearson("value", "c6h6_gt")} AS correlation
      FROM {unpivot_columns("readings", CHANNELS)} WHERE channel <> 'c6h6_gt' GROUP BY site_id, channel)
"""

TARGET_HISTOGRAM = f"""
SELECT site_id, value_scale, bin_no, lower_edge, upper_edge, count(value) AS n_values
FROM {equal_width_bins(_RAW_AND_LOG_TARGETS, "site_id, value_scale", 60)} GROUP BY ALL
"""

TARGET_SKEWNESS = f"""
SELECT site_id, value_scale, count(*) AS n_values, min(value) AS min_value, median(value) AS median_value,
    max(value) AS max_value, {skewness("value")} AS skew_value
FROM {_RAW_AND_LOG_TARGETS} GROUP BY site_id, value_scale
"""

AUTOCORRELATION = f"""
WITH known AS (SELECT * FROM (SELECT station_id, ts, {log1p("c6h6_gt")} AS x FROM {HOURLY}) WHERE x IS NOT NULL),
cells AS (SELECT station_id, ts, 'x' AS channel, x AS value FROM {densify_hourly("(SELECT * FROM known)")}),
bridged AS (SELECT station_id, ts, filled AS x FROM {interpolate_cells("cells", longest_run="'inf'::DOUBLE")}),
totals AS (SELECT station_id, count(*) AS n_hours, avg(x) AS m, if(min(x) < max(x), var_pop(x) * count(*), NULL) AS ss
           FROM bridged GROUP BY station_id),
shifted AS (SELECT station_id, x, k::INT AS lag_hours, ts + to_hours(k) AS ts FROM bridged, range(181) t(k))
SELECT station_id, lag_hours, n_hours, sum((a.x - m) * (b.x - m)) / ss AS acf, lag_hours >= 24 AS usable
FROM shifted a JOIN bridged b USING (station_id, ts) JOIN totals USING (station_id)
GROUP BY station_id, lag_hours, n_hours, ss
"""

PREDICTOR_RANKING = f"""
WITH hours AS (SELECT *, hour(ts) AS hour_of_day FROM {with_features(densify_hourly(HOURLY))} WHERE reading_id IS NOT NULL)
SELECT *, {rank_by("abs(correlation)", "candidate", "site_id")} AS rank_no
FROM (SELECT site_id, candidate, count(value + label) AS n_pairs, {pearson("value", "label", ">= 1e-9")} AS correlation
      FROM {unpivot_columns("hours", (*CANDIDATE_FEATURES, "hour_of_day"), "candidate")} GROUP BY site_id, candidate)
"""

EXPLORATION_REPORT = f"""
SELECT * FROM (
    SELECT site_id, count(*) AS n_values, min(value) AS min_value, median(value) AS median_value,
        max(value) AS max_value, {skewness("value")} AS skew_raw, {skewness(log1p("value"))} AS skew_log
    FROM {_TARGETS} GROUP BY site_id)
JOIN (SELECT site_id, max(hour_of_day) FILTER (is_peak) AS peak_hour,
             max(hour_of_day) FILTER (is_trough) AS trough_hour, max(ratio_to_trough) FILTER (is_peak) AS peak_ratio
      FROM ({HOUR_OF_DAY_PROFILE}) GROUP BY site_id) USING (site_id)
JOIN (SELECT site_id, max(weekend_change_pct) AS weekend_change_pct FROM ({WEEKDAY_PROFILE}) GROUP BY 1) USING (site_id)
JOIN (SELECT site_id, change_pct AS shift_pct FROM ({SEGMENT_MEAN_SHIFT}) WHERE channel = 'c6h6_gt') USING (site_id)
"""
