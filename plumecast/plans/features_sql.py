"""DuckDB SQL equivalents of the queries in :mod:`plumecast.plans.features`."""

from plumecast.operators.features import FEATURES, FeatureSpec
from plumecast.plans.common_sql import (
    FEATURE_LIST,
    HAS_FEATURES,
    HOURLY,
    READINGS,
    expand_template,
    interpolate_grid,
    hours_between,
    unpivot_columns,
    densify_hourly,
    deduplicate_hourly,
    pearson,
    segment_of,
    with_features,
)
from plumecast.streaming.ingestion_sql import FIRST_ARRIVALS

_VALUES = (*FEATURES, "label")


def _feature_table(hourly_source: str) -> str:
    return f"""
    SELECT station_id, ts, {segment_of("ts")} AS segment, {FEATURE_LIST}, label
    FROM {with_features(interpolate_grid(hourly_source))} WHERE {HAS_FEATURES} AND label IS NOT NULL"""


BUILD_FEATURE_TABLE = _feature_table(HOURLY)

REFRESH_FEATURES_INCREMENTALLY = f"""
SELECT station_id, ts,
    CASE WHEN o.label IS NULL THEN 'insert' WHEN n.label IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    {expand_template("n.@", _VALUES)}
FROM ({_feature_table(deduplicate_hourly(f"(SELECT * FROM {READINGS} WHERE received_at < '2005-02-01')"))}) o
FULL JOIN ({BUILD_FEATURE_TABLE}) n USING (station_id, ts)
WHERE o.label IS NULL OR n.label IS NULL OR {expand_template("abs(n.@ - o.@) > 1e-9", _VALUES, " OR ")}
"""

LONGER_HORIZON_FEATURES = f"""
SELECT station_id, ts, {expand_template("@", FeatureSpec(horizon=48).names)}, label
FROM {with_features(densify_hourly(HOURLY), horizon=48)} WHERE reading_id IS NOT NULL
"""

LAG_ALIGNMENT_AUDIT = f"""
WITH hours AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS i FROM {HOURLY}),
partners AS (
    SELECT h.station_id, shift_by, abs({hours_between("h.ts", "p.ts")} - shift_by) AS error, c.ts AS by_clock
    FROM (SELECT *, unnest([-144, -24, -1, 24]) AS shift_by FROM hours) h
    LEFT JOIN hours p ON p.station_id = h.station_id AND p.i = h.i + shift_by
    LEFT JOIN hours c ON c.station_id = h.station_id AND c.ts = h.ts + to_hours(shift_by))
SELECT station_id, shift_by, count(error) AS n_by_position, count(by_clock) AS n_by_clock,
    count(*) FILTER (error > 0) AS n_misaligned, coalesce(max(error), 0) AS max_error_hours
FROM partners GROUP BY ALL
"""

TEMPORAL_SPLIT = f"""
SELECT site_id, coalesce({segment_of("ts")}, 'unassigned') AS segment, count(*) AS n_rows,
    count(DISTINCT station_id) AS n_stations, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER ({segment_of("ts")} IS DISTINCT FROM {segment_of("ts + INTERVAL 24 HOUR")}) AS n_crossing
FROM feature_rows GROUP BY 1, 2
"""

EXPANDING_FOLDS = f"""
WITH train AS (SELECT station_id, ts, row_number() OVER (ORDER BY ts, station_id) - 1 AS seq
               FROM feature_rows WHERE {segment_of("ts")} = 'train'),
folds AS (SELECT i::INT AS test_fold, n - (5 - i) * (n // 5) AS n_fold_train, n // 5 AS n_test
          FROM (SELECT count(*) AS n FROM train), range(1, 5) t(i))
SELECT train.*, test_fold, n_fold_train
FROM train LEFT JOIN folds ON seq >= n_fold_train AND seq < n_fold_train + n_test
"""

LEAKAGE_AUDIT = f"""
SELECT station_id, feature, count(*) AS n_rows, {pearson("value", "label")} AS correlation,
    (abs(correlation) >= 0.999) IS TRUE AS leaks
FROM {unpivot_columns("feature_rows", FEATURES, "feature")} GROUP BY station_id, feature
"""

TRAINING_SERVING_SKEW = f"""
WITH firsts AS {FIRST_ARRIVALS},
too_late AS (
    SELECT a.station_id, a.ts, list(back) AS backs
    FROM (SELECT *, unnest(range(1, 25) || [144]) AS back FROM firsts) a
    JOIN firsts b ON b.station_id = a.station_id AND b.ts = a.ts - to_hours(back)
    WHERE (b.received_at, b.reading_id) > (a.received_at, a.reading_id) GROUP BY ALL),
live AS (
    SELECT station_id, ts, feature, value AS live_value
    FROM {unpivot_columns(with_features(densify_hourly("(SELECT * FROM firsts)")), FEATURES, "feature")}
    LEFT JOIN too_late USING (station_id, ts)
    WHERE reading_id IS NOT NULL AND list_has_any(backs, CASE feature WHEN 'lag25' THEN [1] WHEN 'mean3h' THEN [1, 2]
        WHEN 'mean24h' THEN range(24) WHEN 'lag48' THEN [24] WHEN 'trend' THEN [24] WHEN 'lag168' THEN [144] END)
        IS NOT TRUE),
compared AS (
    SELECT station_id, feature, abs(value - live_value) AS gap
    FROM {unpivot_columns(f"({BUILD_FEATURE_TABLE})", FEATURES, "feature")} LEFT JOIN live USING (station_id, ts, feature))
SELECT station_id, feature, count(*) AS n_rows, count(*) - count(gap) AS n_unavailable,
    count(*) FILTER (gap > 1e-9) AS n_different, avg(gap) FILTER (gap > 1e-9) AS mean_difference,
    max(gap) FILTER (gap > 1e-9) AS max_difference
FROM compared GROUP BY ALL
"""
