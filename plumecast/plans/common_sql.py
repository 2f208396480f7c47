"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules implement each job in simple SQL, with hard-coded thresholds and no optimization for scale,
so that they can serve as an independent check of the Spark jobs.
"""

from collections.abc import Iterable

from plumecast.operators.features import FEATURES
from plumecast.settings import CHANNELS, KEPT_CHANNELS, VALID_RANGES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def log1p(value: str) -> str:
    return f"ln(1 + CASE WHEN isfinite({value}) AND {value} > -1 THEN {value} END)"


def hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 3600000000)"


def segment_of(ts: str) -> str:
    return f"""CASE WHEN {ts} >= '2005-02-01' THEN 'batch3' WHEN {ts} >= '2004-12-01' THEN 'batch2'
        WHEN {ts} >= '2004-10-01' THEN 'batch1' WHEN {ts} >= '2004-08-16' THEN 'validation'
        WHEN {ts} >= '2004-03-10' THEN 'train' END"""


def sorted_list(item: str, condition: str) -> str:
    return f"coalesce(list({item} ORDER BY {item}) FILTER ({condition}), [])"


def unpivot_columns(
    source: str, columns: Iterable[str], name_col: str = "channel"
) -> str:
    return f"""(SELECT *, unnest([{expand_template("'@'", columns)}]) AS {name_col}, unnest([{expand_template("@", columns)}]) AS value
        FROM {source})"""


def deduplicate_hourly(source: str, order_by: str = "reading_id DESC") -> str:
    return f"""(SELECT * FROM (SELECT * REPLACE (date_trunc('hour', ts) AS ts) FROM {source})
        QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY {order_by}) = 1)"""


def densify_hourly(hourly: str) -> str:
    return f"""(WITH present AS {hourly}
        SELECT * FROM (SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
                       FROM present GROUP BY station_id)
        LEFT JOIN present USING (station_id, ts))"""


def interpolate_cells(unpivoted: str, longest_run: str = "3") -> str:
    """Add ``filled`` to long-format rows: ``value``, linearly interpolated over gaps of up to ``longest_run`` nulls."""
    return f"""(
        WITH marked AS (
            SELECT station_id, ts, channel, value,
                CASE WHEN value IS NOT NULL THEN struct_pack(i := row_number() OVER w, t := ts, v := value) END AS known
            FROM {unpivoted} WINDOW w AS (PARTITION BY station_id, channel ORDER BY ts)),
        bracketed AS (
            SELECT *, max(known) OVER (PARTITION BY station_id, channel ORDER BY ts) AS a,
                min(known) OVER (PARTITION BY station_id, channel ORDER BY ts DESC) AS b FROM marked)
        SELECT station_id, ts, channel, value,
            coalesce(value, CASE WHEN b.i - a.i - 1 <= {longest_run} AND isfinite(a.v) AND isfinite(b.v)
                THEN a.v + (b.v - a.v) * (epoch(ts - a.t) / epoch(b.t - a.t)) END) AS filled
        FROM bracketed)"""


def interpolate_grid(hourly: str) -> str:
    unpivoted = f"(SELECT station_id, ts, channel, {finite('value')} AS value FROM {unpivot_columns(densify_hourly(hourly), KEPT_CHANNELS)})"
    return f"""(SELECT station_id, ts, {expand_template("max(filled) FILTER (channel = '@') AS @", KEPT_CHANNELS)},
            count(filled) - count(value) AS n_filled,
            bool_or(channel = 'c6h6_gt' AND value IS NULL AND filled IS NOT NULL) AS imputed
        FROM {interpolate_cells(unpivoted)} GROUP BY station_id, ts)"""


def with_features(
    source: str,
    partition_by: str = "station_id",
    order_by: str = "ts",
    horizon: int = 24,
) -> str:
    """Add feature and label columns. Consecutive rows in each series must be one time step apart."""
    target_ts = f"ts + INTERVAL {horizon} HOUR"
    return f"""(SELECT *, y AS lag{horizon}, lag(y, 1) OVER w AS lag{horizon + 1},
            lag(y, 24) OVER w AS lag{horizon + 24}, lag(y, {168 - horizon}) OVER w AS lag168,
            CASE WHEN count(y) OVER (w ROWS 2 PRECEDING) = 3 THEN avg(y) OVER (w ROWS 2 PRECEDING) END AS mean3h,
            CASE WHEN count(y) OVER (w ROWS 23 PRECEDING) = 24 THEN avg(y) OVER (w ROWS 23 PRECEDING) END AS mean24h,
            y - lag(y, 24) OVER w AS trend,
            {expand_template(f"{log1p('pt08_@')} AS @_lag{horizon}", ["s1", "s2", "s5"])},
            {finite("temp_c")} AS temp_lag{horizon}, {expand_template(f"{finite('@')} AS @_lag{horizon}", ["rh", "ah"])},
            sin(2 * pi() * hour({target_ts}) / 24) AS hour_sin, cos(2 * pi() * hour({target_ts}) / 24) AS hour_cos,
            sin(2 * pi() * (isodow({target_ts}) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow({target_ts}) - 1) / 7) AS day_cos,
            (isodow({target_ts}) >= 6)::DOUBLE AS is_weekend, lead(y, {horizon}) OVER w AS label
        FROM (SELECT *, {log1p("c6h6_gt")} AS y FROM {source})
        WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by}))"""


def pearson(x: str, y: str, range_check: str = "> 0") -> str:
    finite_filter = f"FILTER (isfinite({x}) AND isfinite({y}))"
    return f"""CASE WHEN max({x}) {finite_filter} - min({x}) {finite_filter} {range_check} AND max({y}) {finite_filter} - min({y}) {finite_filter} {range_check}
        THEN corr({finite(x)}, {finite(y)}) END"""


def rank_by(score: str, tiebreaker: str, partition_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, 9) DESC NULLS LAST, {tiebreaker}))::INT"


def skewness(value: str) -> str:
    return f"CASE WHEN count({value}) < 3 THEN NULL WHEN min({value}) = max({value}) THEN 0 ELSE skewness({value}) END"


def equal_width_bins(source: str, keys: str, n_bins: int) -> str:
    """Assign each row to an equal-width bin within its group. Each empty bin appears once, with null values."""
    return f"""(
        WITH sample AS {source},
        ranges AS (SELECT {keys}, min(value) - 0.5 * (min(value) = max(value))::INT AS low,
                          max(value) + 0.5 * (min(value) = max(value))::INT AS high FROM sample GROUP BY ALL),
        bins AS (SELECT {keys}, i::INT AS bin_no, low + (high - low) * i / {n_bins} AS lower_edge,
                        low + (high - low) * (i + 1) / {n_bins} AS upper_edge FROM ranges, range({n_bins}) t(i)),
        placed AS (SELECT sample.*, b.bin_no FROM sample
                   ASOF JOIN (SELECT {keys}, bin_no, lower_edge - 1e-9 AS value FROM bins) b USING ({keys}, value))
        SELECT * FROM bins LEFT JOIN placed USING ({keys}, bin_no))"""


def count_out_of_range(channels: Iterable[str]) -> str:
    ranges = ((name, *VALID_RANGES[name]) for name in channels)
    return " + ".join(
        f"(({name} NOT BETWEEN {low} AND {high}) IS TRUE)::INT"
        for name, low, high in ranges
    )


READINGS = f"(SELECT * REPLACE ({expand_template('CASE WHEN NOT isnan(@) THEN @ END AS @', CHANNELS)}) FROM readings)"
HOURLY = deduplicate_hourly(READINGS)

OUT_OF_RANGE_COUNT = count_out_of_range(VALID_RANGES)
PERIOD = f"CASE WHEN ts >= '2004-03-10' AND ts < '2004-10-01' THEN 'reference' ELSE {segment_of('ts')} END"

FEATURE_LIST = expand_template("@", FEATURES)
HAS_FEATURES = expand_template("@ IS NOT NULL", FEATURES, " AND ")
PRODUCTION_MODEL = "(SELECT * FROM model_versions ORDER BY version_no DESC LIMIT 1)"
PREDICTION = f"(intercept + {expand_template('@ * w_@', FEATURES, ' + ')})"
FORECAST = f"round(greatest(0, exp({PREDICTION}) - 1), 2)"
