"""Feature definitions shared by training, batch scoring and streaming."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumecast.functions.clock import cyclical_encoding, plus_hours
from plumecast.functions.numeric import finite, finite_log1p, nan_to_null
from plumecast.functions.sql import all_of, with_columns, names_where
from plumecast.operators.gaps import interpolate
from plumecast.operators.hourly import densify, map_channels, with_ts
from plumecast.operators.series import HOURLY, SeriesSpec, apply_in_blocks
from plumecast.settings import TARGET

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Input channels read as of forecast time, keyed by feature prefix. Sensor responses are log-transformed.
SENSOR_INPUTS = {"s1": "pt08_s1", "s2": "pt08_s2", "s5": "pt08_s5"}
WEATHER_INPUTS = {"temp": "temp_c", "rh": "rh", "ah": "ah"}
INPUT_CHANNELS = (TARGET, *SENSOR_INPUTS.values(), *WEATHER_INPUTS.values())


class LeakageError(ValueError):
    """Raised when a feature would use a value that is not yet available at forecast time."""


@dataclass(frozen=True)
class FeatureSpec:
    """Feature configuration for a forecast ``horizon`` hours ahead.

    Lags are relative to the target hour, so none may be shorter than the horizon. The defaults are the latest
    observed hour, one hour and one day before that, and the target's hour of week in the latest available week.
    """

    horizon: int = 24
    lags: tuple[int, ...] | None = None
    windows: tuple[int, ...] = (3, 24)

    def __post_init__(self) -> None:
        if any(hours < 1 for hours in (self.horizon, *self.windows)):
            raise ValueError("The horizon and all windows must be at least one hour")
        if leaking_lags := [lag for lag in self.target_lags if lag < self.horizon]:
            raise LeakageError(
                f"Lags {leaking_lags} are shorter than the horizon of {self.horizon} hours"
            )

    @property
    def target_lags(self) -> tuple[int, ...]:
        if self.lags is not None:
            return tuple(self.lags)
        weekly_lag = math.ceil(self.horizon / HOURS_PER_WEEK) * HOURS_PER_WEEK
        return tuple(
            sorted(
                {
                    self.horizon,
                    self.horizon + 1,
                    self.horizon + HOURS_PER_DAY,
                    weekly_lag,
                }
            )
        )

    @property
    def look_backs(self) -> list[int]:
        """Sorted offsets that the features read, in hours before the current row."""
        lag_offsets = (lag - self.horizon for lag in self.target_lags)
        return sorted(
            {*lag_offsets, HOURS_PER_DAY, *range(max(self.windows, default=1))}
        )

    @property
    def history_hours(self) -> int:
        """Hours of history needed for a complete feature row, including the current hour."""
        return self.look_backs[-1] + 1

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.expressions(HOURLY))

    def expressions(self, series: SeriesSpec) -> dict[str, str]:
        """Return each feature's SQL expression over ``ts``, the input channels and the log target ``y``."""
        target_ts = plus_hours("ts", self.horizon)
        hour_sin, hour_cos = cyclical_encoding(f"hour({target_ts})", HOURS_PER_DAY)
        day_sin, day_cos = cyclical_encoding(f"weekday({target_ts})", 7)
        return {
            **{
                f"lag{lag}": series.shifted("y", self.horizon - lag)
                for lag in self.target_lags
            },
            **{
                f"mean{window}h": _strict_window_mean(series, window)
                for window in self.windows
            },
            "trend": f"y - {series.shifted('y', -HOURS_PER_DAY)}",
            **{
                f"{prefix}_lag{self.horizon}": finite_log1p(channel)
                for prefix, channel in SENSOR_INPUTS.items()
            },
            **{
                f"{prefix}_lag{self.horizon}": finite(channel)
                for prefix, channel in WEATHER_INPUTS.items()
            },
            "hour_sin": hour_sin,
            "hour_cos": hour_cos,
            "day_sin": day_sin,
            "day_cos": day_cos,
            "is_weekend": f"double(weekday({target_ts}) >= 5)",
        }

    def known_on_arrival(self, series: SeriesSpec) -> dict[str, str]:
        """Return a predicate per lookback feature that checks its inputs had arrived by the row's own ``arrival``."""
        latest_arrivals = {
            **{
                f"lag{lag}": series.shifted("arrival", self.horizon - lag)
                for lag in self.target_lags
            },
            **{
                f"mean{hours}h": f"max(arrival) {series.over(f'ROWS {hours - 1} PRECEDING')}"
                for hours in self.windows
            },
            "trend": series.shifted("arrival", -HOURS_PER_DAY),
        }
        return {
            name: f"{arrival} <= arrival" for name, arrival in latest_arrivals.items()
        }

    def is_complete(self) -> str:
        """Return a SQL predicate that is true when all features are non-null."""
        return all_of(f"{name} IS NOT NULL" for name in self.names)

    def missing(self) -> str:
        """Return a SQL expression for the sorted names of a row's null features."""
        return names_where({name: f"{name} IS NULL" for name in sorted(self.names)})


def _strict_window_mean(series: SeriesSpec, window_size: int) -> str:
    """Return a rolling mean expression that is null unless the window is complete.

    A window sum skips nulls but propagates NaN, so missing values are replaced with NaN before summing.
    """
    rolling_sum = f"sum(coalesce(y, double('nan'))) {series.over(f'ROWS {window_size - 1} PRECEDING')}"
    return f"if(row_number() {series.over()} >= {window_size}, {nan_to_null(rolling_sum)} / {window_size}, NULL)"


NEXT_DAY = FeatureSpec()
FEATURES = NEXT_DAY.names


def add_features(
    rows: DataFrame, series: SeriesSpec, spec: FeatureSpec = NEXT_DAY
) -> DataFrame:
    """Add the features and ``label``. Rows must be one hour apart and contain ``ts`` and the input channels."""
    with_log_target = with_columns(rows, y=finite_log1p(TARGET))
    return with_columns(
        with_log_target,
        **spec.expressions(series),
        label=series.shifted("y", spec.horizon),
    ).drop("y")


def build_hourly_features(
    hourly: DataFrame,
    spec: FeatureSpec = NEXT_DAY,
    max_gap: int = 0,
    series: SeriesSpec = HOURLY,
    also: Callable[[SeriesSpec], Mapping[str, str]] | None = None,
    keep_block: bool = False,
) -> DataFrame:
    """Build features and the label on a dense hourly grid, so a missing hour nulls a feature instead of shifting it.

    Gaps of up to ``max_gap`` hours are interpolated first, and a missing hour whose target is filled gets a row.
    ``also`` supplies extra window columns to compute on the same grid. Only one shuffle is needed, by series
    and ``block``; set ``keep_block`` to retain that column.
    """
    lookback, lookahead = get_dependency_window(spec, max_gap)

    def build_block_features(block: DataFrame, block_series: SeriesSpec) -> DataFrame:
        grid = densify(block, block_series, max(lookback, lookahead))
        if max_gap:
            grid = interpolate(grid, block_series, INPUT_CHANNELS, max_gap)
        if also:
            grid = with_columns(grid, **also(block_series))
        return add_features(with_ts(grid), block_series, spec).filter(
            f"NOT is_added OR {TARGET} IS NOT NULL"
        )

    return apply_in_blocks(
        map_channels(hourly, finite),
        series,
        lookback,
        lookahead,
        build_block_features,
        keep_block,
    )


def get_dependency_window(spec: FeatureSpec, max_gap: int) -> tuple[int, int]:
    """Return the lookback and lookahead, in hours, that a row's features and label can depend on."""
    return spec.history_hours - 1 + max_gap, spec.horizon + max_gap
