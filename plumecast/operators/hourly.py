"""Deduplicate readings, including corrections, to one row per series and hour.

Deduplication uses an aggregate, so duplicates are combined map-side before the shuffle. The result has at most
8,784 rows per series per year, so downstream operators can safely sort a series within one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from plumecast.functions.clock import hours_since_epoch, hour_start, plus_hours
from plumecast.functions.numeric import nan_to_null
from plumecast.functions.sql import (
    with_columns,
    aliased_columns,
    aggregate_by,
    explode_records,
)
from plumecast.operators.series import HOURLY, SeriesSpec
from plumecast.operators.skew import join_lookup
from plumecast.settings import CHANNELS, LATE_AFTER_HOURS, STATION
from plumecast.sources.files import materialize

ARRIVAL_ORDER = "struct(received_at, reading_id)"


def map_channels(
    rows: DataFrame, transform: Callable[[str], str] = nan_to_null
) -> DataFrame:
    """Apply ``transform`` to each channel column present; by default, convert NaN to null."""
    existing_cols = set(rows.columns)
    return with_columns(
        rows,
        **{
            channel: transform(channel)
            for channel in CHANNELS
            if channel in existing_cols
        },
    )


def is_on_time(event_time: str = "ts", arrival_time: str = "received_at") -> str:
    """Return a SQL predicate that is true when a row arrived within a streaming job's allowed lateness."""
    return f"{arrival_time} <= {plus_hours(event_time, LATE_AFTER_HOURS)}"


def with_hour(rows: DataFrame) -> DataFrame:
    return with_columns(rows, hour=hours_since_epoch("ts"))


def with_ts(hourly: DataFrame) -> DataFrame:
    return with_columns(hourly, ts=hour_start("hour"))


def latest_per_hour(
    readings: DataFrame, columns: Sequence[str], keys: Sequence[str] = STATION
) -> DataFrame:
    """Return the ``reading_id`` and columns of the latest reading per series and ``hour``, with NaN as null."""
    latest_exprs = {column: f"max_by({column}, reading_id)" for column in columns}
    return map_channels(
        aggregate_by(
            with_hour(readings),
            [*keys, "hour"],
            reading_id="max(reading_id)",
            **latest_exprs,
        )
    )


def first_per_hour(
    readings: DataFrame, columns: Sequence[str], keys: Sequence[str] = STATION
) -> DataFrame:
    """Return the first reading to arrive per series and ``hour``, with NaN as null."""
    reading = f"struct(reading_id, received_at, {', '.join(columns)})"
    earliest = aggregate_by(
        with_hour(readings),
        [*keys, "hour"],
        reading=f"min_by({reading}, {ARRIVAL_ORDER})",
    )
    return map_channels(earliest.select(*keys, "hour", "reading.*"))


def densify(
    rows: DataFrame, series: SeriesSpec = HOURLY, max_padding: int | None = None
) -> DataFrame:
    """Insert a null row, flagged ``is_added``, for every missing position within a series.

    ``max_padding`` caps the rows inserted per gap. This is safe when the caller's lag and lead offsets do not
    exceed it, since they could not cross a longer gap anyway.
    """
    position = series.position
    gap_size = f"coalesce({series.shifted(position, 1)} - {position} - 1, 0)"
    padding = gap_size if max_padding is None else f"least({gap_size}, {max_padding})"
    exploded = with_columns(
        with_columns(rows, padding=padding), step="explode(sequence(0L, padding))"
    )
    values = {
        name: f"if(step = 0, {name}, NULL)"
        for name in rows.columns
        if name not in (*series.keys, position)
    }
    return exploded.select(
        *series.keys,
        *aliased_columns(
            **{position: f"{position} + step"}, is_added="step > 0", **values
        ),
    )


def absent_hours(hourly: DataFrame, series: SeriesSpec = HOURLY) -> DataFrame:
    """Return every missing hour within a series, with the start and length of its gap."""
    hour = series.position
    gaps = with_columns(
        series.gather(hourly), gap_hours=f"{series.shifted(hour, 1)} - {hour} - 1"
    ).filter("gap_hours > 0")
    exploded = with_columns(gaps, step="explode(sequence(1L, gap_hours))")
    timestamp_cols = aliased_columns(
        ts=hour_start(f"{hour} + step"), gap_start=hour_start(f"{hour} + 1")
    )
    return exploded.select(*series.keys, *timestamp_cols, "gap_hours")


def summarise_continuity(
    rows: DataFrame, keys: Sequence[str], **metrics: str
) -> DataFrame:
    """Count rows, missing hours and duplicate hours separately per key, and sum each expression in ``metrics``."""
    sums = {name: f"sum({expr})" for name, expr in metrics.items()}
    return aggregate_by(
        aggregate_by(with_hour(rows), [*keys, "hour"], n_rows="count(*)", **sums),
        keys,
        n_rows="sum(n_rows)",
        absent_hours="max(hour) - min(hour) + 1 - count(*)",
        repeated_hours="sum(n_rows) - count(*)",
        **{name: f"sum({name})" for name in metrics},
    )


def find_duplicate_hours(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Return the hours with multiple rows, with counts of their reading IDs and distinct sets of channel values."""
    hour_keys = [*keys, "hour"]
    normalised = with_hour(map_channels(readings))
    duplicate_keys = materialize(
        aggregate_by(normalised, hour_keys, n_rows="count(*)").filter("n_rows > 1")
    )
    id_counts = aggregate_by(
        join_lookup(normalised, duplicate_keys, hour_keys, "semi"),
        [*hour_keys, "reading_id", *channels],
        copies="count(*)",
    )
    hour_stats = aggregate_by(
        id_counts,
        hour_keys,
        n_rows="sum(copies)",
        n_ids="count(*)",
        n_versions=f"count(DISTINCT struct({', '.join(channels)}))",
        latest_reading_id="max(reading_id)",
    )
    report = with_columns(with_ts(hour_stats), conflicting="n_versions > 1")
    return report.select(
        *keys, "ts", "n_rows", "n_ids", "n_versions", "conflicting", "latest_reading_id"
    )


def check_shift_alignment(
    hourly: DataFrame, shifts: Sequence[int], series: SeriesSpec = HOURLY
) -> DataFrame:
    """Count, per series and shift, how often the offset in rows differs from the offset in hours."""
    hour = series.position
    frame_bounds = [f"{abs(k)} {'PRECEDING' if k < 0 else 'FOLLOWING'}" for k in shifts]
    alignment = with_columns(
        series.gather(hourly),
        **{
            f"error_{i}": f"abs({series.shifted(hour, k)} - {hour} - ({k}))"
            for i, k in enumerate(shifts)
        },
        **{
            f"on_clock_{i}": f"count(*) {series.over(f'RANGE BETWEEN {bound} AND {bound}')}"
            for i, bound in enumerate(frame_bounds)
        },
    )
    records = (
        {"shift_by": str(k), "error": f"error_{i}", "on_clock": f"on_clock_{i}"}
        for i, k in enumerate(shifts)
    )
    return aggregate_by(
        explode_records(alignment, series.keys, records),
        [*series.keys, "shift_by"],
        n_by_position="count(error)",
        n_by_clock="sum(on_clock)",
        n_misaligned="count_if(error > 0)",
        max_error_hours="coalesce(max(error), 0)",
    )
