"""Profile runs of missing values and interpolate short gaps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from plumecast.functions.clock import epoch_micros
from plumecast.functions.numeric import finite
from plumecast.functions.sql import (
    all_of,
    any_of,
    array,
    bitmask,
    with_columns,
    aliased_columns,
    over,
    aggregate_by,
)
from plumecast.operators.hourly import latest_per_hour, map_channels
from plumecast.operators.series import (
    HOURLY,
    UP_TO_HERE,
    SeriesSpec,
    apply_in_blocks,
    add_row_numbers,
)
from plumecast.operators.variables import decode_variable_names
from plumecast.settings import MAX_GAP_HOURS, STATION

# Series with more rows than this are split into blocks before row-based interpolation.
MAX_WINDOW_ROWS = 100_000


def interpolate(
    rows: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    max_gap: int,
    time: str = "",
) -> DataFrame:
    """Fill every run of at most ``max_gap`` null rows between two finite values, and flag ``<column>_filled``.

    Interpolation is linear in ``time``, or in row position by default. Longer runs and leading or trailing runs stay
    entirely null. All columns are packed into one array to minimise the number of window expressions.
    """
    steps = range(1, max_gap + 1)
    offsets = {
        f"{direction}_{k}": sign * k
        for direction, sign in (("before", -1), ("after", 1))
        for k in steps
    }
    shifts = {name: series.shifted("cells", k) for name, k in offsets.items()}
    if time:
        shifts |= {
            f"time_{name}": series.shifted(time, k) for name, k in offsets.items()
        }

    def build_interpolation_expr(lag: int, lead: int) -> str:
        start, end = (
            (f"time_before_{lag}", f"time_after_{lead}")
            if time
            else (f"-{lag}", f"{lead}")
        )
        fraction = f"({time or 0} - {start}) / ({end} - {start})"
        return f"before_{lag}[i] + (after_{lead}[i] - before_{lag}[i]) * ({fraction})"

    # A null endpoint yields null, so the first non-null candidate uses the nearest known value on each side.
    candidates = [
        build_interpolation_expr(lag, length + 1 - lag)
        for length in steps
        for lag in range(1, length + 1)
    ]
    estimate = finite(f"coalesce({', '.join([*candidates, 'NULL'])})")
    shifted = with_columns(with_columns(rows, cells=array(columns)), **shifts)
    filled = with_columns(
        with_columns(
            shifted,
            estimates=f"transform(cells, (cell, i) -> if(cell IS NULL, {estimate}, NULL))",
        ),
        **{
            column: f"coalesce({column}, get(estimates, {i}))"
            for i, column in enumerate(columns)
        },
        **{
            f"{column}_filled": f"get(estimates, {i}) IS NOT NULL"
            for i, column in enumerate(columns)
        },
    )
    return filled.drop("cells", "estimates", *shifts)


def interpolate_rows(
    rows: DataFrame,
    columns: Sequence[str],
    longest_series: int,
    max_gap: int = MAX_GAP_HOURS,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Interpolate rows with distinct but possibly irregular ``ts``. Gaps are measured in rows; no rows are added."""

    def fill_gaps(block: DataFrame, series: SeriesSpec) -> DataFrame:
        return interpolate(block, series, columns, max_gap, time="micros")

    with_micros = with_columns(rows, micros=epoch_micros("ts"))
    row_series = SeriesSpec(tuple(keys), "seq")
    if longest_series <= MAX_WINDOW_ROWS:
        filled = fill_gaps(
            add_row_numbers(with_micros, keys, ["ts"], slab=None), row_series
        )
    else:
        filled = apply_in_blocks(
            add_row_numbers(with_micros, keys, ["ts"], slab="to_date(ts)"),
            row_series,
            max_gap,
            max_gap,
            fill_gaps,
        )
    return filled.drop("micros", "seq", "rows_total")


def run_length_encode(
    readings: DataFrame, flags: Mapping[str, str], series: SeriesSpec = HOURLY
) -> DataFrame:
    """Run-length encode named conditions over each hour's latest reading.

    Returns one row per ``variable`` and run of consecutive rows with the same ``flag``. All conditions are shuffled
    as one bitmask, and only rows that end a run are exploded per condition.
    """
    position, window = series.position, series.over()
    hourly_masks = latest_per_hour(
        with_columns(map_channels(readings), mask=bitmask(flags.values())),
        ["mask"],
        series.keys,
    )
    run_ends = with_columns(
        series.gather(hourly_masks),
        row_no=f"bigint(row_number() {window})",
        series_start=f"first({position}) {series.over(UP_TO_HERE)}",
        next_start=f"lead({position}) {window}",
        ending=f"coalesce(mask ^ lead(mask) {window}, -1)",
    )
    run_ends = with_columns(
        run_ends.filter("ending != 0"),
        variable=f"explode(sequence(0, {len(flags) - 1}))",
    )
    run_window = over([*series.keys, "variable"], position)
    encoded = run_ends.filter("getbit(ending, variable) = 1").select(
        *series.keys,
        "variable",
        *aliased_columns(
            flag="getbit(mask, variable) = 1",
            first_position=f"coalesce(lag(next_start) {run_window}, series_start)",
            last_position=position,
            n_rows=f"row_no - coalesce(lag(row_no) {run_window}, 0)",
            at_edge=f"lag(row_no) {run_window} IS NULL OR next_start IS NULL",
        ),
    )
    return decode_variable_names(encoded, flags)


def get_null_runs(
    readings: DataFrame, columns: Sequence[str], series: SeriesSpec = HOURLY
) -> DataFrame:
    """Return each column's runs, with ``flag`` true for null runs and false for non-null runs."""
    return run_length_encode(
        readings, {column: f"{column} IS NULL" for column in columns}, series
    )


def profile_nulls(column_runs: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Compute null counts and null-run statistics per series and column, ranked by null count."""
    null_stats = aggregate_by(
        column_runs,
        [*keys, "variable"],
        n_rows="sum(n_rows)",
        n_null="sum(if(flag, n_rows, 0))",
        null_pct="100 * sum(if(flag, n_rows, 0)) / sum(n_rows)",
        n_runs="count_if(flag)",
        longest_run="max(if(flag, n_rows, 0))",
    )
    return with_columns(
        null_stats, rank_no=f"row_number() {over(keys, 'n_null DESC, variable')}"
    )


def summarise_outages(
    readings: DataFrame,
    instruments: Mapping[str, Sequence[str]],
    series: SeriesSpec = HOURLY,
) -> DataFrame:
    """Count the rows where all or any channels are null, and list outage lengths, per series and instrument."""
    flags = {
        f"{scope}:{instrument}": combine(f"{channel} IS NULL" for channel in channels)
        for instrument, channels in instruments.items()
        for scope, combine in (("all", all_of), ("any", any_of))
    }
    runs = with_columns(
        run_length_encode(readings, flags, series),
        instrument="substr(variable, 5)",
        whole="variable LIKE 'all:%'",
    )
    all_null_count = "sum(if(whole AND flag, n_rows, 0))"
    any_null_count = "sum(if(NOT whole AND flag, n_rows, 0))"
    return aggregate_by(
        runs,
        [*series.keys, "instrument"],
        n_rows="sum(if(whole, n_rows, 0))",
        n_all_null=all_null_count,
        n_any_null=any_null_count,
        fails_together=f"{all_null_count} = {any_null_count}",
        outage_lengths="sort_array(collect_list(if(whole AND flag, n_rows, NULL)), false)",
    )
