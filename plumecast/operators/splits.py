"""Chronological splits. Rows are never split at random, so a model is never evaluated on data preceding its training set."""

from pyspark.sql import DataFrame

from plumecast.functions.clock import Calendar, hours_since_epoch, plus_hours
from plumecast.functions.sql import with_columns
from plumecast.operators.features import NEXT_DAY
from plumecast.operators.series import add_row_numbers
from plumecast.settings import SEGMENTS

N_FOLDS = 4


def assign_segments(
    rows: DataFrame,
    since: str = "train",
    time_col: str = "ts",
    segments: Calendar = SEGMENTS,
) -> DataFrame:
    """Keep rows from the start of the ``since`` segment onward and add a ``segment`` name column."""
    return with_columns(
        rows.filter(segments.since(since, time_col)), segment=segments.name_of(time_col)
    )


def split_by_date(
    rows: DataFrame, horizon: int = NEXT_DAY.horizon, segments: Calendar = SEGMENTS
) -> DataFrame:
    """Assign each row a ``segment`` ('unassigned' before the first) and flag it as ``crossing`` if its label
    timestamp falls in a later segment."""
    row_segment = segments.name_of("ts")
    label_segment = segments.name_of(plus_hours("ts", horizon))
    return with_columns(
        rows,
        segment=f"coalesce({row_segment}, 'unassigned')",
        crossing=f"NOT ({row_segment} <=> {label_segment})",
    )


def assign_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Number rows by time and station (``seq``) and assign equal-sized test folds for expanding-window validation.

    Fold ``test_fold`` trains on the ``n_fold_train`` rows preceding it; both are null for rows in no test fold.
    Rows are numbered within each hour, so only the hourly counts need to be in a single partition.
    """
    numbered = add_row_numbers(train, [], ["ts", "station_id"], hours_since_epoch("ts"))
    fold_size = f"(rows_total DIV {n_folds + 1})"
    folds_from_end = f"(rows_total - 1 - seq) DIV nullif({fold_size}, 0)"
    with_folds = with_columns(
        numbered,
        test_fold=f"if({folds_from_end} < {n_folds}, int({n_folds} - {folds_from_end}), NULL)",
    )
    return with_columns(
        with_folds,
        n_fold_train=f"rows_total - ({n_folds + 1} - test_fold) * {fold_size}",
    ).drop("rows_total")
