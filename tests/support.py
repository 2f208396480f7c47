"""Test helpers for comparing Spark results with DuckDB, reading job outputs and injecting write failures."""

import importlib
import importlib.util
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from fnmatch import fnmatch
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.clock import Calendar
from plumecast.sources.store import Table

FREE_TEXT_COLUMNS = {"detail", "reason"}


class Stopped(Exception):
    """Raised to simulate a Spark application crash."""


_writes_until_failure: dict[str, int] = {}


def with_failure_injection(write: Callable) -> Callable:
    """Wrap a table write method so that :func:`stop_before_write` can make it fail."""

    def write_or_fail(table: Table, *args: object) -> DataFrame:
        for pattern in list(_writes_until_failure):
            if fnmatch(table.path, pattern):
                _writes_until_failure[pattern] -= 1
                if _writes_until_failure[pattern] < 0:
                    raise Stopped
        return write(table, *args)

    return write_or_fail


@contextmanager
def stop_before_write(folder: Path, table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to the named table in ``folder``, then raise :class:`Stopped` on further writes."""
    pattern = f"{folder}*/{table_name}"
    _writes_until_failure[pattern] = after
    try:
        yield
    finally:
        del _writes_until_failure[pattern]


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run`` concurrently for a module's selected test cases, since query planning dominates on small data."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item for item in module_items if request.fixturename in item.fixturenames]
    with ThreadPoolExecutor(5) as pool:
        yield {item.name: pool.submit(run, **item.callspec.params) for item in cases}
        pool.shutdown(cancel_futures=True)


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    assert_same_tables(actual, connection.sql(sql).to_arrow_table())


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(result_df.toArrow(), connection, sql)


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Floats are compared with a rounding tolerance. Free-text columns absent from ``expected`` are ignored.
    """
    names = [
        n
        for n in actual.column_names
        if n in expected.column_names or n not in FREE_TEXT_COLUMNS
    ]
    assert (
        names == expected.column_names
    ), f"columns {names} are not {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in names:
        if pa.types.is_floating(actual[name].type):
            actual_col, expected_col = (
                table[name].cast(pa.float64()) for table in (actual, expected)
            )
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-7,
                atol=1e-9,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ],
                bool,
            )
        if not matches.all():
            index, report_cols = int(np.argmin(matches)), list(
                dict.fromkeys([*names[:3], name])
            )
            actual_row, expected_row = (
                table.select(report_cols).slice(index, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first {actual_row} instead of {expected_row}"
            )


def read_input(data_dir: str | Path, name: str) -> pd.DataFrame:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pandas()


def get_segment_labels(pdf: pd.DataFrame, calendar: Calendar) -> np.ndarray:
    """Return the calendar segment name for each row, or None for rows before the first segment."""
    starts = np.array(list(calendar.starts.values()), "datetime64[us]")
    return np.array([None, *calendar.names])[
        np.searchsorted(starts, pdf["ts"], "right")
    ]


def read_output(
    spark: SparkSession, folder: Path, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from a job's output folder."""
    return Table(spark, str(folder / name), file_format).read()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
