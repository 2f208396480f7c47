import math

import pytest

from plumecast.operators import gaps, series
from plumecast.settings import KEPT_CHANNELS, GateLimits
from plumecast.sources.tables import read_table
from tests.network import hours, assign_reading_ids, overwrite, write_tables
from tests.support import assert_same_tables, rows_of

LOW_MIN_ROWS_LIMITS = GateLimits(min_rows=10)


def create_readings_df(spark, data_dir, rows):
    return read_table(
        spark, write_tables(data_dir, readings=assign_reading_ids(rows)), "readings"
    )


def test_blockwise_interpolation_matches_full_series_interpolation(
    spark, tmp_path, monkeypatch
):
    null_indices = [i for i in range(150) if i * i % 11 < 5]
    readings_df = create_readings_df(
        spark,
        tmp_path,
        overwrite(hours(1, "2004-05-01", 150), null_indices[::2], rh=None),
    )
    expected = gaps.interpolate_rows(
        readings_df, KEPT_CHANNELS, longest_series=150
    ).toArrow()
    monkeypatch.setattr(series, "BLOCK_SIZE", 7)
    assert_same_tables(
        gaps.interpolate_rows(
            readings_df, KEPT_CHANNELS, longest_series=10**9
        ).toArrow(),
        expected,
    )
    assert any(expected["rh_filled"].to_pylist())
