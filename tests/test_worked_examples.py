"""Small test cases with hand-calculated expected results."""

from datetime import date
from math import inf, log, nan, sqrt

import pytest
from pytest import approx

from plumecast.catalog import JOBS
from plumecast.operators.features import FEATURES
from tests.network import (
    NULL_CHANNELS,
    hours,
    model_versions,
    make_request_body,
    write_tables,
)

# Persistence baseline: predicts the latest available value (lag24).
PERSISTENCE_MODELS = [
    model_versions()[0]
    | {f"w_{name}": 0.0 for name in FEATURES}
    | {"intercept": 0.0, "w_lag24": 1.0}
]


@pytest.fixture
def run(spark, tmp_path):
    def run_and_collect_sorted(job_name, where="true", **tables):
        result_df = JOBS[job_name](spark, write_tables(tmp_path, **tables)).filter(
            where
        )
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_and_collect_sorted


def make_readings(start="2005-01-03", **channels):
    """Build consecutive hourly readings for station 1 with the given channel values and all other channels null."""
    values = list(zip(*channels.values()))
    return [
        row | dict(zip(channels, row_values))
        for row, row_values in zip(
            hours(1, start, len(values), **NULL_CHANNELS), values
        )
    ]


def test_batch_request_is_backtested_against_its_later_readings(run):
    rows = hours(1, "2005-01-03", 170, c6h6_gt=5.0)
    rows[168]["c6h6_gt"], rows[169]["c6h6_gt"] = 8.0, 4.0
    request = {
        "request_id": 1,
        "endpoint": "/predict/batch",
        "body": make_request_body(rows),
    }
    actual = run(
        "backtest_batch_requests",
        score_requests=[request],
        model_versions=PERSISTENCE_MODELS,
    )
    assert actual == [approx((1, 26, 2, 2, sqrt(5), 1))]
