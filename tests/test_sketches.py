"""Tests that the approximate jobs match brute-force results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from plumecast.operators import sketches
from plumecast.plans import drift, service
from plumecast.settings import CHANNELS, PERIODS
from tests.support import read_input, get_segment_labels


def finite_cells(data_dir):
    readings = read_input(data_dir, "readings")
    melted = readings.assign(period=get_segment_labels(readings, PERIODS)).melt(
        ["site_id", "period"], CHANNELS, "channel"
    )
    return melted[np.isfinite(melted["value"])]


def sorted_values(pdf, keys, column="value"):
    return {key: np.sort(group[column].to_numpy()) for key, group in pdf.groupby(keys)}


def assert_near_rank(estimate, values, quantile, tolerance):
    min_rank = np.searchsorted(values, estimate, "left") + 1
    max_rank = np.searchsorted(values, estimate, "right")
    rank_tolerance = tolerance * len(values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def comparable_pairs(values):
    valid_keys = {key for key, sample in values.items() if len(sample) >= 2}
    return {
        (batch, channel)
        for batch, channel in valid_keys
        if batch != "reference" and ("reference", channel) in valid_keys
    }


def test_merged_hot_key_sketches_stay_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 3)
    n = 300_000
    df = spark.range(0, n + 1, 1, 12).selectExpr(
        f"id DIV {n} AS k", "double(id) AS x", "double(NULL) AS y"
    )
    hot, singleton = (
        sketches.approx_profile(df, ["k"], ["x", "y"]).orderBy("k").collect()
    )
    assert [hot["q1"], hot["median_value"], hot["q3"]] == pytest.approx(
        [n / 4, n / 2, 3 * n / 4], abs=0.001 * n
    )
    assert (hot["n_values"], hot["n_distinct"]) == (n, pytest.approx(n, rel=0.05))
    assert (
        singleton["n_values"],
        singleton["n_distinct"],
        singleton["median_value"],
    ) == (1, 1, n)


def test_psi_is_exact_given_approximate_bin_edges(spark, any_dir):
    values = sorted_values(finite_cells(any_dir), ["period", "channel"])
    rows = drift.approx_drift_psi(spark, any_dir).collect()
    assert {(row["batch"], row["channel"]) for row in rows} == comparable_pairs(values)
    for row in rows:
        reference, batch = (
            values["reference", row["channel"]],
            values[row["batch"], row["channel"]],
        )
        assert (row["n_reference"], row["n_batch"]) == (len(reference), len(batch))
        assert (row["edges"][0], row["edges"][10]) == (reference[0], reference[-1])
        for k, edge in enumerate(row["edges"]):
            assert_near_rank(edge, reference, k / 10, 0.001)
        bins = [-np.inf, *np.unique(row["edges"])[1:-1], np.inf]
        r, b = (
            np.maximum(np.histogram(sample, bins)[0] / len(sample), 1e-4)
            for sample in (reference, batch)
        )
        assert row["psi"] == pytest.approx(((b - r) * np.log(b / r)).sum())


def test_approx_distances_stay_within_error_bounds(spark, any_dir):
    values = sorted_values(finite_cells(any_dir), ["period", "channel"])
    rows = drift.approx_drift_distances(spark, any_dir).collect()
    assert {(row["batch"], row["channel"]) for row in rows} == comparable_pairs(values)
    for row in rows:
        samples = (
            values["reference", row["channel"]],
            values[row["batch"], row["channel"]],
        )
        points = np.union1d(*samples)
        cdf_diff = np.abs(
            np.subtract(
                *(
                    np.searchsorted(sample, points, "right") / len(sample)
                    for sample in samples
                )
            )
        )
        assert (row["n_reference"], row["n_batch"], row["value_range"]) == (
            *map(len, samples),
            np.ptp(points),
        )
        assert row["ks"] == pytest.approx(cdf_diff.max(), abs=0.002)
        assert row["wasserstein"] == pytest.approx(
            cdf_diff[:-1] @ np.diff(points), abs=0.002 * row["value_range"]
        )


def test_approx_latency_rollup_stays_within_error_bounds(spark, any_dir):
    calls = read_input(any_dir, "request_log")
    starts = {
        days: calls["ts"].dt.to_period(unit).dt.start_time.dt.date
        for days, unit in ((1, "D"), (7, "W"))
    }
    windows = [calls.assign(days=days, start=start) for days, start in starts.items()]
    groups = dict(iter(pd.concat(windows).groupby(["endpoint", "days", "start"])))
    rows = service.approx_latency_rollup(spark, any_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row["endpoint"], row["window_days"], row["window_start"]]
        latencies = np.sort(group["latency_ms"])
        assert (row["n_calls"], row["n_errors"]) == (
            len(group),
            (group["status_code"] >= 500).sum(),
        )
        assert (row["mean_ms"], row["max_ms"]) == pytest.approx(
            (latencies.mean(), latencies[-1])
        )
        assert_near_rank(row["p50_ms"], latencies, 0.5, 0.01)
        assert_near_rank(row["p95_ms"], latencies, 0.95, 0.01)
