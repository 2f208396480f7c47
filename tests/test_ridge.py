"""Tests for the ridge jobs and permutation importance against brute-force NumPy implementations."""

import numpy as np
import pytest

from plumecast.operators.features import FEATURES
from plumecast.plans import retraining
from plumecast.settings import BATCHES, SEGMENTS
from tests.support import read_input, rows_of, get_segment_labels, read_output

ALPHAS = (0.1, 1.0, 10.0, 50.0)
COLUMNS = list(FEATURES)


@pytest.fixture
def rows(any_dir):
    features_pdf = read_input(any_dir, "feature_rows").sort_values(["ts", "station_id"])
    return features_pdf.assign(segment=get_segment_labels(features_pdf, SEGMENTS))


class ReferenceRidge:
    """Ridge regression solved as least squares on standardised features, augmented with one penalty row per weight."""

    def __init__(self, rows, alpha=1.0):
        x = rows[COLUMNS].to_numpy()
        y = rows["label"].to_numpy()
        self.mean = x.mean(0)
        self.std = x.std(0) * (np.ptp(x, axis=0) > 0)
        self.intercept = y.mean()
        design_matrix = np.vstack(
            [self.standardise(rows), np.sqrt(alpha) * np.eye(len(COLUMNS))]
        )
        self.weights = np.linalg.lstsq(
            design_matrix, np.concatenate([y - y.mean(), np.zeros(len(COLUMNS))])
        )[0]

    def standardise(self, rows):
        return (rows[COLUMNS].to_numpy() - self.mean) / np.where(
            self.std > 0, self.std, np.inf
        )

    def predict(self, rows):
        return self.intercept + self.standardise(rows) @ self.weights

    def mae(self, rows):
        return np.abs(np.exp(rows["label"]) - np.exp(self.predict(rows))).mean()


def psi(reference, batch):
    sorted_ref = np.sort(reference)
    positions = (len(reference) - 1) * np.arange(11) / 10
    edges = (
        np.unique(np.interp(positions, np.arange(len(sorted_ref)), sorted_ref))[1:-1]
        - 1e-9
    )
    r, b = (
        np.maximum(
            np.histogram(sample, [-np.inf, *edges, np.inf])[0] / len(sample), 1e-4
        )
        for sample in (sorted_ref, batch)
    )
    return ((b - r) * np.log(b / r)).sum()


def approx_rows(rows):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-7, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in sorted(rows)]


def test_retraining_processes_batches_in_order(spark, any_dir, rows, tmp_path):
    expected = []
    for site, site_rows in rows.dropna(subset="segment").groupby("site_id"):
        segments, holdout = dict(iter(site_rows.groupby("segment"))), "validation"
        if not {"train", "validation"} <= set(segments):
            continue
        for batch in (name for name in BATCHES if name in segments):
            train_rows = site_rows[site_rows["ts"] < SEGMENTS.starts[holdout]]
            model, reference = (
                ReferenceRidge(train_rows),
                site_rows[site_rows["ts"] <= segments[holdout]["ts"].max()],
            )
            mae = model.mae(segments[batch])
            degradation = (
                mae / model.mae(segments[holdout]) - 1
                if model.mae(segments[holdout])
                else None
            )
            max_psi = max(
                psi(reference[feature], segments[batch][feature])
                for feature in FEATURES
            )
            should_retrain = bool(
                len(segments[batch]) >= 200 and max_psi >= 0.25 and degradation > 0.25
            )
            metrics = (mae, degradation, max_psi if len(segments[batch]) > 1 else None)
            expected.append(
                (
                    site,
                    batch,
                    holdout,
                    len(train_rows),
                    len(segments[batch]),
                    *metrics,
                    should_retrain,
                )
            )
            holdout = batch if should_retrain else holdout
    result_df = retraining.retrain_flagged_sites(spark, any_dir, tmp_path)
    assert rows_of(result_df, *result_df.columns) == approx_rows(expected)
    refits = [
        (site, batch) for site, batch, *_, should_retrain in expected if should_retrain
    ]
    assert (
        refits
        and rows_of(read_output(spark, tmp_path, "candidates"), "site_id", "holdout")
        == refits
    )
