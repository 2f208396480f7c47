import numpy as np
import pandas as pd
import pytest
from plumecast.operators import distributions, drift
from plumecast.plans import drift as drift_jobs
from tests.support import rows_of

SHIFTS = (0, 1, 3, 8, 40)


@pytest.fixture(scope="module")
def measures(spark):
    """Compute drift metrics for a normal sample against shifted copies and an independent sample, plus edge cases."""
    rng = np.random.default_rng(1)
    normal = rng.normal(10, 2, 3000)
    flags = np.arange(3000) % 4 == 0
    pairs = {
        **{f"shift_{shift}": (normal, normal + shift) for shift in SHIFTS},
        "fresh": (normal, rng.normal(10, 2, 3000)),
        "constant": (normal * 0 + 7, normal * 0 + 7),
        "flag": (flags * 1.0, ~flags * 1.0),
    }
    pdf = pd.DataFrame(
        {name: np.concatenate(samples) for name, samples in pairs.items()}
    )
    df = spark.createDataFrame(pdf.assign(is_new=np.arange(6000) >= 3000))
    sample_filters = {"old": "NOT is_new", "new": "is_new"}
    counts = distributions.count_values(
        df, [], {name: name for name in pairs}, sample_filters
    )
    return {
        row["variable"]: row for row in drift.compute_drift_metrics(counts).collect()
    }


def test_identical_and_constant_samples_have_no_drift(measures):
    for name in ("shift_0", "constant"):
        assert [
            measures[name][metric]
            for metric in ("psi", "ks", "wasserstein", "js", "p_value")
        ] == [0, 0, 0, 0, 1]


def test_independent_sample_from_same_distribution_is_not_flagged(measures):
    assert (measures["fresh"]["status"], measures["fresh"]["significant"]) == (
        "OK",
        False,
    )


@pytest.mark.parametrize("figure", ["psi", "ks", "wasserstein", "js"])
def test_drift_metrics_increase_with_shift(measures, figure):
    values = [measures[f"shift_{shift}"][figure] for shift in SHIFTS]
    assert values == sorted(set(values))


def test_shifted_samples_have_expected_distances(measures):
    assert [
        measures[f"shift_{shift}"]["wasserstein"] for shift in SHIFTS
    ] == pytest.approx(SHIFTS)
    largest_shift = measures["shift_40"]
    assert (
        largest_shift["ks"],
        largest_shift["js"],
        largest_shift["p_value"],
    ) == pytest.approx((1, 1, 0))
    assert (largest_shift["status"], largest_shift["rank_no"]) == ("ALERT", 1)


def test_psi_is_flagged_as_degenerate_for_binary_variable(measures):
    assert (
        measures["flag"]["psi"],
        measures["flag"]["degenerate"],
        measures["flag"]["ks"],
    ) == (0, True, 0.5)


def test_drift_by_year_handles_special_column_names(spark):
    df = spark.range(40).selectExpr(
        "make_date(2000 + int(id / 20), 1, 1) AS `on.day`",
        "double(id % 20) AS `PT08.S1(CO)`",
        "float(id) AS reference",
    )
    result_df = drift_jobs.drift_by_year(df, "on.day", 2001)
    assert rows_of(result_df, "variable", "status") == [
        ("PT08.S1(CO)", "OK"),
        ("reference", "ALERT"),
    ]
