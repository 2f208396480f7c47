import math

import pytest
from plumecast.operators.features import FeatureSpec, LeakageError
from tests.network import at
from tests.support import rows_of


@pytest.mark.parametrize("lag", [0, 1, 12, 23])
def test_lag_shorter_than_horizon_raises_leakage_error(lag):
    with pytest.raises(LeakageError):
        FeatureSpec(lags=(lag, 48))


@pytest.mark.parametrize(
    ("horizon", "lags", "history"),
    [
        (24, (24, 25, 48, 168), 145),
        (48, (48, 49, 72, 168), 121),
        (200, (200, 201, 224, 336), 137),
    ],
)
def test_lags_and_history_are_derived_from_horizon(horizon, lags, history):
    assert (FeatureSpec(horizon).target_lags, FeatureSpec(horizon).history_hours) == (
        lags,
        history,
    )
