"""Sensor network constants and default thresholds for all jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from plumecast.functions.clock import Calendar, TrailingCalendar

# Maps each channel's column name to its label in logger files and JSON, in the order loggers write them.
CHANNEL_LABELS = {
    "co_gt": "CO(GT)",
    "pt08_s1": "PT08.S1(CO)",
    "nmhc_gt": "NMHC(GT)",
    "c6h6_gt": "C6H6(GT)",
    "pt08_s2": "PT08.S2(NMHC)",
    "nox_gt": "NOx(GT)",
    "pt08_s3": "PT08.S3(NOx)",
    "no2_gt": "NO2(GT)",
    "pt08_s4": "PT08.S4(NO2)",
    "pt08_s5": "PT08.S5(O3)",
    "temp_c": "T",
    "rh": "RH",
    "ah": "AH",
}
CHANNELS = tuple(CHANNEL_LABELS)

# Forecast target: benzene concentration in micrograms per cubic metre.
TARGET = "c6h6_gt"

# This channel is about 90% missing, so it is dropped during cleaning and never included in requests.
SPARSE_CHANNEL = "nmhc_gt"
KEPT_CHANNELS = tuple(channel for channel in CHANNELS if channel != SPARSE_CHANNEL)

ANALYSER = ("co_gt", "nmhc_gt", "nox_gt", "no2_gt")
SENSOR_ARRAY = tuple(channel for channel in CHANNELS if channel not in ANALYSER)
INSTRUMENTS = {"analyser": ANALYSER, "sensor_array": SENSOR_ARRAY}

# Physically valid ranges (inclusive). Out-of-range values are sensor or unit errors, not outliers.
VALID_RANGES = {
    "temp_c": (-20.0, 55.0),
    "rh": (0.0, 100.0),
    "ah": (0.0, 3.0),
    "co_gt": (0.0, 100.0),
    "c6h6_gt": (0.0, 100.0),
    "nox_gt": (0.0, 2000.0),
    "no2_gt": (0.0, 1000.0),
}

# Sentinel value that loggers write for a missing measurement.
MISSING_CODE = -200

# Maximum gap length to interpolate. Longer gaps are treated as outages and left unfilled.
MAX_GAP_HOURS = 3

# Allowed lateness for streaming jobs. Readings with a longer delay are treated as late data.
LATE_AFTER_HOURS = 48

SEED = 42

STATION = ("station_id",)
SITE = ("site_id",)
ROW_KEY = ("station_id", "ts")

# Default site ID for stations that appear only in logger files, which have no site information.
UNASSIGNED_SITE = 0

# Start date of each model lifecycle segment. Each batch's drift is measured against train and validation combined.
SEGMENTS = Calendar(
    {
        "train": "2004-03-10",
        "validation": "2004-08-16",
        "batch1": "2004-10-01",
        "batch2": "2004-12-01",
        "batch3": "2005-02-01",
    }
)
BATCHES = SEGMENTS.batches
PERIODS = SEGMENTS.periods


@dataclass(frozen=True)
class TrailingSegments:
    """Consecutive train, validation and batch segments that end at a station's latest hour."""

    batch_days: int = 14
    validation_days: int = 14
    train_days: int = 365_000

    def calendar(self, latest_hour: str) -> TrailingCalendar:
        batch_offset = 1 - 24 * self.batch_days
        validation_offset = batch_offset - 24 * self.validation_days
        start_offsets = {
            "train": validation_offset - 24 * self.train_days,
            "validation": validation_offset,
            "recent": batch_offset,
        }
        return TrailingCalendar(start_offsets, latest_hour)


TRAILING_SEGMENTS = TrailingSegments()


@dataclass(frozen=True)
class GateLimits:
    """Thresholds for the data quality checks."""

    min_rows: int = 8000
    max_target_null_share: float = 0.10
    max_duplicate_share: float = 0.01
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=VALID_RANGES.copy)


HISTORY_LIMITS = GateLimits()
DELIVERY_LIMITS = GateLimits(min_rows=500)


@dataclass(frozen=True)
class DriftLimits:
    """Drift detection settings, with warning and alert thresholds. Bin edges within ``edge_gap`` are merged."""

    bins: int = 10
    psi_warning: float = 0.10
    psi_alert: float = 0.25
    significance: float = 0.05
    edge_gap: float = 0.0


DRIFT_LIMITS = DriftLimits()


@dataclass(frozen=True)
class RetrainPolicy:
    """Retraining thresholds for row count, input drift and forecast degradation. All three must be met."""

    min_rows: int = 200
    min_psi: float = DRIFT_LIMITS.psi_alert
    max_degradation: float = 0.25


RETRAIN_POLICY = RetrainPolicy()


@dataclass(frozen=True)
class ApprovalCriteria:
    """Thresholds that a model must meet on the validation set to be eligible for production."""

    min_gain: float = 0.10
    max_worsening: float = 0.60
    max_mae: float = 5.0


APPROVAL_CRITERIA = ApprovalCriteria()
