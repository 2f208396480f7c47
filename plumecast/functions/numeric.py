"""Numeric expressions for missing values, ratios and binning."""

# Values this close to a bin edge or outlier fence are treated as equal to it, to absorb floating-point error.
EDGE_TOLERANCE = 1e-9


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('inf'))"


def is_infinite(value: str) -> str:
    return f"(abs({value}) = double('inf'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def finite_log1p(value: str) -> str:
    """Return ln(1 + value), or null if the result is not finite."""
    return f"log1p({finite(value)})"


def is_out_of_bounds(value: str, bounds: tuple[float, float]) -> str:
    """Check whether a value is outside the inclusive bounds. Infinities are out of bounds; null and NaN are not."""
    low, high = bounds
    return f"(NOT isnan({value}) AND ({value} < {low}D OR {value} > {high}D))"


def relative_change(new: str, old: str) -> str:
    """Return ``new / old - 1``, or null if either is missing or ``old`` is 0."""
    return f"(try_divide({new}, {old}) - 1)"


def order_by_score_desc(score: str, name: str) -> str:
    """Order by descending score, rounded to ignore floating-point noise, and break ties by name."""
    return f"round({score}, 9) DESC NULLS LAST, {name}"


def equal_width_bin(value: str, low: str, high: str, bins: int) -> str:
    """Return the zero-based equal-width bin in ``low..high``. Bins are left-closed; the last includes ``high``."""
    position = f"({value} - {low} + {EDGE_TOLERANCE}D) * {bins} / ({high} - {low})"
    return f"CASE WHEN {value} IS NULL THEN NULL WHEN {high} = {low} THEN 0 ELSE int(least({position}, {bins - 1})) END"


def bin_by_edges(
    value: str, edges: str, max_edges: int, tolerance: float = EDGE_TOLERANCE
) -> str:
    """Return the zero-based bin given a sorted array of inner edges. A value on an edge falls in the upper bin."""
    cases = (
        f"WHEN {value} >= get({edges}, {i}) - {tolerance}D THEN {i + 1}"
        for i in reversed(range(max_edges))
    )
    return f"CASE WHEN {value} IS NULL THEN NULL {' '.join(cases)} ELSE 0 END"


def to_concentration(prediction: str) -> str:
    """Convert a log-scale prediction to micrograms per cubic metre, clipping negative values to zero."""
    return f"if({prediction} < 0, 0D, expm1({prediction}))"
