"""The common interface for fitted models, and its linear implementation."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol, Self

from pyspark.sql import DataFrame

from plumecast.functions.sql import with_columns, double
from plumecast.operators.features import NEXT_DAY, FeatureSpec
from plumecast.sources.files import Location
from plumecast.sources.store import Workspace


class Forecaster(Protocol):
    """A fitted model that predicts the log-scale label."""

    @property
    def features(self) -> Sequence[str]:
        """The names of the input feature columns."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Rows must have no missing features."""

    def save(self, folder: Workspace) -> None:
        """Save the model to an unused folder."""

    @classmethod
    def load(cls, folder: Workspace, features: Sequence[str]) -> Self:
        """Load a model written by ``save``."""


@dataclass(frozen=True)
class LinearForecaster:
    """A linear model with an intercept and one weight per unscaled feature, evaluated as a plain SQL expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def persistence(cls, spec: FeatureSpec = NEXT_DAY) -> Self:
        """Return the persistence baseline, which predicts the latest observed value."""
        return cls(0.0, {f"lag{spec.horizon}": 1.0})

    @classmethod
    def from_version(cls, version: Mapping[str, Any]) -> Self:
        """Build a model from a row of the ``model_versions`` table."""
        weights = {
            name.removeprefix("w_"): value
            for name, value in version.items()
            if name.startswith("w_")
        }
        return cls(version["intercept"], weights)

    @property
    def features(self) -> Sequence[str]:
        return tuple(self.weights)

    def expression(self) -> str:
        return " + ".join(
            [
                double(self.intercept),
                *(f"{name} * {double(w)}" for name, w in self.weights.items()),
            ]
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, prediction=self.expression())

    def save(self, folder: Workspace) -> None:
        content = json.dumps(
            {"intercept": self.intercept, "weights": dict(self.weights)}, indent=2
        )
        Location(folder.spark, folder.root).create_text("linear.json", content)

    @classmethod
    def load(cls, folder: Workspace, features: Sequence[str]) -> Self:
        params = json.loads(
            Location(folder.spark, folder.root).read_text("linear.json")
        )
        return cls(
            params["intercept"],
            {feature: params["weights"][feature] for feature in features},
        )
