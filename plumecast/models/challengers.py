"""Two simple challenger models, implemented the same way as user-defined forecasters."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from plumecast.functions.sql import with_columns, double, aggregate_by
from plumecast.models.algorithms import Algorithm
from plumecast.models.forecaster import LinearForecaster
from plumecast.models.registry import loadable
from plumecast.operators.skew import join_lookup
from plumecast.settings import SITE
from plumecast.sources.files import Location, materialize
from plumecast.sources.store import Workspace

HOUR_OF_WEEK = "24 * weekday(ts) + hour(ts)"
SLOT = [*SITE, "hour_of_week"]


def blend(_: DataFrame, w: float) -> LinearForecaster:
    """Return a forecaster that weights the 24-hour lag by ``w`` and the 168-hour lag by ``1 - w``."""
    return LinearForecaster(0.0, {"lag24": w, "lag168": 1 - w})


@loadable
@dataclass(frozen=True)
class WeeklyProfile:
    """Predicts the mean label per site and hour of week, falling back to the global mean for unseen combinations."""

    means: DataFrame
    overall: float
    features: Sequence[str] = ()

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        means = materialize(
            aggregate_by(
                with_columns(train_df, hour_of_week=HOUR_OF_WEEK),
                SLOT,
                n="count(*)",
                mean="avg(label)",
            )
        )
        return cls(
            means.drop("n"), means.selectExpr("sum(n * mean) / sum(n)").first()[0]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        joined = join_lookup(
            with_columns(df, hour_of_week=HOUR_OF_WEEK), self.means, SLOT, "left"
        )
        return joined.selectExpr(
            *df.columns, f"coalesce(mean, {double(self.overall)}) AS prediction"
        )

    def save(self, folder: Workspace) -> None:
        folder.table("means").replace(self.means)
        Location(folder.spark, folder.root).create_text(
            "overall.json", json.dumps(self.overall)
        )

    @classmethod
    def load(cls, folder: Workspace, features: Sequence[str]) -> Self:
        global_mean = json.loads(
            Location(folder.spark, folder.root).read_text("overall.json")
        )
        return cls(folder.table("means").read(), global_mean)


CHALLENGERS = (
    Algorithm("blend", blend, [{"w": w} for w in (0.25, 0.5, 0.75)]),
    Algorithm("weekly_profile", WeeklyProfile.fit),
)
