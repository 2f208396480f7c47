"""Model registry: exported models, their numbered versions, and the aliases that identify the production version."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.clock import plus_hours
from plumecast.functions.numeric import to_concentration
from plumecast.functions.sql import array, with_columns, string, aggregate_by
from plumecast.models.deep_forest import DeepForest
from plumecast.models.ensembles import BoostedTrees, RandomForest
from plumecast.models.forecaster import Forecaster, LinearForecaster
from plumecast.operators.features import NEXT_DAY, FeatureSpec
from plumecast.operators.series import add_row_numbers
from plumecast.settings import TARGET
from plumecast.sources.files import Location
from plumecast.sources.store import MissingTableError, Workspace
from plumecast.sources.tables import read_table

CANDIDATE = "candidate"
PRODUCTION = "production"
CARD_FILE = "card.json"
REGISTRY_FOLDER = "registry"
MODEL_TYPES = {
    kind.__name__: kind
    for kind in (LinearForecaster, RandomForest, BoostedTrees, DeepForest)
}


class NoProductionModelError(LookupError):
    """Raised when a job needs the production model and none has been registered."""


def loadable[T: type](kind: T) -> T:
    """Register a forecaster class so its exports can be loaded. Model cards can only refer to registered classes."""
    MODEL_TYPES[kind.__name__] = kind
    return kind


def export_model(
    model: Forecaster,
    folder: Workspace,
    card: Mapping[str, Any],
    spec: FeatureSpec = NEXT_DAY,
) -> None:
    """Save a model to an unused folder. The JSON model card, which describes its input features, is written last."""
    model.save(folder)
    full_card = {
        **card,
        "model_type": loadable(type(model)).__name__,
        "target": TARGET,
        "log_target": True,
        "horizon_hours": spec.horizon,
        "lag_hours": spec.target_lags,
        "window_hours": spec.windows,
        "features": spec.names,
        "input_schema": dict.fromkeys(model.features, "double"),
    }
    Location(folder.spark, folder.root).create_text(
        CARD_FILE, json.dumps(full_card, indent=2, default=str)
    )


def _read_card(folder: Workspace) -> dict[str, Any]:
    return json.loads(Location(folder.spark, folder.root).read_text(CARD_FILE))


def load_model(folder: Workspace) -> Forecaster:
    card = _read_card(folder)
    return MODEL_TYPES[card["model_type"]].load(folder, tuple(card["input_schema"]))


def load_feature_spec(folder: Workspace) -> FeatureSpec:
    """Load the feature spec that an exported model was trained with."""
    card = _read_card(folder)
    return FeatureSpec(
        card["horizon_hours"], tuple(card["lag_hours"]), tuple(card["window_hours"])
    )


class Registry:
    """Model versions and aliases. Versions are numbered per combination of ``keys``, or globally if there are none."""

    def __init__(self, workspace: Workspace, keys: Sequence[str] = ()):
        self.keys = list(keys)
        self.versions = workspace.table("registered_versions")
        self.aliases = workspace.keyed_table("aliases", [*keys, "alias"])

    def register(self, best_runs: DataFrame) -> DataFrame:
        """Assign the next version numbers to unregistered runs in ``started_at`` order, and return all versions."""
        runs = with_columns(best_runs, is_new="true")
        if self.versions.exists():
            existing_runs = with_columns(
                self.versions.read().drop("version_no"), is_new="false"
            )
            runs = existing_runs.unionByName(runs.join(existing_runs, "run_id", "anti"))
        numbered = add_row_numbers(
            runs,
            self.keys,
            ["started_at", "run_id"],
            slab="struct(is_new, to_date(started_at))",
        )
        self.versions.append(
            numbered.filter("is_new").selectExpr(
                "seq + 1 AS version_no", *best_runs.columns
            )
        )
        return self.versions.read()

    def point_at_newest(self, *aliases: str, among: str = "true") -> None:
        latest_versions = aggregate_by(
            self.versions.read().filter(among), self.keys, version_no="max(version_no)"
        )
        self.aliases.upsert(
            with_columns(
                latest_versions, alias=f"explode({array(map(string, aliases))})"
            )
        )

    def with_alias(self, alias: str) -> DataFrame:
        """Return the versions that an alias points to."""
        alias_rows = self.aliases.read().filter(f"alias = {string(alias)}")
        return self.versions.read().join(alias_rows, [*self.keys, "version_no"], "semi")


@dataclass(frozen=True)
class ProductionModel:
    """The model used for scoring and monitoring."""

    version_no: int
    algorithm: str
    forecaster: Forecaster
    spec: FeatureSpec = NEXT_DAY
    registered_at: datetime | None = None

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.forecaster.features) - set(self.spec.names)):
            raise ValueError(
                f"Model version {self.version_no} needs features that cannot be built: {unknown}"
            )

    @property
    def forecast_times(self) -> dict[str, str]:
        """SQL expressions for a forecast's issue time (``base_ts``) and target time (``target_ts``)."""
        return {"base_ts": "ts", "target_ts": plus_hours("ts", self.spec.horizon)}

    def forecast(self, rows: DataFrame) -> DataFrame:
        """Replace the features with ``version_no`` and a ``forecast`` in µg/m³ (null if any feature is missing)."""
        features = self.spec.names
        zero_filled = with_columns(
            rows,
            is_complete=self.spec.is_complete(),
            **{f: f"coalesce({f}, 0D)" for f in features},
        )
        return with_columns(
            self.forecaster.predict(zero_filled),
            version_no=f"{self.version_no}L",
            forecast=f"if(is_complete, round({to_concentration('prediction')}, 2), NULL)",
        ).drop("prediction", "is_complete", *features)


def load_production_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> ProductionModel:
    """Load the production model from the training registry in ``registry_dir``, defaulting to the one in ``data_dir``.

    If no registry is given or found, fall back to the highest version in the ``model_versions`` table.
    """
    if not registry_dir and Location(spark, f"{data_dir}/{REGISTRY_FOLDER}").exists():
        registry_dir = f"{data_dir}/{REGISTRY_FOLDER}"
    try:
        if registry_dir:
            versions = Registry(Workspace(spark, str(registry_dir))).with_alias(
                PRODUCTION
            )
        else:
            versions = read_table(spark, data_dir, "model_versions")
        version = versions.orderBy("version_no", ascending=False).first()
    except MissingTableError:
        version = None
    if version is None:
        raise NoProductionModelError(
            f"No production model is registered in {registry_dir or data_dir}"
        )
    if registry_dir:
        folder = Workspace(spark, f"{registry_dir}/{version['model_folder']}")
        forecaster = load_model(folder)
        spec = load_feature_spec(folder)
    else:
        forecaster = LinearForecaster.from_version(version.asDict())
        spec = NEXT_DAY
    return ProductionModel(
        version["version_no"],
        version["algorithm"],
        forecaster,
        spec,
        version["registered_at"],
    )
