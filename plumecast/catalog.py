"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plumecast.plans import (
    cleaning,
    cycle,
    drift,
    exploration,
    features,
    ingestion,
    modelling,
    monitoring,
    quality,
    retraining,
    scoring,
    service,
    stages,
    training,
)
from plumecast.streaming import forecasting as live_forecasting
from plumecast.streaming import ingestion as live_ingestion
from plumecast.streaming import monitoring as live_monitoring

MODULES = (
    stages,
    cycle,
    ingestion,
    quality,
    cleaning,
    exploration,
    features,
    modelling,
    training,
    retraining,
    scoring,
    drift,
    monitoring,
    service,
    live_ingestion,
    live_forecasting,
    live_monitoring,
)

# A job is a public function whose first parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
