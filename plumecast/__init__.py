"""Data quality, forecasting and drift monitoring for hourly sensor series, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few numpy helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
