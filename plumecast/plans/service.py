"""Health metrics for the forecast service, computed from its logs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from plumecast.operators.traffic import call_totals, instance_metrics, latency_rollup
from plumecast.sources.service_log import split_calls
from plumecast.sources.store import Workspace
from plumecast.sources.tables import read_table

log = logging.getLogger(__name__)


def service_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report latency, throughput, error rate and availability for each service instance.

    The report is written to ``instances``. Calls, errors and latency per instance and endpoint go to ``endpoints``.
    """
    calls = read_table(spark, data_dir, "request_log")
    tables = {
        "instances": instance_metrics(calls),
        "endpoints": call_totals(calls, ["instance_id", "endpoint"]),
    }
    return Workspace.open(spark, output_dir, "service").replace(**tables)["instances"]


def approx_latency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, errors and approximate latency percentiles per endpoint, by day and by week."""
    return latency_rollup(read_table(spark, data_dir, "request_log"))


def parse_service_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``calls`` from the text log, which persists across restarts. Unmatched lines go to ``other_lines``."""
    calls, other_lines = split_calls(read_table(spark, data_dir, "service_log"))
    outputs = Workspace.open(spark, output_dir, "service-log").replace(
        calls=calls, other_lines=other_lines
    )
    log.info("Set aside %d lines that are not calls", outputs["other_lines"].count())
    return outputs["calls"]
