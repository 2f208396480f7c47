import json
import math
from plumecast.plans import service
from tests.support import read_input, read_output

DECISIONS = [
    (1000, 1.5, 0.6, "REENTRENAR"),
    (1000, 3.2, -0.03, "VIGILAR"),
    (1000, 0.05, 0.8, "REVISAR_DATOS"),
    (1000, 0.03, 0.02, "TODO_BIEN"),
    (199, 9.9, 5.0, "VIGILAR"),
    (200, 0.25, 0.2501, "REENTRENAR"),
    (200, 0.25, 0.25, "VIGILAR"),
    (200, None, None, "TODO_BIEN"),
    (200, math.nan, math.nan, "TODO_BIEN"),
]


def test_service_job_outputs_reconcile_with_input_row_counts(
    spark, network_dir, tmp_path
):
    calls_df = service.parse_service_log(spark, network_dir, tmp_path)
    assert calls_df.count() + read_output(
        spark, tmp_path, "other_lines"
    ).count() == len(read_input(network_dir, "service_log"))
    service.service_metrics(spark, network_dir, tmp_path)
    n_calls = (
        read_output(spark, tmp_path, "endpoints").selectExpr("sum(n_calls)").first()[0]
    )
    assert n_calls == len(read_input(network_dir, "request_log"))
