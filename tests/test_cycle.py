import numpy as np
import pandas as pd
import pytest
from plumecast.plans import features_sql, ingestion_sql, scoring_sql
from plumecast.plans.common_sql import PREDICTION, PRODUCTION_MODEL
from plumecast.plans.cycle import run_production_cycle
from tests.network import HOUR
from tests.support import connect_duckdb, rows_of
from tests.test_ridge import COLUMNS

UNBLOCKED_FILES = f"""SELECT file_id FROM ({ingestion_sql.GATE_PRODUCTION_BATCHES})
    GROUP BY file_id HAVING bool_and(if(rule_code = 'R02', measured >= 24, passed OR NOT hard))"""


def psi(reference, batch):
    deciles = np.quantile(reference, np.arange(11) / 10)
    edges = [
        -np.inf,
        *deciles[np.diff(deciles, prepend=-np.inf) > 1e-9][1:-1] - 1e-9,
        np.inf,
    ]
    r, b = (
        np.maximum(np.histogram(sample, edges)[0] / len(sample), 1e-4)
        for sample in (reference, batch)
    )
    return ((b - r) * np.log(b / r)).sum()


def test_production_cycle_matches_steps_run_sequentially(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:

        def replace_view(name, sql):
            connection.execute(f"CREATE TABLE new_{name} AS {sql}")
            connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM new_{name}")

        def fetch(sql):
            return connection.sql(sql).to_arrow_table().to_pandas()

        files = fetch(
            f"SELECT station_id, file_id NOT IN ({UNBLOCKED_FILES}) AS blocked FROM raw_files"
        )
        replace_view(
            "raw_files", f"FROM raw_files WHERE file_id IN ({UNBLOCKED_FILES})"
        )
        replace_view(
            "readings",
            f"SELECT 0 AS reading_id, * FROM ({ingestion_sql.MERGE_DELIVERIES})",
        )
        forecasts = fetch(scoring_sql.LATEST_STATION_FORECAST).set_index("station_id")
        scored = fetch(f"""SELECT *, abs(exp(label) - exp({PREDICTION})) AS error
            FROM ({features_sql.BUILD_FEATURE_TABLE}), {PRODUCTION_MODEL}""")

    result = run_production_cycle(spark, sample_dir).toPandas().set_index("station_id")
    common_cols = ["n_hours", "base_ts", "status", "forecast"]
    pd.testing.assert_frame_equal(
        result[common_cols].sort_index(),
        forecasts[common_cols].sort_index(),
        check_dtype=False,
    )
    for station, row in result.iterrows():
        history = scored[scored["station_id"] == station]
        blocked = files.loc[files["station_id"] == station, "blocked"]
        days_ago = (row["base_ts"] - history["ts"]) / (24 * HOUR)
        batch, reference, validation = (
            history[days_ago < 14],
            history[days_ago >= 14],
            history[(days_ago >= 14) & (days_ago < 28)],
        )
        has_enough_rows = min(len(batch), len(reference)) >= 2
        max_psi = (
            max(psi(reference[name], batch[name]) for name in COLUMNS)
            if has_enough_rows
            else np.nan
        )
        degradation = batch["error"].mean() / validation["error"].mean() - 1
        metrics = list(
            row[["n_files", "n_blocked", "n_batch", "mae", "degradation", "max_psi"]]
        )
        expected = [
            len(blocked),
            blocked.sum(),
            len(batch),
            batch["error"].mean(),
            degradation,
            max_psi,
        ]
        assert metrics == pytest.approx(expected, nan_ok=True)
        decisions = [["TODO_BIEN", "REVISAR_DATOS"], ["VIGILAR", "REENTRENAR"]]
        decision = decisions[int(max_psi >= 0.25)][int(degradation > 0.25)]
        assert row["decision"] == (decision if len(batch) >= 200 else "VIGILAR")
