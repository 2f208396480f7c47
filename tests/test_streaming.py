"""Streaming jobs match their batch results regardless of micro-batch boundaries or mid-batch interruptions."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumecast.catalog import JOBS
from tests.support import assert_matches_sql, get_reference_sql, read_output

# Batch boundaries fall inside outages, between readings and their corrections, and between forecasts and their labels.
BATCH_CUTOFFS = np.array(
    ["2004-10-20 07:00", "2005-01-30 12:00", "2005-02-11 20:00", "2005-02-13 12:00"],
    "datetime64[us]",
)
ARRIVAL_COLUMNS = {"readings": "received_at", "forecast_log": "issued_at"}


def write_stream_batches(source_dir, target_dir, table_names, batch_ids):
    """Split each table into five batches and write the selected ones so the stream reads them in the given order."""
    for name in table_names:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in ARRIVAL_COLUMNS:
            row_batch_ids = np.searchsorted(
                BATCH_CUTOFFS, table[ARRIVAL_COLUMNS[name]].to_numpy()
            )
        else:
            row_batch_ids = np.arange(len(table)) * 5 // len(table)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        for batch_id in batch_ids:
            path = table_dir / f"{batch_id}.parquet"
            n_written = len(list(table_dir.iterdir()))
            pq.write_table(table.filter(row_batch_ids == batch_id), path)
            os.utime(path, (1e9 + n_written,) * 2)


def test_labels_are_buffered_for_late_forecasts_then_evicted_from_state(
    spark, network_dir, tmp_path
):
    job = JOBS["stream_late_labels"]
    output_dir = tmp_path / "out"
    write_stream_batches(network_dir, tmp_path, ["readings"], range(5))
    write_stream_batches(network_dir, tmp_path, ["forecast_log"], [])
    assert job(spark, str(tmp_path), output_dir).isEmpty()
    n_buffered = read_output(spark, output_dir, "state").count()

    write_stream_batches(network_dir, tmp_path, ["forecast_log"], range(5))
    assert_matches_sql(
        job(spark, str(tmp_path), output_dir), network_dir, get_reference_sql(job)
    )
    assert 0 < read_output(spark, output_dir, "state").count() < n_buffered / 4
