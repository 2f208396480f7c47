"""Tests that storage and processing overhead stay bounded in long-running streams."""

import json
import os

import pyarrow.parquet as pq
from plumecast.sources import store
from plumecast.sources.store import MAX_UNFOLDED_WRITES, Workspace
from tests.support import rows_of


def test_compaction_preserves_rows_without_rewriting_base_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_UNFOLDED_WRITES", 3)
    table = Workspace(spark, str(tmp_path)).keyed_table(
        "table", ["id"], version="version"
    )
    table.upsert(spark.range(50_000).selectExpr("id", "5L AS version"))
    base_commit = table.commits()[0]
    for key, version, deleted in [
        (0, 9, False),
        (1, 6, True),
        (0, 7, False),
        (2, 4, False),
        (3, 6, True),
        (3, 8, False),
    ]:
        change_df = spark.range(key, key + 1).selectExpr(
            "id", f"{version}L AS version", f"{deleted} AS gone"
        )
        table.upsert(change_df, delete_flag="gone")
        table.fold()
        table.discard_superseded()
    assert (
        table.commits()[0] == base_commit
        and len(list((tmp_path / "table").iterdir())) <= 3
    )
    assert rows_of(table.read().filter("id < 5"), "id", "version") == [
        (0, 9),
        (2, 5),
        (3, 8),
        (4, 5),
    ]
