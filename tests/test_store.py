from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from plumecast.sources.files import materialize, get_checkpoint_dir
from plumecast.sources.store import MissingTableError, Workspace
from plumecast.sources.tables import read_table
from tests.support import rows_of


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


def test_replace_supersedes_earlier_writes_and_tagged_append_is_idempotent(
    spark, workspace
):
    table = workspace.table("numbers")
    table.append(spark.range(0, 2))
    table.replace(spark.range(2, 4))
    table.append(spark.range(4, 5), "once")
    assert rows_of(table.append(spark.range(9, 10), "once"), "id") == [(4,)]
    assert rows_of(table.read(), "id") == [(2,), (3,), (4,)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="halfway"):
        table.replace(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('halfway')) AS id"),
            "second",
        )
    assert rows_of(table.read(), "id") == [(0,)]
    table.replace(spark.range(5, 6), "second")
    assert rows_of(table.read(), "id") == [(5,)]


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    df = spark.range(0).selectExpr("'a' AS part", "id")
    workspace.table("empty").replace(df, partition_by=["part"])
    assert workspace.table("empty").read().dtypes == df.dtypes


def test_upsert_updates_and_deletes_are_preserved_after_compaction(spark, workspace):
    table = workspace.keyed_table("values", ["k"])
    batches = [
        "(1, 'a', false), (2, 'b', false), (9, 'z', true)",
        "(1, 'c', false), (2, '', true)",
        "(3, 'd', false)",
    ]
    for values in batches:
        table.upsert(spark.sql(f"VALUES {values} AS t(k, v, gone)"), delete_flag="gone")
    assert rows_of(table.read(), "k", "v") == [(1, "c"), (3, "d")]
    table.compact()
    assert len(table.commits()) == 1
    assert rows_of(table.read(), "k", "v") == [(1, "c"), (3, "d")]


def test_upsert_keeps_highest_version(spark, workspace):
    table = workspace.keyed_table("values", ["k"], version="v")
    for values in ("(1, 5), (2, 5)", "(1, 4), (2, 7)", "(2, 6)"):
        table.upsert(spark.sql(f"VALUES {values} AS t(k, v)"))
    assert rows_of(table.read(), "k", "v") == [(1, 5), (2, 7)]


def test_discard_superseded_only_removes_own_writes(spark, workspace, tmp_path):
    workspace.table("state").replace(spark.range(1), "foreign")
    table = workspace.table("state")
    table.replace(spark.range(1), "old")
    table.replace(spark.range(1), "new")
    table.discard_superseded()
    assert sorted(
        path.name.rpartition("-")[2] for path in (tmp_path / "state").iterdir()
    ) == ["foreign", "new"]


def test_missing_table_error_includes_table_name(spark, workspace, tmp_path):
    with pytest.raises(MissingTableError, match="absent"):
        workspace.table("absent").read()
    with pytest.raises(MissingTableError, match="readings"):
        read_table(spark, str(tmp_path), "readings")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
