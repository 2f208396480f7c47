"""Task count scales with data volume while task size stays bounded. Limits are lowered to test this on small tables."""

import re
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from plumecast import session
from plumecast.catalog import JOBS
from plumecast.operators import distributions, hourly, sketches, skew
from plumecast.sources.tables import read_table
from tests.support import Stopped, assert_matches_sql, get_reference_sql


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_TASK", 16 << 10)
    monkeypatch.setattr(skew, "GATHERED_ROWS_PER_TASK", 600)


@pytest.fixture
def first_width(spark, network_dir, small_tasks, monkeypatch):
    """Run a job up to its first repartition by the given keys or by partition ID, and return the partition count."""
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_repartition = dataframe_cls.repartition

    def record_and_abort(df, num_partitions, *columns):
        partition_counts.append(
            num_partitions
            if isinstance(num_partitions, int)
            else session.get_shuffle_partitions(df.sparkSession)
        )
        raise Stopped

    def run_until_repartition(job_name, *keys):
        def repartition(df, num_partitions, *columns):
            column_names = tuple(
                column.strip("`")
                for column in (num_partitions, *columns)
                if isinstance(column, str)
            )
            return (record_and_abort if column_names == keys else original_repartition)(
                df, num_partitions, *columns
            )

        monkeypatch.setattr(dataframe_cls, "repartition", repartition)
        monkeypatch.setattr(dataframe_cls, "repartitionById", record_and_abort)
        with suppress(Stopped, StreamingQueryException):
            JOBS[job_name](spark, network_dir)
        return min(partition_counts)

    return run_until_repartition


def test_large_table_uses_small_splits_unless_explicitly_configured(
    spark, network_dir, monkeypatch
):
    isolated_spark, (split_size_key, coalesce_size_key) = (
        spark.newSession(),
        session.TASK_BYTES_SETTINGS,
    )
    isolated_spark.conf.set(coalesce_size_key, "1g")
    read_table(isolated_spark, network_dir, "readings")
    assert isolated_spark.conf.get(split_size_key, None) is None
    monkeypatch.setattr(session, "MAX_TASK_BYTES", 100)
    read_table(isolated_spark, network_dir, "readings")
    assert (
        isolated_spark.conf.get(split_size_key),
        isolated_spark.conf.get(coalesce_size_key),
    ) == ("100", "1g")


@pytest.mark.parametrize("n_rows", [12_000, 48_000])
def test_partition_size_stays_bounded_as_table_grows(spark, small_tasks, n_rows):
    df = spark.range(0, n_rows, numPartitions=n_rows // 2000).selectExpr(
        "if(id % 8 = 0, -1, id DIV 20) AS key"
    )
    partition_ids_df = (
        skew.KeySkewStats.of(df, ["key"])
        .gather(df)
        .selectExpr("spark_partition_id() AS task")
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == n_rows
        and max(partition_sizes) < 3 * skew.GATHERED_ROWS_PER_TASK
    )


def test_hot_keys_are_detected_when_they_outnumber_partitions(spark, small_tasks):
    weights_df = spark.range(100).selectExpr("id AS key", "if(id < 30, 5000, 1) AS n")
    assert len(skew.KeySkewStats.of(weights_df, ["key"], "n").hot) == 30


@pytest.mark.parametrize(
    "name",
    [
        "stream_scoring",
        "score_station_hours",
    ],
)
def test_feature_block_partitions_scale_with_input_size(spark, first_width, name):
    assert first_width(name, "station_id", "block") > session.get_shuffle_partitions(
        spark
    )


@pytest.mark.parametrize(
    "name",
    [
        "drift_jensen_shannon",
        "drift_ks",
        "drift_psi",
        "drift_wasserstein",
    ],
)
def test_site_partitions_scale_with_input_size(spark, first_width, name):
    assert first_width(name, "site_id") > session.get_shuffle_partitions(spark)


@pytest.mark.parametrize(
    "name",
    [
        "drift_jensen_shannon",
    ],
)
def test_results_are_unchanged_with_more_partitions(
    spark, network_dir, small_tasks, name
):
    assert_matches_sql(
        JOBS[name](spark, network_dir), network_dir, get_reference_sql(JOBS[name])
    )


def test_hot_key_is_sketched_without_repartitioning_its_rows(spark, capsys):
    df = spark.range(3000).selectExpr("if(id % 2 = 0, 0, id % 50) AS key", "id AS x")
    profile_df = sketches.approx_profile(df, ["key"], ["x"])
    profile_df.explain()
    assert "shufflepartitionidpassthrough" not in capsys.readouterr().out.lower()
    assert dict(profile_df.select("key", "n_values").collect()) == dict(
        df.groupBy("key").count().collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        "stream_scoring",
        "score_station_hours",
    ],
)
def test_hourly_aggregation_partitions_scale_with_input_size(
    spark, network_dir, monkeypatch, capsys, job
):
    def explain_and_abort(hourly_df):
        hourly_df.explain()
        raise Stopped

    isolated_spark = spark.newSession()
    for config_key in session.TASK_BYTES_SETTINGS:
        isolated_spark.conf.set(config_key, "64m")
    monkeypatch.setattr(session, "MAX_TASK_BYTES", 100)
    monkeypatch.setattr(session, "BYTES_PER_TASK", 16 << 10)
    monkeypatch.setattr(hourly, "map_channels", explain_and_abort)
    with pytest.raises((Stopped, StreamingQueryException)):
        JOBS[job](isolated_spark, network_dir)
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(station_id#\w+, hour#\w+, (\d+)\)",
        capsys.readouterr().out,
    )
    assert (
        int(num_partitions)
        >= session.estimate_partitions(
            read_table(isolated_spark, network_dir, "readings")
        )
        > session.get_shuffle_partitions(spark)
    )


@pytest.mark.parametrize(
    "job",
    [
        "drift_jensen_shannon",
        "drift_ks",
        "drift_psi",
        "drift_wasserstein",
    ],
)
def test_value_count_partitions_scale_with_row_count_not_file_size(
    spark, network_dir, monkeypatch, job
):
    rows_per_partition = []

    def record_and_abort(counts_df, *partition_args):
        rows_per_partition.append(
            counts_df.count()
            / skew.partition_by(counts_df, *partition_args).rdd.getNumPartitions()
        )
        raise Stopped

    monkeypatch.setattr(skew, "GATHERED_ROWS_PER_TASK", 200)
    monkeypatch.setattr(distributions, "partition_by", record_and_abort)
    with pytest.raises(Stopped):
        JOBS[job](spark, network_dir)
    assert 0 < rows_per_partition[0] <= skew.GATHERED_ROWS_PER_TASK
