"""Tests that query plans and partitioning scale to large datasets."""

import re

import pytest

from plumecast.operators import skew
from plumecast.operators.traffic import instance_metrics
from plumecast.plans import scoring
from plumecast.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 24_000, numPartitions=32).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )


@pytest.fixture
def fixed_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_partition_fraction(df):
    partition_sizes_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return partition_sizes_df.selectExpr("max(count) / sum(count)").first()[0]


def test_recent_calls_are_limited_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(instance_metrics(read_table(spark, sample_dir, "request_log")))
    assert re.search(r"WindowGroupLimit .* 1000, Partial", plan)


def test_hot_key_is_spread_across_partitions(skewed, fixed_partitions):
    assert largest_partition_fraction(skewed.repartition("key")) > 1 / 3
    repartitioned_df = skew.KeySkewStats.of(skewed, ["key"]).gather(skewed)
    assert (
        largest_partition_fraction(repartitioned_df) < 0.15
        and repartitioned_df.count() == skewed.count()
    )


def test_large_lookup_uses_salted_join(skewed, fixed_partitions, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    joined_df = skew.join_lookup(skewed, skewed.select("key").distinct(), ["key"])
    assert (
        largest_partition_fraction(joined_df) < 0.2
        and joined_df.count() == skewed.count()
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_many_to_many_join_handles_skew_on_either_side(
    skewed, fixed_partitions, hot_side
):
    other_df = (
        skewed.select("key")
        .distinct()
        .selectExpr("key", "explode(array(1, 2)) AS partner")
    )
    joined_df = skew.join_many(
        *((other_df, skewed) if hot_side else (skewed, other_df)), ["key"]
    )
    assert largest_partition_fraction(joined_df) < 0.25
    assert joined_df.count() == joined_df.distinct().count() == 2 * skewed.count()


def test_station_forecast_history_is_limited_before_shuffle(
    spark, network_dir, plan_of
):
    plan = plan_of(scoring.latest_station_forecast(spark, network_dir))
    assert re.search(r"WindowGroupLimit .* 145, Partial", plan)
