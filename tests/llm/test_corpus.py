import pytest

from plumecast.llm.corpus import join_texts


@pytest.fixture
def plain_shuffles(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_join_texts_distributes_skewed_key_across_partitions(spark, plain_shuffles):
    skewed_df = spark.range(24_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS wanted"
    )
    texts = spark.range(600).selectExpr("id AS wanted", "concat('text ', id) AS text")
    joined = join_texts(skewed_df, texts, "wanted", rows_per_copy=100).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    results = joined.toPandas()
    assert sorted(results["id"]) == list(range(24_000))
    assert (results["text"] == "text " + results["wanted"].astype(str)).all()
    assert results["task"].value_counts(normalize=True).max() < 0.2
