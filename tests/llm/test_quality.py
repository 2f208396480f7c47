import pytest
from pyspark.sql import functions as F

from plumecast.llm.quality import score_quality, parse_host_and_path
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns

PAGES_SCHEMA = "doc_id BIGINT, url STRING, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_classifies_held_out_sample_documents(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    actual = collect_by_id(
        score_quality(
            docs, labels.filter("doc_id % 2 = 0"), F.col("source"), F.col("lang")
        )
    )
    held_out = labels.filter("doc_id % 2 = 1").collect()
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        is_correct = [
            actual[row.doc_id].keep == label for row in held_out if row.quality == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_scores_identical_text_by_site_and_shrinks_sparse_sites_toward_prior(spark):
    # (good, bad) page counts per site. Each site also gets one unlabelled page.
    sites = {
        "good.example/a": (190, 10),
        "good.example/b": (180, 20),
        "good.example/forum": (10, 40),
        "good.example/new": (0, 0),
        "bad.example/a": (20, 180),
        "bad.example/b": (10, 190),
        "bad.example/new": (0, 0),
        "tiny.example/a": (0, 1),
        "unseen.example/a": (0, 0),
    }
    pages = [
        (site, label)
        for site, (n_good, n_bad) in sites.items()
        for label in [1] * n_good + [0] * n_bad + [None]
    ]
    rows = [
        (doc_id, f"https://WWW.{site}/{doc_id}.html", "the same text")
        for doc_id, (site, _) in enumerate(pages)
    ]
    docs = create_df(spark, rows, PAGES_SCHEMA)
    labels = create_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(pages)],
        LABELS_SCHEMA,
    )
    actual = collect_by_id(
        score_quality(docs, labels, *parse_host_and_path(F.col("url")))
    )
    quality = {
        site: actual[doc_id].quality
        for doc_id, (site, label) in enumerate(pages)
        if label is None
    }

    assert {f"{row.host}/{row.path}" for row in actual.values()} == set(sites)
    assert quality["unseen.example/a"] == pytest.approx(410 / 851, abs=0.01)
    assert quality["good.example/a"] == pytest.approx(0.95, abs=0.01)
    assert (
        quality["bad.example/new"]
        < quality["unseen.example/a"]
        < quality["good.example/new"]
    )
    assert 0.2 < quality["good.example/forum"] < 0.3
    assert (
        quality["bad.example/a"]
        < quality["tiny.example/a"]
        < quality["unseen.example/a"]
    )


def test_handles_edge_case_rows(spark, prose):
    rows = [
        (1, None, None),
        (2, "no url", " "),
        (None, "http://a.example", "x"),
        (4, None, prose.text(200_000)),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark,
            [*rows, *[(3, "http://a.example/b/c", prose.text(9))] * 2],
            PAGES_SCHEMA,
        )
    )
    labels = create_df(
        spark, [(3, 1), (3, 0), (4, 1), (None, 0), (1, None), (99, 0)], LABELS_SCHEMA
    )
    for training_labels in (labels, labels.limit(0)):
        actual = (
            score_quality(docs, training_labels, *parse_host_and_path(F.col("url")))
            .orderBy("doc_id")
            .collect()
        )
        assert [row.doc_id for row in actual] == [None, 1, 2, 3, 3, 4] and actual[
            3
        ] == actual[4]
        assert [(row.quality, row.keep, row.host) for row in actual[1:3]] == [
            (0, False, "")
        ] * 2
        assert all(0 < row.quality < 1 for row in [actual[0], *actual[3:]])
    assert score_quality(
        docs.limit(0), labels, *parse_host_and_path(F.col("url"))
    ).isEmpty()
