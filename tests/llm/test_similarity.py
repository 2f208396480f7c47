from itertools import combinations

import pytest

from plumecast.llm.components import connected_components
from plumecast.llm.similarity import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict) -> dict:
    """Compute each document's cluster ID and edge count by comparing all pairs."""
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for doc_id, w in words.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    cluster_ids = reference_connected_components(texts, edges)
    return {
        doc_id: (cluster_ids[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in texts
    }


def collect_results(result) -> dict:
    return {
        doc_id: (row.class_id, row.n_links)
        for doc_id, row in collect_by_id(result).items()
    }


@pytest.mark.parametrize("block_size", [1024, 6])
def test_clusters_and_edge_counts_match_brute_force(spark, prose, block_size):
    original = prose.text(300)
    edit_chain = [prose.text(200)]
    boundary_words = prose.words(55)
    for _ in range(12):
        edit_chain.append(prose.reworded(edit_chain[-1], 3))
    variants = [
        prose.reworded(original, n_changes)
        for n_changes in (0, 0, 1, 1, 2, 3, 4, 6, 9)
        for _ in range(8)
    ]
    boundary_texts = [" ".join(boundary_words[:n_words]) for n_words in (44, 54, 55)]
    texts = [
        *variants,
        *variants[-20:],
        *edit_chain,
        *boundary_texts,
        original.upper(),
        *(prose.text(40) for _ in range(20)),
    ]
    texts = dict(enumerate(prose.sample(texts, len(texts))))
    docs = create_df(spark, texts.items())
    config = SimilarityConfig(block_size=block_size)
    expected = brute_force_clusters(texts)
    assert collect_results(jaccard_join(docs, config)) == expected
    assert set(collect_by_id(drop_near_duplicates(docs, config))) == {
        cluster_id for cluster_id, _ in expected.values()
    }


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_results(jaccard_join(docs)) == brute_force_clusters(
        dict(docs.select("doc_id", "text").collect())
    )


@pytest.mark.parametrize(
    ("threshold", "recall"),
    [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (0.95, 0.999), (1, 0.99)],
)
def test_lsh_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 128
    assert (
        1 - (1 - threshold**rows) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows) ** bands
    )


def test_handles_edge_case_rows(spark, prose):
    long_text = prose.text(200_000)
    other_text = prose.text(50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A  b"),
        (6, "a b c"),
        (7, long_text),
        (7, long_text),
        (7, other_text),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, (None, prose.reworded(long_text, 50))])
    )
    actual = jaccard_join(docs).orderBy("doc_id", "class_id").collect()
    assert list(map(tuple, actual)) == [
        (None, None, 2, 1, True),
        *[(1, 1, 3, 2, True), (2, 1, 3, 2, False), (3, 1, 3, 2, False)],
        *[(4, 4, 2, 1, True), (5, 4, 2, 1, False), (6, 6, 1, 0, True)],
        *[(7, None, 2, 1, False), (7, 7, 1, 0, True)],
    ]
    deduplicated_df = drop_near_duplicates(docs.limit(0))
    assert deduplicated_df.columns == docs.columns and deduplicated_df.isEmpty()


def test_finds_connected_components_across_tasks(spark, prose):
    nodes = prose.sample(range(1000), 200)
    edges = [
        *zip(nodes[:79], nodes[1:80]),
        *((nodes[80], node) for node in nodes[81:150]),
        (nodes[150], nodes[150]),
    ]
    components_df = connected_components(
        create_df(spark, edges * 2, "a BIGINT, b BIGINT"), edges_per_task=50
    )
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())
