import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from plumecast.models import deep_forest
from plumecast.models.deep_forest import DeepForest, grow_subtree
from plumecast.models.registry import export_model, load_model
from plumecast.sources.store import Workspace
from plumecast.sources.tables import read_table
from tests.network import feature_rows, write_tables
from tests.support import Stopped, assert_same_tables, rows_of


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = feature_rows(1, 1, "2004-07-20", 900, rh_lag24=50.0)
    return write_tables(tmp_path_factory.mktemp("trees"), feature_rows=rows)


@pytest.fixture(scope="module")
def train_and_test(spark, data_dir):
    df = read_table(spark, data_dir, "feature_rows")
    return df.filter("ts < '2004-08-16'"), df.filter("ts >= '2004-08-16'")


def compute_relative_mae(predictions_df, prediction_col="prediction"):
    return predictions_df.selectExpr(
        f"avg(abs(label - {prediction_col})) / avg(abs(label - lag24))"
    ).first()[0]


def fit_reference_tree(x, y, weights, max_depth, min_leaf):
    """Return the fitted values of a regression tree built by evaluating every split of every feature."""
    splits = [column <= value for column in x.T for value in np.unique(column)]
    splits = [
        left
        for left in splits
        if max_depth and min(left.sum(), (~left).sum()) >= min_leaf
    ]
    fitted = np.full(len(y), np.average(y, weights=weights))
    if splits:
        left = max(
            splits,
            key=lambda left: sum(
                (weights @ (y * mask)) ** 2 / (weights @ mask) for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            fitted[mask] = fit_reference_tree(
                x[mask], y[mask], weights[mask], max_depth - 1, min_leaf
            )
    return fitted


@pytest.mark.parametrize(
    ("n", "levels", "min_leaf"),
    [(1, 5, 1), (150, 0, 1), (150, 3, 1), (150, 30, 1), (600, 30, 4)],
)
def test_subtree_matches_greedy_least_squares_reference(n, levels, min_leaf):
    rng = np.random.default_rng(n + levels)
    x = np.column_stack([rng.integers(12, size=(n, 3)), np.ones(n)]).astype(np.float32)
    y = rng.normal(x[:, 0] / 6, 1)
    weights = rng.integers(1, 4, n).astype(float)
    tree = grow_subtree(x, y, weights, levels, min_leaf, rng.permutation(4))
    fitted = []
    for row in x:
        node = 0
        while tree["feature"][node] >= 0:
            node = tree["left_child"][node] + (
                row[tree["feature"][node]] > tree["threshold"][node]
            )
        fitted.append(tree["mean"][node])
    assert fitted == pytest.approx(fit_reference_tree(x, y, weights, levels, min_leaf))
    assert tree["gains"].sum() == pytest.approx(
        weights @ (fitted - tree["mean"][0]) ** 2
    )


def test_predictions_are_independent_of_task_row_limit(
    spark, train_and_test, tmp_path, monkeypatch
):
    train_df, test_df = train_and_test
    output_cols = {0: "root", 1: "stump", 30: "prediction"}
    expected = (
        DeepForest.fit(train_df, 6, 30, 2)
        .predict_at_depths(test_df, output_cols)
        .toArrow()
    )

    # This limit is larger than every bootstrap sample but smaller than the training table.
    monkeypatch.setattr(deep_forest, "MAX_TASK_ROWS", 600)
    assert_same_tables(
        DeepForest.fit(train_df, 6, 30, 2)
        .predict_at_depths(test_df, output_cols)
        .toArrow(),
        expected,
    )

    monkeypatch.setattr(deep_forest, "MAX_TASK_ROWS", 150)
    monkeypatch.setattr(deep_forest, "JOINS_PER_LINEAGE", 2)
    export_model(
        DeepForest.fit(train_df.repartition(3), 6, 30, 2),
        Workspace(spark, str(tmp_path)),
        {},
    )
    forest = load_model(Workspace(spark, str(tmp_path)))
    assert len(forest.levels) >= 2 and forest.n_trees == 6
    assert_same_tables(
        forest.predict_at_depths(test_df, output_cols).toArrow(), expected
    )
    importances = forest.importances()
    assert set(sorted(importances, key=importances.get)[-3:]) == {
        "lag24",
        "lag168",
        "mean3h",
    }


def test_large_unsplittable_node_is_not_grown_as_subtree(train_and_test, monkeypatch):
    train_df, test_df = train_and_test
    monkeypatch.setattr(deep_forest, "MAX_TASK_ROWS", 50)
    forest = DeepForest.fit(train_df, 3, 30, 1, features=["rh_lag24"])
    assert forest.subtrees.isEmpty()
    predictions = [row["prediction"] for row in forest.predict(test_df).collect()]
    assert predictions == pytest.approx(
        [train_df.selectExpr("avg(label)").first()[0]] * test_df.count(), abs=0.05
    )


def test_feature_batching_bounds_memory_without_changing_subtree(monkeypatch):
    rng = np.random.default_rng(0)
    x = np.tile(rng.integers(128, size=(40_000, 9), dtype=np.int8), 2)
    subtree_args = (
        x,
        np.rint(rng.normal(x[:, 0], 9)),
        rng.integers(1, 4, len(x)).astype(float),
        12,
        1,
        np.arange(18),
    )
    tracemalloc.start()
    batched_tree = grow_subtree(*subtree_args)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 30 * x.size
    monkeypatch.setattr(deep_forest, "CELLS_AT_ONCE", x.size)
    assert all(
        np.array_equal(values, batched_tree[name])
        for name, values in grow_subtree(*subtree_args).items()
    )
    assert batched_tree["feature"].max() < 9


def test_row_is_shuffled_once_for_trees_routing_it_to_same_node(
    train_and_test, monkeypatch
):
    def capture_shuffle_stats(row_batches_df, *_):
        raise Stopped(*row_batches_df.selectExpr("sum(n)", "min(node)").first())

    train_df, _ = train_and_test
    monkeypatch.setattr(deep_forest, "MAX_TASK_ROWS", 350)
    monkeypatch.setattr(deep_forest, "_finish_nodes", capture_shuffle_stats)
    with pytest.raises(Stopped) as exc_info:
        DeepForest.fit(train_df, 20, 30, 1)
    n_shuffled, min_node_id = exc_info.value.args
    assert min_node_id > 1 and train_df.count() < n_shuffled < 4 * train_df.count()


def test_batched_prediction_includes_every_tree(train_and_test, monkeypatch):
    train_df, test_df = train_and_test
    expected = DeepForest.fit(train_df, 13, 30, 2).predict(test_df).toArrow()
    monkeypatch.setattr(deep_forest, "MAX_TASK_ROWS", 410)
    forest = DeepForest.fit(train_df, 13, 30, 2)
    assert 0 < forest.levels[0].count() < 13
    monkeypatch.setattr(deep_forest, "MAX_TASK_ROWS", 60)
    monkeypatch.setattr(deep_forest, "MAX_TASK_VISITORS", 100)
    assert_same_tables(forest.predict(test_df).toArrow(), expected)
    assert forest.predict(test_df.limit(0)).isEmpty()


@pytest.mark.parametrize("min_leaf", [1, 5])
def test_histogram_and_sort_based_search_find_same_splits(monkeypatch, min_leaf):
    rng, trees = np.random.default_rng(1), []
    x = 3 * rng.integers(40, size=(3000, 5), dtype=np.int8)
    sample = (
        x,
        np.rint(rng.normal(x[:, 0] / 50)),
        rng.integers(1, 4, len(x)).astype(float),
    )
    for limit in (1, len(x)):
        monkeypatch.setattr(deep_forest, "MAX_SORTED_ROWS", limit)
        trees.append(grow_subtree(*sample, 30, min_leaf, np.roll(np.arange(5), 2)))
    assert all(
        np.array_equal(values, trees[1][name]) for name, values in trees[0].items()
    )
