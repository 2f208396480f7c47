"""Tree ensembles of bounded size, fitted with Spark ML."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from plumecast.functions.sql import with_columns
from plumecast.operators.features import FEATURES
from plumecast.session import MAX_CONCURRENT_JOBS, run_concurrently
from plumecast.settings import ROW_KEY, SEED
from plumecast.sources.files import Location, enable_checkpoints
from plumecast.sources.store import Workspace

# Spark ML's maximum tree depth, used to mean "unlimited".
UNLIMITED_DEPTH = 30

# Every partition builds a histogram for every active node, so small tables train faster with few partitions.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
TASKS_BEFORE_GROWING = 32

# A forest's histograms take gigabytes per partition, so partitions must be this large to justify the overhead.
MAX_FOREST_ROWS_PER_TASK = 1_500_000

# Each leaf holds at least 20 rows and 1/64 of the data, so a boosted tree has at most 64 leaves at any data size.
BOOSTING_MIN_LEAF = 20
BOOSTING_MAX_LEAVES = 64
BOOSTING_BINS = 64

# Spark ML's built-in early stopping keeps and updates a second copy of the rows. Above this size it rarely triggers.
MAX_VALIDATION_ROWS = 1_000_000


def uniform_draw(*salts: object) -> str:
    """Return SQL for a pseudorandom number in [0, 1], hashed from the row key and salts so task retries reproduce it."""
    return f"(xxhash64({', '.join([*ROW_KEY, *map(str, salts)])}) / pow(2, 64) + 0.5D)"


def _with_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


@contextmanager
def _training_set(
    rows: DataFrame,
    n_rows: int,
    features: Sequence[str],
    n_fits: int = 1,
    max_task_rows: int = MAX_ROWS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield the rows as cached feature vectors and labels.

    Spark ML samples per partition, so partitioning and row order depend only on the data, not on its storage layout
    or the cluster. When ``n_fits`` fits run concurrently, each needs proportionally fewer partitions.
    """
    enable_checkpoints(rows.sparkSession)
    n_partitions = max(
        1,
        min(n_rows // MIN_ROWS_PER_TASK, TASKS_BEFORE_GROWING // n_fits),
        math.ceil(n_rows / max_task_rows),
    )
    sorted_rows = rows.repartition(n_partitions, *ROW_KEY).sortWithinPartitions(
        *ROW_KEY
    )
    vectors = _with_vector(sorted_rows, features).select("features", "label").cache()
    try:
        yield vectors
    finally:
        vectors.unpersist()


@dataclass(frozen=True)
class _Ensemble:
    """Spark ML tree models whose predictions are averaged, weighted by tree count."""

    member_type: ClassVar[type]
    members: Sequence[RandomForestRegressionModel | GBTRegressionModel]
    features: Sequence[str]

    @property
    def n_trees(self) -> int:
        return sum(member.getNumTrees for member in self.members)

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = _with_vector(rows, self.features)
        terms = []
        for i, member in enumerate(self.members):
            scored = member.transform(scored, {member.predictionCol: f"member_{i}"})
            terms.append(f"member_{i} * {member.getNumTrees}")
        return with_columns(
            scored, prediction=f"({' + '.join(terms)}) / {self.n_trees}"
        ).select(*rows.columns, "prediction")

    def save(self, folder: Workspace) -> None:
        save_jobs = [
            partial(member.save, folder.path(f"member-{i:03d}"))
            for i, member in enumerate(self.members)
        ]
        run_concurrently(folder.spark, save_jobs)

    @classmethod
    def load(cls, folder: Workspace, features: Sequence[str]) -> Self:
        paths = map(
            folder.path, Location(folder.spark, folder.root).folders_holding("metadata")
        )
        return cls(
            run_concurrently(
                folder.spark, [partial(cls.member_type.load, path) for path in paths]
            ),
            features,
        )


class RandomForest(_Ensemble):
    """Trees fitted on bootstrap samples, with every feature considered at each split."""

    member_type = RandomForestRegressionModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        n_trees: int,
        max_depth: int,
        min_leaf: int,
        features: Sequence[str] = FEATURES,
    ) -> Self:
        """Fit the forest as several smaller forests in parallel, since its trees are independent.

        Spark ML adds the partition index to the seed, so the members' seeds are spaced far apart. Node ID caching is
        left off, because it would write an ID for every row, tree and pass.
        """
        n_members = min(n_trees, MAX_CONCURRENT_JOBS)
        estimators = [
            RandomForestRegressor(
                numTrees=len(range(i, n_trees, n_members)),
                maxDepth=max_depth,
                minInstancesPerNode=min_leaf,
                featureSubsetStrategy="all",
                seed=SEED + (i << 32),
            )
            for i in range(n_members)
        ]
        with _training_set(
            train, train.count(), features, n_members, MAX_FOREST_ROWS_PER_TASK
        ) as vectors:
            return cls(
                run_concurrently(
                    train.sparkSession, [partial(e.fit, vectors) for e in estimators]
                ),
                features,
            )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total reduction in squared error."""
        weighted_sum = sum(
            member.featureImportances.toArray() * member.getNumTrees
            for member in self.members
        )
        return dict(
            zip(self.features, (weighted_sum / self.n_trees).tolist(), strict=True)
        )


def _early_stopping_round(errors: Sequence[float], tolerance: float) -> int:
    """Return the number of rounds before the improvement first falls below tolerance (Spark ML's ``validationTol``)."""
    stalled_rounds = (
        n
        for n in range(1, len(errors))
        if errors[n - 1] - errors[n] < tolerance * max(errors[n], 0.01)
    )
    return next(stalled_rounds, len(errors))


def _truncate_model(model: GBTRegressionModel, n_trees: int) -> GBTRegressionModel:
    if n_trees == model.getNumTrees:
        return model
    # Only the Java API can construct a model from existing trees.
    java_model = model._java_obj
    java_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    )
    return GBTRegressionModel(
        java_class(
            model.uid, java_model.trees()[:n_trees], java_model.treeWeights()[:n_trees]
        )
    )


class BoostedTrees(_Ensemble):
    """Gradient-boosted trees with squared error loss."""

    member_type = GBTRegressionModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        n_trees: int,
        max_depth: int,
        learning_rate: float,
        features: Sequence[str] = FEATURES,
        stop_early: bool = True,
        n_fits: int = 1,
    ) -> Self:
        """Fit on all training rows. With ``stop_early``, stop before the first tree that gains no more than chance.

        Early stopping is evaluated on the training data, so no holdout set is needed. By the minimum description
        length principle, each leaf must explain ln(rows * candidate splits) / rows of the variance to offset its
        complexity penalty. Spark ML gives the first tree full weight, so at least 1 / ``learning_rate`` more trees
        follow to correct it, up to ``n_trees`` in total. To avoid a second copy of a large table, all rounds are
        fitted and the model is then truncated by the same rule.

        Every level of every tree is a Spark job, so ``n_fits`` concurrent fits share the task budget of a single fit.
        """
        n_rows = train.count()
        max_leaves = min(2**max_depth, BOOSTING_MAX_LEAVES)
        estimator = GBTRegressor(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=learning_rate,
            minInstancesPerNode=BOOSTING_MIN_LEAF,
            minWeightFractionPerNode=(
                1 / max_leaves if max_leaves < 2**max_depth else 0.0
            ),
            maxBins=BOOSTING_BINS,
            seed=SEED,
        )
        with _training_set(train, n_rows, features, n_fits) as vectors:
            if not stop_early:
                return cls([estimator.fit(vectors)], features)
            penalty = min(max_leaves / n_rows, 1 / BOOSTING_MIN_LEAF) * math.log(
                n_rows * len(features) * BOOSTING_BINS
            )
            # Fraction of a tree's error reduction that remains after shrinkage by the learning rate.
            gain_factor = learning_rate * (2 - learning_rate)
            min_trees = min(n_trees, 1 + math.ceil(1 / learning_rate))
            if n_rows > MAX_VALIDATION_ROWS:
                model = estimator.fit(vectors)
                n_rounds = _early_stopping_round(
                    model.evaluateEachIteration(vectors, "squared"),
                    gain_factor * penalty,
                )
                return cls([_truncate_model(model, max(n_rounds, min_trees))], features)
            stopping_params = {
                estimator.validationIndicatorCol: "watching",
                estimator.validationTol: gain_factor * penalty,
            }
            model = estimator.fit(
                with_columns(vectors, watching="explode(array(false, true))"),
                stopping_params,
            )
            return cls(
                [
                    (
                        model
                        if model.getNumTrees >= min_trees
                        else estimator.setMaxIter(min_trees).fit(vectors)
                    )
                ],
                features,
            )
