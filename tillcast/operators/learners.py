"""Candidate models and their hyperparameters. Each builds a Spark ML regressor for log sales."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, field, fields, replace
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    GBTRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)

# Below this many rows, task startup overhead outweighs the work itself.
_MIN_ROWS_PER_PARTITION = 12_500


class TargetStats(NamedTuple):
    """Row count and standard deviation of the training target (log sales)."""

    rows: int
    deviation: float


@dataclass(frozen=True)
class Learner(ABC):
    """A model type and its hyperparameters. Subclass it to try any other Spark ML regressor."""

    name: ClassVar[str]
    standardizes: ClassVar[bool] = False

    @abstractmethod
    def estimator(self, target_stats: TargetStats) -> Estimator:
        """Build a regressor that uses the ``features``, ``label`` and ``prediction`` columns."""

    def fast(self) -> Self:
        """Return this learner with its hyperparameters capped for a quick run."""
        return self

    def partitions(self, row_count: int) -> int | None:
        """Return the partition count required to fit ``row_count`` rows, or None if it does not affect the model."""
        return None


@dataclass(frozen=True)
class TreeLearner(Learner):
    """Base class for tree ensembles.

    Spark seeds its sampling per partition, so the partition count depends on the row count, never on the cluster.
    A partition holds at most about ``rows_per_partition`` rows. Training uses at least ``min_partitions`` if there
    are enough rows to justify that many tasks.
    """

    rows_per_partition: int = field(default=80_000, kw_only=True)
    min_partitions: int = field(default=8, kw_only=True)

    def partitions(self, row_count: int) -> int:
        max_useful_partitions = row_count // _MIN_ROWS_PER_PARTITION
        return max(
            math.ceil(row_count / self.rows_per_partition),
            min(self.min_partitions, max_useful_partitions),
        )


@dataclass(frozen=True)
class Ridge(Learner):
    """Least squares on standardized features, with an L2 penalty of ``alpha`` times the sum of squared coefficients."""

    name = "ridge"
    standardizes = True

    alpha: float = 10.0

    def estimator(self, target_stats: TargetStats) -> Estimator:
        # Spark standardizes the features and solves the normal equations in a single pass. It averages the
        # squared errors and divides its penalty by the label's standard deviation, so rescale alpha to match.
        reg_param = self.alpha * target_stats.deviation / target_stats.rows
        return GeneralizedLinearRegression(
            family="gaussian", link="identity", regParam=reg_param
        )


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    """Random forest that averages deep trees, each trained on a bootstrap sample."""

    name = "random_forest"

    trees: int = 80
    max_depth: int = 20
    min_leaf_rows: int = 2
    feature_share: float = 0.75
    max_bins: int = 64
    seed: int = 42

    def estimator(self, target_stats: TargetStats) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.max_bins,
            seed=self.seed,
        )

    def fast(self) -> Self:
        return replace(
            self, trees=min(self.trees, 30), max_depth=min(self.max_depth, 14)
        )


@dataclass(frozen=True)
class BoostedTrees(TreeLearner):
    """Gradient boosting with squared error: the default model. Spark's trees have no leaf regularization."""

    name = "boosted_trees"

    trees: int = 450
    max_depth: int = 8
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    min_leaf_rows: int = 1
    max_bins: int = 256
    seed: int = 42

    def estimator(self, target_stats: TargetStats) -> Estimator:
        # Spark fits each tree to twice the residual, so halve the step size to get the configured learning rate.
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            seed=self.seed,
        )

    def fast(self) -> Self:
        return replace(
            self, trees=min(self.trees, 180), max_depth=min(self.max_depth, 7)
        )


@dataclass(frozen=True)
class HistBoosting(BoostedTrees):
    """Lightweight gradient boosting: fewer, shallower trees trained on all rows and features."""

    name = "hist_boosting"

    trees: int = 250
    max_depth: int = 5
    learning_rate: float = 0.08
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20


LEARNERS = {
    learner_cls.name: learner_cls
    for learner_cls in (Ridge, RandomForest, HistBoosting, BoostedTrees)
}


def create_learner(name: str, **settings: Any) -> Learner:
    """Create the named learner, overriding its default hyperparameters with ``settings``."""
    if name not in LEARNERS:
        raise ValueError(
            f"There is no model {name!r}; choose from {', '.join(LEARNERS)}"
        )
    known = [setting.name for setting in fields(LEARNERS[name])]
    if unknown := sorted(set(settings) - set(known)):
        raise ValueError(
            f"{name} has no setting {', '.join(unknown)}; it has {', '.join(known)}"
        )
    return LEARNERS[name](**settings)
