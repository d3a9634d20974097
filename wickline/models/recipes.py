"""Training recipes for `fit_direction_model`, one per model type. Each returns fitted MLlib stages."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from wickline.models.boosting import fit_boosted
from wickline.models.network import fit_network

SEED = 42


@dataclass(frozen=True)
class BoostedTrees:
    """Histogram-based gradient-boosted trees. Depth 5 gives up to 32 leaves.

    Always trains `max_trees` trees, without row subsampling. There is no early stopping: with labels this noisy, it
    would trigger on the first tree that fails to improve by chance.
    """

    min_leaf_rows: int = 100
    learning_rate: float = 0.1
    max_trees: int = 100
    depth: int = 5
    bins: int = 255
    seed: int = SEED
    needs_layout: ClassVar[bool] = False

    def __call__(self, rows: DataFrame) -> list[Transformer]:
        booster = GBTClassifier(
            stepSize=self.learning_rate,
            maxIter=self.max_trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        return [fit_boosted(rows, booster)]


@dataclass(frozen=True)
class RandomForest:
    """A random forest with shallow trees and large leaves, to limit overfitting on noisy one-minute labels."""

    trees: int = 30
    depth: int = 6
    min_leaf_rows: int = 50

    def __call__(self, rows: DataFrame) -> list[Transformer]:
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
        )
        return [forest.fit(rows)]


@dataclass(frozen=True)
class Logistic:
    """Logistic regression on standardized features, with weak L2 regularization to keep the coefficients finite."""

    penalty: float = 1e-6

    def __call__(self, rows: DataFrame) -> list[Transformer]:
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
        regression = LogisticRegression(
            featuresCol="scaled", regParam=self.penalty, family="binomial"
        )
        return Pipeline(stages=[scaler, regression]).fit(rows).stages


@dataclass(frozen=True)
class FeedForward:
    """A feed-forward neural network with one hidden layer.

    Features are scaled by their interquartile range, because a few bad ticks would dominate the standard deviation
    and shrink all other values toward zero.
    """

    hidden_units: int = 12
    max_steps: int = 40
    needs_layout: ClassVar[bool] = False

    def __call__(self, rows: DataFrame) -> list[Transformer]:
        return fit_network(rows, self.hidden_units, self.max_steps, SEED)
