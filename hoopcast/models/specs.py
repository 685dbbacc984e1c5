"""Hyperparameter specs for the three win model types, and their tuning grids."""

import math
from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar

from pyspark.ml import classification

from hoopcast.functions.draws import DEFAULT_SEED

# Tree training makes hundreds of passes over the data, so cap the training set size by default.
MAX_EXAMPLES = 2_000_000
# A forest of unlimited depth has about one node per tree for every three examples.
MAX_DEEP_FOREST_EXAMPLES = 20_000


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters. Depth is capped by default to keep the model size bounded."""

    trees: int = 100
    max_depth: int = 8
    min_split: int = 2
    seed: int = DEFAULT_SEED
    max_examples: int = MAX_EXAMPLES

    model_type: ClassVar = "random_forest"
    model_class: ClassVar = classification.RandomForestClassificationModel

    def estimator(
        self, row_count: int, feature_count: int
    ) -> classification.Classifier:
        return classification.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            # MLlib sets a minimum number of rows per leaf, not a minimum required to split a node.
            minInstancesPerNode=self.min_split // 2,
            featureSubsetStrategy=str(math.isqrt(feature_count)),
            cacheNodeIds=True,
            checkpointInterval=3,
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostingSpec:
    """Gradient-boosted tree hyperparameters."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    seed: int = DEFAULT_SEED
    max_examples: int = MAX_EXAMPLES

    model_type: ClassVar = "gradient_boosting"
    model_class: ClassVar = classification.GBTClassificationModel

    def estimator(
        self, row_count: int, feature_count: int
    ) -> classification.Classifier:
        return classification.GBTClassifier(
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            checkpointInterval=5,
            seed=self.seed,
        )


@dataclass(frozen=True)
class LogisticSpec:
    """L2-regularised logistic regression hyperparameters. The objective is `c_value` times the
    summed log loss plus half the sum of squared weights. The intercept isn't penalised.
    """

    c_value: float = 1.0
    max_iterations: int = 1000

    model_type: ClassVar = "logistic"
    model_class: ClassVar = classification.LogisticRegressionModel

    def estimator(
        self, row_count: int, feature_count: int
    ) -> classification.Classifier:
        # MLlib adds its penalty to the mean loss rather than to the sum.
        return classification.LogisticRegression(
            regParam=1 / (self.c_value * row_count),
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-12,
        )


ModelSpec = ForestSpec | BoostingSpec | LogisticSpec

MODEL_TYPES = {
    spec_cls.model_type: spec_cls
    for spec_cls in (ForestSpec, BoostingSpec, LogisticSpec)
}

# Number of trees, max depth (30 stands for unlimited) and minimum rows to split a node.
FOREST_GRID = [
    ForestSpec(*params, max_examples=MAX_DEEP_FOREST_EXAMPLES)
    for params in product([100, 200], [10, 20, 30], [2, 5])
]
# Boosting rounds, learning rate and max depth.
BOOSTING_GRID = [
    BoostingSpec(*params) for params in product([100, 200], [0.01, 0.1], [3, 5])
]
# Inverse regularisation strength.
LOGISTIC_GRID = [LogisticSpec(c_value) for c_value in [0.1, 1.0, 10.0]]


def build_spec(model_type: str, **settings) -> ModelSpec:
    """Build the spec for the named model type, using defaults for any omitted settings."""
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"unknown model type {model_type!r}; known are {', '.join(MODEL_TYPES)}"
        )
    return MODEL_TYPES[model_type](**settings)


def build_seeded_spec(
    model_type: str, seed: int, max_depth: int | None = None
) -> ModelSpec:
    """Build a model type's default spec, overriding the seed and max depth for tree models."""
    spec = build_spec(model_type)
    if isinstance(spec, LogisticSpec):
        return spec
    return replace(spec, seed=seed, max_depth=max_depth or spec.max_depth)
