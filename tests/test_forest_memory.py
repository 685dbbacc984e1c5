"""Tests that concurrent random forest fits are throttled to limit memory use."""

from threading import Barrier, BrokenBarrierError
from unittest.mock import patch

import pytest
from pyspark.ml.classification import RandomForestClassifier

from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import ForestSpec
from hoopcast.models.training import ROWS_PER_PARTITION, fit_models


def fit_three_concurrently(spark, row_count):
    """Run three mocked forest fits, raising `BrokenBarrierError` unless all run concurrently."""
    df = spark.range(row_count).selectExpr("id", "int(id % 2) result")
    barrier = Barrier(3)
    with patch.object(
        RandomForestClassifier, "fit", side_effect=lambda _: barrier.wait(10)
    ):
        fit_models(
            df,
            [ForestSpec(seed=seed) for seed in range(3)],
            FeaturePreprocessor.zeros(["id"]),
        )


def test_small_forests_are_fitted_concurrently(spark):
    fit_three_concurrently(spark, 100)


def test_third_large_forest_blocks_until_another_finishes_or_fails(spark):
    with pytest.raises(BrokenBarrierError):
        fit_three_concurrently(
            spark, ROWS_PER_PARTITION * spark.sparkContext.defaultParallelism
        )
