"""Tests for model training, cross-validation and persistence on synthetic data with a known signal."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from hoopcast.models import leagues
from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import BoostingSpec, ForestSpec, LogisticSpec, build_spec
from hoopcast.models.training import fit_model, fit_models
from hoopcast.models.win_model import WinModel
from hoopcast.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    to_pandas,
    fit_reference_logistic,
    pairwise_auc,
    standardized,
)

FEATURES = ["signal", "echo", "sparse", "constant"]
MODEL_SPECS = [
    ForestSpec(trees=60, max_depth=5),
    BoostingSpec(rounds=8),
    LogisticSpec(c_value=0.1),
]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    signal = rng.integers(-12, 13, 3000).astype(float)
    sparse = np.where(rng.random(3000) < 0.7, np.nan, rng.integers(0, 9, 3000))
    log_odds = 0.6 * signal + 0.3 * np.nan_to_num(sparse - 4)
    return pd.DataFrame(
        {
            "league": "M",
            "id": np.arange(3000),
            "fold": (np.arange(3000) % 3 + 1).astype("int32"),
            "signal": signal,
            "echo": signal + rng.integers(-2, 3, 3000),
            "sparse": sparse,
            "constant": 4.0,
            "result": (rng.random(3000) < 1 / (1 + np.exp(-log_odds))).astype("int32"),
        }
    )


@pytest.fixture(scope="module")
def examples(spark, table):
    return materialize(spark.createDataFrame(pa.Table.from_pandas(table)))


@pytest.fixture(scope="module")
def models(examples):
    """Fit all three model types, holding out fold 1."""
    train_df = examples.where("fold > 1")
    return fit_models(
        train_df, MODEL_SPECS, FeaturePreprocessor.standardized(train_df, FEATURES)
    )


@pytest.mark.parametrize("spec", MODEL_SPECS, ids=lambda spec: spec.model_type)
class TestEveryKind:
    def test_learns_synthetic_signal(self, models, examples, spec):
        holdout = to_pandas(models[spec].score(examples.where("fold = 1")))
        assert pairwise_auc(holdout.result, holdout.pred) > 0.95

        importances = models[spec].importances()
        assert {name for name, _ in importances[:3]} == {"signal", "echo", "sparse"}
        assert dict(importances)["signal"] > 0.4 * sum(dict(importances).values())
        assert importances[-1] == ("constant", 0.0)

    def test_save_load_round_trip_preserves_predictions(
        self, models, examples, spec, out
    ):
        saved = replace(models[spec], metrics={"roc_auc": 0.9})
        saved.save(out)
        loaded = WinModel.load(out)
        assert replace(loaded, classifier=None) == replace(saved, classifier=None)
        assert_same_rows(loaded.score(examples), saved.score(examples), tolerance=0)


def test_signal_feature_outranks_its_noisy_copy(models, examples):
    # A forest credits whichever feature is sampled for the root split, so it takes many trees to average out.
    forest = fit_model(
        examples.where("fold > 1"),
        ForestSpec(600, 5),
        models[MODEL_SPECS[0]].preparation,
    )
    for model in (forest, models[MODEL_SPECS[1]], models[MODEL_SPECS[2]]):
        assert model.importances()[0][0] == "signal"


def test_logistic_coefficients_match_reference_fit(models, table):
    train_df = table[table.fold > 1]
    scaled_features = standardized(train_df[FEATURES], train_df[FEATURES])
    classifier = models[MODEL_SPECS[2]].classifier
    weights = [classifier.intercept, *classifier.coefficients.toArray()]
    assert weights == pytest.approx(
        fit_reference_logistic(scaled_features, train_df.result, 0.1), abs=1e-6
    )


def test_forest_is_independent_of_input_partitioning(models, examples):
    baseline = models[MODEL_SPECS[0]]
    train_df = examples.where("fold > 1").repartition(7)
    refitted = fit_model(
        train_df, baseline.spec, FeaturePreprocessor.standardized(train_df, FEATURES)
    )
    assert_same_rows(refitted.score(examples), baseline.score(examples), tolerance=0)


def test_all_null_feature_is_dropped(examples):
    df = examples.withColumn("empty", lit(None).cast("double"))
    model = fit_model(
        df, LogisticSpec(), FeaturePreprocessor.standardized(df, ["signal", "empty"])
    )
    assert model.preparation.features == ["signal"]
    assert model.importances()[1] == ("empty", 0.0)


def test_rejects_unknown_model_type_and_single_class_data(examples):
    with pytest.raises(ValueError, match="unknown model type"):
        build_spec("oracle")
    with pytest.raises(ValueError, match="both classes"):
        fit_model(
            examples.where("result = 1"),
            LogisticSpec(),
            FeaturePreprocessor.zeros(FEATURES),
        )


def test_corrupt_model_is_logged_and_other_league_still_loads(models, out, caplog):
    leagues.save_models(dict.fromkeys("MW", models[MODEL_SPECS[2]]), out)
    (out / "models/M/logistic").write_json("model.json", "junk made up for the test")
    assert list(leagues.load_models(out, "logistic")) == ["W"]
    assert "model for league M" in caplog.text


def test_forest_predictions_match_training_win_rates(spark):
    favoured = col("id") % 2
    favourite_wins = col("id") % 20 >= 2
    result = when(favourite_wins, favoured).otherwise(1 - favoured)
    df = spark.range(20_000).select(favoured.alias("favoured"), result.alias("result"))
    scored = fit_model(df, ForestSpec(), FeaturePreprocessor.zeros(["favoured"])).score(
        df
    )
    win_rates = dict(scored.groupBy("favoured").avg("pred").collect())
    assert win_rates == pytest.approx({0: 0.1, 1: 0.9}, abs=0.02)


@pytest.mark.parametrize("spec", MODEL_SPECS[:2], ids=lambda spec: spec.model_type)
def test_tree_models_use_feature_with_low_relative_variance(spark, spec):
    year = 2018 + col("id") % 8
    df = spark.range(2000).select(
        year.alias("year"), (year > 2021).cast("int").alias("result")
    )
    scored = to_pandas(
        fit_model(df, spec, FeaturePreprocessor.zeros(["year"])).score(df)
    )
    assert pairwise_auc(scored.result, scored.pred) > 0.99


def test_forest_training_data_is_downsampled_to_max_examples(examples):
    def count_training_rows(max_examples):
        forest = fit_model(
            examples,
            ForestSpec(2, max_examples=max_examples),
            FeaturePreprocessor.zeros(FEATURES),
        )
        return forest.classifier.summary.predictions.count()

    assert count_training_rows(500) == pytest.approx(500, rel=0.15)
    assert count_training_rows(5000) == 3000
