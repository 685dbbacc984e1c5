"""Tests that compare exact and approximate statistics with brute-force results."""

import numpy as np
import pandas as pd
import pytest

from hoopcast.jobs import JOBS
from hoopcast.operators import evaluation, profiling, quantiles, scaling
from hoopcast.sources.tables import create_local_dataframe
from tests.support import run_reference_sql, to_pandas, pairwise_auc


def build_prediction_tallies(spark, labels, preds):
    rows = [("all", int(label), float(pred)) for label, pred in zip(labels, preds)]
    return evaluation.to_outcome_counts(
        create_local_dataframe(spark, rows, "name string, result int, pred double")
    )


def test_metrics_match_known_values(spark):
    counts = build_prediction_tallies(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    metrics = evaluation.compute_metrics(counts, ["name"]).first()
    assert metrics[1:] == pytest.approx((4, 0.75, 0.472288, 0.75))

    curve = (
        evaluation.compute_roc_curve(counts, ["name"])
        .orderBy("point_no")
        .select("fpr", "tpr")
    )
    assert curve.collect() == [(0, 0), (0, 0.5), (0.5, 0.5), (0.5, 1), (1, 1)]

    report_rows = evaluation.compute_classification_report(counts, ["name"]).collect()
    report = {row.report_line: row[2:] for row in report_rows}
    assert report["class_0"] == pytest.approx((2 / 3, 1, 0.8, 2))
    assert report["class_1"] == pytest.approx((1, 0.5, 2 / 3, 2))


def test_single_class_has_null_auc_and_empty_roc_curve(spark):
    counts = build_prediction_tallies(spark, [1, 1], [0.2, 0.9])
    assert evaluation.compute_metrics(counts, ["name"]).first().roc_auc is None
    assert evaluation.approximate_auc(counts, ["name"]).first().auc_estimate is None
    assert evaluation.compute_roc_curve(counts, ["name"]).isEmpty()


@pytest.mark.parametrize("spread", [0.5, 1e-3, 1e-12, 0.0])
def test_auc_is_accurate_for_any_prediction_spread(spark, spread):
    rng = np.random.default_rng(0)
    signal = rng.random(2000)
    labels = rng.random(2000) < signal
    preds = 0.5 + spread * signal
    counts = build_prediction_tallies(spark, labels, preds)
    expected = pairwise_auc(labels, preds)
    assert evaluation.compute_metrics(
        counts, ["name"]
    ).first().roc_auc == pytest.approx(expected, abs=1e-12)
    estimate = evaluation.approximate_auc(counts, ["name"]).first().auc_estimate
    assert estimate == pytest.approx(expected, abs=0.005)


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "one": [3.0],
        "even": [1.0, 2.0, 4.0, 8.0],
        "wide": rng.standard_cauchy(5001),
        "ids": 10.0**9 + rng.integers(0, 50, 3000),
        "tiny": rng.normal(0, 1e-13, 100),
    }
    values = [(name, float(value)) for name in groups for value in groups[name]] + [
        ("one", None)
    ]
    df = create_local_dataframe(spark, values, "name string, x double")
    probabilities = {"low": 0.0, "quartile": 0.25, "median": 0.5, "high": 1.0}

    counts = quantiles.value_counts(df, ["name"], ["x"], "column_name")
    actual = quantiles.exact_quantiles(counts, ["name"], probabilities).collect()
    expected = {
        name: tuple(np.quantile(groups[name], list(probabilities.values())))
        for name in groups
    }
    assert {row.name: row[1:] for row in actual} == {
        name: pytest.approx(expected[name], rel=1e-12, abs=0) for name in groups
    }


def test_imputation_and_scaling_handle_constant_and_all_null_features(spark):
    features = ["varied", "constant", "empty"]
    schema = "league string, varied double, constant double, empty double"
    df = create_local_dataframe(
        spark, [("M", x, 5.0, None) for x in (1.0, 3.0, None, None)], schema
    )

    imputed = scaling.fill_with_medians(df, features).drop("league", "constant")
    assert sorted(imputed.collect()) == [
        (1, None, 0),
        (2, None, 1),
        (2, None, 1),
        (3, None, 0),
    ]

    scaled = to_pandas(
        scaling.standardize(df, scaling.fit_scaling(df, features), features)
    )
    assert sorted(scaled.varied) == pytest.approx([-(2**0.5), 0, 0, 2**0.5])
    assert (scaled.constant == 0).all() and scaled["empty"].isna().all()


def test_constant_scores_fall_in_middle_bin_and_have_no_density_estimate(spark):
    games = create_local_dataframe(
        spark, [("M", 70, None)] * 3, "league string, w_score int, l_score int"
    )
    counts = profiling.compute_score_counts(games)
    bins = to_pandas(profiling.compute_histograms(counts)).sort_values("bin_no")
    assert bins.games.tolist() == [0] * 15 + [3] + [0] * 14
    assert (bins.bin_low.min(), bins.bin_high.max()) == (69.5, 70.5)
    assert profiling.estimate_densities(counts).isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
class TestEstimates:
    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_distinct_counts_are_within_five_percent(self, spark, data_dir):
        exact = to_pandas(run_reference_sql(data_dir, "season_coverage")).set_index(
            ["league", "season"]
        )
        matchups = to_pandas(run_reference_sql(data_dir, "game_sides")).query(
            "team_id <= opponent_id"
        )
        first_season_by_pair = matchups.groupby(
            ["league", "team_id", "opponent_id"]
        ).season.min()

        estimates = JOBS["approx_season_coverage"](spark, data_dir).collect()
        assert len(estimates) == len(exact)
        for league, season, game_rows, *approx_counts in estimates:
            exact_row = exact.loc[league, season]
            expected = [
                exact_row.team_count,
                exact_row.pair_count,
                (first_season_by_pair[league] <= season).sum(),
            ]
            assert game_rows == exact_row.game_rows
            assert approx_counts == pytest.approx(expected, rel=0.05)

    def test_forecast_auc_is_within_tolerance(self, spark, data_dir):
        group_columns = ["league", "forecaster", "season"]
        groups = to_pandas(run_reference_sql(data_dir, "grade_forecasts")).groupby(
            group_columns
        )
        estimates = to_pandas(JOBS["approx_forecast_auc"](spark, data_dir)).set_index(
            group_columns
        )
        assert len(estimates) == len(groups)
        for key, group in groups:
            positives, negatives, estimate = estimates.loc[key]
            assert (positives, negatives) == (
                group.result.sum(),
                len(group) - group.result.sum(),
            )
            if positives and negatives:
                assert estimate == pytest.approx(
                    pairwise_auc(group.result, group.pred), abs=0.005
                )
            else:
                assert pd.isna(estimate)
