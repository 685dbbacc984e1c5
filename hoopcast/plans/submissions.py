"""Jobs that produce a submission: the win probability of every requested matchup."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hoopcast.concurrency import map_concurrently, run_concurrently
from hoopcast.functions.draws import DEFAULT_SEED
from hoopcast.functions.ids import matchup_id
from hoopcast.functions.probability import (
    complement_if,
    margin_win_probability,
    predicted_class,
)
from hoopcast.models import leagues
from hoopcast.models.leagues import filter_league
from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import BoostingSpec, ForestSpec, LogisticSpec
from hoopcast.models.training import fit_model, fit_models
from hoopcast.models.win_model import WinModel
from hoopcast.operators import evaluation, splits, tournaments
from hoopcast.operators.matchups import ID_PART_TYPES
from hoopcast.operators.rows import union_all
from hoopcast.plans import inputs, steps
from hoopcast.schemas import FEATURES, feature_columns
from hoopcast.sources.reports import write_report
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.submissions import write_league_submissions, write_submission
from hoopcast.sources.tables import Tables

ENSEMBLE = {
    "forest_pred": ForestSpec(),
    "boosting_pred": BoostingSpec(),
    "logistic_pred": LogisticSpec(),
}
CLASS_DECIMALS = 6


def train_and_submit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    test_share: float = splits.TEST_SHARE,
    seed: int = DEFAULT_SEED,
    max_depth: int = ForestSpec.max_depth,
) -> DataFrame:
    """Label, impute, split, train and evaluate a random forest per league, and write the submission.

    Trains on every feature in `features_dir`, or builds `features/` first if it is not given.
    Unplayed matchups get random labels. `pred` is the lower team id's win probability. If training
    fails for a league, it falls back to its saved model; the other league continues regardless.
    Writes `models/`, `scores/`, `reports/`, `submission/` and `submission_by_league/`.
    """
    out = Folder.output(spark, out_dir)
    labelled_df = steps.label_feature_files(Tables(spark, data_dir), out, features_dir)
    forest_spec = replace(steps.SUBMISSION_FOREST, seed=seed, max_depth=max_depth)
    return steps.train_and_publish(
        steps.complete_labels(labelled_df, out), out, forest_spec, test_share
    )


def predict_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    test_share: float = splits.TEST_SHARE,
    seed: int = DEFAULT_SEED,
    max_depth: int = ForestSpec.max_depth,
) -> DataFrame:
    """Impute, scale and train a random forest per league on played matchups, and score all matchups.

    Trains on every feature in `features_dir`, or builds `features/` first if it is not given. A
    random `test_share` (20% by default) is held out. `pred` is team 1's win probability. Writes
    `models/`, `scores/`, `reports/` and `submission/`.
    """
    out = Folder.output(spark, out_dir)
    labelled_df = steps.label_feature_files(Tables(spark, data_dir), out, features_dir)
    split_df = materialize(splits.random_split(labelled_df, test_share, seed), "league")

    def train_league(league: str) -> WinModel:
        train_df = steps.filter_split(filter_league(split_df, league), "train")
        preprocessor = FeaturePreprocessor.standardized(
            train_df, feature_columns(labelled_df.columns)
        )
        return fit_model(
            train_df, ForestSpec(seed=seed, max_depth=max_depth), preprocessor
        )

    models = map_concurrently(
        spark, train_league, leagues.find_trainable_leagues(split_df)
    )
    scored_df = leagues.score_leagues(split_df, models).select(
        "league", "id", "result", "split", "pred"
    )
    scored_df = (out / "scores").write_table(scored_df)
    run_concurrently(
        spark,
        lambda: leagues.save_models(models, out, steps.report_holdout(scored_df, out)),
        lambda: write_submission(scored_df, out / "submission"),
    )
    return scored_df


def predict_tournament_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the lower team id's win probability for every possible game of each tournament.

    Trains a random forest per league on all played matchups. Pairings without features are reported
    and skipped. Raises `ValueError` if no tournament has teams.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)
    teams_df = tournaments.entrants(tables["tourney_seeds"])
    if teams_df.isEmpty():
        raise ValueError("no tournament has any teams")
    labelled_df = inputs.materialize_labelled_features(tables)

    def train_league(league: str) -> WinModel:
        train_df = filter_league(labelled_df, league).filter(col("result").isNotNull())
        return fit_model(
            train_df, ForestSpec(), FeaturePreprocessor.means(train_df, FEATURES)
        )

    models, pairs_df = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark, train_league, leagues.find_trainable_leagues(labelled_df)
        ),
        lambda: steps.build_pairing_features(teams_df, labelled_df, out),
    )
    return leagues.score_leagues(
        pairs_df.filter(col("feature_id").isNotNull()), models
    ).select(
        "league",
        "id",
        "feature_id",
        "flipped",
        col("pred").alias("team1_pred"),
        complement_if(col("flipped"), col("pred")).alias("pred"),
    )


def submit_from_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Write the submission from each league's saved model, e.g. to recover from a failed training run.

    With `train`, the models are trained and saved first, and `first_pred` holds their predictions
    before serialization. Otherwise only models already in `out_dir` are used and `first_pred` is null.
    """
    out = Folder.output(spark, out_dir)
    labelled_df = inputs.materialize_labelled_features(Tables(spark, data_dir))
    median_imputers = (
        FeaturePreprocessor.medians(labelled_df, FEATURES) if train else {}
    )

    def train_league(league: str) -> WinModel:
        return fit_model(
            filter_league(labelled_df, league),
            steps.SUBMISSION_FOREST,
            median_imputers[league],
        )

    trained = map_concurrently(
        spark,
        train_league,
        leagues.find_trainable_leagues(labelled_df) if train else [],
    )
    leagues.save_models(trained, out)

    scored_dfs = [leagues.empty_scores(labelled_df, "first_pred", "pred")]
    for league, saved_model in leagues.load_models(out, ForestSpec.model_type).items():
        league_df = saved_model.score(filter_league(labelled_df, league))
        scored_dfs.append(
            trained[league].score(league_df, "first_pred")
            if league in trained
            else league_df
        )
    submission_df = union_all(scored_dfs).select(
        "league", "id", "result", "first_pred", "pred"
    )
    submission_df = (out / "scores").write_table(submission_df)
    write_league_submissions(submission_df, out)
    return submission_df


def ensemble_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the random forest, gradient-boosted tree and logistic regression predictions per league.

    All three models share one training set. Metrics on the 20% holdout are reported for each model
    and for the ensemble. Writes `scores/`, `reports/` and `submission/`.
    """
    out = Folder.output(spark, out_dir)
    split_df = splits.stratified_split(
        inputs.materialize_labelled_features(Tables(spark, data_dir))
    )

    def train_and_score(league: str) -> DataFrame:
        league_df = filter_league(split_df, league)
        train_df = steps.filter_split(league_df, "train")
        preprocessor = FeaturePreprocessor.means(train_df, FEATURES)
        models = fit_models(train_df, list(ENSEMBLE.values()), preprocessor)
        for pred_col, spec in ENSEMBLE.items():
            league_df = models[spec].score(league_df, pred_col)
        return league_df

    scores_by_league = map_concurrently(
        spark, train_and_score, leagues.find_trainable_leagues(split_df)
    )
    model_scores_df = union_all(
        [leagues.empty_scores(split_df, *ENSEMBLE), *scores_by_league.values()]
    )
    mean_pred = sum(map(col, ENSEMBLE)) / len(ENSEMBLE)
    scored_df = model_scores_df.select(
        "league", "id", "result", "split", *ENSEMBLE, mean_pred.alias("pred")
    )
    scored_df = (out / "scores").write_table(scored_df)

    test_df = steps.filter_split(scored_df.withColumnRenamed("pred", "mean"), "test")
    test_df = test_df.unpivot(
        ["league", "result"], [*ENSEMBLE, "mean"], "model", "pred"
    )
    metrics = evaluation.compute_metrics(
        evaluation.to_outcome_counts(test_df), ["league", "model"]
    )
    run_concurrently(
        spark,
        lambda: write_report(out, "model_quality", metrics),
        lambda: write_submission(scored_df, out / "submission"),
    )
    return scored_df


def score_by_formula(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a baseline submission from a fixed function of scoring margins, with no training.

    A 10-point lead in mean margin gives a 73% win probability. A model should beat this baseline to
    be worth using. Writes `scores/` and `submission/`.
    """
    pred = margin_win_probability(col("point_diff_diff"))
    scored_df = inputs.features(Tables(spark, data_dir)).select(
        "league",
        "id",
        matchup_id(*ID_PART_TYPES).alias("submission_id"),
        pred.alias("pred"),
        predicted_class(F.round(pred, CLASS_DECIMALS)).alias("pred_class"),
    )
    out = Folder.output(spark, out_dir)
    scored_df = (out / "scores").write_table(scored_df)
    write_submission(scored_df, out / "submission", id_column="submission_id")
    return scored_df
