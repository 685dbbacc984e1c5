"""Jobs that train and save a single model type, or analyze models.

A league with fewer than ten examples of either class is skipped with a warning and produces no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hoopcast.concurrency import map_concurrently
from hoopcast.models import leagues
from hoopcast.models.backtest import backtest
from hoopcast.models.leagues import filter_league
from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import MODEL_TYPES, BoostingSpec
from hoopcast.models.training import fit_model, fit_models
from hoopcast.models.win_model import WinModel
from hoopcast.operators import matchups, momentum, splits
from hoopcast.plans import inputs, steps
from hoopcast.schemas import FEATURES, SEASON_KEYS
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import Tables, create_local_dataframe


def fit_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression per league on all played matchups, save it and score every matchup.

    Features are mean-imputed and standardized over all of the league's matchups. `pred` is team 1's
    win probability. Writes `models/`.
    """
    labelled_df = inputs.materialize_labelled_features(Tables(spark, data_dir))
    models = steps.fit_logistic_models(labelled_df)
    leagues.save_models(models, Folder.output(spark, out_dir))
    return leagues.score_leagues(labelled_df, models).select(
        "league", "id", "result", "pred"
    )


def fit_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: BoostingSpec = BoostingSpec(),
) -> DataFrame:
    """Train gradient-boosted trees per league on a stratified split, save them and score every matchup.

    20% of each class is held out, and the holdout metrics are reported and saved with the model.
    `pred` is team 1's win probability. Writes `models/`, `scores/` and `reports/`.
    """
    out = Folder.output(spark, out_dir)
    split_df = splits.stratified_split(
        inputs.materialize_labelled_features(Tables(spark, data_dir))
    )

    def train_league(league: str) -> WinModel:
        train_df = steps.filter_split(filter_league(split_df, league), "train")
        return fit_model(train_df, spec, FeaturePreprocessor.means(train_df, FEATURES))

    models = map_concurrently(
        spark, train_league, leagues.find_trainable_leagues(split_df)
    )
    scored_df = leagues.score_leagues(split_df, models).select(
        "league", "id", "result", "split", "pred"
    )
    scored_df = (out / "scores").write_table(scored_df)
    leagues.save_models(models, out, steps.report_holdout(scored_df, out))
    return scored_df


def pregame_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spec: BoostingSpec = BoostingSpec(),
) -> DataFrame:
    """Train on point-in-time pregame features from earlier seasons, and predict the latest season.

    Fits gradient-boosted trees on the differences in win rate, margin and momentum. `pred` is the
    lower team id's win probability. Writes `models/`.
    """
    regular_results_df = Tables(spark, data_dir)["regular_results"]
    games_df = materialize(momentum.pregame_features(regular_results_df), "league")
    is_latest_season = lit(False)
    for league, season in games_df.groupBy("league").agg(F.max("season")).collect():
        is_latest_season |= (col("league") == league) & (col("season") == season)
    train_df = games_df.filter(~is_latest_season)

    def train_league(league: str) -> WinModel:
        preprocessor = FeaturePreprocessor.zeros(momentum.PREGAME_FEATURES)
        return fit_model(filter_league(train_df, league), spec, preprocessor)

    models = map_concurrently(
        spark, train_league, leagues.find_trainable_leagues(train_df)
    )
    leagues.save_models(models, Folder.output(spark, out_dir))
    scored_df = leagues.score_leagues(games_df.filter(is_latest_season), models)
    return scored_df.select("row_no", *SEASON_KEYS, "result", "pred")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance for each league and each of the three model types.

    For tree models, importance is the normalized impurity decrease; for logistic regression, it is
    the absolute coefficient of the standardized feature.
    """
    labelled_df = inputs.materialize_labelled_features(Tables(spark, data_dir))
    specs = [spec_cls() for spec_cls in MODEL_TYPES.values()]

    def rank_features(league: str) -> list[dict]:
        league_df = filter_league(labelled_df, league)
        models = fit_models(
            league_df, specs, FeaturePreprocessor.standardized(league_df, FEATURES)
        ).values()
        return [
            record
            for model in models
            for record in leagues.rank_feature_importances({league: model})
        ]

    importances_by_league = map_concurrently(
        spark, rank_features, leagues.find_trainable_leagues(labelled_df)
    )
    schema = "league string, model_type string, feature_name string, importance double, place int"
    rows = (
        record.values()
        for records in importances_by_league.values()
        for record in records
    )
    return create_local_dataframe(spark, rows, schema)


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each season's tournament with a logistic regression trained only on earlier seasons.

    Returns one row per league and season with at least 20 earlier training rows. Unlike a random
    holdout, walk-forward validation shows how the model would have performed at the time.
    """
    tables = Tables(spark, data_dir)
    games_df = matchups.build_tourney_examples(
        tables["tourney_results"], inputs.load_season_stats(tables)
    )
    return backtest(games_df, FEATURES)
