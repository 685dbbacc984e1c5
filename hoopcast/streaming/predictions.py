"""Streaming jobs that generate or evaluate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hoopcast.functions.common import sum_columns
from hoopcast.models import leagues
from hoopcast.models.specs import LogisticSpec
from hoopcast.operators import evaluation, labels, matchups
from hoopcast.operators.forecasts import get_latest_forecasts
from hoopcast.operators.games import filter_identified_games, add_team_pair_columns
from hoopcast.plans import inputs, steps
from hoopcast.schemas import FEATURES, PAIR_KEYS, SEASON_KEYS, SEASON_PAIR_KEYS
from hoopcast.sources.keyed_table import KeyedTable
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.submissions import read_submission, write_submission
from hoopcast.sources.tables import Tables, repartition_small_input
from hoopcast.streaming.batches import BatchLog, process_available_batches

SCOREBOARD_KEYS = [*SEASON_KEYS, "forecaster"]
PREPARED_MARKER = "prepared.json"


def stream_forecast_scoreboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each forecaster's Brier score and log loss as tournament results arrive.

    Each forecaster's latest valid forecast for a team pair is evaluated against every result for
    that pair. Totals per league, season and forecaster are stored in `scoreboard/`. A batch reads
    only the forecasts for the seasons it contains.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)
    forecasts = get_latest_forecasts(
        repartition_small_input(tables["forecasts"], "row_no")
    )
    stored_forecasts = materialize(
        forecasts.select("forecaster", "season", *PAIR_KEYS, "pred"), "season"
    )

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(SCOREBOARD_KEYS).agg(
            *sum_columns("games", "squared_error", "loss")
        )

    scoreboard = KeyedTable(out / "scoreboard", merge_totals)

    def evaluate_batch(games: DataFrame, batch_id: int) -> None:
        outcomes = games.groupBy(SEASON_PAIR_KEYS).agg(*labels.class_count_aggregates())
        seasons = [row.season for row in games.select("season").distinct().collect()]
        season_forecasts = stored_forecasts.filter(col("season").isin(seasons))
        grouped = outcomes.join(season_forecasts, ["season", *PAIR_KEYS]).groupBy(
            SCOREBOARD_KEYS
        )
        totals = grouped.agg(
            evaluation.row_count().alias("games"),
            evaluation.summed_squared_error().alias("squared_error"),
            evaluation.summed_log_loss().alias("loss"),
        )
        scoreboard.upsert(totals, batch_id)

    low_team_won = (col("w_team_id") == col("low_team_id")).cast("int")
    results = add_team_pair_columns(
        filter_identified_games(tables.stream("tourney_results"))
    )
    process_available_batches(
        results.select(*SEASON_PAIR_KEYS, low_team_won.alias("result")),
        evaluate_batch,
        out,
    )
    return scoreboard.read().select(
        *SCOREBOARD_KEYS,
        "games",
        (col("squared_error") / col("games")).alias("brier"),
        (col("loss") / col("games")).alias("log_loss"),
    )


def stream_score_matchups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming matchup requests using saved models and stored team statistics.

    The first run builds and saves both; later runs never refit. Predictions are appended to
    `submission/`, and requests that can't be scored to `quarantine/`.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)
    if not (out / PREPARED_MARKER).exists():
        _prepare_scoring(tables, out)

    models = leagues.load_models(out, LogisticSpec.model_type)
    if sorted(models) != out.read_json(PREPARED_MARKER)["leagues"]:
        raise RuntimeError(
            f"the models that were saved in {out.path} can't all be loaded"
        )
    team_seasons = spark.read.parquet((out / "team_seasons").path)
    stats_lookup = matchups.build_season_stats_lookup(team_seasons)
    played_leagues_lookup = matchups.build_played_leagues_lookup(team_seasons)
    quarantine = BatchLog(out / "quarantine")

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        requests = repartition_small_input(requests, "id")
        features = matchups.build_matchup_features(requests, stats_lookup)
        batch_dir = out / "submission" / f"batch={batch_id}"
        write_submission(
            leagues.score_leagues(features, models), batch_dir, "league", "stage"
        )

        missing_model = features.filter(~col("league").isin(*models)).select(
            "id", "stage"
        )
        rejected = matchups.find_rejected_matchups(requests, played_leagues_lookup)
        quarantine.put(
            rejected.unionByName(missing_model.withColumn("reason", lit("no_model"))),
            batch_id,
        )

    process_available_batches(tables.stream("submission_template"), score_batch, out)
    scored = read_submission(
        out / "submission", batch="bigint", league="string", stage="int"
    )
    return scored.select("league", "id", "stage", "pred")


def _prepare_scoring(tables: Tables, out: Folder) -> None:
    team_seasons = (out / "team_seasons").write_table(inputs.load_team_seasons(tables))
    stats_lookup = matchups.build_season_stats_lookup(team_seasons)
    labelled = matchups.build_labelled_features(
        inputs.load_template(tables), stats_lookup, inputs.load_outcomes(tables)
    )
    labelled = materialize(labelled.select("league", *FEATURES, "result"), "league")
    models = steps.fit_logistic_models(labelled)
    leagues.save_models(models, out)
    out.commit_json(PREPARED_MARKER, {"leagues": sorted(models)})
