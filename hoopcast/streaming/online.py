"""Online win probability model, trained incrementally on the results stream."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from hoopcast.functions.common import coalesce_zero, sum_columns, utc_date
from hoopcast.models import discriminant
from hoopcast.models.grouped_logistic import apply_weights
from hoopcast.operators.games import (
    filter_distinct_team_games,
    filter_scored_games,
    build_team_games,
    venue,
)
from hoopcast.operators.momentum import GAME_ORDER, before_game_day, running_totals
from hoopcast.operators.skew import Lookup
from hoopcast.schemas import SEASON_KEYS, TEAM_SEASON_KEYS
from hoopcast.sources.keyed_table import KeyedTable
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import Tables, create_local_dataframe
from hoopcast.streaming.batches import BatchLog, process_available_batches

FEATURES = ["margin_lead", "record_lead", "home_lead"]
HISTORY_COLUMNS = ["games", "wins", "margins"]
PREDICTION_SCHEMA = (
    "row_no bigint, league string, season int, arrived_on date, team1_id bigint, team2_id bigint, "
    "result int, games_learned bigint, pred double"
)

# Smoothing prior: each team starts a season with this many tied games to damp early results.
PRIOR_GAMES = 5


def stream_online_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each day's incoming games from all earlier arrivals, then train on them.

    Returns one row per game. `pred` is the win probability of team 1 (the lower ID) before the
    result was known, and `games_learned` is the number of training games at that point. A backlog
    is also processed one day at a time.
    """
    out = Folder.output(spark, out_dir)
    schema = StructType.fromDDL(PREDICTION_SCHEMA)
    prediction_log = BatchLog(out / "predictions")
    model_dir = out / "model"
    records_table = KeyedTable(
        out / "records",
        lambda df: df.groupBy(TEAM_SEASON_KEYS).agg(*sum_columns(*HISTORY_COLUMNS)),
        SEASON_KEYS,
    )

    def predict_and_train(team_games: DataFrame, batch_id: int) -> None:
        if records_table.has_batch(batch_id):
            return
        history = (
            records_table.read(touched_by=team_games)
            if records_table.exists()
            else None
        )
        games = materialize(_build_game_features(team_games, history))

        model_state = (
            model_dir.read_json(f"after-batch-{batch_id - 1}.json")
            if batch_id > 0
            else {}
        )
        daily_weights, model_state = _train_incrementally_by_day(games, model_state)
        predictions = apply_weights(
            games.join(daily_weights, ["league", "day_num"]), FEATURES
        )
        predictions = predictions.withColumn(
            "arrived_on", date_from_unix_date("day_num")
        )
        prediction_log.put(predictions.select(schema.names), batch_id)
        model_dir.write_json(f"after-batch-{batch_id}.json", model_state)

        # This upsert commits the batch. The writes above are idempotent and rerun after a failure.
        totals = (
            F.sum(value).alias(name) for name, value in _history_measures().items()
        )
        records_table.upsert(
            team_games.groupBy(TEAM_SEASON_KEYS).agg(*totals), batch_id
        )

    results = filter_distinct_team_games(
        filter_scored_games(Tables(spark, data_dir).stream("regular_results"))
    )
    with_arrival_day = results.withColumn("day_num", unix_date(utc_date("loaded_at")))
    team_games_stream = build_team_games(with_arrival_day).select(
        *TEAM_SEASON_KEYS,
        *GAME_ORDER,
        "margin",
        when(col("team_id") < col("opponent_id"), 1).otherwise(-1).alias("sign"),
        venue().eqNullSafe("H").cast("int").alias("at_home"),
    )
    process_available_batches(team_games_stream, predict_and_train, out)
    return prediction_log.read(schema)


def _history_measures() -> dict:
    return dict(zip(HISTORY_COLUMNS, [lit(1), col("win_flag"), col("margin")]))


def _build_game_features(team_games: DataFrame, history: DataFrame | None) -> DataFrame:
    """Compute each game's feature differences (team 1 minus team 2) from earlier days' arrivals."""
    team_games = running_totals(team_games, _history_measures(), before_game_day)
    if history is not None:
        stored_totals = history.select(
            *TEAM_SEASON_KEYS, struct(*HISTORY_COLUMNS).alias("earlier")
        )
        team_games = Lookup(stored_totals, TEAM_SEASON_KEYS).join(
            team_games, spread_by=["row_no"], how="left"
        )
        totals = {
            name: col(name) + coalesce_zero(f"earlier.{name}")
            for name in HISTORY_COLUMNS
        }
        team_games = team_games.withColumns(totals)

    smoothed_games = col("games") + PRIOR_GAMES
    net_wins = 2 * col("wins") - col("games")
    feature_exprs = [
        col("margins") / smoothed_games,
        net_wins / smoothed_games,
        col("at_home"),
    ]
    # Repartition before dividing: integer totals take less shuffle space than their ratios.
    features = team_games.drop("margin", "earlier").repartition("row_no")
    features = features.groupBy("row_no", *SEASON_KEYS, "day_num").agg(
        F.min("team_id").alias("team1_id"),
        F.max("team_id").alias("team2_id"),
        max_by("win_flag", "sign").alias("result"),
        *(
            F.sum(col("sign") * value).alias(name)
            for name, value in zip(FEATURES, feature_exprs)
        ),
    )
    return features.sortWithinPartitions("league", "day_num", "row_no")


def _train_incrementally_by_day(
    games: DataFrame, model_state: dict[str, list]
) -> tuple[DataFrame, dict]:
    """Return the weights at the start of each league's arrival days, and the final moment sums."""
    daily_moments = games.groupBy("league", "day_num").agg(
        discriminant.moment_sums(FEATURES)
    )
    zero_moments = np.zeros((1 + len(FEATURES), 1 + len(FEATURES)))

    model_state, weight_rows = dict(model_state), []
    for league, day, day_moments in sorted(daily_moments.collect()):
        moments = np.array(model_state.get(league, zero_moments))
        weights = [0.0, *discriminant.weights(moments).tolist()]
        weight_rows.append((league, day, int(moments[0, 0]), weights))
        model_state[league] = (moments + day_moments).tolist()
    schema = "league string, day_num int, games_learned bigint, weights array<double>"
    return (
        broadcast(create_local_dataframe(games.sparkSession, weight_rows, schema)),
        model_state,
    )
