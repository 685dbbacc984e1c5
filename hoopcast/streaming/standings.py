"""Streaming jobs that incrementally maintain team statistics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)

from hoopcast.functions.common import coalesce_zero
from hoopcast.operators import team_stats
from hoopcast.operators.momentum import game_sequence, momentum_range
from hoopcast.operators.rows import last_per_key
from hoopcast.operators.skew import Lookup
from hoopcast.schemas import SEASON_KEYS, TEAM_SEASON_KEYS
from hoopcast.sources.keyed_table import KeyedTable
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import Tables
from hoopcast.streaming.batches import process_available_batches

TEAM_BUCKETS = 8


def stream_team_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each team's season statistics in `standings/` as results arrive.

    Spark's state store holds one row of totals per team season, and each batch upserts only the
    rows it changed.
    """
    out = Folder.output(spark, out_dir)
    standings_table = KeyedTable(out / "standings", _get_latest_standings, SEASON_KEYS)

    results = Tables(spark, data_dir).stream("regular_results")
    totals = team_stats.season_totals(results, F.max("loaded_at").alias("updated_at"))
    # The state store only advances when a batch is consumed, so retried batches are upserted too.
    process_available_batches(
        team_stats.add_per_game_rates(totals),
        lambda df, _: standings_table.upsert(df),
        out,
        "update",
    )
    return standings_table.read().select(
        *TEAM_SEASON_KEYS, "wins", "losses", *team_stats.RATE_COLUMNS, "updated_at"
    )


def stream_momentum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    team_buckets: int = TEAM_BUCKETS,
) -> DataFrame:
    """Track each team's momentum, with its season high and low, in `momentum/`.

    In-order games update a team's stored row incrementally. A team's season is recomputed only when
    a game arrives out of order. To support this, `games/` splits each season into `team_buckets`
    hash buckets, and only the team's bucket is read. The bucket count is fixed on the first run.
    """
    out = Folder.output(spark, out_dir)
    games_table = KeyedTable(out / "games", lambda df: df, [*SEASON_KEYS, "bucket"])
    momentum_table = KeyedTable(out / "momentum", _get_latest_standings, SEASON_KEYS)
    team_buckets = games_table.note() or team_buckets
    bucket = pmod(F.hash("team_id"), lit(team_buckets))

    def update_momentum(batch_df: DataFrame, batch_id: int) -> None:
        games = materialize(batch_df)

        def load_season_games(teams: DataFrame) -> DataFrame:
            stored_games = games_table.read(
                touched_by=teams.withColumn("bucket", bucket)
            )
            return stored_games.drop("bucket").unionByName(games)

        # Commit momentum first, so a retried batch never reads its own games back as history.
        if not momentum_table.has_batch(batch_id):
            updates = momentum_range(games)
            if games_table.exists():
                updates = _merge_standings(
                    updates, momentum_table.read(touched_by=games), load_season_games
                )
            momentum_table.upsert(updates, batch_id)
        games_table.upsert(
            games.withColumn("bucket", bucket), batch_id, note=team_buckets
        )

    process_available_batches(
        game_sequence(Tables(spark, data_dir).stream("regular_results")),
        update_momentum,
        out,
    )
    return momentum_table.read().drop("first_game", "last_game")


def _merge_standings(
    batch_stats: DataFrame,
    stored_stats: DataFrame,
    load_season_games: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a full-season row for each team in `batch_stats`, which covers only the new games."""
    stats_struct = struct(stored_stats.drop(*TEAM_SEASON_KEYS).columns)
    previous_stats = stored_stats.select(
        *TEAM_SEASON_KEYS, stats_struct.alias("before")
    )
    joined = materialize(batch_stats.join(previous_stats, TEAM_SEASON_KEYS, "left"))
    is_late = (col("first_game") < col("before.last_game")).eqNullSafe(True)

    offset = coalesce_zero("before.momentum")
    is_peak_unchanged = col("before.peak_momentum") >= offset + col("peak_momentum")
    incremental_stats = joined.filter(~is_late).withColumns(
        {
            "games": coalesce_zero("before.games") + col("games"),
            "momentum": offset + col("momentum"),
            "peak_momentum": greatest(
                "before.peak_momentum", offset + col("peak_momentum")
            ),
            "low_momentum": least("before.low_momentum", offset + col("low_momentum")),
            "peak_day": when(is_peak_unchanged, col("before.peak_day")).otherwise(
                col("peak_day")
            ),
            "first_game": coalesce("before.first_game", "first_game"),
        }
    )
    late_teams = Lookup(
        joined.filter(is_late).select(TEAM_SEASON_KEYS), TEAM_SEASON_KEYS
    )
    season_games = load_season_games(late_teams.rows)
    recomputed_stats = momentum_range(
        late_teams.join(season_games, spread_by=["row_no"], how="left_semi")
    )
    return recomputed_stats.unionByName(incremental_stats.drop("before"))


def _get_latest_standings(versions: DataFrame) -> DataFrame:
    """Return each team season's latest row: the one with most games, as games are append-only."""
    return last_per_key(versions, TEAM_SEASON_KEYS, ["games"])
