"""Team statistics. All are sums and means, so map-side aggregation absorbs skew from hot teams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from hoopcast.functions.common import coalesce_zero, all_not_null, sum_columns
from hoopcast.operators.games import (
    filter_distinct_team_games,
    opposing,
    own,
    filter_scored_games,
    build_team_games,
    venue,
    win_margin,
)
from hoopcast.operators.seeds import deduplicate_team_seeds
from hoopcast.schemas import TEAM_ID_COLUMNS, TEAM_SEASON_KEYS

TOTAL_COLUMNS = ["wins", "losses", "points_scored", "points_allowed"]
RATE_COLUMNS = ["win_pct", "avg_points_scored", "avg_points_allowed"]


def season_totals(results: DataFrame, *more: Column) -> DataFrame:
    """Aggregate complete games per team and season into `TOTAL_COLUMNS` and any `more` aggregates."""
    return (
        build_team_games(filter_scored_games(results))
        .groupBy(TEAM_SEASON_KEYS)
        .agg(
            F.sum("win_flag").alias("wins"),
            F.sum(1 - col("win_flag")).alias("losses"),
            *sum_columns("points_scored", "points_allowed"),
            *more,
        )
    )


def add_per_game_rates(totals: DataFrame) -> DataFrame:
    """Add `games` and the per-game `RATE_COLUMNS` to season totals."""
    game_count = col("wins") + col("losses")
    return totals.withColumns(
        {
            "games": game_count,
            "win_pct": col("wins") / game_count,
            "avg_points_scored": col("points_scored") / game_count,
            "avg_points_allowed": col("points_allowed") / game_count,
        }
    )


def compute_team_season_stats(
    regular_results: DataFrame, teams: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Compute the record, scoring and tournament seed of each team in `teams`, per season played."""
    stats = add_per_game_rates(season_totals(regular_results)).join(
        teams, ["league", "team_id"], "left_semi"
    )
    return stats.join(deduplicate_team_seeds(seeds), TEAM_SEASON_KEYS, "left").select(
        *TEAM_SEASON_KEYS,
        "wins",
        "losses",
        col("games").alias("games_played"),
        *RATE_COLUMNS,
        (col("avg_points_scored") - col("avg_points_allowed")).alias("point_diff"),
        "seed_code",
        "seed_number",
    )


def compute_season_summary(regular_results: DataFrame) -> DataFrame:
    """Compute games, rates and overtimes per game by team and season, including unlisted teams."""
    totals = add_per_game_rates(
        season_totals(regular_results, avg(coalesce_zero("num_ot")).alias("ot_rate"))
    )
    return totals.select(*TEAM_SEASON_KEYS, "games", *RATE_COLUMNS, "ot_rate")


def compute_win_loss_splits(regular_results: DataFrame) -> DataFrame:
    """Compute scoring in wins and in losses per team and season, with zeros for an empty split."""

    def build_split_aggregates(
        win_flag: int, count_alias: str, prefix: str
    ) -> list[Column]:
        in_split = col("win_flag") == win_flag
        return [
            count_if(in_split).alias(count_alias),
            *(
                coalesce_zero(avg(when(in_split, col(column)))).alias(
                    f"{prefix}_{column}"
                )
                for column in ("points_scored", "points_allowed")
            ),
            coalesce_zero(F.sum(when(in_split, col("num_ot")))).alias(
                f"{prefix}_overtimes"
            ),
        ]

    games = build_team_games(filter_scored_games(regular_results))
    return games.groupBy(TEAM_SEASON_KEYS).agg(
        *build_split_aggregates(1, "wins", "win"),
        *build_split_aggregates(0, "losses", "loss"),
    )


def compute_overall_stats(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute all-time stats for `teams`; a team that never played has 0 games and null rates."""
    stats = (
        build_team_games(results)
        .groupBy("team_id", "league")
        .agg(
            count("*").alias("games"),
            avg("win_flag").alias("win_pct"),
            avg("points_scored").alias("avg_points_scored"),
            avg("points_allowed").alias("avg_points_allowed"),
        )
    )
    teams_with_stats = teams.join(stats, ["team_id", "league"], "left")
    return teams_with_stats.select(
        "team_id", "league", coalesce_zero("games").alias("games"), *RATE_COLUMNS
    )


def compute_home_advantage(regular_results: DataFrame) -> DataFrame:
    """Compute each team's home and away records, and its mean home margin minus mean away margin."""
    valid_results = filter_distinct_team_games(regular_results).filter(
        win_margin().isNotNull()
    )
    games = build_team_games(
        valid_results.filter(col("w_loc").isin("H", "A"))
    ).withColumn("venue", venue())
    is_home = col("venue") == "H"
    is_away = col("venue") == "A"

    def avg_if(column: str, condition: Column) -> Column:
        return avg(when(condition, col(column)))

    return games.groupBy("league", "team_id").agg(
        count_if(is_home).alias("home_games"),
        count_if(is_away).alias("away_games"),
        avg_if("win_flag", is_home).alias("home_win_pct"),
        avg_if("win_flag", is_away).alias("away_win_pct"),
        (avg_if("margin", is_home) - avg_if("margin", is_away)).alias("margin_gain"),
    )


def compute_shooting_efficiency(box_scores: DataFrame) -> DataFrame:
    """Compute team and opponent effective field goal percentage, weighting three-pointers by 1.5."""
    shot_columns = [
        f"{side}_{stat}" for side in "wl" for stat in ("fgm", "fga", "fgm3")
    ]
    valid_box_scores = box_scores.filter(
        (col("phase") == "regular")
        & all_not_null("season", *TEAM_ID_COLUMNS, *shot_columns)
    )

    def effective_fg_pct(get_stat: Callable[[str], Column]) -> Column:
        return try_divide(
            F.sum(get_stat("fgm")) + 0.5 * F.sum(get_stat("fgm3")),
            F.sum(get_stat("fga")),
        )

    return (
        build_team_games(valid_box_scores)
        .groupBy(TEAM_SEASON_KEYS)
        .agg(
            count("*").alias("games"),
            effective_fg_pct(own).alias("shooting_efficiency"),
            effective_fg_pct(opposing).alias("opponent_efficiency"),
        )
    )
