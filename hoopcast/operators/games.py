"""Validity filters and per-team views for the game result tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, explode, lit, translate, when

from hoopcast.functions.common import all_not_null
from hoopcast.functions.ids import pair_join_keys
from hoopcast.schemas import SCORE_COLUMNS, SEASON_KEYS, TEAM_ID_COLUMNS

LOCATIONS = ["H", "A", "N"]
LAST_DAY = 365


def filter_identified_games(results: DataFrame) -> DataFrame:
    """Keep rows where the season and both team ids are non-null."""
    return results.filter(all_not_null("season", *TEAM_ID_COLUMNS))


def filter_scored_games(results: DataFrame) -> DataFrame:
    """Keep rows where the season, both team ids and both scores are non-null."""
    return results.filter(all_not_null("season", *TEAM_ID_COLUMNS, *SCORE_COLUMNS))


def filter_incomplete_games(results: DataFrame) -> DataFrame:
    """Keep the rows that `filter_scored_games` drops."""
    return results.filter(~all_not_null("season", *TEAM_ID_COLUMNS, *SCORE_COLUMNS))


def filter_dated_games(results: DataFrame) -> DataFrame:
    """Keep rows where the season, day and both team ids are non-null."""
    return results.filter(all_not_null("season", "day_num", *TEAM_ID_COLUMNS))


def filter_distinct_team_games(results: DataFrame) -> DataFrame:
    """Keep rows where the two team ids are non-null and different."""
    return results.filter(col("w_team_id") != col("l_team_id"))


def filter_team_games(results: DataFrame, team_id: int, season: int) -> DataFrame:
    """Keep the given team's games in the given season, won or lost."""
    involves_team = (col("w_team_id") == team_id) | (col("l_team_id") == team_id)
    return results.filter((col("season") == season) & involves_team)


def union_phases(regular_results: DataFrame, tourney_results: DataFrame) -> DataFrame:
    """Union regular-season and tournament results, tagging each row with its `phase`."""
    return regular_results.withColumn("phase", lit("regular")).unionByName(
        tourney_results.withColumn("phase", lit("tourney"))
    )


def add_team_pair_columns(results: DataFrame) -> DataFrame:
    """Add `low_team_id` and `high_team_id` to rows where both team ids are non-null."""
    return results.withColumns(pair_join_keys(*TEAM_ID_COLUMNS))


def win_margin() -> Column:
    return col("w_score").cast("bigint") - col("l_score")


def game_date() -> Column:
    """Return `day_zero` plus `day_num` days, or null if `day_num` is out of range."""
    return when(col("day_num").between(0, LAST_DAY), date_add("day_zero", "day_num"))


def own(column: str) -> Column:
    """Return the team's value of a `w_`/`l_` column pair, for `explode_game_sides` rows."""
    return when(col("win_flag") == 1, col(f"w_{column}")).otherwise(col(f"l_{column}"))


def opposing(column: str) -> Column:
    """Return the opponent's value of a `w_`/`l_` column pair, for `explode_game_sides` rows."""
    return when(col("win_flag") == 1, col(f"l_{column}")).otherwise(col(f"w_{column}"))


def explode_game_sides(results: DataFrame) -> DataFrame:
    """Explode each game into a winner row (`win_flag` 1) and a loser row (0) in a single scan."""
    sides = results.withColumn("win_flag", explode(lit([1, 0])))
    return sides.withColumns(
        {"team_id": own("team_id"), "opponent_id": opposing("team_id")}
    )


def build_team_games(results: DataFrame) -> DataFrame:
    """Return one row per team and game, with points scored, points allowed and margin."""
    points_scored = own("score")
    points_allowed = opposing("score")
    margin = points_scored.cast("bigint") - points_allowed
    score_columns = {
        "points_scored": points_scored,
        "points_allowed": points_allowed,
        "margin": margin,
    }
    return explode_game_sides(results).withColumns(score_columns)


def venue() -> Column:
    """Return the team's venue for `explode_game_sides` rows: `H`, `A`, `N`, or null if unknown."""
    location = when(col("w_loc").isin(LOCATIONS), col("w_loc"))
    return when(col("win_flag") == 1, location).otherwise(
        translate(location, "HA", "AH")
    )


def build_game_log(
    regular_results: DataFrame, tourney_results: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return one row per team and game across both phases, with the calendar date and venue."""
    games = (
        union_phases(regular_results, tourney_results)
        .filter(all_not_null(*TEAM_ID_COLUMNS))
        .join(seasons, SEASON_KEYS, "left")
    )
    return build_team_games(games).select(
        "phase",
        "row_no",
        "win_flag",
        *SEASON_KEYS,
        "day_num",
        game_date().alias("game_date"),
        "team_id",
        "opponent_id",
        "points_scored",
        "points_allowed",
        "margin",
        venue().alias("venue"),
    )
