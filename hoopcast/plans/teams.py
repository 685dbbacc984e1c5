"""Jobs that compute team statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from hoopcast.concurrency import run_concurrently
from hoopcast.functions.common import all_not_null
from hoopcast.operators import cities, games, momentum, scaling, schedule, team_stats
from hoopcast.operators.rows import union_all
from hoopcast.plans import inputs
from hoopcast.schemas import TEAM_SEASON_KEYS
from hoopcast.sources import deliveries
from hoopcast.sources.csv_folders import read_csv, write_csv
from hoopcast.sources.reports import write_report
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import Tables

CONTINUOUS_FEATURES = ["win_margin", "shooting_efficiency", "sos_rating"]


def build_team_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the win-loss record, scoring statistics and tournament seed per listed team and season.

    Writes `team_seasons/`. Games missing a season, team or score are written to `quarantine/`.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)
    team_seasons_df, _ = run_concurrently(
        spark,
        lambda: (out / "team_seasons").write_table(inputs.load_team_seasons(tables)),
        lambda: (out / "quarantine").write_table(
            games.filter_incomplete_games(tables["regular_results"])
        ),
    )
    write_report(
        out,
        "team_seasons",
        team_seasons_df.groupBy("league").agg(count("*").alias("team_seasons")),
    )
    return team_seasons_df


def build_season_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write game count, win rate, mean points and overtime rate per team season as CSV.

    Includes every team with a complete game, even if it is not in the teams table. `ot_rate` is
    overtime periods per game, so it may exceed 1. Writes `season_summary/`; a rerun overwrites it.
    """
    summary_df = team_stats.compute_season_summary(
        Tables(spark, data_dir)["regular_results"]
    )
    folder = Folder.output(spark, out_dir) / "season_summary"
    write_csv(summary_df, folder)
    return read_csv(folder, summary_df.schema)


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine regular-season and tournament results into one row per team and game.

    Each row has the game date and the points, margin and venue from that team's perspective. Games
    missing a team are dropped; duplicates and other nulls are preserved.
    """
    tables = Tables(spark, data_dir)
    return games.build_game_log(
        tables["regular_results"], tables["tourney_results"], tables["seasons"]
    )


def team_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time statistics for every listed team, including teams with no games.

    Covers regular-season and tournament games of all seasons. Each mean ignores nulls independently.
    """
    tables = Tables(spark, data_dir)
    return team_stats.compute_overall_stats(
        inputs.load_all_results(tables), tables["teams"]
    )


def win_loss_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring statistics per season, split by wins and losses.

    Returns one row per team season with a complete game. A split with no games is filled with zeros.
    """
    return team_stats.compute_win_loss_splits(
        Tables(spark, data_dir)["regular_results"]
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home-court advantage over all seasons.

    `margin_gain` is mean home margin minus mean away margin. Neutral and unknown venues are excluded.
    """
    return team_stats.compute_home_advantage(Tables(spark, data_dir)["regular_results"])


def shooting_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team and opponent shooting efficiency per season from box scores.

    Efficiency is the effective field goal percentage over the whole regular season: field goals
    made per attempt, with three-pointers weighted 1.5.
    """
    return team_stats.compute_shooting_efficiency(Tables(spark, data_dir)["box_scores"])


def build_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative wins, games and momentum for each team's games, in chronological order.

    Momentum is season-to-date wins minus losses. `prior_momentum` excludes the current game, so only
    it can be used as a feature without target leakage. Late-arriving rows are ordered by game day.
    """
    sequence_df = momentum.game_sequence(Tables(spark, data_dir)["regular_results"])
    return momentum.momentum(sequence_df).orderBy(
        "season", "day_num", "team_id", "row_no", "win_flag"
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's end-of-season form: its last ten games and its streaks.

    Returns one row per team season. `closing_streak` is positive for wins and negative for losses.
    """
    return momentum.recent_form(
        momentum.game_sequence(Tables(spark, data_dir)["regular_results"])
    )


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's strength of schedule from its opponents' win rates.

    `sos_rating` is the mean, over the team's games, of the opponent's win rate excluding
    head-to-head games. Opponents that played no other team are excluded.
    """
    return schedule.strength_of_schedule(Tables(spark, data_dir)["regular_results"])


def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conferences by their teams' results in inter-conference games.

    Returns one row per league, season and conference. Names are trimmed and lowercased, and a team
    listed in several conferences is assigned to the first alphabetically.
    """
    tables = Tables(spark, data_dir)
    return schedule.conference_strength(
        tables["team_conferences"], tables["regular_results"]
    )


def scale_continuous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize win margin, shooting efficiency and strength of schedule per league.

    Returns one row per listed team season, with the seed unscaled. Means and standard deviations
    are computed across all seasons, and nulls are preserved.
    """
    features_df = materialize(
        inputs.load_team_seasons(Tables(spark, data_dir))
        .withColumnRenamed("point_diff", "win_margin")
        .join(shooting_efficiency(spark, data_dir), TEAM_SEASON_KEYS, "left")
        .join(strength_of_schedule(spark, data_dir), TEAM_SEASON_KEYS, "left")
        .select(*TEAM_SEASON_KEYS, "seed_number", *CONTINUOUS_FEATURES)
    )
    scaling_params = scaling.fit_scaling(features_df, CONTINUOUS_FEATURES, fill=False)
    return scaling.standardize(
        features_df, scaling_params, CONTINUOUS_FEATURES, fill=False
    )


def games_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game counts and scoring per city, from delivered or imported city and game-city files.

    Duplicate game or city records are resolved by keeping the last. Cities missing from the lookup
    have a null name and state.
    """
    tables = Tables(spark, data_dir)

    def load_records(file_spec: deliveries.FileSpec) -> DataFrame:
        delivered_df = deliveries.get_accepted_rows(
            deliveries.parse_lines(tables["csv_lines"], file_spec)
        )
        imported_df = tables.imported(file_spec.dataset).withColumnRenamed(
            "row_no", "line_id"
        )
        return union_all([delivered_df, imported_df.filter(all_not_null("city_id"))])

    game_cities_df = load_records(deliveries.GAME_CITY_FILES)
    cities_df = load_records(deliveries.CITY_FILES)
    return cities.aggregate_games_by_city(
        tables["regular_results"], game_cities_df, cities_df
    )
