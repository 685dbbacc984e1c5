"""Matchup labels derived from historical head-to-head results."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    try_divide,
    when,
)

from hoopcast.functions.draws import DEFAULT_SEED, random_bit
from hoopcast.functions.ids import pair_join_keys
from hoopcast.functions.probability import complement_if
from hoopcast.operators.games import filter_identified_games, add_team_pair_columns
from hoopcast.schemas import SEASON_KEYS, SEASON_PAIR_KEYS

log = logging.getLogger(__name__)


def build_pair_outcomes(
    games: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the outcome of the last reported game for each season and team pair.

    `games` must have a `phase` column. Tournament rows sort after all regular-season rows, and
    `row_no` orders the rows within a phase.

    Pairs rarely repeat, so map-side aggregation holds an entire input split in memory. If
    `num_partitions` is given, the games are repartitioned by season and pair first.
    """
    # Pack both flags into one integer to reduce shuffle size.
    flags = (col("w_team_id") == col("low_team_id")).cast("int")
    flags += when(col("phase") == "tourney", 2).otherwise(0)
    pair_games = add_team_pair_columns(filter_identified_games(games)).select(
        *SEASON_PAIR_KEYS, "row_no", flags.alias("flags")
    )
    low_won = col("flags") % 2 == 1
    in_tourney = col("flags") >= 2

    # Unlike `max_by` over a struct, plain `max` lets Spark aggregate without sorting.
    def max_row_no_where(condition: Column) -> Column:
        return F.max(when(condition, col("row_no")))

    has_tourney_game = max_row_no_where(in_tourney).isNotNull()
    deciding_row_no = coalesce(max_row_no_where(in_tourney), F.max("row_no"))
    last_low_win_row_no = when(
        has_tourney_game, max_row_no_where(in_tourney & low_won)
    ).otherwise(max_row_no_where(low_won))
    return (
        (
            pair_games.repartition(num_partitions, *SEASON_PAIR_KEYS)
            if num_partitions
            else pair_games
        )
        .groupBy(SEASON_PAIR_KEYS)
        .agg(
            last_low_win_row_no.eqNullSafe(deciding_row_no)
            .cast("int")
            .alias("low_won"),
            when(has_tourney_game, "tourney")
            .otherwise("regular")
            .alias("deciding_phase"),
            deciding_row_no.alias("deciding_row_no"),
            count("*").alias("meetings"),
        )
    )


def is_higher_id_first() -> Column:
    return col("team1_id") > col("team2_id")


def add_result_labels(matchups: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `result`: 1 if team 1 won the deciding game, 0 if it lost, null if there was none."""
    # Join on expressions to avoid shuffling a second copy of both team ids.
    join_keys = {name: col(name) for name in SEASON_KEYS} | pair_join_keys(
        "team1_id", "team2_id"
    )
    aliased_outcomes = outcomes.select(
        *(col(name).alias(f"met_{name}") for name in join_keys), "low_won"
    )
    joined = matchups.join(
        aliased_outcomes,
        [key == col(f"met_{name}") for name, key in join_keys.items()],
        "left",
    )
    result = complement_if(is_higher_id_first(), col("low_won"))
    return joined.select(*matchups.columns, result.alias("result"))


def fill_missing_labels_randomly(
    labelled: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fill `result` with a random label for unplayed matchups; add `played` and `known_result`.

    The winner is drawn per team pair, so the two orderings of a pair get opposite labels.
    """
    low_wins = random_bit(
        "unplayed", seed, "season", *pair_join_keys("team1_id", "team2_id").values()
    )
    return labelled.withColumns(
        {
            "played": col("result").isNotNull(),
            "known_result": col("result"),
            "result": coalesce("result", complement_if(is_higher_id_first(), low_wins)),
        }
    )


def randomize_single_class_labels(
    labelled: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace every `result` with a random label in leagues that have only one class."""
    league_flags = labelled.groupBy("league").agg(
        (F.min("result") == F.max("result")).alias("equal")
    )
    single_class_leagues = [
        row.league for row in league_flags.filter("equal").collect()
    ]
    if not single_class_leagues:
        return labelled
    log.warning(
        "only one class in league %s; relabelling with coins",
        ", ".join(single_class_leagues),
    )
    random_label = when(
        col("league").isin(single_class_leagues), random_bit("single class", seed, "id")
    )
    return labelled.withColumn("result", random_label.otherwise(col("result")))


def class_count_aggregates() -> list[Column]:
    """Return `wins` and `losses` aggregates, which count the rows with `result` 1 and 0."""
    result = col("result")
    return [count_if(result == 1).alias("wins"), count_if(result == 0).alias("losses")]


def summarize_label_sources(labelled: DataFrame) -> DataFrame:
    """Count the historical labels, random labels and rows of each class per league."""
    return labelled.groupBy("league").agg(
        count_if("played").alias("historical"),
        count_if(~col("played")).alias("coins"),
        *class_count_aggregates(),
    )


def summarize_label_balance(labelled: DataFrame) -> DataFrame:
    """Report label coverage and class balance per season, and flag leagues with both classes."""
    counts = labelled.groupBy(SEASON_KEYS).agg(
        count("*").alias("matchups"), *class_count_aggregates()
    )
    labelled_count = col("wins") + col("losses")
    league_window = Window.partitionBy("league")
    minority_class_count = least(
        F.sum("wins").over(league_window), F.sum("losses").over(league_window)
    )
    return counts.withColumns(
        {
            "unlabelled": col("matchups") - labelled_count,
            "coverage": labelled_count / col("matchups"),
            "win_share": try_divide("wins", labelled_count),
            "league_trainable": minority_class_count > 0,
        }
    )
