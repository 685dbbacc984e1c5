"""Grading, publishing and auditing of submitted forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, max_by, when

from hoopcast.functions.common import coalesce_zero
from hoopcast.functions.ids import infer_league, in_league, matchup_id, pair_join_keys
from hoopcast.functions.probability import (
    complement_if,
    is_probability,
    predicted_class,
)
from hoopcast.operators.labels import is_higher_id_first
from hoopcast.operators.matchups import by_league, add_id_parts
from hoopcast.operators.skew import find_hot_keys, salted_join
from hoopcast.schemas import LEAGUES, PAIR_KEYS, SEASON_PAIR_KEYS


def grade_forecasts(
    forecasts: DataFrame, outcomes: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Join valid forecasts to game outcomes and compare each with the `result` for team 1."""
    valid_df = by_league(forecasts.filter(is_probability(col("pred"))))
    winners = outcomes.select(*SEASON_PAIR_KEYS, "low_won")
    keyed_df = valid_df.withColumns(pair_join_keys("team1_id", "team2_id"))
    matched_df = salted_join(
        keyed_df,
        winners,
        SEASON_PAIR_KEYS,
        find_hot_keys(keyed_df, SEASON_PAIR_KEYS),
        ["row_no"],
    )

    pred_class = predicted_class(col("pred"), threshold)
    result = complement_if(is_higher_id_first(), col("low_won"))
    return matched_df.select(
        "league",
        "row_no",
        "forecaster",
        "season",
        "pred",
        pred_class.alias("pred_class"),
        result.alias("result"),
        (pred_class == result).alias("correct"),
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each forecaster's latest valid forecast per matchup, as the lower team id's win probability."""
    valid_df = add_id_parts(forecasts.filter(is_probability(col("pred")))).filter(
        "well_formed"
    )
    low_win_prob = complement_if(is_higher_id_first(), col("pred"))
    return (
        valid_df.withColumns(pair_join_keys("team1_id", "team2_id"))
        .groupBy("forecaster", "season", *PAIR_KEYS)
        .agg(max_by(low_win_prob, "row_no").alias("pred"))
        .withColumn("id", matchup_id("season", *PAIR_KEYS))
        .withColumn("league", infer_league(col("id")))
    )


def get_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the rows that `get_latest_forecasts` rejects as invalid, each with its `reason`."""
    id_error = when(~col("well_formed"), "malformed_id")
    reason = id_error.when(~is_probability(col("pred")), "bad_pred")
    flagged_df = add_id_parts(forecasts).select(
        *forecasts.columns, reason.alias("reason")
    )
    return flagged_df.filter(col("reason").isNotNull())


def audit_forecasts(forecasts: DataFrame, template: DataFrame) -> DataFrame:
    """Count each forecaster's total, per-league, invalid and duplicate rows, and missing template ids."""
    counts_by_id = forecasts.groupBy("forecaster", "id").agg(
        count("*").alias("sent"), count_if(~is_probability(col("pred"))).alias("bad")
    )
    flagged_df = counts_by_id.join(
        template.select("id", lit(True).alias("requested")), "id", "left"
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("sent"))))

    counts = flagged_df.groupBy("forecaster").agg(
        F.sum("sent").alias("total_rows"),
        *(
            count_rows_where(in_league(col("id"), league)).alias(
                f"{league.lower()}_rows"
            )
            for league in LEAGUES
        ),
        F.sum("bad").alias("bad_pred_rows"),
        count_rows_where(col("requested").isNull()).alias("unknown_id_rows"),
        (count_rows_where(col("id").isNotNull()) - count("id")).alias("repeated_rows"),
        count("requested").alias("covered_ids"),
    )
    missing_ids = template.select(count("*")).scalar() - col("covered_ids")
    return counts.withColumn("missing_ids", missing_ids).drop("covered_ids")


def count_predictions(predictions: DataFrame) -> DataFrame:
    """Count predictions per league, with a grand total row labelled `all`."""
    league = when(grouping("league") == 1, "all").otherwise(col("league"))
    return (
        predictions.rollup("league")
        .agg(league.alias("name"), count("*").alias("predictions"))
        .select(col("name").alias("league"), "predictions")
    )
