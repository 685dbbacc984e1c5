"""Data profiling for the input tables: nulls, summary statistics, distributions and coverage."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hoopcast.functions.common import coalesce_zero, sum_columns
from hoopcast.operators.games import (
    filter_identified_games,
    win_margin,
    add_team_pair_columns,
)
from hoopcast.operators.quantiles import exact_quantiles, value_counts
from hoopcast.operators.rows import explode_named_rows
from hoopcast.schemas import PAIR_KEYS, SEASON_KEYS
from hoopcast.sources.storage import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SCORE_METRIC_KEYS = ["league", "metric"]

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows, ordered by the first column."""
    return df.orderBy(df.columns[0]).limit(num_rows)


def null_counts(df: DataFrame) -> DataFrame:
    """Count rows and nulls per league and column in a single pass."""
    null_counts = {
        column: {"null_count": count_if(col(column).isNull())} for column in df.columns
    }
    counts = df.groupBy("league").agg(
        count("*").alias("row_count"), explode_named_rows("column_name", null_counts)
    )
    return counts.select("league", "column_name", "row_count", "null_count")


def describe(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and column."""
    group_keys = [*keys, "column_name"]
    counts = materialize(value_counts(df, keys, columns, "column_name"))
    quartiles = exact_quantiles(counts, group_keys, QUARTILES)
    summary = _compute_moments(counts, group_keys).join(quartiles, group_keys, "left")
    return summary.select(
        *group_keys,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _compute_moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `value_counts` output into one summary row per league and column.

    Variance uses deviations from the mean, since raw sums of squares of large ids lose precision.
    """
    value = col("value")
    non_null_count = F.sum(when(value.isNotNull(), col("weight")))
    means = counts.groupBy(*keys).agg(
        (F.sum(value * col("weight")) / non_null_count).alias("mean_value")
    )
    sum_squared_deviations = F.sum(col("weight") * F.pow(value - col("mean_value"), 2))
    return (
        counts.join(broadcast(means), list(keys))
        .groupBy(*keys, "mean_value")
        .agg(
            coalesce_zero(non_null_count).alias("value_count"),
            sqrt(try_divide(sum_squared_deviations, non_null_count - 1)).alias(
                "std_value"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def compute_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Compute the count (`games`), `share` and rank (`place`) of each category per league."""
    grouped = df.filter(col(column).isNotNull()).groupBy("league", column)
    league_window = Window.partitionBy("league")
    return grouped.agg(count("*").alias("games")).withColumns(
        {
            "share": col("games") / F.sum("games").over(league_window),
            "place": row_number().over(league_window.orderBy(desc("games"), column)),
        }
    )


def compute_score_counts(results: DataFrame) -> DataFrame:
    """Count each winning score and win margin per league, and attach their summary statistics."""
    games = results.withColumn("win_margin", win_margin())
    counts = value_counts(games, ["league"], ["w_score", "win_margin"], "metric")
    counts = counts.filter(col("value").isNotNull())
    return counts.join(_compute_moments(counts, SCORE_METRIC_KEYS), SCORE_METRIC_KEYS)


def compute_histograms(counts: DataFrame, num_bins: int = 30) -> DataFrame:
    """Build equal-width histograms from `compute_score_counts` output.

    Empty bins are included, and the last bin includes its upper edge.
    """
    padding = when(col("min_value") == col("max_value"), 0.5).otherwise(0.0)
    with_range = counts.withColumns(
        {
            "low": col("min_value") - padding,
            "span": col("max_value") - col("min_value") + 2 * padding,
        }
    )
    # Scores are integers, so a value on a bin edge divides exactly and falls in the upper bin.
    bin_no = floor((col("value") - col("low")) * num_bins / col("span")).cast("int")
    non_empty_bins = (
        with_range.groupBy(
            *SCORE_METRIC_KEYS,
            "low",
            "span",
            least(bin_no, lit(num_bins - 1)).alias("bin"),
        )
        .agg(*sum_columns("weight"))
        .groupBy(*SCORE_METRIC_KEYS, "low", "span")
        .agg(map_from_entries(collect_list(struct("bin", "weight"))).alias("filled"))
    )
    return non_empty_bins.withColumn(
        "bin_no", explode(lit(list(range(num_bins))))
    ).select(
        *SCORE_METRIC_KEYS,
        "bin_no",
        (col("low") + col("bin_no") * col("span") / num_bins).alias("bin_low"),
        (col("low") + (col("bin_no") + 1) * col("span") / num_bins).alias("bin_high"),
        coalesce_zero(try_element_at("filled", col("bin_no"))).alias("games"),
    )


def estimate_densities(counts: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute Gaussian KDEs from `compute_score_counts` output, with Scott's rule for bandwidth."""
    span = col("max_value") - col("min_value")
    grid = (
        counts.filter(span > 0)
        .withColumn("bandwidth", col("std_value") * F.pow("value_count", -0.2))
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", col("min_value") + col("point_no") * span / (num_points - 1))
    )
    distance = (col("x") - col("value")) / col("bandwidth")
    kernel = exp(-distance * distance / 2) / (col("bandwidth") * math.sqrt(2 * math.pi))
    density = F.sum(kernel * col("weight")) / F.sum("weight")
    return grid.groupBy(*SCORE_METRIC_KEYS, "point_no", "x").agg(
        density.alias("density")
    )


def season_coverage(results: DataFrame) -> DataFrame:
    """Compute row, distinct team and distinct pair counts and day range per season in one scan."""
    day_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    pairs = (
        add_team_pair_columns(filter_identified_games(results))
        .groupBy(*SEASON_KEYS, *PAIR_KEYS)
        .agg(
            count("*").alias("game_rows"),
            F.min("day_num").alias("first_day"),
            F.max("day_num").alias("last_day"),
        )
    )
    # Attribute each pair to its second team only, to avoid double counting.
    teams = (
        pairs.select("*", posexplode(array(*PAIR_KEYS)).alias("is_second", "team_id"))
        .groupBy(*SEASON_KEYS, "team_id")
        .agg(
            F.sum(col("game_rows") * col("is_second")).alias("game_rows"),
            F.sum("is_second").alias("pair_count"),
            *day_range_aggs,
        )
    )
    return teams.groupBy(SEASON_KEYS).agg(
        *sum_columns("game_rows"),
        count("*").alias("team_count"),
        *sum_columns("pair_count"),
        *day_range_aggs,
    )


def estimate_season_coverage(results: DataFrame) -> DataFrame:
    """Estimate distinct teams, pairs and cumulative pairs per season, shuffling only sketches."""
    team_sketches = (hll_sketch_agg(team, SKETCH_BITS) for team in PAIR_KEYS)
    sketches = (
        add_team_pair_columns(filter_identified_games(results))
        .groupBy(SEASON_KEYS)
        .agg(
            count("*").alias("game_rows"),
            hll_union(*team_sketches).alias("teams"),
            hll_sketch_agg(xxhash64(*PAIR_KEYS), SKETCH_BITS).alias("pairs"),
        )
    )
    cumulative_pairs = hll_union_agg("pairs").over(
        Window.partitionBy("league").orderBy("season")
    )
    return sketches.select(
        *SEASON_KEYS,
        "game_rows",
        hll_sketch_estimate("teams").alias("team_estimate"),
        hll_sketch_estimate("pairs").alias("pair_estimate"),
        hll_sketch_estimate(cumulative_pairs).alias("pair_estimate_to_date"),
    )
