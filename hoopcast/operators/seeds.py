"""Tournament seed parsing, deduplication and upset rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, greatest, least, when

from hoopcast.functions.common import all_not_null
from hoopcast.functions.seeds import first_number, seed_number
from hoopcast.operators.games import win_margin
from hoopcast.operators.rows import first_per_key
from hoopcast.operators.skew import Lookup
from hoopcast.schemas import TEAM_ID_COLUMNS, TEAM_SEASON_KEYS


def parse_seed_codes(seeds: DataFrame) -> DataFrame:
    """Parse each seed code in two ways: by character position and by first run of digits."""
    return seeds.select(
        "row_no",
        *TEAM_SEASON_KEYS,
        "seed_code",
        seed_number("seed_code").alias("seed_number"),
        first_number("seed_code").alias("encoded_seed"),
    )


def deduplicate_team_seeds(seeds: DataFrame) -> DataFrame:
    """Keep the first seed row per team and season, even if its code is invalid."""
    keyed_seeds = seeds.filter(all_not_null(*TEAM_SEASON_KEYS)).select(
        *TEAM_SEASON_KEYS, "row_no", "seed_code"
    )
    deduplicated = first_per_key(keyed_seeds, TEAM_SEASON_KEYS, ["row_no"])
    return deduplicated.select(
        *TEAM_SEASON_KEYS, "seed_code", seed_number("seed_code").alias("seed_number")
    )


def compute_upset_rates(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute the upset rate and the better seed's average margin per league and seed pairing."""
    seed_lookup = Lookup(
        deduplicate_team_seeds(seeds).drop("seed_code"), TEAM_SEASON_KEYS
    )
    games = seed_lookup.join_teams(tourney, *TEAM_ID_COLUMNS, spread_by=["row_no"])

    winner_seed = col("w_seed_number")
    loser_seed = col("l_seed_number")
    is_upset = winner_seed > loser_seed
    pairings = games.filter(winner_seed != loser_seed).groupBy(
        "league",
        least(winner_seed, loser_seed).alias("better_seed"),
        greatest(winner_seed, loser_seed).alias("worse_seed"),
    )
    return pairings.agg(
        count("*").alias("games"),
        count_if(is_upset).alias("upsets"),
        avg(is_upset.cast("int")).alias("upset_rate"),
        avg(when(is_upset, -win_margin()).otherwise(win_margin())).alias("avg_margin"),
    )
