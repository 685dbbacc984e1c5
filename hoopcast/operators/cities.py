"""Game statistics by host city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, max_by

from hoopcast.operators.rows import last_per_key
from hoopcast.operators.skew import Lookup
from hoopcast.schemas import REPORTED_GAME_KEYS


def aggregate_games_by_city(
    results: DataFrame, game_cities: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate games and scoring per city, deduplicating both lookups by highest `line_id`."""
    host_cities = game_cities.groupBy(REPORTED_GAME_KEYS).agg(
        max_by("city_id", "line_id").alias("city_id")
    )
    city_stats = (
        Lookup(host_cities, REPORTED_GAME_KEYS)
        .join(results, spread_by=["row_no"])
        .groupBy("city_id")
        .agg(
            count("*").alias("games"),
            count_if(col("w_loc") == "N").alias("neutral_games"),
            avg(col("w_score").cast("bigint") + col("l_score")).alias(
                "avg_total_points"
            ),
        )
    )
    city_records = cities.select("city_id", "city", "state", "line_id")
    city_names = last_per_key(city_records, ["city_id"], ["line_id"])
    return city_stats.join(city_names, "city_id", "left").select(
        "city_id", "city", "state", "games", "neutral_games", "avg_total_points"
    )
