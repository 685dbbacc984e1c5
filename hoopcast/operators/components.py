"""Connected components of each season's schedule graph, with teams as nodes and games as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hoopcast.operators.games import filter_distinct_team_games, filter_identified_games
from hoopcast.operators.graph import connected_components
from hoopcast.operators.skew import Lookup
from hoopcast.schemas import SEASON_KEYS, TEAM_ID_COLUMNS, TEAM_SEASON_KEYS

COMPONENT_KEY = [*SEASON_KEYS, "component_id"]


def find_schedule_components(regular_results: DataFrame) -> DataFrame:
    """Return each team season's `component_id` (smallest reachable team id) and `component_size`."""
    edges = filter_distinct_team_games(filter_identified_games(regular_results)).select(
        *SEASON_KEYS, *TEAM_ID_COLUMNS
    )
    teams = connected_components(edges, SEASON_KEYS).toDF(
        *TEAM_SEASON_KEYS, "component_id"
    )
    size_lookup = Lookup(
        teams.groupBy(COMPONENT_KEY).agg(count("*").alias("component_size")),
        COMPONENT_KEY,
    )
    return size_lookup.join(teams, spread_by=["team_id"]).select(
        *teams.columns, "component_size"
    )
