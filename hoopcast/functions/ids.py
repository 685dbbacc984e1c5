"""Column expressions for matchup ids in the format `season_team1_team2`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, greatest, least, lit, split, when

# Team ids start with 1 in the men's league and with 3 in the women's.
LEAGUE_MARKERS = {"M": "_1", "W": "_3"}

ID_PATTERN = r"\A[0-9]+_[0-9]+_[0-9]+\z"


def parse_id_fields(id_text: Column) -> Column:
    """Split an id into its three digit strings, or return null if it is malformed."""
    return when(id_text.rlike(ID_PATTERN), split(id_text, "_"))


def in_league(id_text: Column, league: str) -> Column:
    return id_text.contains(LEAGUE_MARKERS[league])


def infer_league(id_text: Column) -> Column:
    """Return the first league whose marker appears in the id, or null if none does."""
    return coalesce(
        *(when(in_league(id_text, league), league) for league in LEAGUE_MARKERS)
    )


def matchup_id(
    season: Column | str, team1: Column | str, team2: Column | str
) -> Column:
    """Build a matchup id with the teams in the given order. Return null if any part is null."""
    return concat(season, lit("_"), team1, lit("_"), team2)


def canonical_id(season: str, team1: str, team2: str) -> Column:
    """Build an order-independent matchup id, with the lower team id first."""
    return matchup_id(season, least(team1, team2), greatest(team1, team2))


def pair_join_keys(team1: str, team2: str) -> dict[str, Column]:
    """Return equi-join key columns that match a pair of teams in either order."""
    return {"low_team_id": least(team1, team2), "high_team_id": greatest(team1, team2)}
