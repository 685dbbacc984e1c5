"""Input table schemas and column groups shared across modules."""

from collections.abc import Iterable

LEAGUES = ("M", "W")
RANKED_LEAGUE = "M"

SEASON_KEYS = ["league", "season"]
TEAM_SEASON_KEYS = [*SEASON_KEYS, "team_id"]
PAIR_KEYS = ["low_team_id", "high_team_id"]
SEASON_PAIR_KEYS = [*SEASON_KEYS, *PAIR_KEYS]
GAME_KEYS = [*SEASON_KEYS, "day_num", *PAIR_KEYS]
TOURNAMENT_KEYS = [*SEASON_KEYS, "tourney_id"]

TEAM_ID_COLUMNS = ["w_team_id", "l_team_id"]
SCORE_COLUMNS = ["w_score", "l_score"]
REPORTED_GAME_KEYS = [*SEASON_KEYS, "day_num", *TEAM_ID_COLUMNS]
GAME_DETAIL_COLUMNS = ["w_team_id", *SCORE_COLUMNS, "w_loc", "num_ot"]

# Box score counts for each team: field goals, three-pointers and free throws made and attempted,
# offensive and defensive rebounds, and turnovers.
BOX_COUNT_COLUMNS = [
    "fgm",
    "fga",
    "fgm3",
    "fga3",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "turnovers",
]

_SCORELINE_SCHEMA = "season int, day_num int, w_team_id bigint, w_score int, l_team_id bigint, l_score int"
_BOX_COUNTS_SCHEMA = ", ".join(
    f"{side}_{stat} int" for side in "wl" for stat in BOX_COUNT_COLUMNS
)
_RESULTS_SCHEMA = f"row_no bigint, league string, {_SCORELINE_SCHEMA}, w_loc string, num_ot int, loaded_at timestamp"

TABLE_SCHEMAS = {
    "regular_results": _RESULTS_SCHEMA,
    "tourney_results": _RESULTS_SCHEMA,
    "box_scores": (
        f"row_no bigint, league string, phase string, {_SCORELINE_SCHEMA}, {_BOX_COUNTS_SCHEMA}, "
        "loaded_at timestamp"
    ),
    "tourney_seeds": (
        "row_no bigint, league string, season int, tourney_id bigint, seed_code string, "
        "team_id bigint"
    ),
    "tourney_slots": (
        "row_no bigint, league string, season int, tourney_id bigint, slot string, "
        "strong_seed string, weak_seed string"
    ),
    "teams": "team_id bigint, league string, team_name string, first_season int, last_season int",
    "team_conferences": "team_id bigint, league string, season int, conf_abbrev string",
    "rankings": (
        "team_id bigint, season int, ranking_day_num int, system_name string, ordinal_rank int"
    ),
    "submission_template": "id string, stage int",
    "forecasts": "row_no bigint, forecaster string, id string, pred double",
    "csv_lines": (
        "line_id bigint, file_name string, line_no int, line string, received_at timestamp"
    ),
    "seasons": "season int, league string, day_zero date",
}

# Tables that exist only in data folders imported from season files.
IMPORTED_TABLE_SCHEMAS = {
    "game_cities": (
        "row_no bigint, league string, season int, day_num int, w_team_id bigint, "
        "l_team_id bigint, city_id bigint"
    ),
    "cities": "row_no bigint, city_id bigint, city string, state string",
    "conferences": "row_no bigint, conf_abbrev string, description string",
}

# Matchup features, each computed as team 1's statistic minus team 2's.
FEATURE_TYPES = {
    "win_pct_diff": "double",
    "point_diff_diff": "double",
    "avg_points_scored_diff": "double",
    "avg_points_allowed_diff": "double",
    "games_played_diff": "bigint",
    "seed_number_diff": "int",
}
FEATURES = list(FEATURE_TYPES)

# Identifier and label columns of a feature table. Any other column is treated as a feature.
NON_FEATURE_TYPES = {
    "league": "string",
    "id": "string",
    "stage": "int",
    "season": "int",
    "team1_id": "bigint",
    "team2_id": "bigint",
    "result": "int",
    "played": "boolean",
    "known_result": "int",
}


def feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the feature column names, excluding identifier and label columns."""
    return [column for column in columns if column not in NON_FEATURE_TYPES]


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a `ValueError` that names `source_name` if any required column is missing."""
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {', '.join(missing)}")
