"""Row-level data quality checks on results and seeds, to run before features are built."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from hoopcast.functions.common import all_not_null
from hoopcast.functions.ids import pair_join_keys
from hoopcast.functions.seeds import SEED_CODE_PATTERN
from hoopcast.operators.games import LOCATIONS
from hoopcast.operators.skew import Lookup, team_column_name
from hoopcast.schemas import GAME_KEYS, SCORE_COLUMNS, TEAM_ID_COLUMNS, TEAM_SEASON_KEYS


@dataclass(frozen=True)
class ValidationRules:
    """Data quality constraints for a table.

    `row_checks` returns the row-level failure conditions. `team_columns` must reference the teams
    table. `key` must be unique, and `derived_key` may compute some of its columns.
    """

    required: list[str]
    row_checks: Callable[[], dict[str, Column]]
    team_columns: list[str]
    key: list[str]
    derived_key: Callable[[], dict[str, Column]] = dict

    @property
    def check_names(self) -> list[str]:
        return [*self.row_checks(), "unknown_team", "repeated_key"]


def _result_checks() -> dict[str, Column]:
    return {
        "missing_value": ~all_not_null(
            "season", "day_num", *TEAM_ID_COLUMNS, *SCORE_COLUMNS
        ),
        "same_team": col("w_team_id") == col("l_team_id"),
        "score_order": col("w_score") <= col("l_score"),
        "bad_location": col("w_loc").isNull() | ~col("w_loc").isin(LOCATIONS),
    }


def _seed_checks() -> dict[str, Column]:
    return {
        "missing_value": ~all_not_null("season", "seed_code", "team_id"),
        "bad_code": ~col("seed_code").rlike(SEED_CODE_PATTERN),
    }


def _pair_if_complete() -> dict[str, Column]:
    has_both_teams = all_not_null(*TEAM_ID_COLUMNS)
    return {
        name: when(has_both_teams, team_id)
        for name, team_id in pair_join_keys(*TEAM_ID_COLUMNS).items()
    }


RESULT_RULES = ValidationRules(
    required=[
        "row_no",
        "league",
        "season",
        "day_num",
        *TEAM_ID_COLUMNS,
        *SCORE_COLUMNS,
        "w_loc",
    ],
    row_checks=_result_checks,
    team_columns=TEAM_ID_COLUMNS,
    key=GAME_KEYS,
    derived_key=_pair_if_complete,
)
SEED_RULES = ValidationRules(
    required=["row_no", *TEAM_SEASON_KEYS, "seed_code"],
    row_checks=_seed_checks,
    team_columns=["team_id"],
    key=TEAM_SEASON_KEYS,
)


def build_listed_teams_lookup(teams: DataFrame) -> Lookup:
    keys = ["league", "team_id"]
    return Lookup(teams.select(*keys, lit(True).alias("listed")), keys)


def find_failing_rows(
    table: DataFrame, rules: ValidationRules, teams: Lookup
) -> DataFrame:
    """Return each invalid row once per failed check, labelled with its `check_name`."""
    df = table.withColumns(rules.derived_key())
    duplicate_keys = (
        df.filter(all_not_null(*rules.key))
        .groupBy(rules.key)
        .agg(F.min("row_no").alias("first_row_no"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    df = Lookup(duplicate_keys, rules.key).join(df, spread_by=["row_no"], how="left")
    df = teams.join_teams(df, *rules.team_columns, spread_by=["row_no"], how="left")

    has_unknown_team = lit(False)
    for team_column in rules.team_columns:
        has_unknown_team |= (
            col(team_column).isNotNull()
            & col(team_column_name(team_column, "listed")).isNull()
        )

    checks = rules.row_checks() | {
        "unknown_team": has_unknown_team,
        "repeated_key": col("row_no") > col("first_row_no"),
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    flagged = df.select(*table.columns, explode(failed_checks).alias("check_name"))
    return flagged.filter(col("check_name").isNotNull())
