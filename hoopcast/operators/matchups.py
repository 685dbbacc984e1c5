"""Matchup id parsing and features that compare the two teams' statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, first, get, lit, struct, when

from hoopcast.functions.ids import (
    LEAGUE_MARKERS,
    canonical_id,
    parse_id_fields,
    in_league,
    matchup_id,
)
from hoopcast.operators.games import explode_game_sides, filter_identified_games
from hoopcast.operators.labels import add_result_labels
from hoopcast.operators.packed_stats import BASE_STATS, pack, unpack
from hoopcast.operators.rows import explode_named_rows, add_columns_evaluated_once
from hoopcast.operators.skew import Lookup, JoinKeySource
from hoopcast.operators.team_stats import RATE_COLUMNS
from hoopcast.schemas import LEAGUES, TEAM_SEASON_KEYS, require_columns

ID_PART_TYPES = {"season": "int", "team1_id": "bigint", "team2_id": "bigint"}
REQUIRED_STATS = [
    "win_pct",
    "point_diff",
    "avg_points_scored",
    "avg_points_allowed",
    "games_played",
]


def add_id_parts(rows: DataFrame) -> DataFrame:
    """Add `well_formed` and the three numeric parts of `id`, all null for a malformed id."""
    with_fields = add_columns_evaluated_once(rows, id_fields=parse_id_fields(col("id")))
    typed_parts = {
        name: get("id_fields", index).try_cast(data_type)
        for index, (name, data_type) in enumerate(ID_PART_TYPES.items())
    }
    parsed = add_columns_evaluated_once(with_fields, **typed_parts).drop("id_fields")
    season, team1, team2 = (col(name) for name in ID_PART_TYPES)
    well_formed = season.isNotNull() & team1.isNotNull() & team2.isNotNull()
    parts = {name: when(well_formed, col(name)) for name in ID_PART_TYPES}
    return parsed.withColumns({"well_formed": well_formed, **parts})


def by_league(rows: DataFrame) -> DataFrame:
    """Parse `id`, drop malformed rows and return one row for each league the id belongs to."""
    markers = {
        league: {"marker": lit(marker)} for league, marker in LEAGUE_MARKERS.items()
    }
    candidates = (
        add_id_parts(rows)
        .filter("well_formed")
        .select("*", explode_named_rows("league", markers))
    )
    return candidates.filter(col("id").contains(col("marker"))).drop(
        "well_formed", "marker"
    )


def parse_matchup_ids(template: DataFrame) -> DataFrame:
    """Return each id with its numeric parts, canonical form and league membership flags."""
    return add_id_parts(template).select(
        "id",
        "well_formed",
        *ID_PART_TYPES,
        canonical_id(*ID_PART_TYPES).alias("canonical_id"),
        *(
            in_league(col("id"), league).alias(f"in_{league.lower()}")
            for league in LEAGUES
        ),
    )


def add_stat_differences(
    pairs: DataFrame,
    stats: Lookup,
    spread_by: Sequence[str],
    key_source: JoinKeySource | None = None,
) -> DataFrame:
    """Add `<statistic>_diff` (team 1 minus team 2), keeping pairs with both teams in `stats`."""
    use_packing = not stats.small and set(BASE_STATS) <= set(stats.rows.columns)
    lookup = stats.reshaped(pack) if use_packing else stats
    joined = lookup.join_teams(
        pairs, "team1_id", "team2_id", spread_by=spread_by, origin=key_source
    )

    def get_team_stats(team: str) -> dict[str, Column]:
        stat_names = lookup.rows.drop(*stats.keys).columns
        team_columns = {name: col(f"{team}_{name}") for name in stat_names}
        return unpack(team_columns.get, stats.rows) if use_packing else team_columns

    team1_stats = get_team_stats("team1")
    team2_stats = get_team_stats("team2")
    differences = (
        (team1_stats[name] - team2_stats[name]).alias(f"{name}_diff")
        for name in team1_stats
    )
    return joined.select(*pairs.columns, *differences)


def build_season_stats_lookup(team_seasons: DataFrame, *extra_columns: str) -> Lookup:
    """Build a lookup of the feature statistics and `extra_columns`.

    Only `seed_number` may be missing from `team_seasons`.
    """
    require_columns(
        team_seasons.columns,
        [*TEAM_SEASON_KEYS, *REQUIRED_STATS],
        "the team-season table",
    )
    if "seed_number" not in team_seasons.columns:
        team_seasons = team_seasons.withColumn("seed_number", lit(None).cast("int"))
    stats = team_seasons.select(
        *TEAM_SEASON_KEYS, *REQUIRED_STATS, "seed_number", *extra_columns
    )
    return Lookup(stats, TEAM_SEASON_KEYS)


def build_matchup_features(template: DataFrame, stats: Lookup) -> DataFrame:
    """Build features for every requested matchup whose teams both played that season."""
    return _build_features(template, _prepare_requests(template), stats)


def build_labelled_features(
    template: DataFrame, stats: Lookup, outcomes: DataFrame
) -> DataFrame:
    """Build matchup features with a `result` label, joined first while the rows are narrow."""
    return _build_features(
        template,
        add_result_labels(_prepare_requests(template), outcomes),
        stats,
        "result",
    )


def build_first_league_differences(template: DataFrame, stats: DataFrame) -> DataFrame:
    """Return every template row with the first `league` in which both teams have `stats`.

    `league` and its `<statistic>_diff` columns are null if none matches or the id is malformed.
    """
    packed = pack(stats)
    join_keys = ["season", "team_id"]
    stats_struct = struct(*packed.drop(*TEAM_SEASON_KEYS).columns)
    stats_by_team = packed.groupBy(join_keys).agg(
        *(
            first(when(col("league") == name, stats_struct), True).alias(name)
            for name in LEAGUES
        )
    )
    requests = _nullify_derivable_ids(add_id_parts(template)).drop("well_formed")
    joined = Lookup(stats_by_team, join_keys).join_teams(
        requests, "team1_id", "team2_id", spread_by=["id", *ID_PART_TYPES], how="left"
    )

    def match_league(league: str) -> Column:
        team1_packed = col(f"team1_{league}")
        team2_packed = col(f"team2_{league}")
        pair_stats = struct(
            lit(league).alias("league"),
            team1_packed.alias("one"),
            team2_packed.alias("two"),
        )
        return when(team1_packed.isNotNull() & team2_packed.isNotNull(), pair_stats)

    joined = add_columns_evaluated_once(
        joined, found=coalesce(*map(match_league, LEAGUES))
    )
    team1_stats, team2_stats = (
        unpack(col("found")[team].getField, stats) for team in ("one", "two")
    )
    differences = (
        (team1_stats[name] - team2_stats[name]).alias(f"{name}_diff")
        for name in team1_stats
    )
    return _restore_ids(joined).select(
        *template.columns, "found.league", "season", *differences
    )


def _prepare_requests(template: DataFrame) -> DataFrame:
    return _nullify_derivable_ids(by_league(template))


def _nullify_derivable_ids(rows: DataFrame) -> DataFrame:
    """Set `id` to null where it can be rebuilt from its parts, to reduce shuffle size."""
    is_derivable = col("id").eqNullSafe(matchup_id(*ID_PART_TYPES))
    return rows.withColumn("id", when(~is_derivable, col("id")))


def _restore_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("id", coalesce("id", matchup_id(*ID_PART_TYPES)))


def _build_features(
    template: DataFrame, requests: DataFrame, stats: Lookup, *extra_columns: str
) -> DataFrame:
    key_source = JoinKeySource(template.select("id"), by_league)
    features = _restore_ids(
        add_stat_differences(requests, stats, list(ID_PART_TYPES), key_source)
    )
    diff_columns = features.drop(*requests.columns).columns
    return features.select(
        "league", "id", "stage", *ID_PART_TYPES, *diff_columns, *extra_columns
    )


def build_played_leagues_lookup(team_seasons: DataFrame) -> Lookup:
    """Build a lookup by season and team that flags the leagues in which it has statistics."""
    league_flags = [
        bool_or(col("league") == league).alias(league) for league in LEAGUES
    ]
    return Lookup(
        team_seasons.groupBy("season", "team_id").agg(*league_flags),
        ["season", "team_id"],
    )


def find_rejected_matchups(template: DataFrame, played_leagues: Lookup) -> DataFrame:
    """Return the requested ids with no features in any league and the first applicable reason."""
    requests = _nullify_derivable_ids(add_id_parts(template))
    spread_by = ["id", *ID_PART_TYPES]
    joined = played_leagues.join_teams(
        requests, "team1_id", "team2_id", spread_by=spread_by, how="left"
    )
    joined = _restore_ids(joined)

    def count_leagues(*teams: str) -> Column:
        """Count the id's leagues in which all of `teams` have statistics."""
        count = lit(0)
        for league in LEAGUES:
            is_match = in_league(col("id"), league)
            for team in teams:
                is_match &= col(f"{team}_{league}").eqNullSafe(True)
            count += is_match.cast("int")
        return count

    reason = (
        when(~col("well_formed"), "malformed")
        .when(count_leagues() == 0, "no_league")
        .when(count_leagues() > 1, "mixed_league")
        .when(count_leagues("team1") + count_leagues("team2") == 0, "no_stats_both")
        .when(count_leagues("team1") == 0, "no_stats_team1")
        .otherwise("no_stats_team2")
    )
    rejected = joined.filter(count_leagues("team1", "team2") == 0)
    return rejected.select("id", "stage", reason.alias("reason"))


def build_overall_differences(
    template: DataFrame, overall_stats: DataFrame
) -> DataFrame:
    """Compute all-time rate differences for requested matchups between teams in `overall_stats`."""
    stats = Lookup(overall_stats.select("team_id", *RATE_COLUMNS), ["team_id"])
    differences = add_stat_differences(
        add_id_parts(template).filter("well_formed"), stats, ["id"]
    )
    return differences.select("id", *(f"{rate}_diff" for rate in RATE_COLUMNS))


def build_tourney_examples(tourney: DataFrame, stats: Lookup) -> DataFrame:
    """Build one example per tournament game and team, with regular-season features and `result`."""
    sides = explode_game_sides(filter_identified_games(tourney)).select(
        "row_no",
        col("win_flag").alias("result"),
        "league",
        "season",
        col("team_id").alias("team1_id"),
        col("opponent_id").alias("team2_id"),
    )
    return add_stat_differences(sides, stats, ["row_no"])
