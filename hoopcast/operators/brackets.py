"""Exact advancement probabilities for single-elimination brackets."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, count_if, inline, least, lit, struct

from hoopcast.functions.common import coalesce_zero, all_not_null, sum_columns
from hoopcast.functions.probability import margin_win_probability
from hoopcast.operators.rows import first_per_key, explode_named_rows, union_all
from hoopcast.operators.skew import Lookup, tiled_join
from hoopcast.operators.tournaments import TEAMS_PER_BLOCK
from hoopcast.schemas import TEAM_SEASON_KEYS, TOURNAMENT_KEYS
from hoopcast.sources.storage import materialize

SLOT_KEY = [*TOURNAMENT_KEYS, "slot"]
SOURCE_KEY = [*TOURNAMENT_KEYS, "source"]
# A candidate team for one side of a slot, its mean scoring margin, and its probability of reaching it.
CONTENDER_COLUMNS = ["team_id", "strength", "chance"]
SIDES = ("strong", "weak")


def compute_advancement_probabilities(
    slots: DataFrame,
    seeds: DataFrame,
    team_seasons: DataFrame,
    teams_per_block: int = TEAMS_PER_BLOCK,
) -> DataFrame:
    """Compute each team's `win_prob` for every slot that it can reach.

    All tournaments are processed together, one bracket level per iteration. A slot is resolved once
    both sides have contenders, so slots that depend on a cycle or a missing team are omitted.
    """
    slot_sources = materialize(_get_slot_sources(slots))
    pending = _get_seeded_contenders(slot_sources, seeds, team_seasons)
    min_side_count = least(*(count_if(col("side") == side) for side in SIDES))
    num_blocks = ceil(min_side_count / teams_per_block).alias("blocks")
    has_both_sides = col("blocks") > 0

    levels = []
    while True:
        with_blocks = materialize(
            pending.join(pending.groupBy(SLOT_KEY).agg(num_blocks), SLOT_KEY)
        )
        ready = with_blocks.filter(has_both_sides)
        levels.append(ready)
        if ready.isEmpty():
            winners = _compute_slot_win_probabilities(union_all(levels))
            return winners.select(*SLOT_KEY, "team_id", col("chance").alias("win_prob"))
        advancing = (
            _compute_slot_win_probabilities(ready)
            .withColumnRenamed("slot", "source")
            .join(slot_sources, SOURCE_KEY)
        )
        still_pending = with_blocks.filter(~has_both_sides).drop("blocks")
        pending = still_pending.unionByName(advancing.drop("source"))


def _get_slot_sources(slots: DataFrame) -> DataFrame:
    """Return one row per slot and side, with its `source`: a seed code or another slot."""
    unique_slots = first_per_key(
        slots.filter(all_not_null("season", "slot")), SLOT_KEY, ["row_no"]
    )
    sides = {side: {"source": col(f"{side}_seed")} for side in SIDES}
    return unique_slots.select(*SLOT_KEY, explode_named_rows("side", sides))


def _get_seeded_contenders(
    slot_sources: DataFrame, seeds: DataFrame, team_seasons: DataFrame
) -> DataFrame:
    """Return the slot sides filled directly by seeded teams. Slot names shadow equal seed codes."""
    seed_codes = seeds.filter(all_not_null("season", "seed_code")).withColumnRenamed(
        "seed_code", "source"
    )
    seeded_teams = first_per_key(seed_codes, SOURCE_KEY, ["row_no"]).filter(
        all_not_null("team_id")
    )
    margin_lookup = Lookup(
        team_seasons.select(*TEAM_SEASON_KEYS, "point_diff"), TEAM_SEASON_KEYS
    )
    seeded_teams = margin_lookup.join(seeded_teams, spread_by=["row_no"], how="left")

    slot_names = slot_sources.select(*TOURNAMENT_KEYS, col("slot").alias("source"))
    seeded_sides = slot_sources.join(slot_names, SOURCE_KEY, "left_anti").join(
        seeded_teams, SOURCE_KEY
    )
    initial_values = {"strength": coalesce_zero("point_diff"), "chance": lit(1.0)}
    return materialize(
        seeded_sides.withColumns(initial_values).select(
            *SLOT_KEY, "side", *CONTENDER_COLUMNS
        )
    )


def _compute_slot_win_probabilities(contenders: DataFrame) -> DataFrame:
    """Compute each contender's probability of reaching and winning its slot, summed over opponents."""
    contender_struct = struct(*CONTENDER_COLUMNS)
    strong, weak = (
        contenders.filter(col("side") == side).select(
            *SLOT_KEY, "blocks", contender_struct.alias(side)
        )
        for side in SIDES
    )
    outcomes = []
    for team, opponent in permutations(map(col, SIDES)):
        win_prob = margin_win_probability(team["strength"] - opponent["strength"])
        outcomes.append(
            team.withField("chance", team["chance"] * opponent["chance"] * win_prob)
        )
    return (
        tiled_join(strong, weak, SLOT_KEY)
        .select(*SLOT_KEY, inline(array(*outcomes)))
        .groupBy(*SLOT_KEY, "team_id", "strength")
        .agg(*sum_columns("chance"))
    )
