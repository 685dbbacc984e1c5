"""Tests for iterative jobs against reference implementations, with and without hot-key splitting."""

import math
import random
from collections import defaultdict
from functools import partial

import numpy as np
import pandas as pd
import pytest
from hoopcast.jobs import JOBS
from hoopcast.operators import brackets
from hoopcast.plans import inputs
from hoopcast.schemas import TEAM_ID_COLUMNS
from hoopcast.sources.tables import Tables
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_game,
    started,
    write_tables,
)

TEAM_SEASON_KEY = ["league", "season", "team_id"]


def group_by_season(results, *required_columns):
    seasons = defaultdict(list)
    for row in results:
        is_complete = all(
            row[name] is not None
            for name in ("season", *TEAM_ID_COLUMNS, *required_columns)
        )
        if is_complete and row["w_team_id"] != row["l_team_id"]:
            seasons[row["league"], row["season"]].append(row)
    return seasons.items()


def get_team_ids(games):
    return sorted(
        {row[column] for row in games for column in ("w_team_id", "l_team_id")}
    )


def margin_ratings(results):
    records = []
    for season, games in group_by_season(results, "w_score", "l_score"):
        teams = get_team_ids(games)
        design = np.zeros((len(games), len(teams)))
        for index, row in enumerate(games):
            design[
                index, [teams.index(row["w_team_id"]), teams.index(row["l_team_id"])]
            ] = (1, -1)
        margins = [row["w_score"] - row["l_score"] for row in games]
        ratings = np.linalg.solve(
            design.T @ design + 5 * np.eye(len(teams)), design.T @ margins
        )
        games_played = abs(design).sum(0).astype(int)
        records += [
            (*season, *record) for record in zip(teams, games_played, 100 + ratings)
        ]
    return pd.DataFrame(records, columns=[*TEAM_SEASON_KEY, "games", "rating"])


def elo_ratings(results):
    records = []
    for season, games in group_by_season(results, "day_num"):
        history = {team: [1500.0] for team in get_team_ids(games)}
        games_played = defaultdict(int)
        for day in sorted({row["day_num"] for row in games}):
            residuals = defaultdict(list)
            for row in (row for row in games if row["day_num"] == day):
                winner, loser = row["w_team_id"], row["l_team_id"]
                for team, opponent, outcome in ((winner, loser, 1), (loser, winner, 0)):
                    rating_diff = history[team][-1] - history[opponent][-1]
                    residuals[team].append(
                        outcome - 1 / (1 + 10 ** (-rating_diff / 400))
                    )
            for team, values in residuals.items():
                history[team].append(history[team][-1] + 20 * np.mean(values))
                games_played[team] += len(values)
        records += [
            (*season, team, games_played[team], elos[-1], max(elos))
            for team, elos in history.items()
        ]
    return pd.DataFrame(
        records, columns=[*TEAM_SEASON_KEY, "games", "rating", "peak_rating"]
    )


def schedule_components(results):
    records = []
    for season, games in group_by_season(results):
        components = {team: {team} for team in get_team_ids(games)}
        for row in games:
            merged = components[row["w_team_id"]] | components[row["l_team_id"]]
            components.update(dict.fromkeys(merged, merged))
        records += [
            (*season, team, min(members), len(members))
            for team, members in components.items()
        ]
    return pd.DataFrame(
        records, columns=[*TEAM_SEASON_KEY, "component_id", "component_size"]
    )


REFERENCE_IMPLEMENTATIONS = {
    func.__name__: func for func in (margin_ratings, elo_ratings, schedule_components)
}


@pytest.fixture(scope="module")
def results():
    """Return edge-case games with realistic scores, a long chain, an isolated pair and a tie-only season."""
    realistic_games = [
        row
        for row in make_edge_case_tables()["regular_results"]
        if abs(row["w_score"] or 0) + abs(row["l_score"] or 0) < 1000
    ]
    chain_games = [
        make_game(10**9 + team, team, team + 1, day_num=team % 2)
        for team in range(1, 60)
    ]
    extra_games = [
        make_game(-1, 900, 901, day_num=0),
        make_game(-2, 1, 2, season=2021, day_num=0, l_score=70),
    ]
    return realistic_games + chain_games + extra_games


@pytest.fixture(scope="module")
def runs(spark, strained_spark, results, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("ratings"), {"regular_results": results}
    )
    sessions = {"plain": spark, "as if huge": strained_spark}

    def run_job(name, mode):
        return JOBS[name](sessions[mode], data_dir).toArrow()

    with started(
        {
            (n, mode): partial(run_job, n, mode)
            for n in REFERENCE_IMPLEMENTATIONS
            for mode in sessions
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("way", ["plain", "as if huge"])
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(runs, results, name, way):
    assert_same_rows(runs[name, way].result(), REFERENCE_IMPLEMENTATIONS[name](results))


def bracket_advancement(tables, margins):
    slots, seeds = {}, {}
    for row in tables["tourney_slots"]:
        key = (row["league"], row["season"], row["tourney_id"], row["slot"])
        if None not in key:
            slots.setdefault(key, (row["strong_seed"], row["weak_seed"]))
    for row in tables["tourney_seeds"]:
        key = (row["league"], row["season"], row["tourney_id"], row["seed_code"])
        if None not in key:
            seeds.setdefault(key, row["team_id"])

    def compute_win_probs(key, path=()):
        if key not in slots:
            return {} if seeds.get(key) is None else {seeds[key]: 1.0}
        if key in path:
            return {}
        strong, weak = (
            compute_win_probs((*key[:3], side), (*path, key)) for side in slots[key]
        )
        win_probs = defaultdict(float)
        for strong_team, strong_reach_prob in strong.items():
            for weak_team, weak_reach_prob in weak.items():
                margin_diff = margins.get((*key[:2], strong_team), 0) - margins.get(
                    (*key[:2], weak_team), 0
                )
                strong_win_prob = (1 + math.tanh(0.05 * margin_diff)) / 2
                win_probs[strong_team] += (
                    strong_reach_prob * weak_reach_prob * strong_win_prob
                )
                win_probs[weak_team] += (
                    strong_reach_prob * weak_reach_prob * (1 - strong_win_prob)
                )
        return win_probs

    records = [
        (*key, *team_prob)
        for key in slots
        for team_prob in compute_win_probs(key).items()
    ]
    return pd.DataFrame(
        records,
        columns=[*TEAM_SEASON_KEY[:2], "tourney_id", "slot", "team_id", "win_prob"],
    )


@pytest.fixture(scope="module")
def by_recursion(awkward_dir):
    team_seasons = run_reference_sql(awkward_dir, "build_team_seasons").to_pylist()
    margins = {
        tuple(row[name] for name in TEAM_SEASON_KEY): row["point_diff"]
        for row in team_seasons
    }
    expected = bracket_advancement(make_edge_case_tables(), margins)
    assert set(expected.slot) == {"X16", "R1", "R2", "Final", "Rematch", "Mirror"}
    return expected


def test_multi_block_advancement_probabilities_match_reference(
    spark, awkward_dir, by_recursion
):
    tables = Tables(spark, awkward_dir)
    input_dfs = (
        tables["tourney_slots"],
        tables["tourney_seeds"],
        inputs.load_team_seasons(tables),
    )
    assert_same_rows(
        brackets.compute_advancement_probabilities(*input_dfs, teams_per_block=1),
        by_recursion,
    )
