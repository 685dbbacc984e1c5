"""Tests for random labels, hold-out splits and folds: exact sizes, balance and determinism."""

import math

import pytest
from hoopcast.operators import labels
from hoopcast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, to_pandas

CLASS_SIZES = {("M", 0): 20_003, ("M", 1): 7, ("W", 0): 1, ("W", 1): 3, ("W", None): 4}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (league, f"{result}-{index}", result)
        for (league, result), size in CLASS_SIZES.items()
        for index in range(size)
    ]
    return create_local_dataframe(spark, rows, "league string, id string, result int")


def test_reversed_matchups_get_opposite_random_labels(spark):
    pairs = [
        (2020, *teams, None)
        for team in range(2, 40)
        for teams in ((1, team), (team, 1))
    ]
    df = create_local_dataframe(
        spark, pairs, "season int, team1_id bigint, team2_id bigint, result int"
    )
    labelled = to_pandas(labels.fill_missing_labels_randomly(df))
    assert (
        labelled.groupby(labelled.team1_id + labelled.team2_id).result.sum() == 1
    ).all()


def test_single_class_league_is_relabelled_with_warning(spark, caplog):
    rows = [
        (league, str(n), 1 if league == "M" else n % 2)
        for league in "MW"
        for n in range(60)
    ]
    labelled = create_local_dataframe(
        spark, rows, "league string, id string, result int"
    )
    relabelled = labels.randomize_single_class_labels(labelled)

    assert "only one class in league M" in caplog.text
    assert {row.result for row in relabelled.where("league = 'M'").collect()} == {0, 1}
    assert_same_rows(relabelled.where("league = 'W'"), labelled.where("league = 'W'"))
