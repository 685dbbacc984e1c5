"""Scalability tests: pruned scans, skew handling and bounded intermediate storage."""

import re
from threading import Barrier

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hoopcast import limits
from hoopcast.concurrency import map_concurrently
from hoopcast.operators import labels, matchups, team_stats
from hoopcast.operators.skew import (
    Lookup,
    find_hot_keys,
    many_to_many_join,
    repeated_join,
)
from hoopcast.plans import inputs, preparation
from hoopcast.schemas import TEAM_ID_COLUMNS
from hoopcast.sources.storage import STEPS_PER_WRITE, loop_state
from hoopcast.sources.tables import Tables
from tests.support import assert_same_rows, measure_shuffle_writes

NUM_GAMES = 60_000
NUM_TEAMS = 2_000
HOT_TEAM_ID = 0


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with broadcast joins and AQE disabled, so partitions aren't coalesced."""
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_ROWS.setting, 0)
    session.conf.set(limits.HOT_KEY_ROWS.setting, 1_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.fixture(scope="module")
def games(cluster):
    """Return skewed games: one team loses a third, all on one day, and a sixth have a null winner."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    return cluster.range(NUM_GAMES).select(
        (row_id * 100).alias("row_no"),
        lit("M").alias("league"),
        lit(2020).alias("season"),
        when(is_hot, 7).otherwise(row_id % 131).cast("int").alias("day_num"),
        when(row_id % 6 != 1, 1 + row_id % NUM_TEAMS).alias("w_team_id"),
        when(is_hot, HOT_TEAM_ID)
        .otherwise(1 + row_id * 7 % NUM_TEAMS)
        .alias("l_team_id"),
        lit(70).alias("w_score"),
        lit(60).alias("l_score"),
    )


def count_rows_per_task(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_season_totals_use_one_pruned_scan_and_one_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(
        team_stats.season_totals(Tables(spark, sample_dir)["regular_results"]), capsys
    )
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert (
        "w_score" in read_schema
        and "loaded_at" not in read_schema
        and "row_no" not in read_schema
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(w_score\)", plan)
    assert plan.count("hashpartitioning") == 1


def test_lookup_is_broadcast_only_below_threshold(spark, cluster, capsys):
    for session, expect_broadcast in ((spark, True), (cluster, False)):
        joined = Lookup(session.range(10), ["id"]).join(
            session.range(99), spread_by=["id"]
        )
        assert (
            "BroadcastExchange" in get_query_plan(joined, capsys)
        ) == expect_broadcast


def test_find_hot_keys_returns_approximate_row_counts(games):
    (hot_key_row,) = find_hot_keys(games, ["l_team_id"]).collect()
    assert hot_key_row == (HOT_TEAM_ID, pytest.approx(NUM_GAMES / 3, rel=0.05))
    assert find_hot_keys(games, ["row_no"]) is None


@pytest.mark.parametrize(
    "order", [TEAM_ID_COLUMNS, TEAM_ID_COLUMNS[::-1]], ids=["hot key", "null key"]
)
def test_lookup_join_spreads_skewed_keys_across_partitions(cluster, games, order):
    ratings = cluster.range(NUM_TEAMS + 1).select(
        col("id").alias("team_id"), -col("id")
    )
    lookup = Lookup(ratings.toDF("team_id", "rating"), ["team_id"])
    joined = lookup.join_teams(games, *order, spread_by=["row_no"], how="left")

    partition_sizes = count_rows_per_task(joined)
    assert partition_sizes.sum() == NUM_GAMES and partition_sizes.max() < NUM_GAMES / 8
    assert (
        joined.where("w_rating <=> -w_team_id AND l_rating = -l_team_id").count()
        == NUM_GAMES
    )


def test_many_to_many_join_handles_skew_on_both_sides(cluster):
    def make_skewed_df(name, hot_key):
        key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
        return cluster.range(NUM_GAMES).select(key.alias("key"), col("id").alias(name))

    left = make_skewed_df("left", hot_key=1)
    right = make_skewed_df("right", hot_key=2)
    joined = many_to_many_join(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key"))
    assert count_rows_per_task(joined).max() < NUM_GAMES / 6


def test_repeated_join_shuffles_only_the_lookup(cluster, games, capsys):
    losers = cluster.range(NUM_TEAMS + 1).toDF("l_team_id")
    with repeated_join(games, ["l_team_id"], ["row_no"]) as join_games:
        joined = join_games(losers)
        joined.explain()
        plan_above_cache = capsys.readouterr().out.partition("InMemoryTableScan")[0]
        partition_sizes = count_rows_per_task(joined)
    assert "Join" in plan_above_cache and "Exchange" not in plan_above_cache
    assert partition_sizes.sum() == NUM_GAMES and partition_sizes.max() < NUM_GAMES / 8


def test_matchup_ids_are_reconstructed_exactly_instead_of_shuffled(cluster):
    stat_columns = (
        col("id").alias(name) for name in ["team_id", *matchups.REQUIRED_STATS]
    )
    season_columns = lit("M").alias("league"), lit(2020).alias("season")
    stats = matchups.build_season_stats_lookup(
        cluster.range(1000, 2000).select(*season_columns, *stat_columns)
    )
    template = cluster.range(5000).selectExpr(
        "concat(if(id % 50 = 0, '0', ''), '2020_', 1000 + id div 5, '_', 1000 + id * 7 % 997) id",
        "1 stage",
    )
    features = matchups.build_matchup_features(template, stats)
    baseline = matchups.add_stat_differences(
        matchups.by_league(template), stats, ["id"]
    )
    baseline = baseline.select(features.columns)
    assert (
        measure_shuffle_writes(cluster, features.toArrow)[1]
        < 0.9 * measure_shuffle_writes(cluster, baseline.toArrow)[1]
    )
    assert_same_rows(features, baseline)


def test_labelling_does_not_shuffle_feature_columns(
    spark, strained_spark, awkward_dir, capsys
):
    labelled = inputs.load_labelled_features(Tables(strained_spark, awkward_dir))
    exchange_inputs = re.findall(
        r"\) Exchange\nInput (.*)", get_query_plan(labelled, capsys)
    )
    assert exchange_inputs and not any(
        "win_pct_diff" in columns for columns in exchange_inputs
    )
    tables = Tables(spark, awkward_dir)
    features = inputs.features(tables).drop("stage")
    assert_same_rows(
        labelled, labels.add_result_labels(features, inputs.load_outcomes(tables))
    )


def test_standardization_does_not_recompute_features(spark, awkward_dir):
    standardized = preparation.standardize_features(spark, awkward_dir)
    assert not any("submission_template" in path for path in standardized.inputFiles())


def test_loop_state_retains_only_last_two_iterations(spark):
    states = [spark.range(1)]
    with loop_state(spark) as persist_state:
        for step in range(1, 3 * STEPS_PER_WRITE + 2):
            states.append(persist_state(states[-1].select((col("id") + 1).alias("id"))))
            assert states[-1].collect() == [(step,)]
            assert sum(state.is_cached for state in states) <= 2
    checkpoint_dirs = [
        state.inputFiles()[0].rpartition("/")[0]
        for state in states
        if state.inputFiles()
    ]
    assert (len(checkpoint_dirs), len(set(checkpoint_dirs))) == (3, 2)
    assert not any(state.is_cached for state in states)


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def set_owner(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert map_concurrently(spark, set_owner, "ab") == {
        "a": ("caller", "a"),
        "b": ("caller", "b"),
    }
