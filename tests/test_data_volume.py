"""Tests that jobs minimise shuffle and storage volume without changing their results."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from hoopcast.models.preparation import FeaturePreprocessor
from hoopcast.models.specs import LogisticSpec
from hoopcast.models.training import fit_model, to_labelled_vectors
from hoopcast.operators import matchups
from hoopcast.operators.packed_stats import pack, unpack
from hoopcast.operators.rows import first_per_key
from hoopcast.plans import inputs, quality, steps
from hoopcast.schemas import LEAGUES, SEASON_KEYS
from hoopcast.sources.storage import materialize
from hoopcast.sources.tables import Tables
from hoopcast.streaming.online import stream_online_model
from tests.support import assert_same_rows, run_reference_sql, measure_shuffle_writes


@pytest.fixture
def tables(strained_spark, awkward_dir):
    return Tables(strained_spark, awkward_dir)


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the input columns of each shuffle in a query plan."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


def test_pack_unpack_round_trip_is_lossless(spark):
    typical_stats = [17 / 31, 2203 / 31 - 2111 / 31, 2203 / 31, 2111 / 31, 31]
    rows = [
        [*typical_stats, 16],
        [*typical_stats, None],
        [*typical_stats, 2**31 - 1],
        [*typical_stats[:4], 31_000_000, 0],
        [0.123, 1e300, float("inf"), -70.5, 0, -1],
        [0.5, None, None, 60.0, 2, 3],
    ]
    stats = spark.createDataFrame(
        [("M", 2020, team_id, *row) for team_id, row in enumerate(rows)],
        "league string, season int, team_id bigint, win_pct double, point_diff double, "
        "avg_points_scored double, avg_points_allowed double, games_played bigint, seed_number int",
    )
    packed = pack(stats)
    unpacked = packed.withColumns(unpack(col, stats)).select(stats.columns)
    assert unpacked.collect() == stats.collect()
    assert [row.team_id for row in packed.filter("whole IS NULL").collect()] == [0, 1]


def test_league_resolution_does_not_shuffle_stat_differences(tables, shuffles):
    stats = inputs.load_season_stats(tables)
    template = tables["submission_template"]
    actual = matchups.build_first_league_differences(template, stats.rows).drop(
        "season"
    )
    template_shuffles = [columns for columns in shuffles(actual) if "id" in columns]
    assert len(template_shuffles) == 2 and not any(
        "win_pct_diff" in names for names in template_shuffles
    )

    parsed = matchups.add_id_parts(template.select("id")).filter("well_formed")
    candidates = parsed.withColumn("league", explode(lit(list(LEAGUES))))
    matched = first_per_key(
        matchups.add_stat_differences(candidates, stats, ["id"]), ["id"], SEASON_KEYS
    )
    assert_same_rows(
        actual, template.join(matched, "id", "left").select(actual.columns), tolerance=0
    )


def test_extra_stat_difference_adds_no_shuffle(tables, shuffles):
    team_seasons = inputs.load_team_seasons(tables).withColumn(
        "twice", 2 * col("games_played")
    )
    stats = matchups.build_season_stats_lookup(team_seasons, "twice")
    features = matchups.build_matchup_features(inputs.load_template(tables), stats)
    assert len(shuffles(features)) == len(shuffles(inputs.features(tables)))
    assert features.agg(expr("every(twice_diff <=> 2 * games_played_diff)")).first()[0]


def test_validated_feature_files_are_compressed(spark, awkward_dir, out):
    profile = quality.validate_feature_files(spark, awkward_dir, out.path)
    assert out.glob("labelled_features/*/*.csv.gz") and not out.glob(
        "labelled_features/*/*.csv"
    )
    assert_same_rows(profile, run_reference_sql(awkward_dir, "validate_feature_files"))


def make_requests(spark, prefix):
    """Build a synthetic template. With a "0" prefix, ids can't be rebuilt from their parsed parts."""
    team_ids_sql = "1000 + id div 5, '_', 1000 + id * 7 % 997"
    return spark.range(5000).selectExpr(
        f"concat('{prefix}2020_', {team_ids_sql}) id", "1 stage"
    )


def test_rejected_matchup_ids_are_reconstructed_instead_of_shuffled(strained_spark):
    teams = strained_spark.range(1).selectExpr(
        "'M' league", "2020 season", "id team_id"
    )
    played_leagues = matchups.build_played_leagues_lookup(teams)

    def measure_shuffle_bytes(prefix):
        template = make_requests(strained_spark, prefix)
        rejected = matchups.find_rejected_matchups(template, played_leagues)
        shuffle_bytes = measure_shuffle_writes(strained_spark, rejected.toArrow)[1]
        assert_same_rows(rejected.drop("reason"), template)
        return shuffle_bytes

    assert measure_shuffle_bytes("") < 0.8 * measure_shuffle_bytes("0")


def test_fold_assignment_materializes_once(spark):
    df = spark.range(100).selectExpr(
        "'M' league", "string(id) id", "int(id % 2) result"
    )
    with patch.object(steps, "materialize", side_effect=materialize) as materialize_spy:
        folds_df = steps.materialize_folds(df, folds=4, test_share=0.2, seed=1)
    assert materialize_spy.call_count == 1
    assert dict(folds_df.groupBy("fold").count().collect()) == dict.fromkeys(
        range(5), 20
    )


def test_logistic_scoring_matches_mllib_without_udfs(spark, capsys):
    df = spark.range(300).selectExpr(
        "sin(id) lead", "int(sin(id) > cos(3 * id)) result"
    )
    model = fit_model(
        df, LogisticSpec(), FeaturePreprocessor.standardized(df, ["lead"])
    )
    scored = model.score(df)
    scored.explain()
    assert "UDF" not in capsys.readouterr().out

    mllib_rows = model.classifier.transform(
        to_labelled_vectors(df, model.preparation)
    ).collect()
    expected = [row.probability[1] for row in mllib_rows]
    assert [row.pred for row in scored.collect()] == pytest.approx(expected, abs=1e-15)


def test_online_model_writes_only_prediction_columns(spark, awkward_dir, out):
    predictions = stream_online_model(spark, awkward_dir, out.path)
    assert (
        spark.read.parquet((out / "predictions/batch=0").path).columns
        == predictions.columns
    )
