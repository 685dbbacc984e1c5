"""Tests that team list prediction shuffles little more than the listed pairs' feature rows."""

import pytest

from hoopcast.operators import sieve
from hoopcast.plans import steps
from hoopcast.sources.feature_files import LABELLED_COLUMNS, FeatureFiles
from tests.support import (
    assert_same_rows,
    measure_shuffle_writes,
    make_small_task_session,
)


def features(spark, num_teams):
    """Return synthetic features for every ordered pair of `num_teams` teams."""
    pairs = spark.range(num_teams**2).selectExpr(
        f"id div {num_teams} team1_id", f"id % {num_teams} team2_id"
    )
    return pairs.selectExpr(
        "'M' league",
        "concat('2020_', team1_id, '_', team2_id) id",
        "2020 season",
        "*",
        "sin(team1_id - team2_id) lead",
    )


def test_prefilter_drops_most_unlisted_pairs_before_shuffle(strained_spark, out):
    def count_shuffled_rows(spark, folder):
        team_lists = spark.range(20).selectExpr(
            "'M' league", "2020L season", "int(id) team_id"
        )
        all_pairs = features(spark, 200)
        return measure_shuffle_writes(
            spark, lambda: steps.predict_team_lists(team_lists, all_pairs, {}, folder)
        )[0]

    assert count_shuffled_rows(strained_spark, out / "plain") > 40_000
    assert (
        count_shuffled_rows(make_small_task_session(strained_spark), out / "sieved")
        < 2_000
    )
    read_parquet = strained_spark.read.parquet
    prefiltered = read_parquet((out / "sieved/pairings").path)
    assert prefiltered.filter("feature_id IS NOT NULL").count() == 190
    assert_same_rows(
        prefiltered, read_parquet((out / "plain/pairings").path), tolerance=0
    )


@pytest.mark.parametrize(("bitmaps", "most_others"), [(100, 15_000), (1, 55_000)])
def test_bitmap_prefilter_has_no_false_negatives_at_any_load(
    spark, monkeypatch, bitmaps, most_others
):
    monkeypatch.setattr(sieve, "MAX_BITMAPS", bitmaps)
    candidates = sieve.prefilter_by_key_bitmap(
        spark.range(120_000), spark.range(20_000), ["id"], 20_000
    )
    assert candidates.filter("id < 20000").count() == 20_000
    assert candidates.filter("id >= 20000").count() < most_others


def test_parquet_feature_files_are_read_and_validated_like_csv(spark, out):
    df = features(spark, 5)
    csv_files = FeatureFiles(out / "a")
    parquet_files = FeatureFiles(out / "b")
    df = df.withColumn("rest_days", df.team1_id.cast("int"))
    csv_files.write(df)
    parquet_files.write_parquet(df)
    assert parquet_files.read_all().dtypes == csv_files.read_all().dtypes
    assert_same_rows(parquet_files.read_all(), csv_files.read_all(), tolerance=0)
    with pytest.raises(ValueError, match="result"):
        parquet_files.read("M", LABELLED_COLUMNS)
    with pytest.raises(FileNotFoundError):
        parquet_files.read("W")
