"""Tests for reads and writes: round trips, input validation and recovery from interruptions."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hoopcast.functions.common import sum_columns
from hoopcast.jobs import JOBS
from hoopcast.schemas import feature_columns
from hoopcast.sources import bundles
from hoopcast.sources.catalog import DatasetCatalog
from hoopcast.sources.feature_files import LABELLED_COLUMNS, FeatureFiles
from hoopcast.sources.keyed_table import RETAINED_COMMITS, KeyedTable
from hoopcast.sources.snapshots import Snapshot
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import Tables, create_local_dataframe
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, write_tables

NOW = datetime(2025, 3, 1, tzinfo=UTC)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Folder.shared(SimpleNamespace(sparkContext=context, conf={}))


def test_child_folder_rejects_path_traversal(out):
    with pytest.raises(ValueError, match="would lead out of"):
        out / "M/../.."


def test_scratch_folders_are_under_shared_folder(spark):
    assert Folder.scratch(spark).path.startswith(Folder.shared(spark).path)


@pytest.mark.parametrize(
    "name", ["teams", "regular_results", "submission_template", "seasons"]
)
def test_datasets_round_trip_through_csv(spark, awkward_dir, out, name):
    tables = Tables(spark, awkward_dir)
    catalog = DatasetCatalog(out)
    catalog.export(name, tables)
    assert_same_rows(catalog.load_all(name).drop("variant_name"), tables[name])


def test_catalog_loads_single_variant_and_raises_for_missing_data(
    spark, awkward_dir, out
):
    tables = Tables(spark, awkward_dir)
    catalog = DatasetCatalog(out)
    catalog.export("rankings", tables)
    catalog.export("submission_template", tables)

    assert_same_rows(catalog.load("rankings", "M"), tables["rankings"])
    stage_two = tables["submission_template"].filter("stage = 2")
    assert_same_rows(catalog.load("submission_template", 2), stage_two)
    with pytest.raises(ValueError, match="league M only"):
        catalog.load("rankings", "W")
    with pytest.raises(ValueError, match="unknown dataset"):
        catalog.load("mascots", "M")
    with pytest.raises(FileNotFoundError):
        catalog.load("teams", "M")


def test_every_input_line_is_ingested_or_quarantined_exactly_once(
    spark, awkward_dir, out
):
    JOBS["ingest_result_files"](spark, awkward_dir, out.path)
    games = JOBS["ingest_result_files"](spark, awkward_dir, out.path)
    quarantine = spark.read.parquet((out / "quarantine").path)

    lines = Tables(spark, awkward_dir)["csv_lines"]
    data_lines = lines.filter(
        "line_no > 1 AND file_name RLIKE '/[MW]RegularResults'"
    ).distinct()
    assert_same_rows(
        games[["line_id"]].union(quarantine[["line_id"]]), data_lines[["line_id"]]
    )
    assert (out / "games").glob("league=*") == ["league=M", "league=W"]
    assert {row.reason for row in quarantine.collect()} >= {
        "empty_line",
        "broken_quotes",
        "field_count",
        "missing_w_score",
        "bad_w_score",
        "bad_w_loc",
    }


def test_each_file_type_is_loaded_into_its_own_table(spark, awkward_dir, out):
    counts = JOBS["load_file_catalog"](spark, awkward_dir, out.path)
    cities = spark.read.parquet((out / "cities").path).orderBy("line_id")
    assert [(row.city, row.state) for row in cities.collect()] == [
        ('Upper, "Old" Town', "AB"),
        ("Padded", None),
        ("Renamed", None),
    ]
    malformed_count = counts.agg(F.sum("malformed_lines")).first()[0]
    assert spark.read.parquet((out / "quarantine").path).count() == malformed_count


def test_feature_files_are_validated_and_allow_new_features(spark, out):
    files = FeatureFiles(out)
    schema = (
        "league string, season int, team1_id bigint, team2_id bigint, pace_diff double"
    )
    files.write(
        create_local_dataframe(
            spark, [("M", 2020, 1, 2, 0.1), ("M", 2020, 1, 3, None)], schema
        )
    )

    df = files.read("M")
    assert feature_columns(df.columns) == ["pace_diff"]
    assert [row.pace_diff for row in df.orderBy("team2_id").collect()] == [0.1, None]
    with pytest.raises(ValueError, match="result"):
        files.read("M", LABELLED_COLUMNS)
    with pytest.raises(FileNotFoundError, match="no feature files"):
        files.read("W")

    Path(out.path, "league=W").mkdir()
    Path(out.path, "league=W", "header_only.csv").write_text(
        "season,team1_id,team2_id\n"
    )
    with pytest.raises(FileNotFoundError, match="no feature rows"):
        files.read("W")


class TestSnapshot:
    @pytest.fixture
    def serve(self, spark, out):
        def serve_and_count(source_row_count, now):
            result = Snapshot(out).serve(
                lambda: {"rows": spark.range(source_row_count)}, now
            )
            return result.from_snapshot, result.tables["rows"].count()

        assert serve_and_count(3, NOW) == (False, 3)
        return serve_and_count

    def test_expires_after_24_hours(self, serve):
        assert serve(5, NOW + timedelta(hours=23, minutes=59)) == (True, 3)
        assert serve(0, NOW + timedelta(hours=24)) == (False, 0)
        assert serve(5, NOW + timedelta(hours=25)) == (True, 0)

    @pytest.mark.parametrize("damaged", ["snapshot.json", "rows/*.parquet"])
    def test_falls_back_to_source_when_corrupt(self, serve, out, damaged):
        for path in Path(out.path).glob(damaged):
            path.write_text("junk made up for the test")
        assert serve(5, NOW) == (False, 5)


def test_invalid_bundle_is_not_written_and_does_not_affect_other_league(
    spark, tmp_path, out
):
    tables = make_edge_case_tables()
    tables["tourney_slots"] = [
        row for row in tables["tourney_slots"] if row["league"] == "M"
    ]
    df = JOBS["load_tournament_bundle"](
        spark, write_tables(tmp_path / "in", tables), out.path
    )
    assert {(row.league, row.bundle_valid) for row in df.collect()} == {
        ("M", True),
        ("W", False),
    }
    assert (out / "bundles").glob("*") == ["M"]


def test_unexpired_bundle_is_reused_without_reading_source(
    spark, awkward_dir, empty_dir, out
):
    stored = bundles.load_bundle(Tables(spark, awkward_dir), "W", out, NOW)
    reused = bundles.load_bundle(
        Tables(spark, empty_dir), "W", out, NOW + timedelta(hours=1)
    )
    assert reused.from_snapshot and reused.row_counts == stored.row_counts
    with pytest.raises(bundles.InvalidBundleError):
        bundles.load_bundle(Tables(spark, empty_dir), "W", out, NOW + timedelta(days=1))


class TestKeyedTable:
    @pytest.fixture
    def table(self, out):
        def sum_by_key(df):
            return df.groupBy("part", "key").agg(*sum_columns("n"))

        return KeyedTable(out, sum_by_key, ["part"], max_pending=1)

    @pytest.fixture
    def add(self, spark, table):
        schema = "part string, key int, n bigint"
        return lambda batch_id, *rows: table.upsert(
            create_local_dataframe(spark, rows, schema), batch_id
        )

    def test_applies_each_batch_once_across_compactions(self, table, add):
        add(0, ("a", 1, 1), ("b/=", 1, 10))
        for batch_id in (1, 1, 2, 0, 3):
            add(batch_id, ("a", 1, 1), ("a", 2, 5))
        assert sorted(table.read().collect()) == [
            ("a", 1, 4),
            ("a", 2, 15),
            ("b/=", 1, 10),
        ]

    def test_does_not_rewrite_unchanged_partitions(self, table, add):
        add(0, ("a", 1, 1), ("b", 1, 1))
        files_before = set(table.read().inputFiles())
        add(1, ("a", 1, 1))
        add(2, ("a", 1, 1))
        retained_files = files_before & set(table.read().inputFiles())
        assert retained_files == {name for name in files_before if "part=b" in name}

    def test_prunes_own_commits_and_retains_those_of_earlier_runs(self, table, add):
        add(-1, ("a", 1, 1))
        df = create_local_dataframe(
            table.folder.spark, [("a", 1, 1)], "part string, key int, n bigint"
        )
        later_run = KeyedTable(
            table.folder, table.merge, table.partition_by, max_pending=100
        )
        batch_ids = range(RETAINED_COMMITS + 3)
        for batch_id in (-1, *batch_ids, 0):
            later_run.upsert(df, batch_id)
        commits = (table.folder / "commits").glob("*.json")
        assert len(commits) == 1 + RETAINED_COMMITS and commits[0].endswith(
            "batch--1.json"
        )
        assert table.read().collect() == [("a", 1, 1 + len(batch_ids))]
        assert table.has_batch(0) and not table.has_batch(len(batch_ids))

    def test_ignores_uncommitted_write(self, table, add, monkeypatch):
        add(0, ("a", 1, 1))
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Folder, "commit_json", stop)
            add(1, ("a", 1, 1))
        assert table.read().collect() == [("a", 1, 1)]
        add(1, ("a", 1, 1))
        assert table.read().collect() == [("a", 1, 2)]


def stop(*_):
    raise KeyboardInterrupt


def test_merge_is_idempotent_after_interruption(spark, awkward_dir, out, monkeypatch):
    merge = JOBS["merge_result_corrections"]
    original_commit = Folder.commit_json

    def interrupt_on_compaction(folder, name, document):
        (stop if "compaction" in name else original_commit)(folder, name, document)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "commit_json", interrupt_on_compaction)
        merge(spark, awkward_dir, out.path)
    merge(spark, awkward_dir, out.path)
    assert_same_rows(merge(spark, awkward_dir, out.path), merge(spark, awkward_dir))


def test_incremental_refresh_is_idempotent(spark, awkward_dir, out):
    first = JOBS["refresh_team_seasons"](spark, awkward_dir, out.path).toArrow()
    second = JOBS["refresh_team_seasons"](spark, awkward_dir, out.path).toArrow()
    assert_same_rows(second.drop("merge_action"), first.drop("merge_action"))
