"""Tests that incrementally refreshed totals always match a full recomputation."""

from datetime import UTC, datetime
from functools import partial

from hoopcast.jobs import JOBS
from hoopcast.plans import updates
from tests.support import (
    StreamingDataFolder,
    assert_same_rows,
    run_reference_sql,
    make_game,
)

BASE_TIME = datetime(2025, 2, 1, tzinfo=UTC)


def refreshed(spark, data_dir: str, out_dir: str) -> dict[int, str]:
    totals = JOBS["refresh_team_seasons"](spark, data_dir, out_dir)
    expected = run_reference_sql(data_dir, "refresh_team_seasons")
    assert_same_rows(totals.drop("merge_action"), expected.drop("merge_action"))
    return {row.team_id: row.merge_action for row in totals.collect()}


def test_includes_late_rows_from_already_processed_hour(
    spark, tmp_path, out, monkeypatch
):
    source = StreamingDataFolder(tmp_path / "all tables", {})
    refresh = partial(refreshed, spark, source.path, out.path)
    source.add(
        "regular_results", [make_game(1, 1, 2), make_game(2, 2, 3, loaded_at=BASE_TIME)]
    )
    assert refresh() == {1: "kept", 2: "updated", 3: "inserted"}

    source.add(
        "regular_results", [make_game(3, 3, 4, loaded_at=BASE_TIME), make_game(4, 4, 5)]
    )
    scanned_files = []
    original_season_totals = updates.season_totals

    def spy_season_totals(df):
        scanned_files.extend(path.rpartition("/")[2] for path in df.inputFiles())
        return original_season_totals(df)

    monkeypatch.setattr(updates, "season_totals", spy_season_totals)
    assert refresh() == {
        1: "kept",
        2: "kept",
        3: "updated",
        4: "inserted",
        5: "inserted",
    }
    assert set(refresh().values()) == {"kept"}
    assert scanned_files == ["1.parquet"]


def test_totals_reflect_latest_contents_of_reimported_file(spark, tmp_path, out):
    def import_and_refresh(*games: str) -> dict[int, str]:
        text = "\n".join(["Season,WTeamID,WScore,LTeamID,LScore", *games])
        (tmp_path / "MRegularSeasonCompactResults.csv").write_text(text)
        JOBS["import_season_files"](spark, str(tmp_path), str(tmp_path / "tables"))
        return refreshed(spark, str(tmp_path / "tables"), out.path)

    first_game = "2020,1,70,2,60"
    second_game = "2020,1,80,3,60"
    import_and_refresh(first_game)
    assert import_and_refresh(first_game, second_game) == {
        1: "updated",
        2: "kept",
        3: "inserted",
    }
    assert import_and_refresh(second_game) == {1: "updated", 3: "kept"}
