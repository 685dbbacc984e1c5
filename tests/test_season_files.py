"""Importing season CSV files. The files written here are made up for the tests."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoopcast.jobs import JOBS
from hoopcast.schemas import TABLE_SCHEMAS
from hoopcast.sources import season_files
from hoopcast.sources.tables import Tables
from tests.support import assert_same_rows, to_pandas

CSV_CONTENTS = {
    "MRegularSeasonCompactResults.csv": (
        "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT\n"
        "2020,30,1101,80,1102,70,H,0\n"
        "2020,10,1102,65,1101,60,NA,nan\n"
        "2020,12,1103,sixty,1101,50,A,\n"
        "2020,13,1101,80\n"
        "2020,14,1101,80,1102,70,H,0,9\n"
        '2020,15,1101,80,1102,70,"H,0\n'
        "\n"
        "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT\n"
    ),
    "WRegularSeasonCompactResults.csv": '\ufefflteamid,"Season",WTeamID\r\n3102," 2020",3101\r\n',
    "MRegularSeasonDetailedResults.csv": (
        "Season,WTeamID,LTeamID,WFGM3,WOR,WAst,LTO\n2020,1101,1102,7,9,4,11\n"
    ),
    "MNCAATourneyDetailedResults.csv": "Season,WTeamID,LTeamID\n2020,1102,1101\n",
    "MNCAATourneySeeds.csv": "Season,Seed,TeamID\n2020,W01,1101\n2020,X16a,1102\n",
    "WNCAATourneySeeds.csv": "Season,Seed\n2020,W01\n",
    "MNCAATourneySlots.csv": "Season,Slot,StrongSeed,WeakSeed\n",
    "MTeams.csv": (
        'TeamID,TeamName,FirstD1Season\n1101,"North, ""Old""",1985\n1102,Zoë,\n'
        "1101,Again,\n,None,\n"
    ),
    "MSeasons.csv": "Season,DayZero,RegionW\n2020,11/4/2019,East\n2021,2020-11-02 00:00:00,East\n",
    "SampleSubmissionStage1.csv": "ID,Pred\n2020_1101_1102,0.5\n",
    "MGameCities.csv": "Season,DayNum,WTeamID,LTeamID,CityID\n2020,30,1101,1102,4001\n",
    "Cities.csv": "CityID,City,State\n4001,Upper Town,AB\n",
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("season files")
    out_dir = tmp_path_factory.mktemp("tables")
    for name, text in CSV_CONTENTS.items():
        (source_dir / name).write_text(text, encoding="utf-8")
    report = JOBS["import_season_files"](spark, str(source_dir), str(out_dir))
    return Tables(spark, str(out_dir)), {row.file_name: row for row in report.collect()}


def test_maps_columns_by_header_and_counts_invalid_values(imported):
    tables, report = imported
    results = tables["regular_results"].orderBy("row_no").drop("row_no", "loaded_at")
    assert results.collect() == [
        ("M", 2020, 30, 1101, 80, 1102, 70, "H", 0),
        ("M", 2020, 10, 1102, 65, 1101, 60, None, None),
        ("M", 2020, 12, 1103, None, 1101, 50, "A", None),
        ("W", 2020, None, 3101, None, 3102, None, None, None),
    ]
    assert report["MRegularSeasonCompactResults.csv"][-3:] == (3, 5, 1)
    assert report["MNCAATourneySlots.csv"][-3:] == (0, 0, 0)
    assert sum(row.unreadable_values for row in report.values()) == 1


def test_quarantines_malformed_lines_duplicate_keys_and_files_missing_a_key_column(
    imported,
):
    tables, report = imported
    quarantine = tables.spark.read.parquet(f"{tables.data_dir}/quarantine").orderBy(
        "line_id"
    )
    assert [row.reason for row in quarantine.collect()] == [
        *(
            "field_count",
            "field_count",
            "broken_quotes",
            "empty_line",
            "repeated_header",
        ),
        *("missing_key_column", "repeated_key", "missing_key"),
    ]
    assert [name for name, row in report.items() if row.refusal] == [
        "WNCAATourneySeeds.csv"
    ]
    assert tables["tourney_seeds"].where("league = 'W'").isEmpty()


def test_parses_dates_quoted_fields_and_abbreviated_headers(imported):
    tables, _ = imported
    start_dates = [
        row.day_zero for row in tables["seasons"].orderBy("season").collect()
    ]
    assert start_dates == [date(2019, 11, 4), date(2020, 11, 2)]
    assert {row.team_name for row in tables["teams"].collect()} == {
        'North, "Old"',
        "Zoë",
    }

    box_scores = tables["box_scores"].orderBy("row_no")[
        ["phase", "w_fgm3", "w_oreb", "l_turnovers"]
    ]
    assert box_scores.collect() == [
        ("regular", 7, 9, 11),
        ("tourney", None, None, None),
    ]


def test_row_numbers_preserve_line_order_across_splits_and_part_files(
    spark, tmp_path, out
):
    parts_dir = tmp_path / "in" / "MRegularSeasonCompactResults.csv"
    parts_dir.mkdir(parents=True)
    for name, days in {"a 1.csv": range(10), "b.csv": range(10, 900)}.items():
        lines = "".join(f"{day},,,\n" for day in days)
        (parts_dir / name).write_text(f"DayNum,Season,WTeamID,LTeamID\n{lines}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)

    JOBS["import_season_files"](session, str(parts_dir.parent), out.path)
    rows = Tables(spark, out.path)["regular_results"].orderBy("row_no").collect()
    assert [row.day_num for row in rows] == list(range(900))
    assert len({row.row_no for row in rows}) == 900


def test_raises_when_folder_has_no_season_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no season files"):
        JOBS["import_season_files"](spark, str(tmp_path))


def write_season_files(data_dir: str, folder: Path) -> None:
    file_name_columns = ("league", "phase", "stage")
    for name, spec in season_files.SEASON_FILE_SPECS.items():
        if spec.table_name in TABLE_SCHEMAS:
            table = pq.read_table(f"{data_dir}/{spec.table_name}.parquet")
            columns = [
                c
                for c in table.column_names
                if c not in (*file_name_columns, "row_no", "loaded_at")
            ]
            with (folder / name).open("w", encoding="utf-8", newline="") as file:
                writer = csv.writer(file)
                writer.writerow(
                    season_files.HEADER_BY_COLUMN.get(c, c.replace("_", ""))
                    for c in columns
                )
                for row in sorted(
                    table.to_pylist(), key=lambda row: row.get("row_no", 0)
                ):
                    if all(row.get(c) == getattr(spec, c) for c in file_name_columns):
                        writer.writerow(map(row.get, columns))


def test_header_imported_and_quarantined_counts_reconcile_with_source(
    spark, sample_dir, out
):
    report = to_pandas(JOBS["import_season_files"](spark, sample_dir, out.path))
    lines = pq.read_table(f"{sample_dir}/season_file_lines.parquet").to_pandas()
    actual = report.assign(size=1 + report.row_count + report.quarantined_lines)
    expected = lines.groupby(season_files.FILE_KEYS, as_index=False).size()
    assert_same_rows(actual[expected.columns], expected)

    seeds = to_pandas(Tables(spark, out.path).as_stored("tourney_seeds"))
    assert seeds.folder.nunique() > 1
    assert seeds.groupby(["league", "season", "tourney_id"]).folder.nunique().max() == 1
