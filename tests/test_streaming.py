"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

import random
from concurrent.futures import wait
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoopcast.definitions import DEFINITION_NAMES
from hoopcast.jobs import JOBS
from hoopcast.sources import tables as table_sources
from hoopcast.sources.keyed_table import KeyedTable
from hoopcast.sources.storage import Folder
from tests.awkward import make_edge_case_tables
from tests.support import (
    STREAMING_TABLES,
    StreamingDataFolder,
    assert_same_rows,
    run_reference_sql,
    to_pandas,
    make_game,
    log_loss,
    pairwise_auc,
    started,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMING_JOBS_WITH_REFERENCE = [
    name for name in STREAMING_JOBS if name in DEFINITION_NAMES
]


def split_into_thirds(rows: list) -> list[list]:
    return [rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3] for i in range(3)]


def uncommit_last_batch(out_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just before that batch finished."""
    commits_dir = out_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def in_three_deliveries(spark, tmp_path_factory):
    def run(name: str, folder: Path):
        tables = make_edge_case_tables()
        source = StreamingDataFolder(folder / "in", tables)
        job = partial(JOBS[name], spark, source.path, str(folder / "out"))
        assert job().isEmpty()

        for table_name in STREAMING_TABLES:
            random.Random(1).shuffle(tables[table_name])
        for i in range(3):
            for table_name in STREAMING_TABLES:
                source.add(table_name, split_into_thirds(tables[table_name])[i])
            result = job().toArrow()
            uncommit_last_batch(folder / "out")
        return result

    jobs = {
        name: partial(run, name, tmp_path_factory.mktemp(name))
        for name in STREAMING_JOBS_WITH_REFERENCE
    }
    with started(jobs) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMING_JOBS_WITH_REFERENCE)
def test_out_of_order_and_replayed_batches_match_reference(
    in_three_deliveries, awkward_dir, name
):
    assert_same_rows(
        in_three_deliveries[name].result(), run_reference_sql(awkward_dir, name)
    )


def test_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table regular_results"):
        JOBS["stream_momentum"](spark, str(tmp_path))


def test_momentum_updates_incrementally_and_recovers_from_failed_batch(
    spark, tmp_path, monkeypatch
):
    dated_games = [
        row
        for row in make_edge_case_tables()["regular_results"]
        if row["day_num"] is not None
    ]
    first_batch, *later_batches = split_into_thirds(
        sorted(dated_games, key=lambda row: (row["day_num"], row["row_no"]))
    )
    source = StreamingDataFolder(tmp_path / "in", {})
    job = partial(JOBS["stream_momentum"], spark, source.path, str(tmp_path / "out"))

    def fail_commit(*_):
        raise OSError("a failure made up for the test")

    source.add("regular_results", first_batch)
    job()
    source.add("regular_results", later_batches[0])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(Folder, "commit_json", fail_commit)
        job()
    source.add("regular_results", later_batches[1])
    assert_same_rows(job(), run_reference_sql(source.path, "stream_momentum"))


@pytest.mark.parametrize("name", ["stream_weekly_scoring", "stream_momentum"])
def test_late_batches_scan_only_their_partition_and_clean_up_files(
    in_three_deliveries, spark, tmp_path, out, monkeypatch, name
):
    wait(in_three_deliveries.values())
    seasons = [{"season": 2020, "league": "M", "day_zero": date(2019, 11, 4)}]
    source = StreamingDataFolder(tmp_path / "in", {"seasons": seasons})
    source.add(
        "regular_results", [make_game(n, n % 30, n % 29, day_num=n) for n in range(100)]
    )
    for i in range(11):
        source.add("regular_results", [make_game(100 + i, 1, 1, day_num=2, w_score=i)])

    scanned_partitions = []
    scratch_folders = []
    original_scan = KeyedTable._scan
    original_scratch = Folder.scratch

    def spy_scan(table, layout, schema):
        scanned_partitions.extend(layout if table.folder.path.endswith("games") else [])
        return original_scan(table, layout, schema)

    def spy_scratch(session):
        scratch_folders.append(original_scratch(session))
        return scratch_folders[-1]

    monkeypatch.setattr(KeyedTable, "_scan", spy_scan)
    monkeypatch.setattr(Folder, "scratch", spy_scratch)
    monkeypatch.setattr(table_sources, "BYTES_PER_BATCH", 1)
    assert_same_rows(
        JOBS[name](spark, source.path, out.path), run_reference_sql(source.path, name)
    )

    assert len(set(scanned_partitions)) == 1 and len(scanned_partitions) >= 11
    assert scratch_folders and not any(folder.exists() for folder in scratch_folders)
    assert len(out.glob("games/data/write=*")) == 4


@pytest.fixture(scope="module")
def at_once(spark, sample_dir):
    return to_pandas(JOBS["stream_online_model"](spark, sample_dir))


class TestOnlineModel:
    def test_trains_only_on_earlier_days(self, at_once):
        for _, games in at_once.groupby("league"):
            earlier_game_counts = games.arrived_on.rank(method="min") - 1
            assert (games.games_learned == earlier_game_counts).all()
            assert (games.pred[games.games_learned == 0] == 0.5).all()

    def test_meets_auc_and_log_loss_thresholds_on_unseen_games(self, at_once):
        assert pairwise_auc(at_once.result, at_once.pred) > 0.78
        assert log_loss(at_once.result, at_once.pred) < 0.56

    def test_resumed_run_matches_uninterrupted_run(
        self, spark, sample_dir, at_once, tmp_path, out
    ):
        results = pq.read_table(f"{sample_dir}/regular_results.parquet").to_pylist()
        source = StreamingDataFolder(tmp_path / "in", {})
        for years in (range(2021), range(2021, 2100)):
            source.add(
                "regular_results", [r for r in results if r["loaded_at"].year in years]
            )
            resumed = to_pandas(
                JOBS["stream_online_model"](spark, source.path, out.path)
            )
            uncommit_last_batch(Path(out.path))
        assert_same_rows(resumed, at_once)
