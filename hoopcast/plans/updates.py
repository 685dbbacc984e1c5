"""Jobs that update stored tables incrementally, without a full rebuild."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from hoopcast.functions.common import sum_columns
from hoopcast.operators.games import filter_dated_games, add_team_pair_columns
from hoopcast.operators.rows import last_per_key
from hoopcast.operators.team_stats import TOTAL_COLUMNS, season_totals
from hoopcast.schemas import (
    GAME_KEYS,
    GAME_DETAIL_COLUMNS,
    SEASON_KEYS,
    TEAM_SEASON_KEYS,
)
from hoopcast.sources import deliveries
from hoopcast.sources.keyed_table import KeyedTable
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import Tables

RESULTS_TABLE = "regular_results"
INITIAL_LOAD_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def merge_result_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected games from deliveries into the stored results, one version per game.

    The `games/` table is partitioned by league and season, and only changed partitions are
    rewritten. The merge is idempotent, even after an interrupted run.
    """
    tables = Tables(spark, data_dir)
    folder = Folder.output(spark, out_dir) / "games"
    games_table = KeyedTable(folder, _get_latest_versions, SEASON_KEYS, max_pending=0)

    if not games_table.exists():
        null_timestamp = lit(None).cast("timestamp")
        existing_df = tables["regular_results"].withColumn(
            "received_at", null_timestamp
        )
        games_table.upsert(
            _get_latest_versions(
                _to_versions(filter_dated_games(existing_df), "row_no")
            )
        )
    delivered_df = deliveries.parse_lines(tables["csv_lines"], deliveries.RESULT_FILES)
    games_table.upsert(
        _get_latest_versions(
            _to_versions(deliveries.get_accepted_rows(delivered_df), "line_id")
        )
    )

    merge_action = (
        when(col("received_at").isNull(), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return games_table.read().select(
        *GAME_KEYS, *GAME_DETAIL_COLUMNS, merge_action.alias("merge_action")
    )


def _to_versions(results: DataFrame, position: str) -> DataFrame:
    return add_team_pair_columns(results).select(
        *GAME_KEYS,
        *GAME_DETAIL_COLUMNS,
        "received_at",
        col(position).alias("position"),
        col("received_at").isNull().alias("was_stored"),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each game.

    Pre-existing rows have a null `received_at`, which sorts first, so any delivered row supersedes them.
    """
    order_cols = ["received_at", "position"]
    return last_per_key(
        versions, GAME_KEYS, order_cols, was_stored=bool_or("was_stored")
    )


def refresh_team_seasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Incrementally add the results that arrived since the last load to the team-season totals.

    The `totals/` table is initialized from the rows loaded before `first_load_until`. Each commit
    records the processed files, so rows in a new file are counted exactly once, whatever their load
    time, and older games are not rescanned. If a processed file was modified or deleted, e.g. by a
    re-import, the totals are recomputed from all rows and the delta is applied.
    """
    tables = Tables(spark, data_dir)
    folder = Folder.output(spark, out_dir) / "totals"
    totals_table = KeyedTable(folder, _sum_totals, SEASON_KEYS, max_pending=0)
    files = tables.files(RESULTS_TABLE)
    results_df = tables.from_files(RESULTS_TABLE, list(files))
    loaded_at = col("loaded_at")

    def commit_load(
        delta_df: DataFrame, load_id: int, cutoff: str | None = None
    ) -> None:
        delta_df = delta_df.withColumns(
            {"first_load": lit(load_id), "last_load": lit(load_id)}
        )
        totals_table.upsert(
            delta_df, note={"load": load_id, "files": files, "until": cutoff}
        )

    if not totals_table.exists():
        initial_totals_df = season_totals(
            results_df.filter(loaded_at < first_load_until)
        )
        commit_load(initial_totals_df, 0, first_load_until.isoformat())
    checkpoint = totals_table.note()
    if any(
        files.get(path) != fingerprint
        for path, fingerprint in checkpoint["files"].items()
    ):
        delta_df = _compute_totals_delta(season_totals(results_df), totals_table.read())
    else:
        new_df = tables.from_files(
            RESULTS_TABLE, sorted(files.keys() - checkpoint["files"].keys())
        )
        if checkpoint["until"]:
            is_unprocessed = loaded_at >= datetime.fromisoformat(checkpoint["until"])
            new_df = new_df.union(
                tables.from_files(RESULTS_TABLE, list(checkpoint["files"])).filter(
                    is_unprocessed
                )
            )
        delta_df = season_totals(new_df)
    load_id = checkpoint["load"] + 1
    commit_load(delta_df, load_id)

    merge_action = (
        when(col("first_load") == load_id, "inserted")
        .when(col("last_load") == load_id, "updated")
        .otherwise("kept")
    )
    return totals_table.read().select(
        *TEAM_SEASON_KEYS, *TOTAL_COLUMNS, merge_action.alias("merge_action")
    )


def _compute_totals_delta(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return expected minus stored totals per team season, omitting rows with no difference."""
    negated_df = stored_df.select(
        *TEAM_SEASON_KEYS, *((-col(name)).alias(name) for name in TOTAL_COLUMNS)
    )
    delta_df = (
        expected_df.unionByName(negated_df)
        .groupBy(TEAM_SEASON_KEYS)
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    return delta_df.filter(greatest(*map(F.abs, TOTAL_COLUMNS)) > 0)


def _sum_totals(totals: DataFrame) -> DataFrame:
    load_aggs = F.min("first_load").alias("first_load"), F.max("last_load").alias(
        "last_load"
    )
    return (
        totals.groupBy(TEAM_SEASON_KEYS)
        .agg(*sum_columns(*TOTAL_COLUMNS), *load_aggs)
        .filter("wins + losses > 0")
    )
