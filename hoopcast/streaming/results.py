"""Streaming jobs that incrementally maintain game tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from hoopcast.functions.common import coalesce_zero, all_not_null, sum_columns, utc_date
from hoopcast.operators.games import (
    union_phases,
    filter_dated_games,
    game_date,
    win_margin,
    add_team_pair_columns,
)
from hoopcast.operators.labels import build_pair_outcomes
from hoopcast.operators.rows import last_per_key, union_all
from hoopcast.operators.skew import many_to_many_join
from hoopcast.schemas import (
    GAME_KEYS,
    GAME_DETAIL_COLUMNS,
    REPORTED_GAME_KEYS,
    SCORE_COLUMNS,
    SEASON_KEYS,
    SEASON_PAIR_KEYS,
    TEAM_ID_COLUMNS,
)
from hoopcast.sources import deliveries
from hoopcast.sources.keyed_table import KeyedTable
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import Tables
from hoopcast.streaming.batches import BatchLog, process_available_batches

WEEK_KEYS = ["league", "week_start"]
WEEK_TOTAL_COLUMNS = ["games", "w_points", "margins", "late_games"]
LATE_THRESHOLD_DAYS = 3
MATCH_WINDOW_MICROS = 168 * 3600 * 10**6
MATCH_SCHEMA = (
    "result_row_no bigint, box_row_no bigint, league string, season int, scores_agree boolean, "
    "matched_at timestamp"
)


def stream_result_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest result files as they arrive, upserting the latest version of each game into `games/`.

    Versions are ordered by time received, regardless of batch. Invalid lines go to `quarantine/`.
    """
    out = Folder.output(spark, out_dir)

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return last_per_key(versions, GAME_KEYS, ["received_at", "line_id"])

    games_table = KeyedTable(out / "games", get_latest_versions, SEASON_KEYS)
    quarantine = KeyedTable(out / "quarantine", lambda df: df.distinct())

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = materialize(deliveries.parse_lines(lines, deliveries.RESULT_FILES))
        quarantine.upsert(deliveries.get_rejected_rows(parsed), batch_id)
        games_table.upsert(
            get_latest_versions(
                add_team_pair_columns(deliveries.get_accepted_rows(parsed))
            ),
            batch_id,
        )

    process_available_batches(
        Tables(spark, data_dir).stream("csv_lines"), ingest_batch, out
    )
    return games_table.read().select(*GAME_KEYS, "line_id", *GAME_DETAIL_COLUMNS)


def stream_pair_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the label lookup in `outcomes/` from the regular-season and tournament streams.

    Precedence matches `build_pair_outcomes`: a regular-season row never replaces a tournament row,
    regardless of arrival order.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)

    def deduplicate_outcomes(df: DataFrame) -> DataFrame:
        is_tourney = col("deciding_phase") == "tourney"
        return last_per_key(df, SEASON_PAIR_KEYS, [is_tourney, "deciding_row_no"])

    outcomes_table = KeyedTable(out / "outcomes", deduplicate_outcomes, SEASON_KEYS)
    results_stream = union_phases(
        tables.stream("regular_results"), tables.stream("tourney_results")
    )
    process_available_batches(
        results_stream.select("phase", "row_no", *SEASON_KEYS, *TEAM_ID_COLUMNS),
        lambda games, batch_id: outcomes_table.upsert(
            build_pair_outcomes(games).drop("meetings"), batch_id
        ),
        out,
    )
    return outcomes_table.read()


def stream_weekly_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate scores and late arrivals by week played in `weeks/`, deduplicating resent games.

    A game is late if every report of it arrived more than three days after it was played. Processed
    games are stored in `games/`, partitioned by week, and a batch reads only the affected weeks.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)
    dedup_keys = [*REPORTED_GAME_KEYS, *SCORE_COLUMNS, "week_start"]

    def deduplicate_reports(reports: DataFrame) -> DataFrame:
        return reports.groupBy(dedup_keys).agg(bool_and("late").alias("late"))

    games_table = KeyedTable(out / "games", deduplicate_reports, ["week_start"])
    weeks_table = KeyedTable(
        out / "weeks",
        lambda df: df.groupBy(WEEK_KEYS).agg(*sum_columns(*WEEK_TOTAL_COLUMNS)),
    )

    def update_weekly_totals(reports: DataFrame, batch_id: int) -> None:
        games = materialize(deduplicate_reports(reports))
        stored_games = (
            games_table.read(touched_by=games)
            if games_table.exists()
            else games.limit(0)
        )
        joined = games.join(
            stored_games.withColumnRenamed("late", "was_late"), dedup_keys, "left"
        )
        # Commit the totals first, so a retried batch never computes deltas against its own games.
        weeks_table.upsert(_compute_weekly_deltas(joined), batch_id)
        games_table.upsert(games, batch_id)

    results_stream = (
        tables.stream("regular_results")
        .join(tables["seasons"], SEASON_KEYS)
        .withColumn("played_on", game_date())
        .filter(all_not_null("played_on", *TEAM_ID_COLUMNS, *SCORE_COLUMNS))
        .withColumn("week_start", trunc("played_on", "week"))
        .withColumn(
            "late", datediff(utc_date("loaded_at"), "played_on") > LATE_THRESHOLD_DAYS
        )
    )
    process_available_batches(
        results_stream.select(*dedup_keys, "late"), update_weekly_totals, out
    )
    return weeks_table.read().select(
        *WEEK_KEYS,
        "games",
        (col("w_points") / col("games")).alias("avg_w_score"),
        (col("margins") / col("games")).alias("avg_margin"),
        "late_games",
    )


def _compute_weekly_deltas(games: DataFrame) -> DataFrame:
    """Compute a batch's changes to the weekly totals. `was_late` is null for new games."""
    is_new = col("was_late").isNull()
    now_on_time = col("was_late") & ~col("late")
    return games.groupBy(WEEK_KEYS).agg(
        count_if(is_new).alias("games"),
        coalesce_zero(F.sum(when(is_new, col("w_score")))).alias("w_points"),
        coalesce_zero(F.sum(when(is_new, win_margin()))).alias("margins"),
        (count_if(is_new & col("late")) - count_if(now_on_time)).alias("late_games"),
    )


def stream_match_box_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join results to box scores that arrive within a week of them, and compare their scores.

    A match is appended to `matches/` by the batch that contains the later of its two rows.
    """
    tables = Tables(spark, data_dir)
    out = Folder.output(spark, out_dir)
    report_log = BatchLog(out / "reports")
    match_log = BatchLog(out / "matches")
    feeds = {
        "result": tables.stream("regular_results"),
        "box": tables.stream("box_scores").filter(col("phase") == "regular"),
    }
    # Store arrival as an integer: by default, Parquet files have no min/max stats for timestamps.
    columns = [
        "row_no",
        *REPORTED_GAME_KEYS,
        *SCORE_COLUMNS,
        unix_micros("loaded_at").alias("arrival"),
    ]
    reports = union_all(
        filter_dated_games(feed).select(lit(name).alias("feed"), *columns)
        for name, feed in feeds.items()
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = report_log.put(batch_df, batch_id)
        if batch_id > 0:
            old_df = _filter_to_match_window(
                report_log.read(new_df.schema, before=batch_id), new_df
            )
            matches = _join_results_to_box_scores(
                new_df, new_df.unionByName(old_df)
            ).unionByName(_join_results_to_box_scores(old_df, new_df))
        else:
            matches = _join_results_to_box_scores(new_df, new_df)
        match_log.put(matches, batch_id)

    process_available_batches(reports, match_batch, out)
    return match_log.read(StructType.fromDDL(MATCH_SCHEMA))


def _filter_to_match_window(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter old reports to the new reports' match window. Predicate pushdown skips other files."""
    min_arrival, max_arrival = new_df.agg(F.min("arrival"), F.max("arrival")).first()
    if min_arrival is None:
        return old_df.limit(0)
    window_start = min_arrival - MATCH_WINDOW_MICROS
    window_end = max_arrival + MATCH_WINDOW_MICROS
    return old_df.filter(col("arrival").between(window_start, window_end))


def _join_results_to_box_scores(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the results in `left_df` to the box scores in `right_df` within the match window."""

    def select_feed(df: DataFrame, feed: str) -> DataFrame:
        details = struct("row_no", *SCORE_COLUMNS, "arrival").alias(feed)
        return df.filter(col("feed") == feed).select(*REPORTED_GAME_KEYS, details)

    result, box = col("result"), col("box")
    arrival_gap = F.abs(result["arrival"] - box["arrival"])
    scores_agree = (result["w_score"] == box["w_score"]) & (
        result["l_score"] == box["l_score"]
    )
    pairs = many_to_many_join(
        select_feed(left_df, "result"), select_feed(right_df, "box"), REPORTED_GAME_KEYS
    )
    return pairs.filter(arrival_gap <= MATCH_WINDOW_MICROS).select(
        result["row_no"].alias("result_row_no"),
        box["row_no"].alias("box_row_no"),
        *SEASON_KEYS,
        scores_agree.eqNullSafe(True).alias("scores_agree"),
        timestamp_micros(greatest(result["arrival"], box["arrival"])).alias(
            "matched_at"
        ),
    )
