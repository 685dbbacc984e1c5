"""Ingestion jobs for delivered files, CSV datasets, bundles and snapshots."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from hoopcast.concurrency import map_concurrently, run_concurrently
from hoopcast.functions.common import coalesce_zero
from hoopcast.operators.rows import union_all
from hoopcast.schemas import LEAGUES
from hoopcast.sources import bundles, deliveries, season_files
from hoopcast.sources.catalog import DATASETS, DatasetCatalog
from hoopcast.sources.snapshots import Snapshot
from hoopcast.sources.storage import Folder, materialize
from hoopcast.sources.tables import (
    Tables,
    create_local_dataframe,
    repartition_small_input,
)

log = logging.getLogger(__name__)

REQUEST_TIMES = (
    datetime(2025, 1, 15, 0, tzinfo=UTC),
    datetime(2025, 1, 15, 23, tzinfo=UTC),
    datetime(2025, 1, 16, 0, tzinfo=UTC),
    datetime(2025, 1, 16, 12, tzinfo=UTC),
    datetime(2026, 1, 1, 0, tzinfo=UTC),
)


def import_season_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert season CSV files into the input tables that all other jobs read.

    `data_dir` holds the files, or the lines of many such directories as `season_file_lines`.
    `out_dir` can then be used as a data directory; tables with no source file are empty. Malformed
    lines, and all lines of a file missing a key column, go to `quarantine/`. Returns one row per
    file with its `refusal`, if any, and counts of rows, quarantined lines and unparseable values.
    """
    lines = season_files.read_lines(Folder(spark, str(data_dir)))
    validated_lines = materialize(
        season_files.validate_lines(repartition_small_input(lines, "line_id")),
        "table_name",
    )
    out = Folder.output(spark, out_dir)
    file_columns = [*season_files.FILE_KEYS, "table_name", "refusal"]
    line_columns = [*file_columns, "line_id", "line", "reason"]
    target_tables = {
        spec.table_name for spec in season_files.SEASON_FILE_SPECS.values()
    }

    def import_table(table_name: str) -> DataFrame:
        parsed = season_files.parse_table_rows(validated_lines, table_name)
        columns = StructType.fromDDL(season_files.SCHEMAS[table_name]).names
        valid_rows = parsed.filter(col("reason").isNull())
        valid_rows = valid_rows.select(
            *columns, *season_files.FILE_KEYS, "unreadable_values"
        )
        stored = (out / f"{table_name}.parquet").write_table(valid_rows)
        stored = stored.drop(*columns).withColumn("table_name", lit(table_name))
        if table_name not in season_files.UNIQUE_KEYS:
            return stored
        return union_all(
            [stored, parsed.filter(col("reason").isNotNull()).select(line_columns)]
        )

    for table_name in season_files.SCHEMAS.keys() - target_tables:
        (out / f"{table_name}.parquet").write_table(
            create_local_dataframe(spark, [], season_files.SCHEMAS[table_name])
        )
    skipped_lines = validated_lines.filter(col("reason").isNotNull()).select(
        line_columns
    )
    line_statuses = union_all(
        [skipped_lines, *map_concurrently(spark, import_table, target_tables).values()]
    )
    is_quarantined = col("reason") != "header"
    (out / "quarantine").write_table(
        line_statuses.filter(is_quarantined).select(line_columns)
    )
    return line_statuses.groupBy(file_columns).agg(
        F.count("unreadable_values").alias("row_count"),
        count_if(is_quarantined).alias("quarantined_lines"),
        coalesce_zero(F.sum("unreadable_values")).alias("unreadable_values"),
    )


def ingest_result_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered result files into a typed game table, and quarantine invalid lines.

    Writes `games/`, partitioned by league, and `quarantine/`. A rerun overwrites both.
    """
    out = Folder.output(spark, out_dir)
    lines = Tables(spark, data_dir)["csv_lines"]
    parsed = materialize(deliveries.parse_lines(lines, deliveries.RESULT_FILES))
    games, _ = run_concurrently(
        spark,
        lambda: (out / "games").write_table(
            deliveries.get_accepted_rows(parsed), "league"
        ),
        lambda: (out / "quarantine").write_table(deliveries.get_rejected_rows(parsed)),
    )
    return games


def load_file_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all delivered files into one raw string table per dataset, and count each file's lines.

    Only line structure is validated here. Malformed lines and files with unrecognised names go
    to `quarantine/` without blocking the load.
    """
    out = Folder.output(spark, out_dir)
    lines = materialize(deliveries.split_lines(Tables(spark, data_dir)["csv_lines"]))
    is_data = col("line_no") != deliveries.HEADER_LINE
    is_valid = col("reason").isNull()

    def write_dataset(spec: deliveries.FileSpec) -> None:
        df = lines.filter(is_data & is_valid & (col("dataset") == spec.dataset))
        df = df.withColumns(deliveries.extract_raw_fields(spec))
        columns = ["line_id", "file_name", "received_at", "league", *spec.columns]
        (out / spec.dataset).write_table(df.select(columns))

    run_concurrently(
        spark,
        lambda: (out / "quarantine").write_table(deliveries.get_rejected_rows(lines)),
        *(partial(write_dataset, spec) for spec in deliveries.FILE_SPECS),
    )
    return lines.groupBy("file_name", "dataset", "league").agg(
        count_if(is_data).alias("data_lines"),
        count_if(is_data & is_valid).alias("loaded_lines"),
        count_if(is_data & ~is_valid).alias("malformed_lines"),
    )


def load_dataset_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the source datasets as CSV per league or stage, read them back, and count their rows.

    Returns one row per dataset and variant, with row and null counts as loaded from `datasets/`.
    The round trip preserves quotes and surrounding spaces, and distinguishes empty strings from null.
    """
    tables = Tables(spark, data_dir)
    catalog = DatasetCatalog(Folder.output(spark, out_dir) / "datasets")

    def export_and_count(name: str) -> DataFrame:
        catalog.export(name, tables)
        df = catalog.load_all(name)
        nulls_per_row = sum(
            col(column).isNull().cast("int") for column in df.columns[:-1]
        )
        return df.groupBy(lit(name).alias("dataset"), "variant_name").agg(
            F.count("*").alias("row_count"), F.sum(nulls_per_row).alias("null_cells")
        )

    return union_all(map_concurrently(spark, export_and_count, DATASETS).values())


def load_tournament_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each league's four tournament tables as an all-or-nothing bundle, and count their rows.

    A bundle cached under `bundles/` less than 24 hours ago is used instead of the source.
    """
    tables = Tables(spark, data_dir)
    bundle_dir = Folder.output(spark, out_dir) / "bundles"

    def count_member_rows(league: str) -> list[tuple]:
        try:
            counts = bundles.load_bundle(
                tables, league, bundle_dir, datetime.now(UTC)
            ).row_counts
            return [(league, member, count, True) for member, count in counts.items()]
        except bundles.InvalidBundleError as error:
            log.warning("league %s has no valid tournament bundle: %s", league, error)
            members = bundles.read_bundle_members(tables, league)
            return [
                (league, member, df.count(), False) for member, df in members.items()
            ]

    counts_by_league = map_concurrently(spark, count_member_rows, LEAGUES)
    schema = "league string, member_name string, row_count bigint, bundle_valid boolean"
    return create_local_dataframe(
        spark, (row for rows in counts_by_league.values() for row in rows), schema
    )


def refresh_results_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_times: Sequence[datetime] = REQUEST_TIMES,
) -> DataFrame:
    """Request each league's results through a snapshot with a 24-hour TTL, and report each response.

    At each of the `request_times`, the source contains only the rows loaded by then.
    """
    results = Tables(spark, data_dir)["regular_results"]
    snapshot_dir = Folder.output(spark, out_dir) / "snapshots"

    def request_results(league: str, now: datetime) -> tuple:
        results_as_of = results.filter(
            (col("league") == league) & (col("loaded_at") <= now)
        )
        response = Snapshot(snapshot_dir / league).serve(
            lambda: {"results": results_as_of}, now
        )
        last_row_no = response.tables["results"].agg(F.max("row_no")).first()[0]
        return response.from_snapshot, response.row_counts["results"], last_row_no

    def replay_requests(league: str) -> list[tuple]:
        return [
            (league, request_no, *request_results(league, now))
            for request_no, now in enumerate(request_times, 1)
        ]

    leagues = [row.league for row in results.select("league").distinct().collect()]
    responses_by_league = map_concurrently(spark, replay_requests, leagues)
    schema = "league string, request_no int, from_snapshot boolean, row_count bigint, last_row_no bigint"
    return create_local_dataframe(
        spark, (row for rows in responses_by_league.values() for row in rows), schema
    )
