"""Parse season files, the CSV files in which results, seeds and teams are commonly published.

Files are parsed as a table of lines, so every line is either imported or rejected with a reason.
Columns are matched by header name, ignoring order and case. Missing columns are null.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    contains,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, StringType, StructType

from hoopcast.functions.common import all_not_null
from hoopcast.functions.csv_fields import (
    STRICT_FIELD_PATTERN,
    parse_untrimmed_field,
    split_fields,
)
from hoopcast.operators.rows import union_all, add_columns_evaluated_once
from hoopcast.operators.skew import Lookup
from hoopcast.schemas import IMPORTED_TABLE_SCHEMAS, LEAGUES, TABLE_SCHEMAS
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import create_local_dataframe


class SeasonFileSpec(NamedTuple):
    """A file's target table, its required headers, and the metadata implied by its name."""

    table_name: str
    key_headers: list[str]
    league: str | None = None
    phase: str | None = None
    stage: int | None = None


_GAME = ["season", "wteamid", "lteamid"]
_TEAM_SEASON = ["season", "teamid"]

# These files exist once per league, with the league code as a file name prefix.
LEAGUE_FILES = {
    "RegularSeasonCompactResults.csv": SeasonFileSpec("regular_results", _GAME),
    "RegularSeasonDetailedResults.csv": SeasonFileSpec(
        "box_scores", _GAME, phase="regular"
    ),
    "NCAATourneyCompactResults.csv": SeasonFileSpec("tourney_results", _GAME),
    "NCAATourneyDetailedResults.csv": SeasonFileSpec(
        "box_scores", _GAME, phase="tourney"
    ),
    "NCAATourneySeeds.csv": SeasonFileSpec("tourney_seeds", _TEAM_SEASON),
    "NCAATourneySlots.csv": SeasonFileSpec("tourney_slots", ["season", "slot"]),
    "Teams.csv": SeasonFileSpec("teams", ["teamid"]),
    "TeamConferences.csv": SeasonFileSpec("team_conferences", _TEAM_SEASON),
    "GameCities.csv": SeasonFileSpec("game_cities", _GAME),
    "Seasons.csv": SeasonFileSpec("seasons", ["season"]),
}
SHARED_FILES = {
    "MMasseyOrdinals.csv": SeasonFileSpec("rankings", _TEAM_SEASON),
    "SampleSubmissionStage1.csv": SeasonFileSpec(
        "submission_template", ["id"], stage=1
    ),
    "SampleSubmissionStage2.csv": SeasonFileSpec(
        "submission_template", ["id"], stage=2
    ),
    "Cities.csv": SeasonFileSpec("cities", ["cityid"]),
    "Conferences.csv": SeasonFileSpec("conferences", ["confabbrev"]),
}
SEASON_FILE_SPECS = {
    league + name: spec._replace(league=league)
    for name, spec in LEAGUE_FILES.items()
    for league in LEAGUES
} | SHARED_FILES

# Overrides for the default header, which is the column name without underscores.
HEADER_BY_COLUMN = {
    "seed_code": "Seed",
    "first_season": "FirstD1Season",
    "last_season": "LastD1Season",
    "w_oreb": "WOR",
    "w_dreb": "WDR",
    "w_turnovers": "WTO",
    "l_oreb": "LOR",
    "l_dreb": "LDR",
    "l_turnovers": "LTO",
}

SCHEMAS = TABLE_SCHEMAS | IMPORTED_TABLE_SCHEMAS
# Downstream jobs rely on these keys being unique.
UNIQUE_KEYS = {
    "teams": ["team_id"],
    "submission_template": ["id"],
    "seasons": ["league", "season"],
}

LINES_TABLE = "season_file_lines"
LINES_SCHEMA = "line_id bigint, folder string, file_name string, line string, received_at timestamp"
FILE_KEYS = ["folder", "file_name"]
_FILE_SPEC_SCHEMA = "table_name string, key_headers array<string>, league string, phase string, stage int"

# A line ID packs the file index, the part file index and the position within the part file.
POSITION_BITS = 38
PART_BITS = 20


def read_lines(source: Folder) -> DataFrame:
    """Read the folder's lines table (`LINES_SCHEMA`), falling back to its raw season files.

    A season file may be a folder of part files, each with a header; `part` identifies the part file.
    """
    lines_table = source / f"{LINES_TABLE}.parquet"
    if lines_table.exists():
        return lines_table.read_table(StructType.fromDDL(LINES_SCHEMA)).withColumn(
            "part", lit("")
        )

    text_dfs, parts = [], []
    for file_index, name in enumerate(SEASON_FILE_SPECS):
        if (source / name).exists():
            text_df = source.spark.read.text((source / name).path)
            part_names = sorted(
                path.rpartition("/")[2] for path in text_df.inputFiles()
            )
            parts += [
                (name, *part)
                for part in enumerate(part_names, start=file_index << PART_BITS)
            ]
            text_dfs.append(_add_line_positions(text_df, name))
    if not text_dfs:
        raise FileNotFoundError(f"no season files at {source.path}")

    parts_df = create_local_dataframe(
        source.spark, parts, "file_name string, part_no bigint, part string"
    )
    lines_df = union_all(text_dfs).join(
        broadcast(parts_df), ["file_name", "part"], "left"
    )
    line_id = shiftleft("part_no", POSITION_BITS) + col("place")
    return lines_df.withColumns({"line_id": line_id, "folder": lit("")}).drop(
        "part_no", "place"
    )


def _add_line_positions(text_df: DataFrame, file_name: str) -> DataFrame:
    # Each line is at least one byte, so the split's offset plus the row index stays in the split.
    row_index = monotonically_increasing_id() % 2**33
    return text_df.select(
        lit(file_name).alias("file_name"),
        col("_metadata.file_name").alias("part"),
        (col("_metadata.file_block_start") + row_index).alias("place"),
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("received_at"),
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the file-level spec, `headers` and `refusal`, and the line-level `fields` and `reason`.

    `reason` says why a line is excluded. It is `header` for a file's first line and null if valid.
    """
    df = Lookup(_validate_headers(lines_df), [*FILE_KEYS, "part"]).join(
        lines_df, spread_by=["line_id"]
    )
    df = add_columns_evaluated_once(
        df, fields=split_fields(col("line"), STRICT_FIELD_PATTERN)
    )
    first_header = get("headers", 0)
    reason = (
        when(col("line_id") == col("header_id"), "header")
        .when(col("refusal").isNotNull(), col("refusal"))
        .when(coalesce("line", lit("")).isin("", "\r"), "empty_line")
        .when(
            contains(lower("line"), first_header)
            & (_parse_header_names(col("line")) == col("headers")),
            "repeated_header",
        )
        .when(col("fields").isNull(), "broken_quotes")
        .when(size("fields") != size("headers"), "field_count")
    )
    return df.withColumn("reason", reason).drop("part", "header_id")


def _validate_headers(lines_df: DataFrame) -> DataFrame:
    specs = ((name, *spec) for name, spec in SEASON_FILE_SPECS.items())
    specs = create_local_dataframe(
        lines_df.sparkSession, specs, f"file_name string, {_FILE_SPEC_SCHEMA}"
    )
    headers_df = lines_df.groupBy(*FILE_KEYS, "part").agg(
        F.min("line_id").alias("header_id"),
        _parse_header_names(min_by("line", "line_id")).alias("headers"),
    )
    file_error = (
        when(col("table_name").isNull(), "unknown_file")
        .when(col("headers").isNull(), "unreadable_header")
        .when(size(array_except("key_headers", "headers")) > 0, "missing_key_column")
    )
    joined_df = headers_df.join(broadcast(specs), "file_name", "left")
    return joined_df.withColumn("refusal", file_error).drop("key_headers")


def _parse_header_names(line: Column) -> Column:
    fields = split_fields(
        regexp_replace(lower(line), r"\A\ufeff", ""), STRICT_FIELD_PATTERN
    )
    return transform(fields, lambda field: trim(parse_untrimmed_field(field)))


def parse_table_rows(validated_df: DataFrame, table: str) -> DataFrame:
    """Parse a table's valid lines into typed columns, counting `unreadable_values` per row.

    Values that cannot be cast become null. The line ID is used as `row_no`. A missing tournament ID
    is replaced by a negative hash of the folder name. In tables with a unique key, rows with a null
    key and duplicates after the first occurrence are flagged with a `reason`.
    """
    metadata_columns = {"row_no": "line_id", "loaded_at": "received_at"}
    metadata_columns |= {name: name for name in ("league", "phase", "stage")}
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table])
        if field.name not in metadata_columns
    ]

    def get_raw_value(column: str) -> Column:
        header = HEADER_BY_COLUMN.get(column, column.replace("_", "")).lower()
        return parse_untrimmed_field(
            get("fields", (array_position("headers", header) - 1).cast("int"))
        )

    df = validated_df.filter((col("table_name") == table) & col("reason").isNull())
    df = add_columns_evaluated_once(
        df, texts=struct(*(get_raw_value(f.name).alias(f.name) for f in fields))
    )
    df = df.withColumns(
        {f.name: _parse_value(col("texts")[f.name], f.dataType) for f in fields}
    )
    cast_failures = (
        col(f.name).isNull() & col("texts")[f.name].isNotNull() for f in fields
    )
    df = df.withColumn(
        "unreadable_values", sum(failed.cast("int") for failed in cast_failures)
    )
    df = df.withColumns(
        {name: col(source) for name, source in metadata_columns.items()}
    )

    if "tourney_id" in df.columns:
        fallback_id = -1 - shiftrightunsigned(xxhash64("folder"), 1)
        df = df.withColumn("tourney_id", coalesce("tourney_id", fallback_id))
    if key := UNIQUE_KEYS.get(table):
        first_id_lookup = Lookup(
            df.groupBy(key).agg(F.min("line_id").alias("first_id")), key
        )
        missing_key_check = when(~all_not_null(*key), "missing_key")
        reason = missing_key_check.when(
            col("line_id") > col("first_id"), "repeated_key"
        )
        df = first_id_lookup.join(df, spread_by=["line_id"], how="left").withColumn(
            "reason", reason
        )
    return df


def _parse_value(raw_value: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return raw_value
    normalized = trim(raw_value)
    pattern = r"-?[0-9]+"
    if data_type == DateType():
        normalized = regexp_replace(
            normalized, r"\A([0-9]+)/([0-9]+)/([0-9]{4})\z", "$3-$1-$2"
        )
        pattern = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( 00:00:00)?"
    return when(normalized.rlike(rf"\A{pattern}\z"), normalized.try_cast(data_type))
