"""Parse and validate delivered CSV files, which arrive as a table of raw lines."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from hoopcast.functions.common import parse_unsigned_int
from hoopcast.functions.csv_fields import field_text, split_fields
from hoopcast.operators.rows import add_columns_evaluated_once

HEADER_LINE = 1


@dataclass(frozen=True)
class FileSpec:
    """The declared schema of one file type.

    `leagues` maps file names to leagues. `columns` maps column names to types, in file order.
    `optional` lists the nullable columns, and `choices` the allowed values of string columns.
    """

    dataset: str
    leagues: dict[str, str | None]
    columns: dict[str, str]
    optional: tuple[str, ...] = ()
    choices: dict[str, list[str]] = field(default_factory=dict)


RESULT_FILES = FileSpec(
    "regular_results",
    {"MRegularResults.csv": "M", "WRegularResults.csv": "W"},
    {
        "season": "int",
        "day_num": "int",
        "w_team_id": "bigint",
        "w_score": "int",
        "l_team_id": "bigint",
        "l_score": "int",
        "w_loc": "string",
        "num_ot": "int",
    },
    optional=("w_loc", "num_ot"),
    choices={"w_loc": ["H", "A", "N"]},
)
GAME_CITY_FILES = FileSpec(
    "game_cities",
    {"MGameCities.csv": "M", "WGameCities.csv": "W"},
    {
        "season": "int",
        "day_num": "int",
        "w_team_id": "bigint",
        "l_team_id": "bigint",
        "city_id": "bigint",
    },
)
CITY_FILES = FileSpec(
    "cities",
    {"Cities.csv": None},
    {"city_id": "bigint", "city": "string", "state": "string"},
    optional=("city", "state"),
)
CONFERENCE_FILES = FileSpec(
    "conferences",
    {"Conferences.csv": None},
    {"conf_abbrev": "string", "description": "string"},
    optional=("description",),
)
FILE_SPECS = (RESULT_FILES, GAME_CITY_FILES, CITY_FILES, CONFERENCE_FILES)


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate and split the lines, adding `dataset`, `league`, `fields` and `reason`.

    `reason` is the line's structural error, or null if the line is well formed for its dataset.
    """
    specs_by_file = {
        name: _file_spec_struct(spec.dataset, league, len(spec.columns))
        for spec in FILE_SPECS
        for name, league in spec.leagues.items()
    }
    base_name = substring_index("file_name", "/", -1)
    spec_matches = (
        when(base_name == name, spec) for name, spec in specs_by_file.items()
    )
    split_df = add_columns_evaluated_once(
        lines_df.distinct(),
        kind=coalesce(*spec_matches, _file_spec_struct("unknown", None, None)),
        fields=split_fields(col("line")),
    )
    reason = (
        when(col("kind.width").isNull(), "unknown_file")
        .when(coalesce("line", lit("")) == "", "empty_line")
        .when(col("fields").isNull(), "broken_quotes")
        .when(size("fields") != col("kind.width"), "field_count")
    )
    return split_df.select(
        *lines_df.columns,
        "kind.dataset",
        "kind.league",
        "fields",
        reason.alias("reason"),
    )


def extract_raw_fields(spec: FileSpec) -> dict[str, Column]:
    """Return a raw string expression per column of `spec`, for use on `split_lines` output."""
    return {
        name: field_text(get("fields", index))
        for index, name in enumerate(spec.columns)
    }


def parse_lines(lines_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Parse one file type's data lines into typed columns; `reason` holds a line's first error."""
    line_filter = (
        col("file_name").contains("/")
        & substring_index("file_name", "/", -1).isin(*spec.leagues)
        & (col("line_no") != HEADER_LINE)
    )
    raw_fields = {
        f"{name}_text": raw_value
        for name, raw_value in extract_raw_fields(spec).items()
    }
    df = add_columns_evaluated_once(
        split_lines(lines_df.filter(line_filter)), **raw_fields
    )
    df = add_columns_evaluated_once(
        df, **{name: _cast_field(spec, name) for name in spec.columns}
    )
    reason = coalesce("reason", *(_field_error(spec, name) for name in spec.columns))
    return df.select(*lines_df.columns, "league", *spec.columns, reason.alias("reason"))


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows with `line_id`, `received_at`, `league` and the typed columns."""
    return parsed_df.filter(col("reason").isNull()).drop(
        "file_name", "line_no", "line", "reason"
    )


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid data lines with their source location and rejection reason."""
    rejected_df = parsed_df.filter(
        col("reason").isNotNull() & (col("line_no") != HEADER_LINE)
    )
    return rejected_df.select(
        "line_id", "file_name", "line_no", "line", "received_at", "reason"
    )


def _file_spec_struct(
    dataset: str, league: str | None, field_count: int | None
) -> Column:
    return struct(
        lit(dataset).alias("dataset"),
        lit(league).cast("string").alias("league"),
        lit(field_count).cast("int").alias("width"),
    )


def _cast_field(spec: FileSpec, name: str) -> Column:
    raw_value = col(f"{name}_text")
    if name in spec.choices:
        return when(raw_value.isin(spec.choices[name]), raw_value)
    return (
        raw_value
        if spec.columns[name] == "string"
        else parse_unsigned_int(raw_value, spec.columns[name])
    )


def _field_error(spec: FileSpec, name: str) -> Column:
    missing_reason = None if name in spec.optional else f"missing_{name}"
    missing_check = when(col(f"{name}_text").isNull(), missing_reason)
    return missing_check.when(col(name).isNull(), f"bad_{name}")
