"""Per-league CSV or Parquet feature files, written by feature jobs and read by training jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hoopcast.functions.ids import matchup_id
from hoopcast.operators.rows import union_all
from hoopcast.schemas import (
    FEATURE_TYPES,
    LEAGUES,
    NON_FEATURE_TYPES,
    feature_columns,
    require_columns,
)
from hoopcast.sources.csv_folders import read_csv_header, read_csv, write_csv
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

MATCHUP_COLUMNS = ("season", "team1_id", "team2_id")
LABELLED_COLUMNS = (*MATCHUP_COLUMNS, "result")
MIN_RELIABLE_ROWS = 100

_COLUMN_TYPES = NON_FEATURE_TYPES | FEATURE_TYPES


@dataclass(frozen=True)
class FeatureFiles:
    """A folder partitioned as `league=<league>/*.csv`, `*.csv.gz` or `*.parquet`."""

    folder: Folder

    def write(self, features_df: DataFrame, gzip: bool = False) -> None:
        write_csv(features_df, self.folder, "league", gzip=gzip)

    def write_parquet(self, features_df: DataFrame) -> None:
        """Write the features as Parquet, so that repeated reads benefit from column pruning."""
        self.folder.write_table(features_df, "league")

    def read(
        self, league: str, required_columns: Sequence[str] = MATCHUP_COLUMNS
    ) -> DataFrame:
        """Read one league's features. Unknown columns are treated as features of type double.

        Adds the matchup ID as `id` if that column is absent. Raises `FileNotFoundError` if the files
        are missing or empty, and `ValueError` if they lack a required column or have no features.
        """
        league_dir = self.folder / f"league={league}"
        df = _read_feature_files(league_dir)
        columns = df.columns
        require_columns(columns, required_columns, league_dir.path)
        if df.isEmpty():
            raise FileNotFoundError(f"no feature rows at {league_dir.path}")
        if not feature_columns(columns):
            raise ValueError(f"{league_dir.path} has no feature columns")
        if "id" not in columns:
            df = df.select(matchup_id(*MATCHUP_COLUMNS).alias("id"), "*")
        return df.drop("league").select(lit(league).alias("league"), "*")

    def read_each(
        self, required_columns: Sequence[str] = MATCHUP_COLUMNS
    ) -> dict[str, DataFrame]:
        """Return a DataFrame per league, skipping leagues without rows with a warning.

        Raises `FileNotFoundError` if no league has rows.
        """
        features_by_league = {}
        for league in LEAGUES:
            try:
                features_by_league[league] = self.read(league, required_columns)
            except FileNotFoundError as error:
                log.warning("skipping league %s: %s", league, error)
        if not features_by_league:
            raise FileNotFoundError(f"no feature files with rows at {self.folder.path}")
        return features_by_league

    def read_all(self, required_columns: Sequence[str] = MATCHUP_COLUMNS) -> DataFrame:
        """Return the union of all leagues, or an empty DataFrame if the folder is empty."""
        try:
            return union_all(self.read_each(required_columns).values())
        except FileNotFoundError:
            if not self.folder.exists():
                raise
        columns = ["league", "id", "stage", *required_columns, *FEATURE_TYPES]
        return create_local_dataframe(self.folder.spark, [], _build_schema(columns))


def warn_if_few_rows(league: str, row_count: int) -> None:
    if row_count < MIN_RELIABLE_ROWS:
        log.warning(
            "league %s has only %d rows, too few to train reliably", league, row_count
        )


def _read_feature_files(folder: Folder) -> DataFrame:
    if folder.glob("*.{csv,csv.gz}", last=1):
        if columns := read_csv_header(folder):
            return read_csv(folder, _build_schema(columns), line_breaks=False)
    elif folder.glob("*.parquet", last=1):
        df = folder.spark.read.parquet(folder.path)
        return df.to(StructType.fromDDL(_build_schema(df.columns)))
    raise FileNotFoundError(f"no feature files at {folder.path}")


def _build_schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"`{column}` {_COLUMN_TYPES.get(column, 'double')}" for column in columns
    )
