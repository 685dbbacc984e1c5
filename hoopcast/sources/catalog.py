"""Catalog of source datasets stored as CSV with headers, keyed by name and by league or stage."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hoopcast.operators.rows import union_all
from hoopcast.schemas import RANKED_LEAGUE, TABLE_SCHEMAS
from hoopcast.sources.csv_folders import read_csv, write_csv
from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import Tables, create_local_dataframe


@dataclass(frozen=True)
class Dataset:
    """Rows of `table`, optionally filtered to one `phase` and partitioned into variants by `divided_by`.

    A dataset without a partition column exists only for `RANKED_LEAGUE`.
    """

    table: str
    divided_by: str | None = "league"
    phase: str | None = None


DATASETS = {
    "regular_results": Dataset("regular_results"),
    "regular_box_scores": Dataset("box_scores", phase="regular"),
    "teams": Dataset("teams"),
    "team_conferences": Dataset("team_conferences"),
    "seasons": Dataset("seasons"),
    "rankings": Dataset("rankings", divided_by=None),
    "submission_template": Dataset("submission_template", divided_by="stage"),
}


@dataclass(frozen=True)
class DatasetCatalog:
    """A folder laid out as `<dataset>/variant_name=<league or stage>/*.csv`."""

    folder: Folder

    def export(self, name: str, tables: Tables) -> None:
        """Write all variants of a dataset in one pass over its table."""
        dataset = _get_dataset(name)
        df = tables[dataset.table]
        if dataset.phase:
            df = df.filter(col("phase") == dataset.phase)
        partition_col = (
            col(dataset.divided_by) if dataset.divided_by else lit(RANKED_LEAGUE)
        )
        write_csv(
            df.withColumn("variant_name", partition_col),
            self.folder / name,
            "variant_name",
        )

    def load(self, name: str, variant: str | int) -> DataFrame:
        """Load one league or stage partition of a dataset. Raises `FileNotFoundError` if it is missing."""
        dataset = _get_dataset(name)
        if not dataset.divided_by and variant != RANKED_LEAGUE:
            raise ValueError(f"{name} exist for league {RANKED_LEAGUE} only")
        return read_csv(
            self.folder / name / f"variant_name={variant}", TABLE_SCHEMAS[dataset.table]
        )

    def variants(self, name: str) -> list[str]:
        """List the leagues or stages for which a dataset has rows."""
        return [
            dir_name.partition("=")[2]
            for dir_name in (self.folder / name).glob("variant_name=*")
        ]

    def load_all(self, name: str) -> DataFrame:
        """Load and union all variants of a dataset, identified by the `variant_name` column."""
        schema = f"{TABLE_SCHEMAS[_get_dataset(name).table]}, variant_name string"
        if not (self.folder / name).exists():
            raise FileNotFoundError(f"no dataset {name} in {self.folder.path}")
        variant_dfs = [
            self.load(name, variant).withColumn("variant_name", lit(unquote(variant)))
            for variant in self.variants(name)
        ]
        return union_all(
            variant_dfs or [create_local_dataframe(self.folder.spark, [], schema)]
        )


def _get_dataset(name: str) -> Dataset:
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; known are {', '.join(DATASETS)}")
    return DATASETS[name]
