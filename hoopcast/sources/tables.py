"""Read input tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopcast.schemas import IMPORTED_TABLE_SCHEMAS, TABLE_SCHEMAS
from hoopcast.sources.storage import Folder

BYTES_PER_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files, for validation."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def imported(self, name: str) -> DataFrame:
        """Read a table that only an import creates, or return an empty DataFrame if it is missing."""
        folder = Folder(self.spark, f"{self.data_dir}/{name}.parquet")
        if not folder.exists():
            return create_local_dataframe(self.spark, [], IMPORTED_TABLE_SCHEMAS[name])
        return folder.read_table(StructType.fromDDL(IMPORTED_TABLE_SCHEMAS[name]))

    def files(self, name: str) -> dict[str, list[int]]:
        """Return the size and modification time of each table file, for change detection."""
        files_df = self.spark.read.format("binaryFile").load(
            f"{self.data_dir}/{name}.parquet"
        )
        metadata_df = files_df.select("path", "length", unix_millis("modificationTime"))
        return {path: metadata for path, *metadata in sorted(metadata_df.collect())}

    def from_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the table's `files`."""
        if not paths:
            return create_local_dataframe(self.spark, [], TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, splitting any backlog into size-limited micro-batches."""
        if not Folder(self.spark, f"{self.data_dir}/{name}.parquet").exists():
            raise FileNotFoundError(f"no table {name} in {self.data_dir}")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # The file stream source rejects a path to a single file, but accepts a glob matching one.
        pattern = f"{self.data_dir}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(pattern)


def repartition_small_input(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition an input that has fewer partitions than cores. Larger inputs are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores, unique_column)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per league or model."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
