"""Lossless reads and writes of CSV folders with headers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoopcast.sources.storage import Folder

# Gzipped and multiline CSV files are not splittable, so keep each file small.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# nullValue is set to something else, so use Unicode noncharacters, which should not occur in text.
_READ_NULL_SENTINEL = chr(0xFDD0) + chr(0xFDD1)


def write_csv(
    df: DataFrame, folder: Folder, *partition_by: str, gzip: bool = False
) -> None:
    """Overwrite the folder with `df` as CSV, partitioned by `partition_by`."""
    writer = df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.csv(folder.path, mode="overwrite", compression="gzip" if gzip else None)


def read_csv(
    folder: Folder, schema: StructType | str, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV folder with an explicit schema, failing on a mismatched header or malformed value.

    If no values contain line breaks, pass `line_breaks=False` to split large files across tasks.
    """
    reader = _build_reader(folder, line_breaks).options(nullValue=_READ_NULL_SENTINEL)
    return reader.csv(folder.path, schema=schema, mode="FAILFAST", enforceSchema=False)


def read_csv_header(folder: Folder) -> list[str]:
    """Return the column names from the header of the folder's CSV files."""
    return _build_reader(folder, line_breaks=False).csv(folder.path).columns


def _build_reader(folder: Folder, line_breaks: bool):
    if not folder.exists():
        raise FileNotFoundError(f"no CSV data at {folder.path}")
    # With lineSep unset, the reader also accepts CR and CRLF line endings.
    options = {
        key: value
        for key, value in _CSV_OPTIONS.items()
        if line_breaks or key != "lineSep"
    }
    return folder.spark.read.options(**options, multiLine=line_breaks)
