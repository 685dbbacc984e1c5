"""Cache slow sources as snapshots that are reused until they expire."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoopcast.concurrency import map_concurrently
from hoopcast.sources.storage import Folder

log = logging.getLogger(__name__)

MAX_AGE = timedelta(hours=24)
MANIFEST = "snapshot.json"


@dataclass(frozen=True)
class SnapshotResult:
    """Snapshot tables by name. The DataFrames are valid until the next refresh."""

    tables: dict[str, DataFrame]
    row_counts: dict[str, int]
    from_snapshot: bool


@dataclass(frozen=True)
class Snapshot:
    """One or more cached tables, stored with the time they were read from the source."""

    folder: Folder
    max_age: timedelta = MAX_AGE

    def serve(
        self, load_source: Callable[[], Mapping[str, DataFrame]], now: datetime
    ) -> SnapshotResult:
        """Return the snapshot, refreshing it from `load_source` if missing, stale or unreadable."""
        try:
            cached = self._read(now)
        except (
            Py4JJavaError,
            PySparkException,
            ValueError,
            KeyError,
            TypeError,
        ) as error:
            log.warning("snapshot %s is unreadable: %s", self.folder.path, error)
            cached = None
        return cached or self._replace(load_source(), now)

    def _read(self, now: datetime) -> SnapshotResult | None:
        manifest = (self.folder / MANIFEST).exists() and self.folder.read_json(MANIFEST)
        if not manifest:
            return None
        if (
            not timedelta(0)
            <= now - datetime.fromisoformat(manifest["taken_at"])
            < self.max_age
        ):
            return None
        tables = {
            name: (self.folder / name).read_table(StructType.fromJson(schema))
            for name, schema in manifest["schemas"].items()
        }
        if self._count(tables) != manifest["row_counts"]:
            raise ValueError("its files don't hold the rows that were stored")
        return SnapshotResult(tables, manifest["row_counts"], from_snapshot=True)

    def _replace(
        self, source_tables: Mapping[str, DataFrame], now: datetime
    ) -> SnapshotResult:
        # Clear the manifest first, so a crash mid-refresh cannot expose a mix of old and new tables.
        self.folder.write_json(MANIFEST, {})
        tables = map_concurrently(
            self.folder.spark,
            lambda name: (self.folder / name).write_table(source_tables[name]),
            source_tables,
        )
        manifest = {
            "taken_at": now.isoformat(),
            "row_counts": self._count(tables),
            "schemas": {name: df.schema.jsonValue() for name, df in tables.items()},
        }
        self.folder.write_json(MANIFEST, manifest)
        return SnapshotResult(tables, manifest["row_counts"], from_snapshot=False)

    def _count(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        return map_concurrently(
            self.folder.spark, lambda name: tables[name].count(), tables
        )
