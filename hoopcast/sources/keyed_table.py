"""A crash-safe, merge-on-read Parquet table with one row per key and support for upserts.

Each upsert writes only the changed rows, to a new folder. Compaction later rewrites just the
partitions that span several folders; until then they are merged on read. A small commit file,
written last, lists the active folders, so readers never see partial writes. Only a single writer is
supported. It deletes the folders it wrote once a committed compaction has replaced them, and keeps
only the most recent of its own commit files.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoopcast.sources.storage import Folder
from hoopcast.sources.tables import create_local_dataframe

# Maps each partition, such as "league=M/season=2025", to the write folders that contain its rows.
Layout = dict[str, list[str]]
# Commit files to retain per commit type, so that readers can still open one they have just listed.
RETAINED_COMMITS = 4


@dataclass(frozen=True)
class KeyedTable:
    """A table that uses `merge` to reduce rows to one per key.

    `merge` must be commutative and associative, and the key must include the partition columns.
    A partition is compacted once it has more than `max_pending` uncompacted upserts.
    """

    folder: Folder
    merge: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()
    max_pending: int = 8
    # Partitions still in storage for each write made by this instance.
    _own: dict[str, set[str]] = field(default_factory=dict, init=False, compare=False)
    # Retained commit files written by this instance, by commit type, oldest first.
    _own_commits: dict[str, list[str]] = field(
        default_factory=dict, init=False, compare=False
    )

    def exists(self) -> bool:
        return bool(self._commits.glob("*.json", last=1))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied, assuming batches are committed in order."""
        latest = self._commits.glob("*-batch-*.json", last=1)
        return any(
            batch_id <= int(name.removesuffix(".json").split("-", 2)[2])
            for name in latest
        )

    def note(self) -> Any:
        """Return the latest note: metadata committed atomically with an upsert's rows."""
        return (self._last_commit() or {}).get("note")

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, pruned to the partitions in `touched_by` if given."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        schema, layout = StructType.fromJson(commit["schema"]), commit["layout"]
        if touched_by is not None:
            partition_values = (
                touched_by.select(*self.partition_by).distinct().collect()
            )
            affected = {
                "/".join(map("{}={}".format, self.partition_by, row))
                for row in partition_values
            }
            layout = {
                name: writes
                for name, writes in layout.items()
                if unquote(name) in affected
            }

        pending = _filter_partitions_by_write_count(1, layout)
        compacted = {
            name: writes for name, writes in layout.items() if name not in pending
        }
        df = self._scan(compacted, schema)
        return (
            df.unionByName(self.merge(self._scan(pending, schema))) if pending else df
        )

    def upsert(
        self, changes_df: DataFrame, batch_id: int | None = None, note: Any = None
    ) -> None:
        """Upsert `changes_df`, which must have one row per key. Idempotent given a `batch_id`."""
        if batch_id is None or not self.has_batch(batch_id):
            layout = self._layout()
            for partition, writes in self._write(changes_df).items():
                layout[partition] = layout.get(partition, []) + writes
            label = "upsert" if batch_id is None else f"batch-{batch_id}"
            self._commit(label, layout, changes_df.schema, note)
        self._compact(changes_df.schema)

    def _compact(self, schema: StructType) -> None:
        layout = self._layout()
        to_compact = _filter_partitions_by_write_count(1 + self.max_pending, layout)
        if to_compact:
            unchanged = {
                name: writes
                for name, writes in layout.items()
                if name not in to_compact
            }
            rewritten = self._write(self.merge(self._scan(to_compact, schema)))
            self._commit("compaction", unchanged | rewritten, schema)
            self._discard_own(to_compact)

    def _discard_own(self, replaced: Layout) -> None:
        for write_dir, live_partitions in list(self._own.items()):
            obsolete = {
                name for name in live_partitions if write_dir in replaced.get(name, [])
            }
            live_partitions -= obsolete
            for name in obsolete if live_partitions else [""]:
                (self.folder / "data" / write_dir / name).discard()
            if not live_partitions:
                del self._own[write_dir]

    @property
    def _commits(self) -> Folder:
        return self.folder / "commits"

    def _last_commit(self) -> dict | None:
        names = self._commits.glob("*.json", last=1)
        return self._commits.read_json(names[0]) if names else None

    def _layout(self) -> Layout:
        commit = self._last_commit()
        return commit["layout"] if commit else {}

    def _commit(
        self, label: str, layout: Layout, schema: StructType, note: Any = None
    ) -> None:
        previous = self._last_commit() or {"number": -1}
        version = previous["number"] + 1
        note = note or previous.get("note")
        commit = {
            "number": version,
            "layout": layout,
            "schema": schema.jsonValue(),
            "note": note,
        }
        name = f"{version:010d}-{label}.json"
        self._commits.commit_json(name, commit)

        retained_commits = self._own_commits.setdefault(label.partition("-")[0], [])
        retained_commits.append(name)
        if len(retained_commits) > RETAINED_COMMITS:
            (self._commits / retained_commits.pop(0)).discard()

    def _write(self, df: DataFrame) -> Layout:
        write_dir = f"write=w{uuid.uuid4().hex}"
        target = self.folder / "data" / write_dir
        if self.partition_by:
            target.write_table(
                df.hint("rebalance", *self.partition_by), *self.partition_by
            )
            partitions = target.glob(
                "/".join(f"{column}=*" for column in self.partition_by)
            )
        else:
            target.write_table(df)
            partitions = [""]
        self._own[write_dir] = set(partitions)
        return {partition: [write_dir] for partition in partitions}

    def _scan(self, layout: Layout, schema: StructType) -> DataFrame:
        data_dir = self.folder / "data"
        paths = [
            (data_dir / write_dir / name).path
            for name, writes in layout.items()
            for write_dir in writes
        ]
        if not paths:
            return create_local_dataframe(
                data_dir.spark, [], schema.toNullable().toDDL()
            )
        reader = data_dir.spark.read.schema(schema).option("basePath", data_dir.path)
        return reader.parquet(*paths).select(schema.names)


def _filter_partitions_by_write_count(threshold: int, layout: Layout) -> Layout:
    return {
        partition: writes
        for partition, writes in layout.items()
        if len(writes) > threshold
    }
