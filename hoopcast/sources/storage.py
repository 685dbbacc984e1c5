"""Folder access on any Hadoop-compatible file system, and storage for intermediate results."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import count, cycle
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

STEPS_PER_WRITE = 6

_scratch_in_scope: ContextVar[list[Folder]] = ContextVar("scratch_in_scope")


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API. `folder / name` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        # Guard against path traversal: some names, such as leagues, come from the data.
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} would lead out of {self.path}")
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def glob(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted relative paths that match `pattern`, or only the final `last` of them."""
        file_system, path = (self / pattern)._locate()
        matches = file_system.globStatus(path) or []
        start = 0 if last is None else max(len(matches) - last, 0)
        depth = pattern.count("/") + 1
        paths = (
            matches[index].getPath().toString() for index in range(start, len(matches))
        )
        return ["/".join(full_path.split("/")[-depth:]) for full_path in paths]

    def read_json(self, name: str) -> Any:
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        file_system, path = (self / name)._locate()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(document, indent=1, default=str).encode())
        finally:
            stream.close()

    def commit_json(self, name: str, document: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, document)
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed temporary file to `name`, which must not already exist."""
        file_system, source = (self / temp_name)._locate()
        _, target = (self / name)._locate()
        if file_system.exists(target) or not file_system.rename(source, target):
            raise FileExistsError(f"{self.path}/{name} was committed by another writer")

    def read_table(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path).select(schema.names)

    def write_table(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite this folder with `rows` as Parquet, and return a DataFrame that reads it back."""
        writer = rows.write.partitionBy(*partition_by).options(
            partitionOverwriteMode="static"
        )
        writer.parquet(self.path, mode="overwrite", compression="zstd")
        return self.read_table(rows.schema)

    def discard(self) -> None:
        """Delete this path recursively. Use only on uniquely named paths created by this run."""
        file_system, path = self._locate()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @classmethod
    def shared(cls, spark: SparkSession) -> Folder:
        """The folder named by `spark.checkpoint.dir`, which every executor can reach.

        Only a local session may leave it unset; it then gets a temporary folder.
        """
        context = spark.sparkContext
        path = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not path:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that executors share"
                )
            path = tempfile.mkdtemp(prefix="hoopcast-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(path)
        return cls(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create a shared folder that is deleted when the application or `scratch_scope` exits."""
        folder = cls.shared(spark) / f"hoopcast-scratch-{uuid.uuid4().hex}"
        file_system, path = folder._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _scratch_in_scope.get([]).append(folder)
        return folder

    @classmethod
    def output(cls, spark: SparkSession, out_dir: str | None) -> Folder:
        """Return a job's output folder: `out_dir` if given, otherwise a new shared folder."""
        if out_dir:
            return cls(spark, str(out_dir))
        folder = cls.shared(spark) / f"hoopcast-output-{uuid.uuid4().hex}"
        log.info("writing to %s", folder.path)
        return folder


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to scratch storage, truncating lineage in a way that survives executor loss.

    Parquet preserves column pruning and filter pushdown, and gives the optimizer a known size.
    """
    return Folder.scratch(rows.sparkSession).write_table(rows, *partition_by)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within the block."""
    scratch_folders: list[Folder] = []
    token = _scratch_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in scratch_folders:
            folder.discard()


@contextmanager
def loop_state(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists the state of each loop iteration.

    Run an action on its result before the next iteration. The last two states are cached. Every
    `STEPS_PER_WRITE` iterations, the state is checkpointed to the shared folder instead, which
    bounds recomputation after executor loss.
    """
    folders = cycle([Folder.scratch(spark), Folder.scratch(spark)])
    step_counter = count(1)
    cached_dfs = []

    def persist_state(rows: DataFrame) -> DataFrame:
        while len(cached_dfs) > 1:
            cached_dfs.pop(0).unpersist()
        if next(step_counter) % STEPS_PER_WRITE == 0:
            return next(folders).write_table(rows)
        # Keep the RDD lineage but truncate the logical plan, so it doesn't grow with each iteration.
        truncated_jdf = spark._jsparkSession.createDataFrame(
            rows._jdf.rdd(), rows._jdf.schema()
        )
        cached_dfs.append(DataFrame(truncated_jdf, spark).persist())
        return cached_dfs[-1]

    try:
        yield persist_state
    finally:
        for state_df in cached_dfs:
            state_df.unpersist()
