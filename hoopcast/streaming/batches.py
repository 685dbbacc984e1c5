"""Process a stream in micro-batches and store the rows of each batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hoopcast.sources.storage import Folder, scratch_scope
from hoopcast.sources.tables import create_local_dataframe

BEFORE_FIRST_BATCH = -1


def process_available_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: Folder,
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` with each available micro-batch and its ID, then stop.

    After a failure, the last batch is replayed with the same rows and ID, so `batch_handler` must
    be idempotent. Progress is stored in `checkpoint/`. Intermediate results are deleted at the end
    of each batch.
    """
    checkpoint = output_dir / "checkpoint"
    batch_handler = scratch_scope()(batch_handler)
    writer = stream_df.writeStream.foreachBatch(batch_handler).outputMode(output_mode)
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint.path
    ).awaitTermination()
    if not checkpoint.glob("commits/*", last=1):
        # No files have arrived yet. Process an empty batch to initialize the job's tables.
        batch_handler(
            create_local_dataframe(
                output_dir.spark, [], stream_df.schema.toNullable().toDDL()
            ),
            BEFORE_FIRST_BATCH,
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch ID. A replay overwrites its partition."""

    folder: Folder

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's partition and return a DataFrame that reads it back."""
        return (self.folder / f"batch={batch_id}").write_table(df)

    def read(self, schema: StructType, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        df = self.folder.read_table(StructType(list(schema)).add("batch", "long"))
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )
