"""Helpers for running vectorized code over Arrow columns in size-limited blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 10_000
CELLS_PER_SHARD = 4096
SHARDS_PER_BATCH = 32
SHARD_SCHEMA = "start long, cells binary"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Executors and their Python workers each hold several copies of a batch, which can be up to
    64 MB by default.
    """
    spark.conf.set(ARROW_BATCH_BYTES_KEY, spark.conf.get(ARROW_BATCH_BYTES_KEY, "8m"))


def split_by_bytes(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. A text over `max_bytes` gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], **limits: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the size of their `text` column."""
    for batch in batches:
        for rows in split_by_bytes(batch["text"], **limits):
            yield batch[rows]
        # Python workers are reused across tasks, so Arrow would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def map_text_blocks(
    func: Callable[[pa.Array], dict], schema: str, **limits: int
) -> Column:
    """Apply `func` to the `text` column block by block, returning a struct column of `schema`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        results = (func(texts[rows]) for rows in split_by_bytes(texts, **limits))
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on a field.
    return arrow_udf(process_batch, schema).asNondeterministic()(
        col("text").cast("string")
    )


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Accumulate each partition into a zero-initialized array and merge the partial results.

    The arrays are shuffled and merged by shard, so only the final array is collected to the driver.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_shard_batches(merge_shards(batches, dtype, merge))

    shards = accumulate_shards(df, accumulate, shape, dtype).mapInArrow(
        merge_partition, SHARD_SCHEMA
    )
    merged = np.zeros(shape, dtype)
    for start, cells in shards.collect():
        merged.ravel()[start : start + CELLS_PER_SHARD] = np.frombuffer(cells, dtype)
    return merged


def accumulate_shards(
    df: DataFrame,
    accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
    cells_per_shard: int = CELLS_PER_SHARD,
) -> DataFrame:
    """Accumulate one array per partition, split it into shards and repartition them by `start`."""

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        accumulate(batches, acc)
        starts = range(0, acc.size, cells_per_shard)
        yield from _iter_shard_batches(
            {i: acc.ravel()[i : i + cells_per_shard] for i in starts}
        )

    return df.mapInArrow(accumulate_partition, SHARD_SCHEMA).repartition("start")


def merge_shards(
    batches: Iterator[pa.RecordBatch], dtype: type = np.int64, merge: np.ufunc = np.add
) -> dict[int, np.ndarray]:
    """Merge a partition's shards by `start`. All-zero shards are dropped upstream and absent."""
    shards = {}
    for batch in batches:
        for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
            shard = np.frombuffer(cells.as_py(), dtype)
            shards[start] = merge(shards[start], shard) if start in shards else shard
    return shards


def _iter_shard_batches(shards: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    starts = [start for start, shard in shards.items() if shard.any()]
    for offset in range(0, len(starts), SHARDS_PER_BATCH):
        chunk = starts[offset : offset + SHARDS_PER_BATCH]
        yield pa.record_batch(
            {"start": chunk, "cells": [shards[i].tobytes() for i in chunk]}
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2**64. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values.astype(np.int64, copy=False))[offsets])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one int64 list per segment."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int64, copy=False)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one binary value per segment of the bytes in `data`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
