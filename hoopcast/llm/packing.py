"""Sequence packing: concatenate all document tokens and split them into fixed-length sequences.

The first pass tokenizes each partition and stores every document with its partition-local offset.
Prefix sums over the per-partition token counts convert these to global offsets, which the second
pass uses to split documents at sequence boundaries. Tokens are never shuffled, and only the final
sequence can be partially filled.

Documents are packed in input order; sort or shuffle the input to change it. A null or empty text
produces only the end token. Duplicate rows and rows with a null id are packed like any other row.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from hoopcast.llm.blocks import to_binary_array, iter_text_blocks
from hoopcast.llm.tokenizer import ENCODING_BLOCK_BYTES, TokenizerFile
from hoopcast.sources.storage import materialize
from hoopcast.sources.tables import create_local_dataframe

SEQUENCE_LENGTH = 2048
# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = "before long, doc_tokens long, token_ids binary"


def pack(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    Document `doc_id` has `doc_tokens` tokens, including the trailing `end_id`. A chunk's
    `token_ids` are the `length` tokens from index `start`, placed at `offset` in `sequence_id`.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one token")
    encoded_df = materialize(_encode(docs, tokenizer, end_id))
    doc_start = col("begin")
    sequence_start = col("sequence_id") * length
    sequence_ids = sequence(
        expr(f"begin div {length}"), expr(f"(begin + doc_tokens - 1) div {length}")
    )
    chunks_df = (
        encoded_df.join(broadcast(_partition_offsets(encoded_df)), "partition")
        .withColumn("begin", col("partition_offset") + col("before"))
        .withColumn("sequence_id", explode(sequence_ids))
    )
    chunk_start = greatest(doc_start, sequence_start)
    chunk_end = least(doc_start + col("doc_tokens"), sequence_start + length)
    start_in_doc = chunk_start - doc_start
    chunk_length = chunk_end - chunk_start
    return chunks_df.select(
        "doc_id",
        start_in_doc.alias("start"),
        chunk_length.alias("length"),
        substring(
            "token_ids",
            start_in_doc * TOKEN_ID_DTYPE.itemsize + 1,
            chunk_length * TOKEN_ID_DTYPE.itemsize,
        ).alias("token_ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate chunks into one row per `sequence_id` with `n_tokens`, `token_ids`, `boundaries`.

    A short sequence is padded to `length` with `pad_id`, unless its token count is a power of two.
    """
    chunk_struct = struct("offset", "doc_id", "start", "length", "token_ids")
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk_struct)).alias("pieces"),
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length)
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        rpad(
            token_ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("token_ids"),
        transform("pieces", lambda chunk: chunk.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )


def _encode(docs: DataFrame, tokenizer: TokenizerFile, end_id: int) -> DataFrame:
    """Tokenize each document and record its `partition` and token offset within it (`before`)."""
    get_encoder = tokenizer.encoder_in_tasks(docs.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block_offset = get_encoder(), 0
        for block in iter_text_blocks(batches, max_bytes=ENCODING_BLOCK_BYTES):
            token_ids, offsets = encoder.encode(block["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "before": block_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "token_ids": to_binary_array(
                        token_ids, offsets * TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )
            block_offset += len(token_ids)

    texts_df = docs.select("doc_id", col("text").cast("string"))
    schema = StructType(
        [texts_df.schema["doc_id"], *StructType.fromDDL(ENCODED_SCHEMA)]
    )
    return texts_df.mapInArrow(encode_partition, schema).withColumn(
        "partition", spark_partition_id()
    )


def _partition_offsets(encoded_df: DataFrame) -> DataFrame:
    """Return one row per partition with the total token count of all preceding partitions."""
    token_counts = dict(
        sorted(encoded_df.groupBy("partition").agg(F.sum("doc_tokens")).collect())
    )
    offsets = zip(token_counts, accumulate(token_counts.values(), initial=0))
    return create_local_dataframe(
        encoded_df.sparkSession, offsets, "partition int, partition_offset long"
    )
