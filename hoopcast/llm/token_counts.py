"""Exact token counts, computed in an Arrow UDF that returns only the lengths.

Long texts are split at safe boundaries, and the pieces are encoded in batches of roughly equal byte
size. This keeps task memory independent of both the length and the number of texts.
Words that a worker has already encoded are served from its cache.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from hoopcast.llm.blocks import split_by_bytes, segment_sums
from hoopcast.llm.tokenizer import ENCODING_BLOCK_BYTES, TokenizerFile, WordwiseEncoder

PIECE_BYTES = 1 << 13


def token_count(spark: SparkSession, text: Column, tokenizer: TokenizerFile) -> Column:
    """Return the token count of `text`, excluding BOS/EOS tokens; 0 if it is null or empty."""
    get_encoder = tokenizer.encoder_in_tasks(spark)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = get_encoder()
        for texts in batches:
            blocks = split_by_bytes(texts, ENCODING_BLOCK_BYTES)
            yield pa.array(
                np.concatenate(
                    [_compute_token_lengths(encoder, texts[rows]) for rows in blocks]
                )
            )
            pa.default_memory_pool().release_unused()

    return arrow_udf(count, "long")(text.cast("string"))


def _compute_token_lengths(encoder: WordwiseEncoder, texts: pa.Array) -> np.ndarray:
    """Return the token count of each text in a block.

    A block of several texts always fits in one batch. A single text may be far larger, so it is
    split first.
    """
    if len(texts) > 1:
        return encoder.lengths(texts)
    pieces, offsets = encoder.tokenizer.cut(texts, PIECE_BYTES)
    batches = split_by_bytes(pieces, ENCODING_BLOCK_BYTES)
    return segment_sums(
        np.concatenate([encoder.lengths(pieces[rows]) for rows in batches]), offsets
    )


def count_tokens(
    docs_df: DataFrame, tokenizer: TokenizerFile, limit: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and an `over_limit` flag for each row.

    Null text is treated as empty. Duplicate rows and rows with a null ID are kept.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    counts_df = docs_df.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        token_count(docs_df.sparkSession, text, tokenizer).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
