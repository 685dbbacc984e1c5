"""Reconstruct reply threads from conversations with `>` quotes, and strip the quotes.

Quoted passages are joined by hash to the earliest message in the same conversation that contains
them unquoted. A message's parent is the source it quotes at the shallowest depth, with ties broken
by the most quoted characters and then the latest turn. If no quote matches, its parent is the
previous turn.

A thread is a chain in which each message replies to the previous one. The first reply to a message
continues its thread, and each later reply starts a new one. No step needs a whole conversation in
a single task, so conversations can be arbitrarily long.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    try_add,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hoopcast.llm.blocks import map_text_blocks
from hoopcast.llm.quotes import split_message
from hoopcast.operators.skew import skew_aware_join
from hoopcast.sources.storage import materialize

MESSAGE_KEY = ["conv_id", "turn"]
PASSAGES_SCHEMA = "array<struct<depth int, digest long, chars int>>"


def thread_conversations(
    messages_df: DataFrame, turns_per_block: int = 2048
) -> DataFrame:
    """Strip quotes from each row (`conv_id`, `turn`, `role`, `text`) and assign it to a thread.

    `thread_id` is the thread's first turn and `position` is zero-based. `reply_to` is the parent
    turn, `quoted_turns` lists all quoted turns, and `quote_depth` is the maximum nesting depth.

    A null text is treated as empty, and a null role stays null. A quote with no earlier source is
    removed without creating a link. Rows with the same conversation and turn, including duplicates,
    are treated as one message and share a thread position. A message after a missing turn has no
    parent unless it quotes one. Rows with a null `conv_id` or `turn` are not assigned to a thread.
    `turns_per_block` only controls partitioning and does not affect the result.
    """
    parsed_df = materialize(_parse_messages(messages_df))
    valid_df = parsed_df.dropna(subset=MESSAGE_KEY)
    replies_df = materialize(_resolve_replies(valid_df))
    positions_df = replies_df.join(
        _compute_thread_positions(replies_df, turns_per_block), MESSAGE_KEY
    )
    return skew_aware_join(
        parsed_df.drop("passages"), positions_df, MESSAGE_KEY, ["text"], "left"
    ).select(
        "conv_id",
        "thread_id",
        "position",
        "turn",
        "role",
        "text",
        "reply_to",
        coalesce("quoted_turns", array()).alias("quoted_turns"),
        "quote_depth",
    )


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    passages_type = to_arrow_type(DataType.fromDDL(PASSAGES_SCHEMA))

    def parse_block(texts: pa.Array) -> dict:
        unquoted_texts, passages = zip(
            *map(split_message, texts.fill_null("").to_pylist())
        )
        return {
            "text": pa.array(unquoted_texts, pa.string()),
            "passages": pa.array(passages, passages_type),
        }

    parsed_col = map_text_blocks(
        parse_block, f"text string, passages {PASSAGES_SCHEMA}"
    ).alias("parts")
    parsed_df = messages_df.select(
        "conv_id", col("turn").cast("long"), "role", parsed_col
    )
    max_depth = coalesce(array_max("parts.passages.depth"), lit(0)).alias("quote_depth")
    return parsed_df.select(*MESSAGE_KEY, "role", "parts.*", max_depth)


def _resolve_replies(messages_df: DataFrame) -> DataFrame:
    """Return each message's parent turn (`reply_to`) and its `quoted_turns`."""
    passages_df = messages_df.select(*MESSAGE_KEY, inline("passages"))
    unquoted_df = passages_df.where("depth = 0")
    quoted_df = passages_df.where("depth > 0")
    sources_df = unquoted_df.groupBy("conv_id", "digest").agg(
        F.min("turn").alias("original")
    )
    quote_links_df = (
        skew_aware_join(quoted_df, sources_df, ["conv_id", "digest"], ["turn"])
        .where("original < turn")
        .groupBy(*MESSAGE_KEY, "original", "depth")
        .agg(F.sum("chars").alias("chars"))
        .groupBy(MESSAGE_KEY)
        .agg(
            F.max(struct(-col("depth"), "chars", "original"))["original"].alias(
                "answered"
            ),
            sort_array(collect_set("original")).alias("quoted_turns"),
        )
    )
    turns_df = messages_df.select(MESSAGE_KEY).distinct()
    previous_turns_df = turns_df.select(
        "conv_id", try_add("turn", lit(1)), "turn"
    ).toDF(*MESSAGE_KEY, "previous")
    return (
        turns_df.join(quote_links_df, MESSAGE_KEY, "left")
        .join(previous_turns_df, MESSAGE_KEY, "left")
        .select(
            *MESSAGE_KEY,
            coalesce("answered", "previous").alias("reply_to"),
            "quoted_turns",
        )
    )


def _compute_thread_positions(replies_df: DataFrame, turns_per_block: int) -> DataFrame:
    """Compute each message's `thread_id` and `position` by pointer jumping.

    Until a message is `done`, its `thread_id` points to the ancestor `position` steps above it.
    """
    first_replies_df = (
        replies_df.dropna(subset="reply_to")
        .groupBy("conv_id", "reply_to")
        .agg(F.min("turn").alias("turn"))
    )
    continues_thread = col("reply_to").isNotNull()
    pointers_df = (
        replies_df.select(MESSAGE_KEY)
        .join(first_replies_df, MESSAGE_KEY, "left")
        .select(
            *MESSAGE_KEY,
            coalesce("reply_to", "turn").alias("thread_id"),
            continues_thread.cast("long").alias("position"),
            (~continues_thread).alias("done"),
        )
    )
    partitioned_df = pointers_df.repartition(
        "conv_id", floor(col("turn") / turns_per_block)
    )
    pointers_df = materialize(
        partitioned_df.sortWithinPartitions(MESSAGE_KEY).mapInPandas(
            _jump_pointers, pointers_df.schema
        )
    )
    while not pointers_df.where("NOT done").isEmpty():
        ancestors_df = pointers_df.toDF(
            "conv_id", "thread_id", "further", "distance", "done"
        )
        updated_df = (
            pointers_df.where("NOT done")
            .drop("done")
            .join(ancestors_df, ["conv_id", "thread_id"])
        )
        updated_df = updated_df.select(
            *MESSAGE_KEY, "further", col("position") + col("distance"), "done"
        )
        pointers_df = materialize(pointers_df.where("done").union(updated_df))
    return pointers_df.drop("done")


def _jump_pointers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run pointer jumping locally within each batch, which resolves most threads."""
    for pdf in batches:
        message_index = pd.MultiIndex.from_frame(pdf[MESSAGE_KEY])
        thread_id, position, done = (
            pdf[name].to_numpy(copy=True) for name in pdf.columns[2:]
        )
        while True:
            ancestor_rows = message_index.get_indexer(
                pd.MultiIndex.from_arrays([pdf["conv_id"], thread_id])
            )
            active_rows = np.flatnonzero(~done & (ancestor_rows >= 0))
            if not len(active_rows):
                break
            ancestor_rows = ancestor_rows[active_rows]
            position[active_rows] += position[ancestor_rows]
            thread_id[active_rows], done[active_rows] = (
                thread_id[ancestor_rows],
                done[ancestor_rows],
            )
        yield pdf.assign(thread_id=thread_id, position=position, done=done)
