"""All chat turns here are made up for the tests."""

import random

import pytest

from hoopcast.llm import jobs
from hoopcast.llm.quotes import split_message
from hoopcast.llm.threads import thread_conversations
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import random_words, read_parquet_table, add_conflicting_columns
from tests.support import assert_same_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    ("text", "own", "depths"),
    [
        ("  untouched \n\n", "  untouched \n\n", {0}),
        ("On Monday, Kim wrote:\n\n> > old\n>new\nreply", "reply", {0, 1, 2}),
        ("> one\r\nfirst\r\n\r\n>>> two\r\n\r\nsecond", "first\n\nsecond", {0, 1, 3}),
        ("```\n>>> 1 + 1\n```\n2 > 1", "```\n>>> 1 + 1\n```\n2 > 1", {0}),
        ("> only a quote", "", {1}),
        (">", "", set()),
        ("", "", set()),
    ],
)
def test_strips_quotes_and_attribution_lines(text, own, depths):
    unquoted_text, passages = split_message(text)
    assert (unquoted_text, {passage.depth for passage in passages}) == (own, depths)


def test_replies_link_to_quoted_turns_and_later_replies_start_new_threads(spark):
    texts = [
        "Who wins tonight? I favour the home side.",
        "> who wins\n> TONIGHT\nThe visitors.",
        "Why them?",
        "> > Who wins tonight?\n> The visitors.\nNot with that bench.",
        "> Why them?\nRebounds.\n> I favour the home side.\nSo do I.",
        "> Said elsewhere.\n> Said later.\nHm.",
        "Said later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(2, 0, "user", "Said elsewhere.")]
    result_df = thread_conversations(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA)
    ).filter("conv_id = 1")
    columns = [
        "thread_id",
        "position",
        "reply_to",
        "quoted_turns",
        "quote_depth",
        "text",
    ]
    assert list(map(tuple, result_df.orderBy("turn").select(columns).collect())) == [
        (0, 0, None, [], 0, texts[0]),
        (0, 1, 0, [0], 1, "The visitors."),
        (0, 2, 1, [], 0, "Why them?"),
        (3, 0, 1, [0, 1], 2, "Not with that bench."),
        (4, 0, 0, [0, 2], 1, "Rebounds.\n\nSo do I."),
        (4, 1, 4, [], 1, "Hm."),
        (4, 2, 5, [], 0, "Said later."),
    ]


def test_threads_long_conversation_across_tasks(strained_spark):
    rng = random.Random(1)
    rows = [(1, 0, "user", "Point 0.")]
    expected = [(0, 0)]
    replied_turns = set()
    for turn in range(1, 400):
        parent = rng.choice([turn - 1] * 30 + [0, rng.randrange(turn)])
        rows.append((1, turn, "user", f"> Point {parent}.\nPoint {turn}."))
        thread_id, position = expected[parent]
        expected.append(
            (turn, 0) if parent in replied_turns else (thread_id, position + 1)
        )
        replied_turns.add(parent)
    strained_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        result_df = thread_conversations(
            create_local_dataframe(strained_spark, rows, MESSAGES_SCHEMA),
            turns_per_block=9,
        )
    finally:
        strained_spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (
        result_df.orderBy("turn").select("thread_id", "position").collect() == expected
    )


def test_preserves_all_edge_case_rows(spark):
    long_text = " ".join(random_words(1, 100_000))
    rows = [
        (1, 0, None, long_text),
        (1, 1, "a", None),
        (1, 1, "a", None),
        (1, 5, "a", f"> {long_text}"),
    ]
    rows += [
        (1, 9, "a", "late"),
        (1, None, "a", "> q\nno turn"),
        (None, 0, "a", "no id"),
    ]
    result_df = thread_conversations(
        add_conflicting_columns(create_local_dataframe(spark, rows, MESSAGES_SCHEMA))
    )
    columns = ["turn", "thread_id", "position", "reply_to", "text"]
    assert result_df.orderBy("conv_id", "turn").select(columns).collect() == [
        (0, None, None, None, "no id"),
        (None, None, None, None, "no turn"),
        (0, 0, 0, None, long_text),
        (1, 0, 1, 0, ""),
        (1, 0, 1, 0, ""),
        (5, 5, 0, 0, ""),
        (9, 9, 0, None, "late"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        thread_conversations(
            create_local_dataframe(spark, [], MESSAGES_SCHEMA)
        ).collect()
        == []
    )


def test_conversations_without_quotes_are_unchanged(spark, sample_dir):
    result_df = jobs.thread_conversations(spark, sample_dir).filter("thread_id = 0")
    result_df = result_df.selectExpr("conv_id", "position AS turn", "role", "text")
    assert_same_rows(result_df, read_parquet_table(sample_dir, "conversations"))
