"""Shared test data and helpers for the text operators. All texts in these tests are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hoopcast.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """row whole found n group scope norms own kept salt key_rows first size component
n_words n_tokens score length offset partition digest payload position excerpt count""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "12 345 !?",
    "no break here \x00 \x1c É é 東京 🏀",
    "same\nsame\nsame \n\n\nsame",
    "x" * 70_000,
    "again " * 30_000,
]

# Use a small vocabulary so that duplicates and matches are frequent.
fragments = st.sampled_from(
    [
        "a",
        "b",
        "B",
        "é",
        "É",
        "longerthaneight",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "🏀",
    ]
)
text_lists = st.lists(
    st.none() | st.lists(fragments, max_size=60).map("".join), min_size=1, max_size=6
)


def random_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def split_lowercase_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def make_documents(
    spark, texts, lang: str | None = "en", source: str | None = "web"
) -> DataFrame:
    rows = [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_parquet_table(data_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pandas()


def query_table(data_dir: str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(table)
        return conn.sql(query).to_arrow_table()
