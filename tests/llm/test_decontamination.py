import random

from hypothesis import given
from hypothesis import strategies as st

from hoopcast.llm import jobs
from hoopcast.llm.decontamination import Decontaminator
from hoopcast.llm.tiling import find_greedy_tiles
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_parquet_table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

ITEM = random_words(1, 40)
FILLER = random_words(2, 50_000)
token_lists = st.lists(st.integers(0, 2), max_size=30)


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = [*zip(pattern[pattern_pos:], text[text_pos:]), (0, 1)]
        return next(i for i, (left, right) in enumerate(pairs) if left != right)

    while True:
        matches = [
            (-match_length(p, t), p, t)
            for p in range(len(pattern))
            for t in range(len(text))
        ]
        neg_length, start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return sorted(tiles)
        tiles.append((start, text_start, -neg_length))
        pattern[start : start - neg_length] = ["in a tile"] * -neg_length
        text[text_start : text_start - neg_length] = ["used up"] * -neg_length


def benchmark(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "item_id long, text string")


@given(token_lists, token_lists, st.integers(1, 4))
def test_greedy_tiles_match_brute_force_reference(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_flags_reordered_and_reformatted_items_but_not_fragments(spark):
    texts = [
        FILLER[:3] + ITEM[30:] + FILLER[3:5] + ITEM[10:30] + ITEM[:10],
        [f"“{word.upper()}”," for word in ITEM],
        FILLER + ITEM[:20],
        ITEM[:19],
        ITEM[:10] * 9,
        sorted(ITEM),
    ]
    items_df = benchmark(spark, [" ".join(ITEM)] * 2 + [None, "", " ".join(FILLER[:4])])
    docs_df = add_conflicting_columns(
        make_documents(spark, [*map(" ".join, texts), *EDGE_CASE_TEXTS])
    )
    rows = sorted(
        Decontaminator(add_conflicting_columns(items_df.union(items_df)))
        .judge(docs_df)
        .collect()
    )

    expected_flagged = [(True, 2, 0, 1.0), (True, 2, 0, 1.0), (True, 2, 0, 0.5)]
    assert [row[1:5] for row in rows] == expected_flagged + [(False, 0, None, 0.0)] * (
        3 + len(EDGE_CASE_TEXTS)
    )
    assert rows[0].tiles == [(0, 35, 10), (10, 15, 20), (30, 3, 10)]
    assert rows[2].tiles == [(0, len(FILLER), 20)]


def test_matches_all_pairs_tiling_when_items_share_a_prefix(spark):
    rng = random.Random(3)
    prefix = "which of the following is".split()
    items = [prefix + rng.choices("abcde", k=rng.randint(0, 14)) for _ in range(25)]
    texts = [prefix * (n % 2) + rng.choices("abcde", k=25) for n in range(40)]
    decontaminator = Decontaminator(
        benchmark(spark, map(" ".join, items)), min_match=3, min_coverage=0.6
    )
    rows = sorted(
        decontaminator.judge(make_documents(spark, map(" ".join, texts))).collect()
    )

    def is_leaked(item, text):
        return 10 * sum(
            tile[2] for tile in reference_greedy_tiling(item, text, 3)
        ) >= 6 * len(item)

    expected = [sum(is_leaked(item, text) for item in items) for text in texts]
    assert [row.n_items for row in rows] == expected
    assert len(set(expected)) > 3


def test_filters_rows_by_text_when_ids_are_null_or_duplicated(spark):
    leaked_text = " ".join(ITEM)
    clean_rows = [
        (None, "clean", None, None),
        (1, None, "en", "web"),
        (1, None, "en", "web"),
    ]
    docs_df = create_local_dataframe(
        spark,
        clean_rows + [(None, leaked_text, None, None), (1, leaked_text, "en", "web")],
        DOCUMENTS_SCHEMA,
    )
    clean_df = Decontaminator(benchmark(spark, [leaked_text])).keep_clean(
        add_conflicting_columns(docs_df)
    )
    assert_same_rows(
        clean_df,
        add_conflicting_columns(
            create_local_dataframe(spark, clean_rows, DOCUMENTS_SCHEMA)
        ),
    )


def test_empty_tables_flag_nothing(spark):
    text = " ".join(ITEM)
    assert (
        not Decontaminator(benchmark(spark, []))
        .judge(make_documents(spark, [text]))
        .first()[1]
    )
    assert (
        Decontaminator(benchmark(spark, [text]))
        .judge(make_documents(spark, []))
        .collect()
        == []
    )


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium_dir):
    items = read_parquet_table(medium_dir, "benchmark").text
    result_pdf = jobs.find_benchmark_leaks(spark, medium_dir).toPandas()
    joined_pdf = result_pdf.merge(
        read_parquet_table(medium_dir, "documents"), how="right", validate="1:1"
    )
    assert list(joined_pdf.contaminated) == [
        any(item in text for item in items) for text in joined_pdf.text
    ]
    assert joined_pdf.contaminated.any()
