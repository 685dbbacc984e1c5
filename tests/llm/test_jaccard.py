import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given

from hoopcast.llm import jaccard, jobs
from hoopcast.llm.count_tree import SetPoints, candidate_pairs
from hoopcast.llm.definitions import SIMILAR_DOCUMENTS_SQL
from hoopcast.llm.jaccard import JaccardJoin
from hoopcast.llm.shingles import Shingler, decode_count_vectors
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    query_table,
    make_documents,
    split_lowercase_words,
    random_words,
    text_lists,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng.random(), rng.randint(0, 2)
        )
    return words


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates at varying edit distances, sliding windows, and short low-vocabulary texts."""
    rng = random.Random(1)
    corpus = [
        apply_random_edits(random_words(n % 4, 40 + n % 4 * 50), rng.randrange(6), rng)
        for n in range(160)
    ]
    corpus += [random_words(9, 400)[start : start + 100] for start in range(0, 200, 4)]
    corpus += [rng.choices("ab", k=rng.randint(1, 14)) for _ in range(60)]
    rng.shuffle(corpus)
    return [*map(" ".join, corpus), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@given(text_lists)
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    shingler = Shingler(3)
    text_array = pa.array(texts, pa.string())
    shingle_sets = [shingles(text, 3) for text in texts]
    profiles = shingler.profiles(np.zeros(8, np.uint8), 90, text_array)
    totals = decode_count_vectors(pa.array(profiles["counts"])).sum(axis=1)
    assert profiles["size"].tolist() == totals.tolist() == list(map(len, shingle_sets))
    expected = [
        {"shared": len(a & b), "union": len(a | b)}
        for a, b in zip(shingle_sets, shingle_sets[::-1])
    ]
    assert shingler.overlaps(text_array, text_array[::-1]).to_pylist() == expected


@pytest.mark.parametrize("count", [1, 2, 17, 300])
def test_candidate_pairs_match_brute_force_upper_bound_filter(count):
    rng = np.random.default_rng(count)
    counts = rng.poisson(6, (count, 8)).astype(np.uint8)
    sizes = counts.sum(axis=1, dtype=np.int64)
    max_partner_sizes = sizes + rng.integers(-3, 9, count)
    points = SetPoints(
        counts, sizes, max_partner_sizes, *rng.integers(0, 4, (3, count))
    )

    def is_candidate(i, j):
        max_overlap = int(np.minimum(counts[i], counts[j]).sum())
        return (
            points.cell[i] == points.cell[j]
            and points.component[i] != points.component[j]
            and points.side[i] != points.side[j]
            and sizes[i] <= points.reach[j]
            and sizes[j] <= points.reach[i]
            and 100 * max_overlap >= 70 * (sizes[i] + sizes[j] - max_overlap)
        )

    actual = [
        sorted(pair)
        for *endpoints, _ in candidate_pairs(points, 70)
        for pair in zip(*endpoints)
    ]
    expected = [
        list(pair) for pair in combinations(range(count), 2) if is_candidate(*pair)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("session", "width", "percent", "block_size"),
    [("spark", 3, 90, 1024), ("strained_spark", 5, 80, 3)],
)
def test_edges_and_components_match_all_pairs_comparison(
    request, texts, session, width, percent, block_size
):
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids, edges = list(range(len(shingle_sets))), set()
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        union = len(shingle_sets[i] | shingle_sets[j])
        if union and 100 * overlap >= percent * union:
            merged_ids = {component_ids[i], component_ids[j]}
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
            if (
                shingle_sets.index(shingle_sets[i]),
                shingle_sets.index(shingle_sets[j]),
            ) == (i, j):
                edges.add((i, j, overlap, union))

    docs_df = add_conflicting_columns(
        make_documents(request.getfixturevalue(session), texts)
    )
    join = JaccardJoin(docs_df, width, percent, block_size, frequency_cells=1000)
    expected = list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids)
    )
    assert sorted(join.classes().collect()) == expected
    assert sorted(join.links().collect()) == sorted(edges)


def test_large_near_duplicate_cluster_verifies_few_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard.JaccardJoin, "_verify", verify_spy)
    near_duplicates = [
        " ".join([*random_words(1, 100), f"copy{i}"]) for i in range(3000)
    ]
    components_df = JaccardJoin(make_documents(spark, near_duplicates)).classes()
    assert components_df.groupBy("component_id").count().collect() == [(0, 3000)]
    assert sum(pair_counts) < 3 * len(near_duplicates)


@pytest.mark.parametrize("size", [120, 600])
def test_near_duplicate_cluster_with_subclusters_verifies_few_pairs(
    spark, monkeypatch, size
):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard.JaccardJoin, "_verify", verify_spy)
    # Texts in each group of four pairwise share their rarest words, so initially only match each other.
    common_words = [f"word{n}" for n in range(100)]
    markers = ["abc", "ade", "bdf", "cef"]
    suffixes = [
        [f"island{n // 4}{marker}" for marker in markers[n % 4]] for n in range(size)
    ]
    near_duplicates = [" ".join([*common_words, *suffix]) for suffix in suffixes]
    components_df = JaccardJoin(
        make_documents(spark, near_duplicates), width=1
    ).classes()
    assert components_df.groupBy("component_id").count().collect() == [(0, size)]
    assert sum(pair_counts) < 5 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_component(spark):
    text = " ".join(random_words(1, 100))
    other_text = " ".join(random_words(2, 100))
    retained_rows = [
        (1, text, None, None),
        (4, other_text, "en", "web"),
        (None, text, "en", "web"),
    ]
    retained_rows += [(6, None, "en", "web"), (7, None, "en", "web")]
    duplicate_rows = [
        retained_rows[0],
        (2, text.upper(), "en", ""),
        (3, text + " more", "", ""),
    ]
    duplicate_rows += [(4, "a shorter version", "en", "web")]
    docs_df = add_conflicting_columns(
        create_local_dataframe(spark, duplicate_rows + retained_rows, DOCUMENTS_SCHEMA)
    )
    expected_df = add_conflicting_columns(
        create_local_dataframe(spark, retained_rows, DOCUMENTS_SCHEMA)
    )
    assert_same_rows(JaccardJoin(docs_df).keep_one_per_class(), expected_df)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_documents(spark, [])).classes().collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_table(medium_dir, "documents", SIMILAR_DOCUMENTS_SQL)
    assert_same_rows(jobs.link_similar_documents(spark, medium_dir), expected)
