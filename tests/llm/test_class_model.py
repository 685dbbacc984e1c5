import math
import random
import zlib
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from hoopcast.llm import jobs
from hoopcast.llm.class_model import END_TOKEN, fit_class_model
from hoopcast.llm.exchange import count_class_bigrams, exchange_classes
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    split_lowercase_words,
    read_parquet_table,
    add_conflicting_columns,
)

WORD_CLASSES = [
    ["the", "a", "one"],
    ["guard", "coach", "fan", "rookie"],
    ["scores", "waits", "cheers"],
]


def sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in WORD_CLASSES * 5)


def tokens(text: str | None) -> list[str]:
    return [*split_lowercase_words(text), END_TOKEN]


def test_exchange_classes_converges_to_local_optimum():
    token_ids = np.random.default_rng(1).zipf(1.5, 2000) % 12
    bigrams = np.zeros((12, 12), int)
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)

    def log_likelihood(class_ids):
        counts = count_class_bigrams(bigrams, class_ids, 4)
        totals = np.outer(counts.sum(axis=1), counts.sum(axis=0))
        return (
            counts[counts > 0] * np.log(counts[counts > 0] / totals[counts > 0])
        ).sum()

    assignment = exchange_classes(bigrams, classes=3, max_sweeps=50)
    neighbours = (
        np.where(mask, target_class, assignment)
        for mask in np.eye(12)[1:]
        for target_class in (1, 2, 3)
    )
    assert max(map(log_likelihood, neighbours)) == pytest.approx(
        log_likelihood(assignment)
    )


def test_clusters_words_by_part_of_speech(spark):
    model = fit_class_model(
        make_documents(spark, map(sentences, range(100))), classes=3
    )
    classes = model.word_classes().toPandas().groupby("class_id").word.apply(sorted)
    assert sorted(classes) == sorted([[END_TOKEN], *map(sorted, WORD_CLASSES)])

    reversed_text = " ".join(reversed(sentences(500).split()))
    original_row, reversed_row = sorted(
        model.score(make_documents(spark, [sentences(500), reversed_text])).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.perplexity < 4 and reversed_row.perplexity > 100


def test_reassigns_less_frequent_words_from_suffix_class_to_part_of_speech_class(spark):
    rng = random.Random(1)
    word_groups = [
        [group[0], *(f"{group[0]}{number}ing" for number in range(50))]
        for group in WORD_CLASSES
    ]
    weights = [200] + [1] * 50
    texts = [
        " ".join(rng.choices(group, weights)[0] for group in word_groups * 100)
        for _ in range(100)
    ]
    docs = make_documents(spark, texts).repartition(3)

    def fit_word_classes(**settings) -> list[list[str]]:
        words = fit_class_model(
            docs, classes=3, frequent_words=3, **settings
        ).word_classes()
        return sorted(words.toPandas().groupby("class_id").word.apply(sorted))

    assert sorted(map(len, fit_word_classes(further_words=0))) == [1, 1, 1, 151]
    assert fit_word_classes() == sorted([[END_TOKEN], *map(sorted, word_groups)])


@pytest.mark.parametrize("shipped_words", [0, 5, 1000])
def test_scores_match_reference_regardless_of_broadcast_size(
    strained_spark, shipped_words
):
    train_texts = [*map(sentences, range(20)), *EDGE_CASE_TEXTS]
    docs = add_conflicting_columns(make_documents(strained_spark, train_texts))
    model = fit_class_model(
        docs, 4, frequent_words=8, endings=3, shipped_words=shipped_words
    )
    rows = [*enumerate(train_texts), *[(None, "unseen " * 40 + "retires É")] * 2]
    eval_docs = add_conflicting_columns(
        create_local_dataframe(strained_spark, rows, "doc_id long, text string")
    )
    actual = model.score(eval_docs).collect()

    word_counts = Counter(chain(*map(tokens, train_texts)))
    words = sorted({word for _, text in rows for word in tokens(text)})
    word_to_class = dict(zip(words, model.classes.of(pa.array(words))))
    class_bigrams = np.zeros((5, 5))
    for prev_word, word in pairwise([END_TOKEN, *chain(*map(tokens, train_texts))]):
        class_bigrams[word_to_class[prev_word], word_to_class[word]] += 1
    class_sizes = Counter(map(word_to_class.get, word_counts))
    class_totals = class_bigrams.sum(axis=0)

    def bigram_prob(prev_word, word):
        prev_class = word_to_class[prev_word]
        word_class = word_to_class[word]
        weight = np.count_nonzero(class_bigrams[prev_class]) or 1
        class_prior = (class_totals[word_class] + 1) / (class_totals.sum() + 5)
        transition = (class_bigrams[prev_class, word_class] + weight * class_prior) / (
            class_totals[prev_class] + weight
        )
        return (
            transition
            * (word_counts[word] + 1)
            / (class_totals[word_class] + class_sizes[word_class] + 1)
        )

    assert len(actual) == len(rows)
    assert (10**model.classes.log_transitions).sum(axis=1) == pytest.approx(1)
    for row in actual:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        doc_bigrams = Counter(pairwise([END_TOKEN, *doc_tokens]))
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(word in word_counts for word in doc_tokens),
        )
        assert row.score == pytest.approx(
            sum(
                n * math.log10(bigram_prob(*bigram))
                for bigram, n in doc_bigrams.items()
            )
        )


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_class_model(make_documents(spark, []), classes=9)
    assert model.score(make_documents(spark, ["two words"])).collect() == [
        (0, 3, 0, 0.0, -3.0, 10.0)
    ]
    assert model.score(make_documents(spark, [])).collect() == []


def test_score_documents_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    scores = (
        jobs.score_documents(spark, medium_dir)
        .toPandas()
        .merge(read_parquet_table(medium_dir, "documents"))
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in scores.doc_id
    ]
    counts = Counter(chain(*map(tokens, scores.text[~scores.held_out])))
    total = counts.total() + len(counts) + 1
    unigram_scores = [
        sum(math.log10((counts[word] + 1) / total) for word in tokens(t))
        for t in scores.text
    ]
    assert set(scores.train_tokens) == {counts.total()}
    assert list(scores.base_score) == pytest.approx(unigram_scores)

    held_out = scores[scores.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.3
