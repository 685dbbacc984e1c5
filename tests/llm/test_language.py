import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given

from hoopcast.llm import jobs
from hoopcast.llm.language import fit_language_model
from hoopcast.llm.string_kernel import Landmarks
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_parquet_table,
    text_lists,
    add_conflicting_columns,
)

ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгдеж"}


def make_text_in_language(language: str, seed: int, num_words: int = 30) -> str:
    return " ".join(random_words(seed, num_words, ALPHABETS[language]))


def grams(text: str | None) -> set[str]:
    words = "".join(
        char.lower() if char.isalpha() else " " for char in text or ""
    ).split()
    normalized = f" {' '.join(words)} " if words else ""
    return {
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    }


def kernel(left_texts, right_texts) -> np.ndarray:
    def cosine_similarity(a, b):
        return len(a & b) / math.sqrt(len(a) * len(b) or 1)

    return np.array(
        [
            [cosine_similarity(grams(left), grams(right)) for right in right_texts]
            for left in left_texts
        ]
    )


@pytest.fixture(scope="module")
def examples():
    return [
        (n, make_text_in_language(lang, n), lang, "web")
        for n, lang in enumerate([*ALPHABETS] * 8)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_rows = [
        (90, None, "aa", None),
        (91, "123", "dd", None),
        (92, "abc", None, None),
    ]
    train_df = create_local_dataframe(
        spark, examples + examples[:3] + invalid_rows, DOCUMENTS_SCHEMA
    )
    return fit_language_model(add_conflicting_columns(train_df), ridge=0.5)


@given(text_lists, text_lists)
def test_kernel_matches_ngram_cosine_similarity(texts, landmarks):
    landmarks = [*landmarks, "ab"]
    actual = Landmarks.of(pa.array(landmarks), 4).kernel(pa.array(texts, pa.string()))
    np.testing.assert_allclose(actual, kernel(texts, landmarks))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model, examples
):
    texts = [
        make_text_in_language("aa", 50, 3) + " " + make_text_in_language("bb", seed, 4)
        for seed in range(10)
    ]
    train_texts = [row[1] for row in examples]
    targets = np.array(
        [[row[2] == language for language in ALPHABETS] for row in examples]
    )
    dual_coef = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.5 * np.eye(len(train_texts)), targets
    )
    raw_scores = np.maximum(kernel(texts, train_texts) @ dual_coef, 0)

    predictions = [
        row[0]
        for row in make_documents(spark, texts).select(model.prediction()).collect()
    ]
    assert [row.lang_pred for row in predictions] == [
        [*ALPHABETS][i] for i in raw_scores.argmax(axis=1)
    ]
    expected_scores = raw_scores.max(axis=1) / raw_scores.sum(axis=1)
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores, abs=1e-3
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "1 " * 400_000 + make_text_in_language("cc", 1)]
    predictions = [
        row[0]
        for row in make_documents(spark, texts).select(model.prediction()).collect()
    ]
    for text, row in zip(texts, predictions):
        assert (row == ("und", 0.0)) == (not grams(text))
        assert row.lang_pred in {*ALPHABETS, "und"} and 0 <= row.score <= 1
    assert predictions[-1].lang_pred == "cc"


def test_filter_sets_language_and_preserves_duplicates_and_other_columns(spark, model):
    identifiable_row = (None, make_text_in_language("cc", 70), None, None)
    docs_df = create_local_dataframe(
        spark,
        [identifiable_row, identifiable_row, (1, "?!", "aa", "web")],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = model.keep_identified(add_conflicting_columns(docs_df))
    assert filtered_df.columns == add_conflicting_columns(docs_df).columns
    assert (
        filtered_df.select("text", "lang", "score").collect()
        == [(identifiable_row[1], "cc", "score")] * 2
    )


@pytest.mark.parametrize("texts", [[], ["123", None]])
def test_model_without_training_examples_predicts_undetermined(spark, texts):
    model = fit_language_model(make_documents(spark, texts))
    docs_df = make_documents(spark, ["some words"])
    assert docs_df.select(model.prediction()).first()[0] == ("und", 0.0)
    assert model.keep_identified(docs_df).count() == 1


def test_job_classifies_held_out_documents_accurately(spark, medium_dir):
    result_pdf = jobs.identify_languages(spark, medium_dir).toPandas()
    joined_pdf = result_pdf.merge(
        read_parquet_table(medium_dir, "documents"), validate="1:1"
    )
    held_out_pdf = joined_pdf[joined_pdf.held_out]
    assert 0.2 < len(held_out_pdf) / len(joined_pdf) < 0.3
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
