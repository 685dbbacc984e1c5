"""Language identification using kernel ridge regression with a string kernel.

Fits a one-vs-rest regression per language. The Nyström approximation compares texts with only a few
hundred landmark texts, so the normal equations have a fixed size and can be summed across tasks.
Scoring takes one matrix multiplication per block of untruncated texts and needs no shuffle.

Null texts and texts without letters are predicted as `und` with score 0. They are excluded from
training, as are rows with a null `lang`. Duplicate rows are deduplicated for training but scored
individually. Ties between languages are broken alphabetically. A model fitted without any training
data predicts `und` for every text.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    length,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

from hoopcast.llm.blocks import (
    aggregate_array,
    map_text_blocks,
    split_by_bytes,
    iter_text_blocks,
)
from hoopcast.llm.string_kernel import TEXTS_PER_BLOCK, Landmarks
from hoopcast.sources.storage import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
SAMPLE_HASH_RANGE = 1 << 48
# Round scores because the last digits of float32 matrix products vary with the block size.
SCORE_DECIMALS = 4


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` has a row per landmark n-gram and a column per language."""

    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def prediction(self) -> Column:
        """Return a struct column with the `lang_pred` and `score` for each row's `text`.

        The score is the top language's output divided by the sum of all positive outputs.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return map_text_blocks(
            self._predict, "lang_pred string, score double", max_rows=TEXTS_PER_BLOCK
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep rows identified with at least `min_score` and set `lang` to the predicted language.

        If the model has no languages, all rows are returned unchanged.
        """
        if not self.languages:
            log.warning(
                "no labelled text to learn languages from; keeping all documents"
            )
            return docs
        predictions_df = docs.select(
            struct("*").alias("row"), self.prediction().alias("found")
        )
        language = col("found.lang_pred")
        score = col("found.score")
        confident_df = predictions_df.filter(
            (language != UNDETERMINED) & (score >= min_score)
        )
        return confident_df.select(
            col("row").withField("lang", language).alias("row")
        ).select("row.*")

    def _predict(self, texts: pa.Array) -> dict:
        presence, ngram_indices, ngram_counts = self.landmarks.presence(texts)
        outputs = (presence @ self.weights[ngram_indices]).astype(np.float64)
        positive_outputs = np.maximum(outputs, 0)
        score = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), np.finfo(float).tiny
        )
        lang_indices = np.where(
            ngram_counts > 0, outputs.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            "score": score.round(SCORE_DECIMALS),
        }


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 2500,
    num_landmarks: int = 384,
    max_landmark_chars: int = 2000,
    max_ngram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model that predicts `lang` from `text`.

    To bound the training cost, about `texts_per_language` distinct, untruncated texts are sampled
    by hash from each language. `num_landmarks` is split evenly across the languages.
    """
    labelled_df = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    lang_counts = labelled_df.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = dict(lang_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_counts:
        return LanguageModel([])

    train_df = _sample_examples(
        labelled_df,
        {lang: texts_per_language / count for lang, count in lang_counts.items()},
    )
    landmark_table = _select_landmarks(
        train_df, math.ceil(num_landmarks / len(lang_counts)), max_landmark_chars
    )
    languages = sorted(set(landmark_table["lang"].to_pylist()))
    if not languages:
        return LanguageModel([])

    texts = landmark_table["text"].combine_chunks()
    landmarks = Landmarks.of(texts, max_ngram_length)
    blocks = split_by_bytes(texts, max_rows=TEXTS_PER_BLOCK)
    landmark_kernel = np.vstack([landmarks.kernel(texts[block]) for block in blocks])
    normal_matrix, rhs = _build_normal_equations(train_df, landmarks, languages)
    # Use least squares because near-duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(
        normal_matrix + ridge * landmark_kernel, rhs, rcond=1e-12
    )[0]
    return LanguageModel(
        languages, landmarks, landmarks.gram_weights(coefficients).astype(np.float32)
    )


def _sample_examples(labelled_df: DataFrame, fractions: dict[str, float]) -> DataFrame:
    fraction_by_lang = create_map(
        *(lit(item) for entry in fractions.items() for item in entry)
    )
    hashed_df = labelled_df.withColumn(
        "draw", pmod(xxhash64("text"), lit(SAMPLE_HASH_RANGE)) / SAMPLE_HASH_RANGE
    )
    sampled_df = hashed_df.filter(col("draw") < fraction_by_lang[col("lang")])
    return materialize(sampled_df.filter(col("text").rlike(r"\p{L}")).distinct())


def _select_landmarks(
    train_df: DataFrame, per_language: int, max_chars: int
) -> pa.Table:
    """Select landmarks of up to `max_chars` characters, truncating longer texts as a fallback."""
    window = Window.partitionBy("lang").orderBy(length("text") > max_chars, "draw")
    ranked_df = train_df.withColumn("place", row_number().over(window))
    selected_df = ranked_df.filter(col("place") <= per_language)
    table = selected_df.select(
        "lang", "place", substring("text", 1, max_chars).alias("text")
    ).toArrow()
    return table.sort_by([("lang", "ascending"), ("place", "ascending")])


def _build_normal_equations(
    train_df: DataFrame, landmarks: Landmarks, languages: list[str]
) -> list[np.ndarray]:
    """Return K'K and K'Y, where K is the example-by-landmark kernel and Y the one-hot labels."""

    def accumulate_products(
        batches: Iterator[pa.RecordBatch], sums: np.ndarray
    ) -> None:
        for block in iter_text_blocks(batches, max_rows=TEXTS_PER_BLOCK):
            kernel = landmarks.kernel(block["text"])
            lang_indices = pc.index_in(block["lang"], pa.array(languages)).to_numpy()
            sums += kernel.T @ np.hstack(
                [kernel, lang_indices[:, None] == np.arange(len(languages))]
            )

    num_landmarks = len(landmarks.norms)
    repartitioned_df = train_df.repartition(
        train_df.sparkSession.sparkContext.defaultParallelism
    )
    sums = aggregate_array(
        repartitioned_df,
        accumulate_products,
        (num_landmarks, num_landmarks + len(languages)),
        np.float64,
    )
    return np.hsplit(sums, [num_landmarks])
