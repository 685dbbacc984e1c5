"""Class-based bigram language model (Brown et al., 1992) for perplexity scoring.

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are lowercased (ASCII only), split into words and terminated with an end token. The vocabulary
is a DataFrame of all training tokens and their counts, with no size limit. Classes are learned by
exchange clustering:

1. Frequent words are reassigned one at a time until no move improves the likelihood. All other
   words are grouped into one unit per suffix, and these units are clustered alongside them.
2. The next most frequent words are then split out of their suffix units. Tasks reassign them in
   parallel, using each word's context counts and the same fixed class counts (Uszkoreit and
   Brants, 2008). Only rare words keep the class of their suffix.

All bigrams in the corpus are counted, and every word has a class, even if it is out of vocabulary.
Transitions use Witten-Bell smoothing. Emissions use additive smoothing, with one unseen word per
class.

A null or empty text produces only the end token. Duplicate rows and rows without an id are all
included in training and scoring. A model fitted on no documents has an empty vocabulary and uniform
class probabilities.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    right,
)

from hoopcast.llm.blocks import (
    sizes_to_offsets,
    aggregate_array,
    merge_shards,
    map_text_blocks,
    segment_sums,
    accumulate_shards,
    iter_text_blocks,
)
from hoopcast.llm.exchange import count_class_bigrams, exchange_classes, reassign_unit
from hoopcast.operators.skew import skew_aware_join
from hoopcast.sources.storage import materialize

END_TOKEN = ""
SUFFIX_CHARS = 3
# Below this count, a word's context is less informative than its suffix.
MIN_COUNT_TO_REASSIGN = 10
WORDS_PER_SHARD = 64
# Each distinct word is looked up once per block, so larger blocks need fewer lookups.
BLOCK_BYTES = 1 << 21
# Word counts are pre-aggregated in Python over this many bytes of text.
WORD_COUNT_BLOCK_BYTES = 1 << 23
PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, log_classes double, rare array<string>"

# Maps each word to its unit id or class id.
WordGrouper = Callable[[pa.Array], np.ndarray]


class ClusterUnits(NamedTuple):
    """Mapping from words to the units that are clustered.

    The end token and each frequent word in `words` have their own unit. Other words are grouped by
    the suffixes in `endings`, with one fallback unit for the rest.
    """

    words: pa.Array
    endings: pa.Array

    @property
    def size(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(words, -SUFFIX_CHARS), self.endings
        )
        unit_ids = pc.coalesce(
            pc.index_in(words, self.words), pc.add(suffix_ids, len(self.words))
        )
        return unit_ids.fill_null(self.size - 1).to_numpy().astype(np.intp)


class ClassParameters(NamedTuple):
    """Fitted class assignments and probabilities.

    `of_unit` maps unit ids to class ids. `log_transitions` holds the log10 transition
    probabilities. `log_totals` holds the log10 of each class's smoothed token count, which is the
    denominator of the emission probability.
    """

    units: ClusterUnits
    of_unit: np.ndarray
    log_transitions: np.ndarray
    log_totals: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        return _lookup_classes(self.units, self.of_unit, words)


@dataclass(frozen=True)
class ClassBigramModel:
    """Fitted class-based bigram model.

    `vocabulary` holds each training `word` and its `count`. The end token is the empty string.
    """

    vocabulary: DataFrame
    classes: ClassParameters
    smoothing: float
    train_tokens: int
    distinct_tokens: int
    # Words with at least this count are few enough to ship in the task closure. Others are joined.
    common_count: int

    def word_classes(self) -> DataFrame:
        """Return the vocabulary with each word's `class_id`."""
        classes = self.classes
        lookup = map_text_blocks(
            lambda words: {"class_id": classes.of(words)}, "class_id long"
        )
        df = self.vocabulary.withColumn("text", col("word"))
        return df.select("word", "count", lookup["class_id"].alias("class_id"))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning its `doc_id`, token counts and likelihood metrics.

        `n_tokens` counts all tokens and `n_known` those seen in training. `score` is the text's
        log10 probability, `perplexity` is the inverse probability per token, and `base_score` is
        the log10 probability under a unigram baseline.
        """
        is_common = col("count") >= self.common_count
        common = self.vocabulary.filter(is_common).toArrow()
        score_block = partial(
            _compute_partial_scores, self.classes, common, self.smoothing
        )
        df = docs.select(
            "doc_id",
            map_text_blocks(
                score_block, PARTIAL_SCORE_SCHEMA, max_bytes=BLOCK_BYTES
            ).alias("sums"),
        )
        df = df.select("doc_id", "sums.*")
        df = materialize(df.withColumn("row", monotonically_increasing_id()))

        # The partial scores treat rare words as unseen. Correct for those in the vocabulary.
        rare_words = df.select("row", explode("rare").alias("word"))
        known_words = skew_aware_join(
            rare_words, self.vocabulary.filter(~is_common), ["word"], ["row"]
        )
        corrections = known_words.groupBy("row").agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / self.smoothing + 1)).alias("gain"),
        )
        log_counts = col("log_counts") + coalesce("gain", lit(0.0))
        log_total = math.log10(
            self.train_tokens + self.smoothing * (self.distinct_tokens + 1)
        )
        score = log_counts + col("log_classes")
        return df.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(lit(10.0), -score / col("n_tokens")).alias("perplexity"),
        )


def fit_class_model(
    docs: DataFrame,
    classes: int = 48,
    frequent_words: int = 1200,
    endings: int = 800,
    max_sweeps: int = 8,
    smoothing: float = 1.0,
    shipped_words: int = 250_000,
    further_words: int = 30_000,
) -> ClassBigramModel:
    """Fit the model on the `text` column in four passes, or two if `further_words` is 0.

    `frequent_words`, `further_words` and `endings` set the number of units. `shipped_words` limits
    how much of the vocabulary is shipped to tasks and doesn't affect scores.
    """
    texts = docs.select(col("text").cast("string"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size, common_count = _compute_vocabulary_stats(
        vocabulary, shipped_words
    )
    units, words_per_unit = _select_units(
        vocabulary, frequent_words, endings, vocab_size
    )

    unit_bigrams = _count_bigrams(texts, units.of, units.size)
    of_unit = exchange_classes(unit_bigrams, classes, max_sweeps)
    class_bigrams = count_class_bigrams(unit_bigrams, of_unit, classes + 1)
    words_per_class = np.bincount(of_unit, words_per_unit, classes + 1)

    eligible_words = vocabulary.filter(col("count") >= MIN_COUNT_TO_REASSIGN)
    candidates = _get_top_words(eligible_words, frequent_words + further_words)[
        frequent_words:
    ]
    if candidates:
        candidates = pa.array(candidates)
        old_classes = of_unit[units.of(candidates)]
        new_classes = _reassign_words(
            texts, candidates, partial(_lookup_classes, units, of_unit), class_bigrams
        )
        np.subtract.at(words_per_class, old_classes, 1)
        np.add.at(words_per_class, new_classes, 1)
        of_unit = np.insert(of_unit, len(units.words), new_classes)
        units = ClusterUnits(pa.concat_arrays([units.words, candidates]), units.endings)
        class_bigrams = _count_bigrams(
            texts, partial(_lookup_classes, units, of_unit), classes + 1
        )

    log_totals = np.log10(class_bigrams.sum(axis=0) + smoothing * (words_per_class + 1))
    params = ClassParameters(
        units, of_unit, np.log10(_smooth_witten_bell(class_bigrams)), log_totals
    )
    return ClassBigramModel(
        vocabulary, params, smoothing, n_tokens, vocab_size, common_count
    )


def _compute_vocabulary_stats(
    vocabulary: DataFrame, shipped_words: int
) -> tuple[int, int, int]:
    """Return the total token count, the vocabulary size and the count threshold for common words.

    At most `shipped_words` words reach the threshold.
    """
    bucket = floor(8 * log2("count")).alias("band")
    histogram = vocabulary.groupBy(bucket).agg(
        count("*"), F.sum("count"), F.max("count")
    )
    n_tokens = vocab_size = common_count = 0
    for _, n_words, occurrences, max_count in sorted(histogram.collect(), reverse=True):
        n_tokens = n_tokens + occurrences
        vocab_size = vocab_size + n_words
        if vocab_size > shipped_words:
            common_count = max(common_count, max_count + 1)
    return n_tokens, vocab_size, common_count


def _select_units(
    vocabulary: DataFrame, frequent_words: int, endings: int, vocab_size: int
) -> tuple[ClusterUnits, list[int]]:
    """Return the clustering units and the number of vocabulary words in each."""
    words = [END_TOKEN, *_get_top_words(vocabulary, frequent_words)]
    top_words_df = vocabulary.sparkSession.createDataFrame(pa.table({"word": words}))
    suffix_counts = (
        vocabulary.join(broadcast(top_words_df), "word", "left_anti")
        .groupBy(right("word", lit(SUFFIX_CHARS)).alias("ending"))
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
    )
    top_suffixes = (
        suffix_counts.orderBy(desc("tokens"), "ending").limit(endings).collect()
    )
    sizes = [min(vocab_size, 1)] * len(words) + [row.words for row in top_suffixes]
    units = ClusterUnits(
        pa.array(words), pa.array([row.ending for row in top_suffixes], pa.string())
    )
    return units, [*sizes, vocab_size - sum(sizes)]


def _get_top_words(vocabulary: DataFrame, limit: int) -> list[str]:
    ranked = vocabulary.filter(col("word") != END_TOKEN).orderBy(desc("count"), "word")
    return [row.word for row in ranked.limit(limit).collect()]


def _lookup_classes(
    units: ClusterUnits, of_unit: np.ndarray, words: pa.Array
) -> np.ndarray:
    return of_unit[units.of(words)]


def _reassign_words(
    texts: DataFrame,
    candidates: pa.Array,
    get_classes: WordGrouper,
    class_bigrams: np.ndarray,
) -> np.ndarray:
    """Return the best class for each candidate word, holding all other assignments fixed."""
    n_classes = len(class_bigrams)
    old_classes = get_classes(candidates)
    # Each word's row holds its next-class counts, previous-class counts and self-bigram count.
    width = 2 * n_classes + 1

    def count_contexts(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        for block in iter_text_blocks(batches, max_bytes=BLOCK_BYTES):
            words, codes, _ = _tokenize(block["text"])
            class_ids = get_classes(words)
            candidate_ids = (
                pc.index_in(words, candidates)
                .fill_null(-1)
                .to_numpy()
                .astype(np.intp)[codes]
            )
            positions = np.flatnonzero(candidate_ids >= 0)
            row_starts = candidate_ids[positions] * width
            next_codes = codes[positions + 1]
            np.add.at(counts.ravel(), row_starts + class_ids[next_codes], 1)
            np.add.at(
                counts.ravel(),
                row_starts + n_classes + class_ids[codes[positions - 1]],
                1,
            )
            np.add.at(
                counts.ravel(),
                row_starts[next_codes == codes[positions]] + 2 * n_classes,
                1,
            )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, cells in merge_shards(batches).items():
            rows = cells.reshape(-1, width)
            candidate_ids = start // width + np.arange(len(rows))
            best_classes = [
                reassign_unit(
                    class_bigrams.copy(),
                    old_class,
                    row[:n_classes],
                    row[n_classes:-1],
                    row[-1],
                )
                for old_class, row in zip(old_classes[candidate_ids], rows)
            ]
            yield pa.record_batch({"number": candidate_ids, "best": best_classes})

    shape = (len(candidates), width)
    shard_size = WORDS_PER_SHARD * width
    context_counts = accumulate_shards(
        texts, count_contexts, shape, cells_per_shard=shard_size
    )
    assignments = context_counts.mapInArrow(
        assign_classes, "number long, best long"
    ).toArrow()
    return assignments.sort_by("number")["best"].to_numpy()


def _smooth_witten_bell(bigrams: np.ndarray) -> np.ndarray:
    unigram_probs = (bigrams.sum(axis=0) + 1) / (bigrams.sum() + len(bigrams))
    n_successors = np.maximum(np.count_nonzero(bigrams, axis=1), 1)[:, None]
    return (bigrams + n_successors * unigram_probs) / (
        bigrams.sum(axis=1, keepdims=True) + n_successors
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts, returning the dictionary, codes and text offsets."""
    # Append a space so that splitting leaves a trailing empty string, which is the end token.
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(padded))
    )
    encoded = tokens.flatten().dictionary_encode()
    offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches, max_bytes=WORD_COUNT_BLOCK_BYTES):
        tokenized = (
            _tokenize(block["text"])
            for block in iter_text_blocks([batch], max_bytes=BLOCK_BYTES)
        )
        counts = [
            pa.table({"word": words, "n": np.bincount(codes)})
            for words, codes, _ in tokenized
        ]
        merged = pa.concat_tables(counts).group_by("word", use_threads=False)
        merged = merged.aggregate([("n", "sum")]).select(["word", "n_sum"])
        yield from merged.rename_columns(["word", "count"]).to_batches()


def _count_bigrams(
    texts: DataFrame, get_groups: WordGrouper, n_groups: int
) -> np.ndarray:
    """Return the matrix of bigram counts between word groups, indexed by (previous, current)."""

    def accumulate(batches: Iterator[pa.RecordBatch], bigrams: np.ndarray) -> None:
        for block in iter_text_blocks(batches, max_bytes=BLOCK_BYTES):
            words, codes, _ = _tokenize(block["text"])
            group_ids = get_groups(words)[codes]
            # Each text's first word follows an end token. `np.roll` wraps the block's last end
            # token around, so this also holds for the first text.
            np.add.at(bigrams.ravel(), np.roll(group_ids, 1) * n_groups + group_ids, 1)

    return aggregate_array(texts, accumulate, (n_groups, n_groups))


def _compute_partial_scores(
    classes: ClassParameters, common: pa.Table, smoothing: float, texts: pa.Array
) -> dict:
    """Return each text's score terms that need no join, plus the `rare` words left to join."""
    words, codes, offsets = _tokenize(texts)
    counts = (
        common["count"].take(pc.index_in(words, common["word"])).fill_null(0).to_numpy()
    )
    class_ids = classes.of(words)[codes]
    class_scores = (classes.log_transitions - classes.log_totals)[
        np.roll(class_ids, 1), class_ids
    ]
    is_known = (counts > 0)[codes]
    rare_positions = np.flatnonzero(~is_known)
    rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
    return {
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums(is_known, offsets),
        "log_counts": np.add.reduceat(
            np.log10(counts + smoothing)[codes], offsets[:-1]
        ),
        "log_classes": np.add.reduceat(class_scores, offsets[:-1]),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, words.take(codes[rare_positions])
        ),
    }
