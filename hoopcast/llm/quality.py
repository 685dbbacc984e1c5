"""Document quality rules with adaptive thresholds per language and source.

Metrics are computed for every text, and each rule's signal is summarized in a quantile sketch per
document group. A document fails a rule if it is an outlier relative to its own group's quartiles,
so a symbol ratio that is normal for source code can still fail a news article. Small groups fall
back to the merged sketches of their parent group: first the language, then the whole corpus.

A null or empty text has no words and fails the base rule. A null language or source forms its own
group. Duplicate rows and rows with a null id are counted and evaluated like any other row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from hoopcast.llm import quantile_sketch
from hoopcast.llm.blocks import (
    run_start_mask,
    map_text_blocks,
    segment_ids,
    segment_sums,
)
from hoopcast.llm.words import Spans, TextBlock, byte_class, mix64
from hoopcast.operators.skew import Lookup
from hoopcast.sources.storage import materialize

# Base rule for all groups: a minimum word count and a cap on the words in repeated n-grams.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

SYMBOL = byte_class(rb"[#*$%&|<>]")
UPPERCASE = byte_class(rb"[A-Z]")
DIGIT_OR_PUNCTUATION = byte_class(rb"[!-@\[-`{-~]")
UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")
NOT_LINE_BREAK = byte_class(rb"[^\n]")

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
EXTRA_COUNT_COLUMNS = ["n_lines", "n_capitals", "n_non_letters", "n_stutters"]
QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}


@dataclass(frozen=True)
class QualityRule:
    """Outlier check on the ratio `count / per`. Flags high values, and low ones if `two_sided`.

    `least_spread` is a floor on the interquartile range (IQR) for groups that are nearly uniform.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def signal(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.3, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.02),
    QualityRule("non_letters", "n_non_letters", "word_chars", least_spread=0.04),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualityRule("stutter", "n_stutters", "n_words", least_spread=0.03),
)


@dataclass(frozen=True)
class QualityFilter:
    """Filter documents with per-group Tukey fences. `group_by` is ordered from coarse to fine.

    A signal may lie up to `fence` times the IQR outside its group's quartiles. Ratios are noisier
    for short texts, so below the group's median word count this margin is scaled by
    sqrt(median / n_words). A group needs at least `fewest_documents` to get its own thresholds; if
    the whole corpus has fewer, only the base rule applies.

    Thresholds are derived from the input documents unless precomputed sketches are passed, for
    example to evaluate a daily increment against the full corpus.
    """

    rules: Sequence[QualityRule] = RULES
    group_by: Sequence[str] = ("lang", "source")
    fence: float = 3.0
    fewest_documents: int = 50

    def sketch(self, docs: DataFrame) -> DataFrame:
        """Build quantile sketches per `group`. Union the results to combine several datasets."""
        return self._sketch(self._measured(docs, col("doc_id")))

    def thresholds(self, sketches_df: DataFrame) -> DataFrame:
        """Return the `lowest` and `highest` signal per `group` and `rule` for a median-length text.

        A parent group is a prefix of its child groups, and the empty group is the whole corpus.
        Groups with too few `documents` are omitted. `lowest` is null for one-sided rules.
        """
        rule_limits = (
            struct(lit(rule.name).alias("rule"), *self._limits(rule, scatter=lit(1.0)))
            for rule in self.rules
        )
        scoped_df = sketches_df.withColumn("scope", explode(array(*self._scopes())))
        stats_df = self._norms(quantile_sketch.merge(scoped_df, ["scope"]))
        return stats_df.withColumnRenamed("own", "norms").select(
            from_json("scope", "array<string>").alias("group"),
            col("norms")["n_words"]["count"].alias("documents"),
            inline(array(*rule_limits)),
        )

    def judge(self, docs: DataFrame, sketches_df: DataFrame | None = None) -> DataFrame:
        """Return each row's `doc_id`, counts, `base_failed`, `kept` and `failed_rules` names."""
        metrics_df = materialize(self._measured(docs, col("doc_id")))
        evaluated_df = self._judged(metrics_df, sketches_df)
        return evaluated_df.select(
            "doc_id",
            *BASE_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "failed_rules",
            *EXTRA_COUNT_COLUMNS,
        )

    def keep(self, docs: DataFrame, sketches_df: DataFrame | None = None) -> DataFrame:
        """Return the passing rows unchanged. Computes metrics twice to avoid storing the texts."""
        metrics_df = self._measured(docs, struct("*").alias("row"))
        return self._judged(metrics_df, sketches_df).filter("kept").select("row.*")

    def _measured(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        group_key = array(*(col(name).cast("string") for name in self.group_by))
        counts_schema = ", ".join(
            f"{name} long" for name in BASE_COUNT_COLUMNS + EXTRA_COUNT_COLUMNS
        )
        counts_df = docs.select(
            passthrough_col,
            group_key.alias("group"),
            map_text_blocks(measure, counts_schema).alias("n"),
        )
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col(
            "n_words"
        )
        base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
        return (
            counts_df.select("*", "n.*")
            .drop("n")
            .withColumn("base_failed", base_failed)
        )

    def _sketch(self, metrics_df: DataFrame) -> DataFrame:
        signals = {rule.name: rule.signal for rule in self.rules} | {
            "n_words": col("n_words")
        }
        return quantile_sketch.build_sketches(
            metrics_df.filter(~col("base_failed")), ["group"], signals
        )

    def _scopes(self) -> list[Column]:
        """Return a key for each rollup level of `group`, from the whole corpus to the group."""
        depths = range(len(self.group_by) + 1)
        return [to_json(F.slice("group", 1, depth)).alias("scope") for depth in depths]

    def _judged(
        self, metrics_df: DataFrame, sketches_df: DataFrame | None
    ) -> DataFrame:
        sketches_df = materialize(
            self._sketch(metrics_df) if sketches_df is None else sketches_df
        )
        df = metrics_df.withColumn("norms", lit(None))
        for scope in self._scopes():
            stats_lookup = Lookup(
                self._norms(quantile_sketch.merge(sketches_df, [scope])), ["scope"]
            )
            df = stats_lookup.join(
                df.select("*", scope), spread_by=metrics_df.columns[:1], how="left"
            )
            df = df.withColumn("norms", coalesce("own", "norms")).drop("scope", "own")

        failed_rules = array(
            *(when(self._breaks(rule), rule.name) for rule in self.rules)
        )
        df = df.withColumn("failed_rules", array_compact(failed_rules))
        return df.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))

    def _norms(self, sketches_df: DataFrame) -> DataFrame:
        """Return a map from signal to quartiles for each scope with enough documents."""
        quartiles_df = quantile_sketch.estimate_quantiles(
            sketches_df, ["scope"], QUARTILES
        )
        entries = collect_list(struct("signal", struct("count", *QUARTILES)))
        eligible_df = quartiles_df.filter(col("count") >= self.fewest_documents)
        return eligible_df.groupBy("scope").agg(map_from_entries(entries).alias("own"))

    def _limits(self, rule: QualityRule, scatter: Column) -> tuple[Column, Column]:
        quartiles = col("norms")[rule.name]
        iqr = greatest(quartiles["upper"] - quartiles["lower"], lit(rule.least_spread))
        margin = self.fence * iqr * scatter
        lower_bound = when(lit(rule.two_sided), quartiles["lower"] - margin)
        return lower_bound.alias("lowest"), (quartiles["upper"] + margin).alias(
            "highest"
        )

    def _breaks(self, rule: QualityRule) -> Column:
        length_ratio = try_divide(col("norms")["n_words"]["median"], "n_words")
        lower_bound, upper_bound = self._limits(
            rule, sqrt(greatest(length_ratio, lit(1.0)))
        )
        return (rule.signal < lower_bound) | (rule.signal > upper_bound)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the rules. Line counts exclude lines without words."""
    block = TextBlock(texts)
    words = block.words()
    n_lines, n_distinct_lines = _count_lines(block, words)
    text_ids = segment_ids(words.bounds)
    repeats_previous_word = ~(run_start_mask(words.hashes) | run_start_mask(text_ids))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(words.lengths, words.bounds)
        - block.count(UTF8_CONTINUATION),
        "n_symbols": block.count(SYMBOL),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words, text_ids),
        "n_lines": n_lines,
        "n_capitals": block.count(UPPERCASE),
        "n_non_letters": block.count(DIGIT_OR_PUNCTUATION),
        "n_stutters": words.count(repeats_previous_word),
    }


def _count_lines(block: TextBlock, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = block.runs(block.flags(NOT_LINE_BREAK))
    has_words = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words.starts))
        > 0
    )
    is_first_occurrence = np.zeros(len(has_words), bool)
    is_first_occurrence[
        np.unique(lines.hashes + mix64(segment_ids(lines.bounds)), return_index=True)[1]
    ] = True
    return lines.count(has_words), lines.count(has_words & is_first_occurrence)


def _count_repeated_words(words: Spans, text_ids: np.ndarray) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes += mix64(np.arange(len(words.bounds)))[text_ids[window_starts]]
    sort_order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(hashes[sort_order]))
    repeated_starts = window_starts[
        sort_order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    return words.count(words.covered(repeated_starts, REPEAT_WINDOW))
