"""Detect benchmark contamination in training documents using greedy string tiling.

1. Each `min_match`-word n-gram of a benchmark item is a seed. A bounded-size Bloom filter of the
   seeds reduces each document to an excerpt: the words covered by a candidate seed. Tiles can only
   occur within the excerpt. Most excerpts are empty, and the document text is never shuffled.
2. Deduplicated excerpts are joined to the items, using seeds as the join key.
3. Each candidate pair is tiled. Tiles can match in any order, so reordered items are detected too.
   An item has leaked if the tiles cover at least `min_coverage` of its words.

Matching ignores case and punctuation. Null or empty texts and items shorter than `min_match` words
never match. Duplicate rows and rows with a null id are each evaluated on their own text. Duplicate
items are counted once. Ties in coverage are broken by the smallest item id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from hoopcast.llm.blocks import (
    to_list_array,
    aggregate_array,
    map_text_blocks,
    segment_ids,
)
from hoopcast.llm.tiling import find_greedy_tiles
from hoopcast.llm.words import Spans, TextBlock, byte_class
from hoopcast.operators.skew import Lookup, skew_aware_join, many_to_many_join
from hoopcast.sources.storage import materialize

WORD_BYTE_TABLE = byte_class(rb"[0-9a-z\x80-\xFF]")
# UTF-8 prefixes of Latin-1, general and CJK punctuation, mapped to the character's length in bytes.
MULTIBYTE_PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}

# Cap the Bloom filter at 2**22 cells (32 MB). Saturation only raises the false positive rate.
MAX_FILTER_BITS = 22
BITS_PER_SEED = 4
# A seed shared by more than this many items is a common phrase, such as the start of a question.
COMMON_PHRASE_ITEMS = 16

TILE_ARROW_TYPE = pa.struct(
    [("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]
)
TILES_SCHEMA = "array<struct<item_start int, doc_start int, length int>>"


@dataclass(frozen=True)
class Decontaminator:
    """Check documents (`doc_id`, `text`) against a `benchmark` (`item_id`, `text`) of any size."""

    benchmark: DataFrame
    min_match: int = 5
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `contaminated` flag and the leaked item count `n_items` for each row.

        Also return the best match's `item_id`, `coverage` and `tiles`, given as word offsets.
        """
        rows, leaks = self._find(docs)
        joined = skew_aware_join(rows, leaks, ["excerpt"], ["row"], "left")
        tiles = transform(
            "best.tiles",
            lambda tile: tile.withField("doc_start", col("places")[tile.doc_start]),
        )
        return joined.select(
            "row.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.coverage", lit(0.0)).alias("coverage"),
            tiles.alias("tiles"),
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, unchanged."""
        rows, leaks = self._find(docs)
        contaminated = skew_aware_join(
            rows.dropna(subset="excerpt"), leaks, ["excerpt"], ["row"]
        )
        contaminated_keys = Lookup(contaminated.select("row").distinct(), ["row"])
        keyed_docs = docs.select(_row_key(), struct("*").alias("whole"))
        return contaminated_keys.join(
            keyed_docs, spread_by=["row"], how="left_anti"
        ).select("whole.*")

    def _find(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each `row` with its `excerpt` key, and a summary of the leaks per excerpt."""
        items = self._items()
        schema = "words array<long>, places array<long>, seeds array<long>"
        extracted = map_text_blocks(
            partial(_extract_excerpts, _build_bloom_filter(items), self.min_match),
            schema,
        )
        rows = docs.select(_row_key(), extracted.alias("found")).select(
            "row", "found.*"
        )
        excerpt_key = when(size("words") > 0, unhex(md5(to_json("words"))))
        rows = materialize(rows.withColumn("excerpt", excerpt_key))

        deduplicated = rows.dropna(subset="excerpt").dropDuplicates(["excerpt"])
        excerpts = materialize(deduplicated.select("excerpt", "words", "seeds"))
        pairs = materialize(self._pairs(excerpts, items))
        pairs = skew_aware_join(pairs, items.drop("seeds"), ["item"], ["excerpt"])
        pairs = skew_aware_join(pairs, excerpts.drop("seeds"), ["excerpt"], ["item"])
        return rows.select("row", "excerpt", "places"), self._leaks(pairs)

    def _items(self) -> DataFrame:
        schema = "item_words array<long>, seeds array<long>"
        extracted = map_text_blocks(
            partial(_extract_item_seeds, self.min_match), schema
        )
        deduplicated = self.benchmark.select("item_id", "text").distinct()
        items = deduplicated.select("item_id", extracted.alias("found")).select(
            "item_id", "found.*"
        )
        # Round before ceil so that floating-point error doesn't turn 0.55 * 100 into 56.
        required_words = ceil(F.round(size("item_words") * self.min_coverage, 9))
        return materialize(
            items.withColumns(
                {"item": monotonically_increasing_id(), "needed": required_words}
            )
        )

    def _pairs(self, excerpts: DataFrame, items: DataFrame) -> DataFrame:
        """Return the (excerpt, item) pairs whose shared seeds could meet the coverage threshold."""
        seeds = excerpts.select(
            "excerpt", explode(array_distinct("seeds")).alias("seed")
        )
        shared_seeds = many_to_many_join(
            seeds, materialize(self._telling_seeds(items)), ["seed"]
        )
        seed_counts = shared_seeds.groupBy("excerpt", "item", "needed").agg(
            F.sum("count").alias("seeds")
        )
        is_candidate = col("seeds") * self.min_match >= col("needed")
        return seed_counts.filter(is_candidate).select("excerpt", "item")

    def _telling_seeds(self, items: DataFrame) -> DataFrame:
        """Return the seeds to use as join keys, with the number of words they must cover (`needed`).

        A common phrase is a hot key that would pair every item and document containing it. If an
        item's common phrases can't meet the threshold alone, assume they match and skip joining them.
        """
        seeds = items.select(
            "item", "needed", posexplode("seeds").alias("start", "seed")
        )
        seed_flags = seeds.groupBy("seed").agg(
            (count("*") > COMMON_PHRASE_ITEMS).alias("stock")
        )
        seeds = Lookup(seed_flags.filter("stock"), ["seed"]).join(
            seeds, spread_by=["item"], how="left"
        )

        common_positions = when(
            col("stock"), sequence("start", col("start") + self.min_match - 1)
        )
        by_item = seeds.groupBy("item", "needed").agg(
            size(array_distinct(flatten(collect_list(common_positions)))).alias(
                "stock_words"
            ),
            collect_list("seed").alias("all"),
            collect_list(when(col("stock").isNull(), col("seed"))).alias("rare"),
        )
        remaining = col("needed") - col("stock_words")
        join_seeds = by_item.select(
            "item",
            when(remaining > 0, remaining).otherwise(col("needed")).alias("needed"),
            explode(when(remaining > 0, col("rare")).otherwise(col("all"))).alias(
                "seed"
            ),
        )
        return join_seeds.groupBy("item", "needed", "seed").count()

    def _leaks(self, pairs: DataFrame) -> DataFrame:
        min_match = self.min_match

        def compute_tiles(items: pa.Array, excerpts: pa.Array) -> pa.Array:
            word_pairs = (
                (item.values.tolist(), excerpt.values.tolist())
                for item, excerpt in zip(items, excerpts)
            )
            return pa.array(
                [find_greedy_tiles(*pair, min_match) for pair in word_pairs],
                pa.list_(TILE_ARROW_TYPE),
            )

        tiles = arrow_udf(compute_tiles, TILES_SCHEMA).asNondeterministic()(
            "item_words", "words"
        )
        covered_words = aggregate(
            "tiles.length", lit(0), lambda total, length: total + length
        )
        leaks = pairs.withColumn("tiles", tiles).filter(covered_words >= col("needed"))
        coverage = covered_words / size("item_words")
        sort_key = struct(-coverage, "item_id", coverage.alias("coverage"), "tiles")
        best_match = F.min(sort_key).alias("best")
        return leaks.groupBy("excerpt").agg(count("*").alias("n_items"), best_match)


def _row_key() -> Column:
    """Build a key that distinguishes rows by text, even when their ids are null or duplicated."""
    text_hash = xxhash64(col("text").cast("string")).alias("text_hash")
    return struct("doc_id", text_hash).alias("row")


def _find_word_spans(texts: pa.Array) -> Spans:
    block = TextBlock(pc.utf8_lower(texts))
    is_word_byte = block.flags(WORD_BYTE_TABLE).copy()
    for prefix, width in MULTIBYTE_PUNCTUATION.items():
        offsets = np.flatnonzero(block.data == prefix[0])
        offsets = offsets[block.data[offsets + len(prefix) - 1] == prefix[-1]]
        is_word_byte[offsets[:, None] + np.arange(width)] = False
    return block.runs(is_word_byte)


def _extract_item_seeds(width: int, texts: pa.Array) -> dict:
    words = _find_word_spans(texts)
    starts, seeds = words.windows(width)
    return {
        "item_words": to_list_array(words.hashes, words.bounds),
        "seeds": to_list_array(seeds, np.searchsorted(starts, words.bounds)),
    }


def _extract_excerpts(seed_filter: np.ndarray, width: int, texts: pa.Array) -> dict:
    words = _find_word_spans(texts)
    starts, windows = words.windows(width)
    cell_indices, bitmasks = _locate_bloom_bits(windows, len(seed_filter))
    is_candidate = seed_filter[cell_indices] & bitmasks == bitmasks
    starts, covered = starts[is_candidate], words.covered(starts[is_candidate], width)

    # Keep the word after each covered span as a 0 sentinel so that tiles can't cross the gap.
    text_ids = segment_ids(words.bounds)
    keep_mask = covered.copy()
    keep_mask[1:] |= covered[:-1] & (text_ids[1:] == text_ids[:-1])
    word_indices = np.flatnonzero(keep_mask)
    bounds = np.searchsorted(word_indices, words.bounds)
    return {
        "words": to_list_array(
            words.hashes[word_indices] * covered[word_indices], bounds
        ),
        "places": to_list_array(
            word_indices - words.bounds[text_ids[word_indices]], bounds
        ),
        "seeds": to_list_array(
            windows[is_candidate], np.searchsorted(starts, words.bounds)
        ),
    }


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    def insert_seeds(batches: Iterator[pa.RecordBatch], cells: np.ndarray) -> None:
        for batch in batches:
            seeds = batch["seeds"].flatten().to_numpy().view(np.uint64)
            np.bitwise_or.at(cells, *_locate_bloom_bits(seeds, len(cells)))

    seed_count = items.agg(F.sum(size("seeds"))).first()[0] or 0
    n_cells = 1 << min((2 * seed_count).bit_length(), MAX_FILTER_BITS)
    return aggregate_array(
        items.select("seeds"), insert_seeds, (n_cells,), np.uint64, np.bitwise_or
    )


def _locate_bloom_bits(
    seeds: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each seed's 64-bit Bloom filter cell and its bitmask within that cell."""
    bitmasks = np.zeros(len(seeds), np.uint64)
    for i in range(1, BITS_PER_SEED + 1):
        bitmasks |= np.uint64(1) << (seeds >> 64 - 6 * i & 63)
    return (seeds >> 16 & n_cells - 1).astype(np.intp), bitmasks
