"""Word shingling and the shingle set profiles used by the similarity join."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopcast.llm import blocks
from hoopcast.llm.words import TextBlock, mix64

NUM_HASH_GROUPS = 256
# Bit layout of a shingle code, from high to low bits: log frequency, inverted length, hash.
COMMONNESS_SHIFT = 59
SHORTNESS_SHIFT = 53
LONGEST = 63
PROFILE_SCHEMA = (
    "size long, sum long, mixed_sum long, prefix array<long>, counts binary"
)


@dataclass(frozen=True)
class Shingler:
    """Split ASCII-lowercased texts into `width`-word shingles. A shorter text is one shingle."""

    width: int

    def commonness(self, docs: DataFrame, num_buckets: int) -> np.ndarray:
        """Estimate the log frequency of the most common shingle in each hash bucket.

        Counts cover all documents. They only order shingles, so collisions cannot drop a match.
        """

        def accumulate_counts(
            batches: Iterator[pa.RecordBatch], counts: np.ndarray
        ) -> None:
            for block in blocks.iter_text_blocks(batches):
                np.add.at(
                    counts,
                    _hash_to_cell(self._shingles(block["text"])[0], num_buckets),
                    1,
                )

        texts_df = docs.select(col("text").cast("string"))
        counts = blocks.aggregate_array(texts_df, accumulate_counts, (num_buckets,))
        noise_floor = np.median(counts)
        excess_counts = counts - noise_floor - 4 * np.sqrt(noise_floor)
        return np.log2(np.clip(excess_counts, 1, 2**31)).astype(np.uint8)

    def profiles(
        self, log_frequencies: np.ndarray, threshold_percent: int, texts: pa.Array
    ) -> dict:
        """Return each shingle set's `size`, two checksums, `prefix`, and `counts` per hash group.

        The prefix, used for prefix filtering, holds just enough of the rarest shingles that two
        sets with at least `threshold_percent` similarity must share one. Ties in estimated
        frequency are broken by treating longer shingles as rarer.
        """
        hashes, lengths, offsets = self._shingles(texts)
        codes = hashes >> 64 - SHORTNESS_SHIFT
        codes |= np.maximum(LONGEST - lengths, 0).astype(np.uint64) << SHORTNESS_SHIFT
        codes |= (
            log_frequencies[_hash_to_cell(hashes, len(log_frequencies))].astype(
                np.uint64
            )
            << COMMONNESS_SHIFT
        )
        codes, offsets = _sort_and_deduplicate(codes, offsets)

        sizes = np.diff(offsets)
        prefix_offsets = blocks.sizes_to_offsets(
            np.minimum(sizes * (100 - threshold_percent) // 100 + 1, sizes)
        )
        prefixes = codes[
            offsets[blocks.segment_ids(prefix_offsets)]
            + blocks.segment_positions(prefix_offsets)
        ]
        bin_indices = blocks.segment_ids(offsets) * NUM_HASH_GROUPS + (
            codes % NUM_HASH_GROUPS
        ).astype(np.intp)
        counts = np.bincount(
            bin_indices, minlength=len(texts) * NUM_HASH_GROUPS
        ).reshape(-1, NUM_HASH_GROUPS)
        min_dtypes = map(np.min_scalar_type, counts.max(axis=1))
        return {
            "size": sizes,
            "sum": blocks.segment_sums(codes, offsets),
            "mixed_sum": blocks.segment_sums(mix64(codes), offsets),
            "prefix": blocks.to_list_array(prefixes, prefix_offsets),
            "counts": [
                row.astype(dtype).tobytes() for row, dtype in zip(counts, min_dtypes)
            ],
        }

    def overlaps(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return the shingle intersection (`shared`) and `union` sizes for each pair of texts."""
        intersection_sizes, union_sizes = [], []
        for left_set, right_set in zip(self._sets(left), self._sets(right)):
            combined = np.concatenate([left_set, right_set])
            combined.sort()
            intersection_sizes.append(np.count_nonzero(combined[1:] == combined[:-1]))
            union_sizes.append(len(combined) - intersection_sizes[-1])
        return pa.StructArray.from_arrays(
            [pa.array(intersection_sizes), pa.array(union_sizes)], ["shared", "union"]
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for block_slice in blocks.split_by_bytes(texts):
            hashes, _, offsets = self._shingles(texts[block_slice])
            hashes, offsets = _sort_and_deduplicate(hashes, offsets)
            yield from np.split(hashes, offsets[1:-1])

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes and byte lengths of all shingles, and each text's offsets into them."""
        words = TextBlock(pc.ascii_lower(texts)).words()
        window_starts, hashes = words.windows(self.width)
        byte_offsets = blocks.sizes_to_offsets(words.lengths)
        lengths = byte_offsets[window_starts + self.width] - byte_offsets[window_starts]
        offsets = np.searchsorted(window_starts, words.bounds)

        is_short = (np.diff(words.bounds) > 0) & (np.diff(offsets) == 0)
        short_ids = np.flatnonzero(is_short)
        short_offsets = blocks.sizes_to_offsets(np.diff(words.bounds)[short_ids])
        word_positions = blocks.segment_positions(short_offsets)
        word_hashes = words.hashes[
            words.bounds[short_ids][blocks.segment_ids(short_offsets)] + word_positions
        ]
        short_hashes = blocks.segment_sums(
            mix64(word_hashes + mix64(word_positions)), short_offsets
        ).view(np.uint64)
        hashes = np.insert(hashes, offsets[short_ids], short_hashes)
        return (
            hashes,
            np.insert(lengths, offsets[short_ids], 0),
            offsets + blocks.sizes_to_offsets(is_short),
        )


def decode_count_vectors(counts: pa.Array) -> np.ndarray:
    """Decode serialized `counts` into a matrix with one row per set, in the smallest safe dtype."""
    buffers = counts.to_numpy(zero_copy_only=False)
    return np.stack(
        [np.frombuffer(row, f"u{len(row) // NUM_HASH_GROUPS}") for row in buffers]
    )


def _hash_to_cell(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.intp)


def _sort_and_deduplicate(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        codes[start:stop].sort()
    keep_mask = blocks.run_start_mask(codes)
    keep_mask[offsets[offsets < len(codes)]] = True
    return codes[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )
