"""A high-capacity cache from words to binary values, backed by fixed-size arrays."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopcast.llm.blocks import to_binary_array, flatten_bytes
from hoopcast.llm.words import TextBlock

SLOTS_PER_WORD = 4
# Sized for an average word or value. The OS only commits memory for the pages that are used.
BYTES_PER_ENTRY = 24
MAX_WORD_BYTES = 64


class WordCache:
    """A direct-mapped cache that calls `compute` only on cache misses.

    Each word hashes to a slot pointing to the last word stored there. Lookups compare the two
    words, so a hash collision causes a recomputation but never returns a wrong value. The cache
    is cleared when full.
    """

    def __init__(self, capacity: int = 1 << 21):
        self._slots = np.zeros(SLOTS_PER_WORD * capacity, np.int32)
        self._words = _BinaryBuffer(capacity)
        self._values = _BinaryBuffer(capacity)

    def values(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each word, calling `compute` on the array of cache misses."""
        slots = TextBlock(words).text_hashes() % len(self._slots)
        entries = self._slots[slots]
        key_matches = pc.equal(self._words.take(entries), words.cast(pa.large_binary()))
        is_hit = key_matches.to_numpy(zero_copy_only=False) & (entries > 0)

        cached = self._values.take(entries[is_hit])
        misses = words.filter(~is_hit)
        computed = compute(misses)
        cacheable = pc.binary_length(misses).to_numpy() <= MAX_WORD_BYTES
        self._store(
            slots[~is_hit][cacheable],
            misses.filter(cacheable),
            computed.filter(cacheable),
        )
        return merge_by_mask(is_hit, [cached, computed])

    def _store(self, slots: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        first_entry = self._words.count
        if self._words.add(words) and self._values.add(values):
            self._slots[slots] = first_entry + np.arange(len(slots))
        else:
            self._slots[:] = 0
            self._words.count = self._values.count = 1


def merge_by_mask(mask: np.ndarray, chunks: Sequence[pa.Array]) -> pa.Array:
    """Restore the order of binary values, given `chunks` with those where `mask` is true first."""
    indices = np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    return pa.chunked_array(chunks, pa.large_binary()).combine_chunks().take(indices)


class _BinaryBuffer:
    """A contiguous buffer of binary values. Entry 0 is an empty sentinel for unused slots."""

    def __init__(self, capacity: int):
        self._data = np.zeros(BYTES_PER_ENTRY * capacity, np.uint8)
        self._bounds = np.zeros(capacity + 2, np.int64)
        self.count = 1

    def take(self, entries: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._bounds[: self.count + 1]).take(entries)

    def add(self, values: pa.Array) -> bool:
        """Append all values and return True, or append none and return False if they don't fit."""
        data, offsets = flatten_bytes(values)
        used_bytes = self._bounds[self.count]
        new_count = self.count + len(values)
        if new_count >= len(self._bounds) or used_bytes + len(data) > len(self._data):
            return False
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : new_count + 1] = used_bytes + offsets
        self.count = new_count
        return True
