"""Vectorized splitting and hashing of words and lines, operating on UTF-8 bytes.

Words, lines and word windows are compared by 64-bit hashes. These depend only on the input bytes,
so they are deterministic across tasks and runs.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopcast.llm.blocks import (
    sizes_to_offsets,
    flatten_bytes,
    segment_ids,
    segment_positions,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a `TextBlock.flags` lookup table of the bytes that match a single-byte regex."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class Spans(NamedTuple):
    """Ordered byte ranges in a block. Text `i` has the spans `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and Karp-Rabin hash of each `width`-span window within a text."""
        num_windows = max(len(self.hashes) - width + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + num_windows]
        text_ids = segment_ids(self.bounds)
        window_starts = np.flatnonzero(text_ids[:num_windows] == text_ids[width - 1 :])
        return window_starts, hashes[window_starts]

    def covered(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the spans covered by any window beginning at `window_starts`."""
        mask = np.zeros(len(self.hashes), bool)
        for offset in range(width):
            mask[window_starts + offset] = True
        return mask

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the spans selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


class TextBlock:
    """A contiguous buffer of newline-terminated texts. Null text is treated as empty."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.bounds = flatten_bytes(terminated)
        self._padded = self.data.tobytes() + bytes(8)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that match a `byte_class` table."""
        return np.frombuffer(self._padded.translate(table), bool, len(self.data))

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a `byte_class` table."""
        return np.diff(np.searchsorted(np.flatnonzero(self.flags(table)), self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the contiguous runs of bytes selected by `mask`, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges.reshape(-1, 2).T.copy()
        lengths = ends - starts
        hashes = self._hash(starts, lengths)
        return Spans(starts, lengths, hashes, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Return the word spans, splitting on ASCII whitespace."""
        return self.runs(self.flags(NOT_SPACE))

    def text_hashes(self) -> np.ndarray:
        """Return one hash per text."""
        return self._hash(self.bounds[:-1], np.diff(self.bounds) - 1)

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_spans = np.flatnonzero(lengths > 8)
        chunk_offsets = sizes_to_offsets((lengths[long_spans] - 1) // 8)
        span = long_spans[segment_ids(chunk_offsets)]
        offset = 8 * (segment_positions(chunk_offsets) + 1)
        chunks = (
            uint64_view[starts[span] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks ^ mix64(offset)), chunk_offsets[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))
