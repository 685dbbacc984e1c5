"""Blended-spectrum presence kernel: the number of character n-grams that two texts share.

Each distinct n-gram up to a maximum length counts once, regardless of frequency. Texts are first
lowercased, and each run of non-letters is collapsed to one space. The count is normalized by the
geometric mean of the two texts' n-gram counts, so the kernel of a text with itself is 1.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoopcast.llm.blocks import sizes_to_offsets, run_start_mask, segment_ids
from hoopcast.llm.words import GOLDEN_GAMMA

# An n-gram's sort key packs its text's index within the block (high bits) and its hash (low bits).
HASH_BITS = 58
TEXTS_PER_BLOCK = 1 << (64 - HASH_BITS)
SPACE = ord(" ")


class NgramSpectra(NamedTuple):
    """Distinct n-grams per text in a block: `grams[i]` occurs in the text at index `text[i]`."""

    text: np.ndarray
    grams: np.ndarray
    sizes: np.ndarray


def compute_spectra(texts: pa.Array, max_ngram_length: int) -> NgramSpectra:
    """Extract distinct n-grams from up to `TEXTS_PER_BLOCK` texts. Letterless texts have none."""
    characters, offsets = _normalize_code_points(texts)
    text_id_bits = segment_ids(offsets).astype(np.uint64) << HASH_BITS
    is_valid_start = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    hashes = np.zeros(len(characters), np.uint64)
    keys_by_length = []
    for length in range(1, min(max_ngram_length, len(characters)) + 1):
        num_windows = len(characters) - length + 1
        hashes = hashes[:num_windows]
        hashes += characters[length - 1 :]
        hashes *= GOLDEN_GAMMA
        keys = (hashes >> (64 - HASH_BITS) | text_id_bits[:num_windows])[
            is_valid_start[:num_windows]
        ]
        keys.sort()
        keys_by_length.append(keys[run_start_mask(keys)])
        is_valid_start[np.maximum(offsets[1:] - length, 0)] = False
    keys = np.concatenate(keys_by_length)
    text_ids = (keys >> HASH_BITS).astype(np.intp)
    return NgramSpectra(
        text_ids,
        keys & (1 << HASH_BITS) - 1,
        np.bincount(text_ids, minlength=len(texts)),
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of all texts, each padded with spaces, and the offsets."""
    padded_texts = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    translation_table = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(translation_table).tolist():
        translation_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else SPACE
        )
    characters = translation_table[code_points]

    offsets = sizes_to_offsets(np.array([len(text) for text in padded_texts]))
    is_letter = characters != SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return characters[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


@dataclass(frozen=True)
class Landmarks:
    """Reference texts for the kernel, as a packed bit matrix: a row per n-gram, a bit per text."""

    grams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray
    longest_gram: int

    @classmethod
    def of(cls, texts: pa.Array, max_ngram_length: int) -> "Landmarks":
        ngrams_by_text = [
            compute_spectra(texts[i : i + 1], max_ngram_length).grams
            for i in range(len(texts))
        ]
        vocabulary = np.unique(np.concatenate(ngrams_by_text))
        bits = np.zeros((len(vocabulary), -(-len(ngrams_by_text) // 8)), np.uint8)
        for text_id, ngrams in enumerate(ngrams_by_text):
            bits[np.searchsorted(vocabulary, ngrams), text_id // 8] |= (
                0x80 >> text_id % 8
            )
        return cls(
            vocabulary,
            bits,
            np.sqrt([max(len(ngrams), 1) for ngrams in ngrams_by_text]),
            max_ngram_length,
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between a block of texts and the landmarks."""
        presence, ngram_indices, ngram_counts = self.presence(texts)
        shared_counts = presence @ self._unpacked(ngram_indices)
        return (
            shared_counts / np.sqrt(np.maximum(ngram_counts, 1))[:, None] / self.norms
        )

    def gram_weights(
        self, landmark_weights: np.ndarray, batch_size: int = 10_000
    ) -> np.ndarray:
        """Convert per-landmark (dual) weights into equivalent per-n-gram (primal) weights."""
        scaled_weights = landmark_weights / self.norms[:, None]
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(self.grams), batch_size)
        )
        return np.vstack([self._unpacked(batch) @ scaled_weights for batch in batches])

    def presence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build a binary text-by-n-gram matrix over the landmark n-grams found in any of the texts.

        Also returns those n-grams' indices in `grams` and each text's total distinct n-gram count.
        """
        text_ids, ngrams, ngram_counts = compute_spectra(texts, self.longest_gram)
        ngram_indices = np.minimum(
            np.searchsorted(self.grams, ngrams), len(self.grams) - 1
        )
        in_vocabulary = self.grams[ngram_indices] == ngrams
        text_ids = text_ids[in_vocabulary]
        ngram_indices = ngram_indices[in_vocabulary]
        is_present = np.zeros(len(self.grams), bool)
        is_present[ngram_indices] = True
        presence = np.zeros((len(texts), np.count_nonzero(is_present)), np.float32)
        presence[text_ids, (np.cumsum(is_present) - 1)[ngram_indices]] = 1
        return presence, np.flatnonzero(is_present), ngram_counts

    def _unpacked(self, ngram_indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self.bits[ngram_indices], axis=1, count=len(self.norms)
        ).astype(np.float32)
