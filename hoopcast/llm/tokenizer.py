"""Run public tokenizers in Spark tasks, and split texts without changing their tokenization.

A safe boundary precedes an isolated space: one that is not next to other whitespace or at either
end of the text. Tokenizers that split on spaces encode the two sides independently. Some also do so
around an isolated newline, and between a letter and a comma or period. Each tokenizer is probed
for this behavior on load; if every check fails, its texts are not split.
"""

import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from hoopcast.llm.blocks import (
    to_binary_array,
    flatten_bytes,
    run_start_mask,
    split_by_bytes,
    segment_sums,
)
from hoopcast.llm.word_memo import WordCache, merge_by_mask

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger blocks have a higher share of duplicate words, which need no separate cache lookup.
ENCODING_BLOCK_BYTES = 1 << 21
BATCH_BYTES = 1 << 17
JOINED_BYTES = 1 << 12
SPACE, LINE_BREAK, COMMA, FULL_STOP = b" \n,."

PROBE_TEXT = (
    " It's 12 345 words, (in all)!\n\n Two  spaces,\ttabs.\nA\n'll x.'s y..., \xa0 and é ß 東 京 . "
    "'ll end "
)
# Vocabulary representations of a space and a newline, and patterns for tokens that span a boundary.
SPACES, LINE_BREAKS = " Ġ▁", "\nĊ"
CROSSES_SPACE_PATTERN = re.compile(f"[!-~][{SPACES}]")
CROSSES_PUNCTUATION_PATTERN = re.compile(
    f"[a-z][,.]|[!-~][{LINE_BREAKS}]|[{LINE_BREAKS}][!-~]"
)


class SplitStrategy(Enum):
    """Where texts can safely be split for a tokenizer, from most granular to no splitting."""

    PUNCTUATION = "before spaces, around line breaks, and before commas and full stops"
    KEEP_SPACE = "before spaces"
    DROP_SPACE = "at spaces, which the tokenizer puts before every piece by itself"
    NEVER = "nowhere"


@dataclass(frozen=True)
class TokenizerFile:
    """A loaded Hugging Face `.json` or SentencePiece `.model` tokenizer and its split strategy."""

    library: "_Tokenizers | _SentencePiece"
    cutting: SplitStrategy

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> "TokenizerFile":
        """Load a local tokenizer file, defaulting to the byte-level BPE in `$TOKENIZER_DIR`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if path.suffix not in BACKENDS_BY_SUFFIX:
            raise ValueError(
                f"{path.name} is not a {' or '.join(BACKENDS_BY_SUFFIX)} tokenizer file"
            )
        backend = BACKENDS_BY_SUFFIX[path.suffix].read(str(path))
        vocabulary = backend.vocabulary()
        if any(map(CROSSES_SPACE_PATTERN.search, vocabulary)):
            return cls(backend, SplitStrategy.NEVER)
        preferred = (
            []
            if any(map(CROSSES_PUNCTUATION_PATTERN.search, vocabulary))
            else [SplitStrategy.PUNCTUATION]
        )

        probe = PROBE_TEXT + "".join(
            f"a {special} b{special} " for special in backend.specials()
        )
        for strategy in (
            *preferred,
            SplitStrategy.KEEP_SPACE,
            SplitStrategy.DROP_SPACE,
        ):
            pieces, _ = cls(backend, strategy).cut(pa.array([probe]))
            if [list(chain(*backend.ids(pieces.to_pylist())))] == backend.ids([probe]):
                return cls(backend, strategy)
        return cls(backend, SplitStrategy.NEVER)

    def encoder_in_tasks(self, spark: SparkSession) -> Callable[[], "WordwiseEncoder"]:
        """Broadcast the tokenizer and return a function that tasks call to get an encoder.

        Executors need no copy of the file. Workers reuse a broadcast value across a job's tasks,
        so storing the encoder in it loads the tokenizer once and shares its word cache.
        """
        backend_cls = type(self.library)
        strategy = self.cutting
        broadcast = spark.sparkContext.broadcast({"model": self.library.model})

        def get_encoder() -> WordwiseEncoder:
            state = broadcast.value
            if "encoder" not in state:
                state["encoder"] = WordwiseEncoder(
                    TokenizerFile(backend_cls(state["model"]), strategy)
                )
            return state["encoder"]

        return get_encoder

    def cut(self, texts: pa.Array, piece_bytes: int = 1) -> tuple[pa.Array, np.ndarray]:
        """Split texts at the first safe boundary after every `piece_bytes` bytes.

        Return the pieces and each text's offsets into them. Null text is treated as empty.
        """
        data, offsets = flatten_bytes(texts.fill_null(""))
        splits = _find_safe_boundaries(data, offsets, self.cutting)
        if piece_bytes > 1:
            text_starts = offsets[np.searchsorted(offsets, splits, "right") - 1]
            chunk_starts = splits - (splits - text_starts) % piece_bytes
            splits = splits[(chunk_starts > text_starts) & run_start_mask(chunk_starts)]

        splits_before = np.searchsorted(splits, offsets)
        pieces = to_binary_array(data, np.insert(splits, splits_before, offsets)).view(
            pa.large_string()
        )
        piece_offsets = splits_before + np.arange(len(offsets))
        if self.cutting is SplitStrategy.DROP_SPACE:
            is_first_piece = np.zeros(len(pieces), bool)
            is_first_piece[piece_offsets[:-1]] = True
            pieces = pc.if_else(
                is_first_piece, pieces, pc.utf8_replace_slice(pieces, 0, 1, "")
            )
        return pieces, piece_offsets


def _find_safe_boundaries(
    data: np.ndarray, offsets: np.ndarray, strategy: SplitStrategy
) -> np.ndarray:
    if strategy is SplitStrategy.NEVER:
        return offsets[:0]
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    previous = padded[2:-1]
    non_empty = np.diff(offsets) > 0
    isolated = (previous > SPACE) & (np.roll(data, -1) > SPACE)
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    isolated &= (padded[1:-2] != 0xC2) & ((padded[:-3] < 0xE1) | (padded[:-3] > 0xE3))
    isolated[offsets[:-1][non_empty]] = isolated[offsets[1:][non_empty] - 1] = False

    safe = isolated & (data == SPACE)
    if strategy is SplitStrategy.PUNCTUATION:
        newlines = isolated & (data == LINE_BREAK) & (np.roll(data, -1) < 0x80)
        after_letter = (previous >= ord("a")) & (previous <= ord("z"))
        safe |= (
            newlines
            | np.roll(newlines, 1)
            | after_letter & ((data == COMMA) | (data == FULL_STOP))
        )
        safe[offsets[:-1][non_empty]] = False
    return np.flatnonzero(safe)


def split_balanced_batches(
    pieces: pa.Array, batch_bytes: int = BATCH_BYTES
) -> list[list[str]]:
    """Group pieces into batches of roughly equal byte size to bound tokenizer memory."""
    strings = pieces.to_numpy(zero_copy_only=False).tolist()
    return [strings[rows] for rows in split_by_bytes(pieces, batch_bytes)]


class WordwiseEncoder:
    """Encodes texts by splitting at every safe boundary and caching each word's token IDs."""

    def __init__(self, tokenizer: TokenizerFile):
        self.tokenizer = tokenizer
        self._library = tokenizer.library
        self._memo = WordCache()
        vocabulary = self._library.vocabulary()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [vocabulary[token] for token in vocabulary if token[0] in SPACES]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        ids, word_indices, word_offsets = self._words(texts)
        data, offsets = flatten_bytes(ids.take(word_indices))
        return data.view(np.uint32), offsets[word_offsets] // 4

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without materializing its token IDs."""
        ids, word_indices, word_offsets = self._words(texts)
        return (
            segment_sums(
                pc.binary_length(ids).take(word_indices).to_numpy(), word_offsets
            )
            // 4
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token IDs per distinct word, each word's dictionary index, and text offsets."""
        pieces, offsets = self.tokenizer.cut(texts)
        dict_array = pieces.dictionary_encode()
        return (
            self._memo.values(dict_array.dictionary, self._encode_new),
            dict_array.indices,
            offsets,
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words, r"\A \p{L}+\z").to_numpy(
            zero_copy_only=False
        )
        alpha_ids = map(
            self._encode_joined,
            split_balanced_batches(words.filter(is_alpha), JOINED_BYTES),
        )
        other_ids = map(
            self._encode_each, split_balanced_batches(words.filter(~is_alpha))
        )
        return merge_by_mask(is_alpha, [*alpha_ids, *other_ids])

    def _encode_each(self, words: list[str]) -> pa.Array:
        packed = [array("I", ids).tobytes() for ids in self._library.ids(words)]
        return pa.array(packed, pa.large_binary())

    def _encode_joined(self, words: list[str]) -> pa.Array:
        """Encode alphabetic words as one concatenated string, which is twice as fast.

        Fall back to encoding each word separately if the token IDs can't be split back into words.
        """
        if self.tokenizer.cutting in (
            SplitStrategy.PUNCTUATION,
            SplitStrategy.KEEP_SPACE,
        ):
            ids = np.array(self._library.ids(["".join(words)])[0], np.uint32)
            starts = np.flatnonzero(self._opens_word[ids])
            if len(starts) == len(words):
                return to_binary_array(ids, ids.itemsize * np.append(starts, len(ids)))
        return self._encode_each(words)


class _Tokenizers:
    def __init__(self, model: tokenizers.Tokenizer):
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = model

    @classmethod
    def read(cls, path: str) -> "_Tokenizers":
        model = tokenizers.Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        return cls(model)

    def vocabulary(self) -> dict[str, int]:
        return self.model.get_vocab()

    def specials(self) -> list[str]:
        return [
            token.content for token in self.model.get_added_tokens_decoder().values()
        ]

    def ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self.model.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _SentencePiece:
    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model = model

    @classmethod
    def read(cls, path: str) -> "_SentencePiece":
        return cls(sentencepiece.SentencePieceProcessor(model_file=path))

    def vocabulary(self) -> dict[str, int]:
        return {
            self.model.id_to_piece(token_id): token_id
            for token_id in range(len(self.model))
        }

    def specials(self) -> list[str]:
        return []

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


BACKENDS_BY_SUFFIX = {".json": _Tokenizers, ".model": _SentencePiece}
