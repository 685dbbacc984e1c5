import os
import zlib
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoopcast.llm import jobs, packing, token_counts
from hoopcast.llm.tokenizer import (
    ENCODING_BLOCK_BYTES,
    SplitStrategy,
    TokenizerFile,
    WordwiseEncoder,
)
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_parquet_table,
    add_conflicting_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a <|endoftext|> b<|endoftext|>",
    " ".join(random_words(1, 20_000)),
]
TEXT_FRAGMENTS = [
    *"    \n\t\x85  　\x1c'sé́1.,▁東🏀",
    "the",
    " Word",
    ".\n",
    "'ll",
    "<|endoftext|>",
    "<s>",
]


@cache
def tokenizer(name: str = TOKENIZER_FILES[0]) -> TokenizerFile:
    return TokenizerFile.read(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(name: str = TOKENIZER_FILES[0]):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name: str) -> WordwiseEncoder:
    return WordwiseEncoder(tokenizer(name))


def decode_token_ids(id_bytes: bytes) -> list[int]:
    return np.frombuffer(id_bytes, packing.TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_splitting_at_every_safe_boundary_preserves_tokens(name, texts):
    assert tokenizer(name).cutting is not SplitStrategy.NEVER
    token_ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    assert list(map(list, np.split(token_ids, offsets[1:-1]))) == list(
        map(library(name), texts)
    )
    assert (
        encoder(name).lengths(pa.array(texts, pa.string())).tolist()
        == np.diff(offsets).tolist()
    )


def test_multi_word_tokens_disable_splitting(tmp_path):
    model = tokenizers.Tokenizer.from_str(tokenizer().library.model.to_str())
    model.add_tokens(["free throw"])
    model.save(str(tmp_path / "phrases.json"))
    assert TokenizerFile.read(tmp_path / "phrases.json").cutting is SplitStrategy.NEVER
    with pytest.raises(ValueError, match="tokenizer file"):
        TokenizerFile.read(tmp_path / "ranks.txt")


def test_splits_only_long_texts_into_even_chunks():
    chunks, offsets = tokenizer().cut(
        pa.array(["a short one", TEXTS[-1], None]), piece_bytes=1000
    )
    chunks = chunks.to_pylist()
    assert offsets.tolist() == [0, 1, len(chunks) - 1, len(chunks)]
    assert "".join(chunks[1:]) == TEXTS[-1]
    assert all(990 < len(chunk) < 1010 for chunk in chunks[1:-2])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = [*enumerate(TEXTS), (None, "twice"), (None, "twice")]
    docs_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )
    actual = token_counts.count_tokens(docs_df, tokenizer(name), limit=2).collect()
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library(name)(text)))
        for doc_id, text in rows
    ]
    assert list(map(tuple, actual)) == [(*row, row[2] > 2) for row in expected_counts]


def test_counts_text_larger_than_encoding_block_in_chunks(spark):
    text = TEXTS[-1] * (ENCODING_BLOCK_BYTES // len(TEXTS[-1]) + 1)
    counts_df = token_counts.count_tokens(
        make_documents(spark, ["short", text]).coalesce(1), tokenizer()
    )
    assert [row.n_tokens for row in counts_df.collect()] == [1, len(library()(text))]


def test_packing_preserves_all_tokens_in_order_across_partitions(spark):
    rows = [(None, "no id", None, None)] * 2 + [
        (n, text, "en", "") for n, text in enumerate(TEXTS)
    ]
    docs_df = create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartitionByRange(
        5, "doc_id"
    )
    docs_df = add_conflicting_columns(docs_df.sortWithinPartitions("doc_id"))
    segments_df = packing.pack(docs_df, tokenizer(), end_id=7, length=300)
    sequences = sorted(
        packing.assemble_sequences(segments_df, pad_id=9, length=300).collect()
    )

    expected_ids = list(chain(*(library()(row[1]) + [7] for row in rows)))
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    padding = [9] * (-len(expected_ids) % 300)
    assert (
        decode_token_ids(b"".join(row.token_ids for row in sequences))
        == expected_ids + padding
    )
    tokens_by_doc = {row[0]: library()(row[1]) + [7] for row in rows}
    for sequence in sequences:
        for offset, doc_id, start, length in sequence.boundaries:
            assert (
                decode_token_ids(sequence.token_ids)[offset:][:length]
                == tokens_by_doc[doc_id][start:][:length]
            )


def test_document_can_end_at_sequence_boundary_and_power_of_two_length_is_not_padded(
    spark,
):
    docs_df = make_documents(spark, ["a a a a a a a", "a a a"]).coalesce(1)
    segments_df = packing.pack(docs_df, tokenizer(), end_id=1, length=8)
    assert sorted(
        segments_df.select("doc_id", "sequence_id", "offset", "length").collect()
    ) == [
        (0, 0, 0, 8),
        (1, 1, 0, 4),
    ]
    lengths_df = packing.assemble_sequences(segments_df, pad_id=0, length=8).select(
        F.length("token_ids") / 4
    )
    assert sorted(lengths_df.collect()) == [(4,), (8,)]


def test_empty_input_returns_no_counts_or_segments(spark):
    assert (
        token_counts.count_tokens(make_documents(spark, []), tokenizer()).collect()
        == []
    )
    assert (
        packing.pack(make_documents(spark, []), tokenizer(), end_id=1).collect() == []
    )


def test_jobs_count_and_pack_every_document(spark, sample_dir):
    docs_pdf = read_parquet_table(sample_dir, "documents")
    tokens_by_doc = {
        doc_id: library()(text) + [1]
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
    }
    counts = jobs.count_tokens(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens + 1 for row in counts} == {
        doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc
    }

    segments = (
        jobs.pack_documents(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        expected_ids = np.array(
            tokens_by_doc[segment.doc_id][segment.start :][: segment.length], "<u4"
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(tokens_by_doc[segment.doc_id]),
        )
        position += segment.length
    assert position == sum(map(len, tokens_by_doc.values()))
