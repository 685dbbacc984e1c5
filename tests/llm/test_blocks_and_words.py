import numpy as np
import pyarrow as pa
from hypothesis import given

from hoopcast.llm.blocks import aggregate_array, split_by_bytes
from hoopcast.llm.words import TextBlock
from tests.llm.texts import WORD_PATTERN, text_lists


def test_split_by_bytes_respects_limits_and_isolates_oversized_text():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, None, "", "", "d"])
    blocks = list(split_by_bytes(texts, max_bytes=8, max_rows=3))
    assert blocks == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


@given(text_lists)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = TextBlock(pa.array(["unused", *texts], pa.string())[1:]).words()
    expected = [WORD_PATTERN.findall(text or "") for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_word_hash_depends_on_chunk_order_and_trailing_null_bytes():
    chunk_a, chunk_b = "11111111", "22222222"
    texts = pa.array(
        [
            f"{chunk_a * 2}{chunk_b} {chunk_a}{chunk_b}{chunk_a} {chunk_b}{chunk_a * 2} a a\x00"
        ]
    )
    assert len(set(TextBlock(texts).words().hashes)) == 5


def test_aggregate_array_merges_all_partitions(spark):
    def update_counts(batches, counts):
        for batch in batches:
            np.add.at(counts.ravel(), batch["id"].to_numpy() * 7 % counts.size, 1)

    merged = aggregate_array(
        spark.range(30_000, numPartitions=5), update_counts, (100, 90)
    )
    assert merged.ravel().tolist() == np.bincount(np.arange(30_000) * 7 % 9000).tolist()
