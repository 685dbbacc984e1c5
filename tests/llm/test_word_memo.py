import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm.word_memo import MAX_WORD_BYTES, WordCache

WORDS = st.text("ab \n\0é", max_size=3) | st.sampled_from(["x" * 60, "x" * 500])


def value_of(word: str) -> bytes:
    return b"<" + word.encode() * 3


def look_up(cache: WordCache, words: list[str]) -> tuple[list[bytes], list[str]]:
    """Return the value for each word and the list of words that missed the cache."""
    cache_misses = []

    def compute(uncached_words: pa.Array) -> pa.Array:
        cache_misses.extend(uncached_words.to_pylist())
        return pa.array(map(value_of, uncached_words.to_pylist()), pa.large_binary())

    return (
        cache.values(pa.array(words, pa.large_string()), compute).to_pylist(),
        cache_misses,
    )


@given(st.integers(1, 20), st.lists(st.lists(WORDS)))
@settings(deadline=None, max_examples=200)
def test_returns_correct_values_despite_collisions_and_eviction(capacity, batches):
    cache = WordCache(capacity)
    for words in batches:
        assert look_up(cache, words)[0] == list(map(value_of, words))


def test_computes_only_uncached_and_oversized_words():
    cache = WordCache(1000)
    oversized_word = "x" * (MAX_WORD_BYTES + 1)
    assert look_up(cache, ["", "one", oversized_word])[1] == ["", "one", oversized_word]
    assert look_up(cache, ["two", oversized_word, "one", ""])[1] == [
        "two",
        oversized_word,
    ]


def test_full_cache_evicts_older_words():
    cache = WordCache(2)
    for word in ["one", "two", "three", "four"]:
        look_up(cache, [word])
    assert look_up(cache, ["one", "four"])[1] == ["one"]
