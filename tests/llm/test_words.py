import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quaymart.llm.words import (
    CHUNK_BYTES,
    Words,
    chunk_texts,
    distinct_per_run,
    hash_windows,
)

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\xa0\0", max_size=90), max_size=6)


@given(TEXTS, st.integers(0, 2))
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts, offset):
    words = Words(pa.array(texts, pa.string())[offset:])
    expected = [(text or "").encode().split() for text in texts[offset:]]
    actual = [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for text in expected for word in text]
    assert words.counts.tolist() == [len(text) for text in expected]
    assert (
        len(set(zip(actual, words.hashes(), strict=True)))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * pos + "b" + "a" * (length - pos - 1)
        for length in range(1, 80)
        for pos in range(length)
    ]
    assert len(set(Words(pa.array([" ".join(variants)])).hashes())) == len(variants)


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 9))
@settings(deadline=None)
def test_window_hashes_match_only_for_equal_ngrams(words, length):
    hashes = hash_windows(Words(pa.array([" ".join(words)])).hashes(), length)
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_deduplicates_only_within_each_run():
    values, counts = distinct_per_run(
        np.array([2, 1, 2, 2, 2, 3]), np.array([3, 0, 2, 1])
    )
    assert (values.tolist(), counts.tolist()) == ([1, 2, 2, 3], [2, 0, 1, 1])


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["a", None, "b" * 2 * CHUNK_BYTES, "c", "d"])
    assert chunk_texts(texts) == [slice(0, 3), slice(3, 5)]
