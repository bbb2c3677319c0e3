"""Vectorized word tokenization using offsets into Arrow buffers. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_replace

# Process texts in chunks of about this many bytes to bound task memory regardless of Spark's batch size.
CHUNK_BYTES = 4 << 20
# Words up to this length use vectorized hashing, eight bytes at a time. The rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers and the increment of the SplitMix64 generator.
_MIX_1, _MIX_2, _GOLDEN = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    # The pattern skips single spaces, which account for nearly all whitespace runs.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def word_count(text: Column) -> Column:
    """Return the number of words in a text as a bigint, or 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([Words(texts[chunk]).counts for chunk in chunk_texts(texts)])
        )

    return arrow_udf(count_words, "bigint")(text)


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Split a batch of texts into chunks of about `CHUNK_BYTES`. Individual texts are never split."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy())


def chunk_by_size(sizes: np.ndarray) -> list[slice]:
    """Group consecutive rows with the given byte sizes into chunks of about `CHUNK_BYTES`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
        )
    ]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, including the end offset. Null is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + counts[i])`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


class Words:
    """Word boundaries for a chunk of texts, indexed consecutively across all texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` is `data[offsets[t]:offsets[t + 1]]`, and has `counts[t]` words
    starting at word index `first[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _GOLDEN
        pending = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window of `window_size` consecutive hashes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:])
        current_size += step
    return hashes


def distinct_per_run(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run of `counts[i]` values. Return the values and the new counts."""
    offsets = counts_to_offsets(counts)
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return values[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))
