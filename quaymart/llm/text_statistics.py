"""Document-level text quality features for any language with whitespace-delimited words."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quaymart.llm.words import (
    Words,
    chunk_texts,
    distinct_per_run,
    concat_ranges,
    hash_windows,
)

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_breaks": b"\n",
    "sentence_marks": _SENTENCE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(
        None, (_SENTENCE_PUNCTUATION + "!?").encode()
    ),
}
WORD_RATIOS = (
    "short_words",
    "long_words",
    "wordless_marks",
    "echoed_words",
    "repeated_words",
    "repeated_triples",
)
STATISTICS = (
    *BYTE_CLASSES,
    *WORD_RATIOS,
    "byte_entropy",
    "log_words",
    "log_word_length",
)


def text_statistics(text: Column) -> Column:
    """Compute the `STATISTICS` of a text as a float array. Null is treated as an empty string."""

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [_compute_statistics(Words(texts[chunk])) for chunk in chunk_texts(texts)],
            dtype=np.float32,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), values.ravel()
        )

    return arrow_udf(compute_batch_statistics, "array<float>")(text)


def _compute_statistics(words: Words) -> np.ndarray:
    sizes = np.maximum(np.diff(words.offsets), 1)
    byte_counts = [
        np.bincount(words.data[start:stop], minlength=256)
        for start, stop in pairwise(words.offsets.tolist())
    ]
    byte_freqs = np.reshape(byte_counts, (-1, 256)) / sizes[:, None]

    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_indices = np.repeat(np.arange(len(sizes)), words.counts)
    trigram_counts = np.maximum(words.counts - 2, 0)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    starts_with_punctuation = np.isin(
        words.data[words.starts], list(string.punctuation.encode()), kind="table"
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(sizes))

    word_counts = (
        sum_per_text(lengths <= 3),
        sum_per_text(lengths > 24),
        sum_per_text(starts_with_punctuation),
        sum_per_text(repeats_previous),
        words.counts - distinct_per_run(hashes, words.counts)[1],
        trigram_counts
        - distinct_per_run(
            hash_windows(hashes, 3)[concat_ranges(words.first[:-1], trigram_counts)],
            trigram_counts,
        )[1],
    )
    return np.column_stack(
        [
            *(
                byte_freqs[:, list(class_bytes)].sum(axis=1)
                for class_bytes in BYTE_CLASSES.values()
            ),
            *(counts / np.maximum(words.counts, 1) for counts in word_counts),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            np.log1p(words.counts),
            np.log1p(sum_per_text(lengths) / np.maximum(words.counts, 1)),
        ]
    )
