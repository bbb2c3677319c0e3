"""Shingle sets and their partition-based signatures for exact set similarity joins.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (VLDB 2015).
"""

from fractions import Fraction
from math import ceil, floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaymart.llm.words import (
    Words,
    distinct_per_run,
    counts_to_offsets,
    concat_ranges,
    mix64,
    hash_windows,
)

# Over-provision each band's segments relative to what its largest sets need, so every set can choose which to probe.
_SEGMENT_SLACK_FACTOR = 1.25
_MAX_SET_SIZE = 1 << 31


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes, concatenated, and the count per text. See `extract_shingles`."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    is_short = (words.counts > 0) & (words.counts < shingle_words)
    window_counts = np.maximum(words.counts - shingle_words + 1, 0)
    tokens = hash_windows(hashes, shingle_words)[
        concat_ranges(words.first[:-1], window_counts)
    ]
    short_sequences = [
        hashes[words.first[row] : words.first[row + 1]]
        for row in np.flatnonzero(is_short)
    ]
    short_tokens = np.array(
        [hash_windows(sequence, len(sequence))[0] for sequence in short_sequences],
        np.uint64,
    )
    return distinct_per_run(
        np.insert(
            tokens, counts_to_offsets(window_counts)[:-1][is_short], short_tokens
        ),
        window_counts + is_short,
    )


def extract_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased word n-grams. Text under `shingle_words` words has one shingle; blank text has none."""
    words = text.lower().split()
    return set(
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        )
    )


class Signatures(NamedTuple):
    """Parallel arrays of signature values, set row indices, segment indices, and own-band flags (`at_home`)."""

    values: np.ndarray
    rows: np.ndarray
    segments: np.ndarray
    at_home: np.ndarray


class SegmentScheme:
    """Set-size bands for a Jaccard threshold, each of which hash-partitions the token universe into segments.

    Candidate pairs are generated in the band of the larger set. Each set therefore gets signatures in its own band,
    and also in the next band if that band can contain a match.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        growth = max(1 / self.threshold**2, Fraction(5, 4))
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                min(floor((upper_bounds[-1] + 1) * growth), _MAX_SET_SIZE)
            )
        self._tops = np.array(upper_bounds)
        self._segments = np.array(
            [
                0,
                *(
                    ceil(_SEGMENT_SLACK_FACTOR * self.max_difference(bound)) + 1
                    for bound in upper_bounds[1:]
                ),
            ]
        )

    def max_difference(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference between a set of this size and a similar set that is no larger."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return 2 * size * (denominator - numerator) // (denominator + numerator)

    def is_similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check whether set pairs meet the Jaccard threshold, given their overlap and the sum of their sizes."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            size_sum - overlap
        )

    def min_equal_segments(self, sizes: np.ndarray) -> list[np.ndarray]:
        """Return the minimum number of segments a set shares with any match, in its own band and in the next."""
        max_sizes = self._largest_partner(sizes)
        return [
            self._segments[b]
            - self.max_difference(np.minimum(max_sizes, self._tops[b]))
            for b in self._bands(sizes)
        ]

    def spare_steps(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many probe steps (two per segment) a set can skip without missing a match."""
        own_bands, _ = self._bands(sizes)
        return 2 * self._segments[own_bands] - self.max_difference(sizes) - 1

    def signature_counts(self, sizes: np.ndarray) -> np.ndarray:
        own_bands, upper_bands = self._bands(sizes)
        return self._segments[own_bands] + np.where(
            upper_bands > own_bands, self._segments[upper_bands], 0
        )

    def sign(
        self, tokens: np.ndarray, sizes: np.ndarray, *, deletions: bool = False
    ) -> Signatures:
        """Compute a signature for each segment of each set or, with `deletions`, for each 1-deletion variant."""
        own_bands, upper_bands = self._bands(sizes)
        cross_band_rows = np.flatnonzero(upper_bands > own_bands)
        rows = np.concatenate([np.arange(len(sizes)), cross_band_rows])
        bands = np.concatenate([own_bands, upper_bands[cross_band_rows]])
        segment_counts = self._segments[bands]
        token_counts = sizes[rows]
        tokens = tokens[concat_ranges(counts_to_offsets(sizes)[rows], token_counts)]
        token_segments = (tokens >> 34).astype(np.int64) * np.repeat(
            segment_counts, token_counts
        ) >> 30
        slots = (
            np.repeat(counts_to_offsets(segment_counts)[:-1], token_counts)
            + token_segments
        )

        entry_indices = np.repeat(np.arange(len(rows)), segment_counts)
        segments = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        # A signature is a sum of token hashes, so deleting a token is a subtraction.
        values = mix64((bands[entry_indices] << 40 | segments).astype(np.uint64))
        token_hashes = mix64(tokens)
        np.add.at(values, slots, token_hashes)
        if deletions:
            values = values[slots] - token_hashes
            entry_indices = entry_indices[slots]
            segments = token_segments
        return Signatures(
            values, rows[entry_indices], segments, entry_indices < len(sizes)
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            sizes * self.threshold.denominator // self.threshold.numerator,
            _MAX_SET_SIZE,
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self._tops, sizes), np.searchsorted(
            self._tops, self._largest_partner(sizes)
        )
