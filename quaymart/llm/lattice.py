"""Subword lattices for a batch of words, with a vectorised forward Viterbi pass and a backward A* search."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from quaymart.llm.vocabulary import Vocabulary
from quaymart.llm.words import text_bytes


class Lattice:
    """All subword segmentations of a batch of distinct, non-empty `words`.

    The words are concatenated, with word `w` starting at `offsets[w]`. Its best path starts at `id_offsets[w]` in
    `best_ids` and has score `best_scores[w]`. `regrets[w]` is the score margin over its second-best path.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self.offsets = text_bytes(words)
        self._scores = vocabulary.scores
        self._edges, is_cut = _edges(data, self.offsets, vocabulary)
        self._cuts = np.flatnonzero(is_cut)
        last_lengths, margins = self._run_forward()

        is_boundary = is_cut.copy()
        positions = self._cuts[1:]
        while len(positions):
            positions = positions - last_lengths[positions]
            positions = positions[~is_cut[positions]]
            is_boundary[positions] = True
        ends = np.flatnonzero(is_boundary)[1:]
        self.best_ids = self._edges[ends, last_lengths[ends] - 1]
        self.id_offsets = np.searchsorted(ends, self.offsets, side="right")
        self.best_scores = np.add.reduceat(
            self._scores[self.best_ids], self.id_offsets[:-1]
        )
        self.regrets = np.minimum.reduceat(margins[ends], self.id_offsets[:-1])

    def _run_forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the best path score to each position from the previous cut point (a position no piece spans).

        Returns the length of each best path's last piece, and its margin over the best path ending in another piece.
        """
        n_positions, max_length = self._edges.shape
        self._arriving, self._leaving, margins = np.zeros((3, n_positions))
        last_lengths = np.zeros(n_positions, np.int64)
        pos, stops = self._cuts[:-1], self._cuts[1:]
        for step in count(1):
            if not len(pos):
                return last_lengths, margins
            pos, lengths, rows = (
                pos + 1,
                np.arange(1, min(step, max_length) + 1),
                np.arange(len(pos)),
            )
            path_scores = (
                self._leaving[pos[:, None] - lengths]
                + self._scores[self._edges[pos, : len(lengths)]]
            )
            best = path_scores.argmax(axis=1)
            scores = path_scores[rows, best]
            path_scores[rows, best] = -np.inf
            self._arriving[pos], last_lengths[pos] = scores, best + 1
            margins[pos] = (
                np.where(scores > -np.inf, scores, 0)
                - path_scores[rows, path_scores.argmax(axis=1)]
            )
            is_active = pos < stops
            pos, stops = pos[is_active], stops[is_active]
            self._leaving[pos] = scores[is_active]

    def search_backward(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield segmentations of a word sequence, best first, as (score gap to the best path, piece IDs per word).

        A hypothesis is a partial path from the end back to some position. That position's forward score is an exact
        A* heuristic for the remainder, so hypotheses complete in score order.
        """
        starts = self.offsets[word_indices].tolist()
        stops = self.offsets[np.add(word_indices, 1)].tolist()
        edge_cache: dict[int, list[tuple[float, int, int]]] = {}
        lifo_tiebreaker = count(0, -1)
        heap = [(0.0, next(lifo_tiebreaker), len(word_indices) - 1, stops[-1], None)]
        while heap:
            loss, _, word, position, suffix = heapq.heappop(heap)
            if position == starts[word]:
                if word == 0:
                    yield loss, _ids_per_word(suffix, len(word_indices))
                    continue
                word, position = word - 1, stops[word - 1]
            if position not in edge_cache:
                edge_cache[position] = self._incoming(position)
            for cost, start, piece_id in edge_cache[position]:
                heapq.heappush(
                    heap,
                    (
                        loss + cost,
                        next(lifo_tiebreaker),
                        word,
                        start,
                        (word, piece_id, suffix),
                    ),
                )

    def _incoming(self, position: int) -> list[tuple[float, int, int]]:
        """Return (score gap to the best path, start position, piece ID) for each piece ending at `position`."""
        best_score = self._arriving.item(position)
        forward_score = self._leaving.item
        piece_score = self._scores.item
        return [
            (
                best_score - (forward_score(position - length) + piece_score(piece_id)),
                position - length,
                piece_id,
            )
            for length, piece_id in enumerate(self._edges[position].tolist(), 1)
            if piece_id >= 0
        ]


def _edges(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece IDs by end position and length (-1 if none), and a mask of the positions that no piece spans."""
    max_ends = np.arange(len(data)) + 1
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - max_ends + 1
    matches = list(vocabulary.occurrences(data, remaining_bytes))
    edges = np.full((len(data) + 1, max(len(matches), 1)), -1, np.int32)
    is_unknown = np.ones(len(data), bool)
    for length, (starts, piece_ids) in enumerate(matches, 1):
        edges[starts + length, length - 1], max_ends[starts] = (
            piece_ids,
            starts + length,
        )
        is_unknown[
            starts[vocabulary.is_character[piece_ids], None] + np.arange(length)
        ] = False
    edges[1:, 0][is_unknown] = vocabulary.byte_ids[data[is_unknown]]
    return edges, np.concatenate([[0], np.maximum.accumulate(max_ends)]) == np.arange(
        len(data) + 1
    )


def _ids_per_word(path: tuple | None, n_words: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(n_words)]
    while path:
        word, piece_id, path = path
        ids[word].append(piece_id)
    return ids
