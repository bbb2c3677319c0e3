"""The pieces and scores of a SentencePiece model, indexed for vectorized matching."""

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# Log-probability penalty, relative to the rarest piece, for each fallback byte of an unknown character.
_FALLBACK_PENALTY = 10.0


class Vocabulary:
    """Pieces and their log probabilities by ID, plus the IDs of the 256 byte-fallback pieces.

    Pieces store literal spaces. Any occurrence of the model's space marker in the input therefore uses byte fallback
    and round-trips through decoding unchanged.
    """

    def __init__(self, pieces: Mapping[int, tuple[str, float]], byte_ids: list[int]):
        if len(set(byte_ids)) != 256:
            raise ValueError("the model needs a fallback piece for every byte")
        if any(" " in piece.lstrip(" ") for piece, _ in pieces.values()):
            raise ValueError(
                "the model has pieces that run from one word into the next"
            )
        vocab_size = max(*pieces, *byte_ids) + 1
        texts = [b""] * vocab_size
        self.byte_ids = np.array(byte_ids, np.int32)
        # The extra entry gives the sentinel ID -1 (a missing edge) a score of -inf, so no path uses it.
        self.scores = np.full(vocab_size + 1, -np.inf)
        self.scores[byte_ids] = (
            min(score for _, score in pieces.values()) - _FALLBACK_PENALTY
        )
        self.is_character = np.zeros(vocab_size, bool)
        for byte, piece_id in enumerate(byte_ids):
            texts[piece_id] = bytes([byte])

        # Build a trie with edges keyed by `node * 256 + byte`. The edge at index i leads to node i + 1.
        edges, node_to_piece = {}, {}
        for piece_id, (piece, score) in pieces.items():
            texts[piece_id], self.scores[piece_id], self.is_character[piece_id] = (
                piece.encode(),
                score,
                len(piece) == 1,
            )
            node = 0
            for byte in texts[piece_id]:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            node_to_piece[node] = piece_id
        self.texts = pa.array(texts, pa.large_binary())
        self._edges = pa.array(list(edges), pa.int64())
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

        Unigram scores are already log probabilities. BPE models only have merge ranks, which are converted to
        probabilities using Zipf's law, so the best-scoring segmentation may differ from the one BPE merges produce.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            # Round to float32, as in unigram models, so that scores sum exactly and equivalent paths tie exactly.
            scores = np.log(weights / weights.sum()).astype(np.float32)
        texts = (
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ") for piece_id in ids
        )
        pieces = {
            piece_id: (text, score)
            for piece_id, text, score in zip(ids, texts, scores.tolist(), strict=True)
        }
        return cls(
            pieces, [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets and IDs of the pieces in `data` for each byte length from 1 up to `max_lengths[start]`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = (
                pc.index_in(nodes * 256 + data[starts + length], self._edges)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            piece_ids = self._piece_at[nodes]
            length = length + 1
            yield starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            can_extend = (nodes > 0) & (max_lengths[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend].astype(np.int64)
