"""Column expressions for SentencePiece encoding, with n-best segmentation of each full text, and decoding."""

from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, get, reduce, reverse, size
from pyspark.sql.pandas.types import from_arrow_type

from quaymart.llm.lattice import Lattice
from quaymart.llm.vocabulary import Vocabulary
from quaymart.llm.words import (
    chunk_texts,
    chunk_by_size,
    counts_to_offsets,
    concat_ranges,
    text_bytes,
)

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)
_SPACE = ord(" ")


class PieceCodec:
    """Lossless codec between text and piece ids. Encoding prepends a space and applies no normalisation."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        # Safe to broadcast: the vocabulary is a few megabytes, fixed by the model regardless of corpus size.
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, text: Column, n_best: int = 4) -> Column:
        """Encode text as a struct with the best segmentation's `ids` and `score`, and the next best `alternatives`.

        An alternative differs from the best in only a few words, so it is stored as a `score` and a list of `edits`,
        each replacing the ids in `[start, stop)`; `get_segmentation` applies them. There are fewer than `n_best - 1`
        alternatives only if no more segmentations exist. `round_trip` is true if decoding the ids reproduces the
        text, which fails only for invalid UTF-8. Null text returns null, and empty text has no ids.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    encode_texts(texts[chunk], vocabulary.value, n_best)
                    for chunk in chunk_texts(texts)
                ]
            )

        return arrow_udf(encode, from_arrow_type(_ENCODING_TYPE))(text)

    def decode(self, ids: Column) -> Column:
        """Decode piece ids to text.

        A null array returns null. Control, unknown and null ids are skipped, and invalid UTF-8 bytes become U+FFFD.
        """
        vocabulary = self._vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            lengths = (
                pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
            )
            return pa.concat_arrays(
                [
                    _decode(id_lists[chunk], vocabulary.value)
                    for chunk in chunk_by_size(4 * lengths)
                ]
            )

        return arrow_udf(decode, "string")(ids)


def get_segmentation(encoding: Column, rank: int) -> Column:
    """Return the full id sequence of the segmentation at `rank` (0 is the best), or null if there is none."""
    if rank == 0:
        return encoding["ids"]

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit["stop"] + 1, size(ids)),
        )

    return reduce(
        reverse(get(encoding["alternatives"], rank - 1)["edits"]),
        encoding["ids"],
        apply_edit,
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts, including leading spaces, and each text's word offset."""
    data, offsets = text_bytes(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], _SPACE)
    offsets = offsets + counts_to_offsets(has_text)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, n_best: int
) -> pa.StructArray:
    """Encode a chunk of texts into the structs described in `PieceCodec.encode`.

    Pieces never cross word boundaries, so a text's lattice is a chain of word lattices, one per distinct word.
    """
    words, word_offsets = _split_words(texts)
    lattice = Lattice(words.dictionary, vocabulary)
    word_ids = words.indices.to_numpy()
    lengths = np.diff(lattice.id_offsets)[word_ids]
    id_offsets = counts_to_offsets(lengths)
    ids = pa.ListArray.from_arrays(
        id_offsets[word_offsets],
        lattice.best_ids[concat_ranges(lattice.id_offsets[word_ids], lengths)],
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    scores = np.bincount(
        text_indices, lattice.best_scores[word_ids], len(texts)
    ).astype(np.float64)
    alternatives = [
        _find_alternative_paths(
            lattice,
            word_ids[start:stop],
            id_offsets[start : stop + 1],
            score,
            n_best - 1,
        )
        for (start, stop), score in zip(
            pairwise(word_offsets.tolist()), scores.tolist(), strict=True
        )
    ]
    columns = [
        ids,
        pa.array(scores),
        pa.array(alternatives, _ALTERNATIVES_TYPE),
        pc.equal(_decode(ids, vocabulary), texts),
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(_ENCODING_TYPE), mask=texts.is_null()
    )


def _find_alternative_paths(
    lattice: Lattice,
    word_ids: np.ndarray,
    id_offsets: np.ndarray,
    best_score: float,
    n_paths: int,
) -> list:
    """Return up to `n_paths` next best paths for one text, where the piece ids of word `i` start at `id_offsets[i]`.

    Only the `n_paths` words with the lowest regret are searched. Resegmenting each of them individually already
    yields that many paths, none of which scores worse than a path that resegments any other word.
    """
    regrets = lattice.regrets[word_ids]
    selected = []
    while (
        len(selected) < min(n_paths, len(word_ids))
        and regrets[min_index := int(regrets.argmin())] < np.inf
    ):
        selected.append(min_index)
        regrets[min_index] = np.inf
    if not selected:
        return []
    selected.sort()
    spans = [
        (
            id_offsets.item(i) - id_offsets.item(0),
            id_offsets.item(i + 1) - id_offsets.item(0),
        )
        for i in selected
    ]
    best_path = [
        lattice.best_ids[slice(*lattice.id_offsets[word_id : word_id + 2])].tolist()
        for word_id in word_ids[selected]
    ]
    paths = (
        (
            best_score - loss,
            [
                (*span, ids)
                for span, ids, best_ids in zip(spans, path, best_path, strict=True)
                if ids != best_ids
            ],
        )
        for loss, path in lattice.search_backward(word_ids[selected])
        if path != best_path
    )
    return list(islice(paths, n_paths))


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    data, offsets = text_bytes(
        vocabulary.texts.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.texts)))
        )
    )
    bounds = offsets[
        counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ].tolist()
    texts = [
        data[start:stop].tobytes().decode(errors="replace").removeprefix(" ")
        for start, stop in pairwise(bounds)
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
