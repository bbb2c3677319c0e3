import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, posexplode

from quaymart.llm.pieces import PieceCodec, encode_texts, get_segmentation
from quaymart.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns

# Scores are chosen to produce frequent ties. One piece ("bc") contains a character with no vocabulary entry of its own.
SCORES = {
    " ": -3,
    "a": -2,
    "b": -2,
    "é": -4,
    "  ": -5,
    " a": -4,
    "ab": -4,
    "ba": -3,
    "aba": -6,
    " ab": -5,
    "bc": -9,
}
TOY_VOCABULARY = Vocabulary(dict(enumerate(SCORES.items(), 256)), list(range(256)))
TEXTS = [
    None,
    "",
    " ",
    "   a  b ",
    "Hello\tworld\r\n",
    "▁ <s> <0x41>\0",
    "naïve 😀 𝔘 梦",
]
TEXTS += ["x" * 3000, generate_prose(0, 60_000)]


def all_segmentations(text):
    if not text:
        yield 0, ()
        return
    candidates = [
        (piece, score, (token_id,))
        for token_id, (piece, score) in enumerate(SCORES.items(), 256)
    ]
    if text[0] not in SCORES:
        candidates.append(
            (text[0], -19 * len(text[0].encode()), tuple(text[0].encode()))
        )
    for piece, score, ids in candidates:
        if text.startswith(piece):
            yield from (
                (score + tail_score, ids + tail_ids)
                for tail_score, tail_ids in all_segmentations(text[len(piece) :])
            )


def apply_token_edits(ids, edits):
    ids = list(ids)
    for edit in reversed(edits):
        ids[edit["start"] : edit["stop"]] = edit["ids"]
    return tuple(ids)


@given(
    st.lists(st.text("aabb écß", max_size=12), min_size=1, max_size=4),
    st.integers(1, 7),
)
@settings(deadline=None, max_examples=300)
def test_n_best_segmentations_match_brute_force(texts, n_best):
    for text, encoding in zip(
        texts,
        encode_texts(pa.array(texts), TOY_VOCABULARY, n_best).to_pylist(),
        strict=True,
    ):
        alternatives = [
            (alt["score"], apply_token_edits(encoding["ids"], alt["edits"]))
            for alt in encoding["alternatives"]
        ]
        actual = [(encoding["score"], tuple(encoding["ids"])), *alternatives]
        paths = sorted(all_segmentations(text and " " + text), reverse=True)
        assert [score for score, _ in actual] == [score for score, _ in paths[:n_best]]
        assert len(set(actual)) == len(actual) and set(actual) <= set(paths)


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, Vocabulary.load())


def test_segmentations_round_trip_with_codec_and_sentencepiece(spark, codec):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    docs_df = with_conflicting_columns(documents(spark, enumerate(TEXTS)))
    encoded_df = docs_df.withColumn("ids", codec.encode(col("text"), 3))
    ranked_df = encoded_df.select(
        "text",
        posexplode(array(*(get_segmentation(col("ids"), rank) for rank in range(3)))),
    )
    rows = ranked_df.select("*", codec.decode(col("col"))).collect()
    for text, rank, ids, decoded in rows:
        if ids is None:
            assert decoded is None and (text is None or rank > 0)
        else:
            assert decoded == text == model.decode(ids)
    assert len({tuple(ids) for text, _, ids, _ in rows if text == TEXTS[-1]}) == 3


def test_common_word_encoding_matches_sentencepiece():
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    text = "The quick brown dog runs over the old bridge."
    assert encode_texts(pa.array([text]), Vocabulary.load(), 1)[0][
        "ids"
    ].as_py() == model.encode(text)


def test_decode_skips_special_and_invalid_token_ids(spark, codec):
    ids_df = documents(
        spark, [([1, 272, None, -5, 10**6, 2],), ([3 + 0xFF],)], "ids array<int>"
    )
    assert {row[0] for row in ids_df.select(codec.decode(col("ids"))).collect()} == {
        "the",
        "\ufffd",
    }


def test_empty_input_returns_no_encodings(spark, codec):
    assert (
        documents(spark, [])
        .select(codec.decode(codec.encode(col("text"))["ids"]))
        .collect()
        == []
    )
