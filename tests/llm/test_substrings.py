from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaymart.llm import substrings
from quaymart.llm.substrings import remove_repeated_passages
from quaymart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    to_multiset,
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)

WINDOW = 12
PASSAGE = generate_prose(1, 40)
LONG = generate_prose(2, 30_000)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \n",
            generate_prose(3, WINDOW - 1),
            generate_prose(3, WINDOW - 1),
            generate_prose(4, WINDOW),
            generate_prose(4, WINDOW),
        ]
    ),
    (10, f"{generate_prose(5, 250)} {PASSAGE} {generate_prose(6, 300)}"),
    (11, PASSAGE.replace(" ", " \t\n") + " é"),
    (12, PASSAGE.upper()),
    (13, "again " * WINDOW),
    (14, "more " * (WINDOW + 1)),
    (15, f"{generate_prose(7, 20)} {generate_prose(8, 600)} {generate_prose(7, 20)}"),
    (16, LONG),
    (17, apply_random_edits(LONG, 0, 900)),
    *[
        (20, generate_prose(9, 30)),
        (20, generate_prose(9, 30)),
        (20, generate_prose(10, 30)),
        (None, PASSAGE),
        (None, generate_prose(11, 30)),
    ],
    *(
        (
            100 + seed,
            f"{generate_prose(100 + seed, seed * 7)} {apply_random_edits(PASSAGE, seed, 2)} {generate_prose(seed, 9)}",
        )
        for seed in range(60)
    ),
]


def reference_deduplicate_substrings(rows, length):
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        words[start : start + length]
        for words in tokenized_texts
        for start in range(len(words) - length + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_texts, strict=True):
        starts = [
            start
            for start in range(len(words) - length + 1)
            if ngram_counts[words[start : start + length]] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + length)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words, frozenset(
            removed_positions
        )


@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=20),
    st.booleans(),
)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_returns_longest_match_lengths(passages, text, twice):
    def is_match(substring):
        return (
            sum(
                passage.startswith(substring, pos)
                for passage in passages
                for pos in range(len(passage))
            )
            > twice
        )

    stops = range(1, len(text) + 1)
    expected = [
        max(
            (stop - start for start in range(stop) if is_match(text[start:stop])),
            default=0,
        )
        for stop in stops
    ]
    assert (
        list(SuffixAutomaton(passages).matching_statistics(text, twice=twice))
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_substring_deduplication_matches_brute_force(
    spark, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(substrings, "_VISITS_PER_REFERENCE_BLOCK", 1)
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = remove_repeated_passages(
        docs_df, min_words=WINDOW, shard_words=5000, broadcast_bytes=broadcast_bytes
    )
    assert deduped_df.columns == [
        *docs_df.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    rows = deduped_df.collect()
    actual = [
        (
            *(
                row.doc_id,
                row.n_words,
                row.n_removed,
                tuple((row.text or "").encode().split()),
            ),
            frozenset(pos for span in row.removed_spans for pos in range(*span)),
        )
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        reference_deduplicate_substrings(ROWS, WINDOW)
    )
    assert {row[:2] for row in rows if not row.n_removed} <= set(ROWS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
