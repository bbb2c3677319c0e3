from collections import Counter

import pytest

from quaymart.llm.mixing import SourceMix
from tests.llm.corpora import to_multiset, documents, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, source string"
# Sorted by code point, nulls last. Source weights are 3, 1, 2, 3, 1; word counts are 100, 6000, 2000, 900 and 1000.
SOURCES = (
    ["Z"] * 10 + ["a"] * 600 + ["\uff5e"] * 200 + ["\U0001f600"] * 90 + [None] * 100
)
ROWS = [
    (doc_id, "word " * (5 if doc_id % 2 else 15), source)
    for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def mix(spark):
    return SourceMix(
        with_conflicting_columns(documents(spark, ROWS, SCHEMA)),
        (3, 1, 2),
        volume=1.5,
        max_repeats=2,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(mix):
    targets = {row.source: row.target for row in mix.sources.collect()}
    assert targets == pytest.approx(
        {"Z": 200, "a": 7000, "\uff5e": 4000, "\U0001f600": 1800, None: 2000}
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(mix):
    plan = mix.plan().collect()
    assert {(row.source == "a", row.copies) for row in plan} == {
        (True, 1),
        (True, 2),
        (False, 2),
    }
    assert all(row.taken == row.copies * row.size for row in plan)
    assert sum(row.taken for row in plan if row.source == "a") == pytest.approx(
        7000, rel=0.01
    )


def test_mix_replicates_full_rows_according_to_plan(mix):
    rows = mix.documents().collect()
    assert Counter(row.doc_id for row in rows) == {
        row.doc_id: row.copies for row in mix.plan().collect()
    }
    assert all(row[:3] == ROWS[row.doc_id] and row.rate == "rate" for row in rows)


def test_mix_is_independent_of_partitioning(spark, mix, no_broadcast):
    repartitioned_mix = SourceMix(
        documents(spark, ROWS[::-1], SCHEMA, partitions=7),
        (3, 1, 2),
        volume=1.5,
        max_repeats=2,
    )
    assert to_multiset(repartitioned_mix.plan().collect()) == to_multiset(
        mix.plan().collect()
    )


def test_named_weights_handle_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, "", "blank"),
        (3, "a b", "unnamed"),
        (None, "c " * 99_998, None),
    ]
    mix = SourceMix(
        documents(spark, rows, SCHEMA), {"blank": 1, None: 1}, volume=3, max_repeats=2
    )
    assert to_multiset(
        mix.plan().select("doc_id", "size", "target", "copies").collect()
    ) == to_multiset(
        [(1, 0, 0, 0), (2, 0, 0, 0), (3, 2, 0, 0), (None, 99_998, 199_996, 2)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert SourceMix(documents(spark, [], SCHEMA), (1,)).documents().collect() == []
