from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaymart.llm import jaccard
from quaymart.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from quaymart.llm.segments import SegmentScheme, hash_shingles
from tests.llm.corpora import (
    connected_components,
    to_multiset,
    documents,
    apply_random_edits,
    min_component_ids,
    generate_prose,
    with_conflicting_columns,
)

LONG = generate_prose(1, 30_000)
FOOTER = generate_prose(2, 25)
NUMBERED_WORDS = [f"w{number}" for number in range(103)]
ROWS = [
    *enumerate(
        [
            None,
            None,
            "",
            " ",
            "one two",
            "ONE\ntwo",
            "one",
            "É",
            "é",
            LONG,
            apply_random_edits(LONG, 0, 200),
        ]
    ),
    *((20 + offset, " ".join(NUMBERED_WORDS[offset:])) for offset in (0, 15, 16, 40)),
    *[
        (70, generate_prose(3, 50)),
        (70, generate_prose(3, 50)),
        (70, generate_prose(4, 50)),
        (None, generate_prose(4, 50)),
        (None, generate_prose(5, 50)),
    ],
    *(
        (
            100 + seed,
            apply_random_edits(
                generate_prose(seed // 8, 8 + seed // 8 * 9), seed, seed % 8
            ),
        )
        for seed in range(240)
    ),
    *(
        (400 + seed, apply_random_edits(generate_prose(99, 150), seed, seed % 5))
        for seed in range(120)
    ),
    *(
        (600 + seed, f"{generate_prose(600 + seed, seed % 9)} {FOOTER}")
        for seed in range(60)
    ),
]


def shingle_set(text, length):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_clusters(rows, length, threshold):
    shingle_sets = [shingle_set(text, length) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = min_component_ids(ids, connected_components(len(rows), edges))
    return [
        (ids[row], len(shingle_sets[row]), component_ids[row], degrees[row])
        for row in range(len(rows))
    ]


@given(
    st.lists(st.none() | st.text("aAb \n", max_size=30), max_size=5), st.integers(1, 5)
)
@settings(deadline=None)
def test_hashed_shingle_counts_match_exact_counts(texts, length):
    _, sizes = hash_shingles(pa.array(texts, pa.string()), length)
    assert sizes.tolist() == [len(shingle_set(text, length)) for text in texts]


@given(
    st.sampled_from([0.3, 0.5, 0.8, 0.85, 1.0]),
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 99),
)
@settings(deadline=None, max_examples=300)
def test_sets_at_threshold_share_min_equal_segments(
    threshold, overlap, split_fraction, seed
):
    scheme = SegmentScheme(threshold)
    num_unshared = int(overlap / scheme.threshold) - overlap
    tokens = np.random.default_rng(seed).integers(
        1 << 64, size=overlap + num_unshared, dtype=np.uint64
    )
    token_sets = [
        tokens[: overlap + round(split_fraction * num_unshared)],
        tokens[round(split_fraction * num_unshared) :],
    ]
    sizes = np.array([len(token_set) for token_set in token_sets])
    signatures = scheme.sign(np.concatenate(token_sets), sizes)
    for row, (min_primary, min_secondary) in enumerate(
        zip(*scheme.min_equal_segments(sizes), strict=True)
    ):
        is_equal = (signatures.rows == row) & np.isin(
            signatures.values, signatures.values[signatures.rows != row]
        )
        primary_matches = (is_equal & signatures.at_home).sum()
        secondary_matches = (is_equal & ~signatures.at_home).sum()
        assert (
            primary_matches >= min_primary > 0 or secondary_matches >= min_secondary > 0
        )


@pytest.mark.parametrize(
    ("length", "threshold", "task_sets"), [(4, 0.85, 16), (2, 0.6, 1024)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, length, threshold, task_sets, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TASK_SETS", task_sets)
    result_df = cluster_by_jaccard(
        documents(spark, ROWS), shingle_words=length, threshold=threshold
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_clusters(ROWS, length, threshold)
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_prose(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 0, 1)),
        (2, apply_random_edits(text, 0, 1)),
        (None, text),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(row[:2] for row in deduplicated_df.collect()) == to_multiset(
        [rows[1], *rows[4:]]
    )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    stored_dfs, original_store = {}, jaccard.store
    monkeypatch.setattr(jaccard, "_TASK_SETS", 64)
    monkeypatch.setattr(
        jaccard,
        "store",
        lambda df, purpose: stored_dfs.setdefault(purpose, original_store(df, purpose)),
    )
    text = generate_prose(1, 150)
    near_duplicates = [
        (seed, f"{apply_random_edits(text, seed, 1)} {seed}") for seed in range(1, 2000)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*near_duplicates, (0, apply_random_edits(text, 0, 40))])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1]
    assert stored_dfs["candidates"].count() < 3 * len(near_duplicates)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []
