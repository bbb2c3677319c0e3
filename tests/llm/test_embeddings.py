import numpy as np
import pytest
from pyspark.sql.functions import lit

from quaymart.llm import embeddings
from quaymart.llm.binary_codes import Codes, learn_rotation, normalise_rows
from quaymart.llm.embeddings import cluster_embeddings
from tests.llm.corpora import (
    connected_components,
    to_multiset,
    documents,
    min_component_ids,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(unit_vectors, cosines, rng):
    directions = rng.standard_normal(unit_vectors.shape)
    directions = normalise_rows(
        directions
        - unit_vectors * (directions * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * directions
    )


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.geomspace(4, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ np.linalg.qr(rng.standard_normal((16, 16))).Q).sum()
    )
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05


@pytest.mark.parametrize(("vectors", "shift"), [(10**4, 0), (10**8, 0), (10**6, 1)])
def test_recall_at_threshold_holds_across_index_sizes(vectors, shift):
    rng = np.random.default_rng(1)
    unit_vectors = normalise_rows(rng.standard_normal((3000, 48)) + shift)
    codes = Codes.fit(unit_vectors[:1000], vectors, threshold=0.9, recall=0.98, seed=0)
    left = codes.substrings(unit_vectors[1000:])
    right = codes.substrings(
        rotate_vectors(unit_vectors[1000:], np.full(2000, 0.9), rng)
    )
    is_candidate = (left == right).any(axis=1) & (
        np.bitwise_count(left ^ right).sum(axis=1) <= codes.radius
    )
    assert is_candidate.mean() >= 0.96


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalise_rows(rng.standard_normal((1500, 64)))
    unit_vectors = np.concatenate(
        [
            unit_vectors,
            rotate_vectors(
                unit_vectors, rng.uniform(0.88, 0.93, len(unit_vectors)), rng
            ),
        ]
    )
    result_rows = (
        cluster_embeddings(
            documents(spark, enumerate((3 * unit_vectors).tolist()), SCHEMA)
        )
        .orderBy("vec_id")
        .collect()
    )
    expected_degrees = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    actual_degrees = np.array([row.n_links for row in result_rows])
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.96 * expected_degrees.sum()
    assert all(
        row.component_id == (row.vec_id % 1500 if row.n_links else row.vec_id)
        for row in result_rows
    )


def test_splitting_large_clusters_counts_each_link_once(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(embeddings, "_SLICE_VECTORS", 32)
    rng = np.random.default_rng(3)
    unit_vectors = normalise_rows(rng.standard_normal((300, 64)))
    clusters = [
        rotate_vectors(unit_vectors[[row] * 150], np.full(150, cosine), rng)
        for row, cosine in enumerate([0.995, 0.987])
    ]
    unit_vectors = np.concatenate([unit_vectors[2:], *clusters, unit_vectors[[0] * 20]])
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = min_component_ids(
        range(len(unit_vectors)),
        connected_components(len(unit_vectors), np.argwhere(adjacency)),
    )
    expected = [
        (row, adjacency[row].sum() - 1, component_id, row == component_id)
        for row, component_id in enumerate(component_ids)
    ]
    result_df = cluster_embeddings(
        documents(spark, enumerate(unit_vectors.tolist()), SCHEMA)
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_dense_cluster_cost_is_linear_in_cluster_size(spark, monkeypatch):
    original_tiled = embeddings._tiled
    captured_tiles = []
    monkeypatch.setattr(
        embeddings,
        "_tiled",
        lambda *args: captured_tiles.append(original_tiled(*args)) or captured_tiles[0],
    )
    cluster = rotate_vectors(
        np.eye(64)[[0] * 3000], np.full(3000, 0.999), np.random.default_rng(4)
    )
    result_df = cluster_embeddings(
        documents(spark, enumerate(cluster.tolist()), SCHEMA)
    )
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (2999, 0)
    ]
    assert captured_tiles[0].count() < 2 * 3000 * len(captured_tiles[0].first().code)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (None, [2.0, 0.0]),
    ]
    vectors = with_conflicting_columns(
        documents(spark, [*rows, (22, [1.0, 0.0, 0.0]), (None, None)], SCHEMA)
    )
    assert to_multiset(
        cluster_embeddings(vectors.withColumn("digest", lit(0))).collect()
    ) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)),
            *[
                (20, 3, 20, True),
                (20, 3, 20, True),
                (21, 3, 20, False),
                (None, 3, 20, False),
            ],
        ]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(documents(spark, [], SCHEMA)).collect() == []
