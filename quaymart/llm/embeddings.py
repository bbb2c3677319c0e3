"""Find near-duplicate embeddings: generate candidate pairs from binary codes, then verify by cosine similarity."""

from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quaymart.llm.balls import Balls
from quaymart.llm.binary_codes import Codes, normalise_rows
from quaymart.llm.classes import LINK_SUMMARY_SCHEMA, assign_clusters, summarise_links
from quaymart.llm.corpus import store
from quaymart.llm.slices import Slices
from quaymart.operators.joins import lookup_join

# Buckets with more vectors than this are split into slices. Each pair of slices is processed as a separate tile.
_SLICE_VECTORS = 512
_BUCKET_KEY = ["table", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]
_ROUNDING_MARGIN = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.98,
    fit_vectors: int = 5000,
    seed: int = 0
) -> DataFrame:
    """Cluster rows by linking pairs whose `embedding` cosine similarity, in double precision, is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of directly linked rows), `component_id` (the
    smallest id in its connected component) and `kept` (whether that id is its own). There are no false positives. The
    index is sized to reach `recall` for pairs exactly at the threshold, and higher recall for pairs above it.

    The codes are fitted on a hash-based sample of at most `fit_vectors` distinct vectors; all vectors are indexed. The
    hash tables hold only codes, and a full vector is shuffled only to the tiles where it has a candidate match.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked, nor are pairs with
    different dimensions. Duplicate rows are linked to each other. Null ids are ignored when choosing a cluster's id.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    vector = col("embedding")
    digest = when(
        _is_valid_vector(vector),
        struct(xxhash64(vector), xxhash64(size(vector), vector)).cast("string"),
    )
    hashed = embeddings.select(
        col("vec_id").cast("bigint"), "embedding", digest.alias("digest")
    )
    distinct_vectors = hashed.filter(col("digest").isNotNull()).groupBy(
        "digest", "embedding"
    )
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("first"), count("*").alias("copies")
    )
    nodes = store(
        distinct_vectors.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )

    num_vectors, dim = nodes.agg(count("*"), F.max(size("embedding"))).first()
    with_sample_key = nodes.withColumn(
        "draw", pmod(xxhash64("digest", lit(seed)), max(num_vectors, 1))
    )
    sample = (
        with_sample_key.filter(col("draw") < 2 * fit_vectors)
        .orderBy("draw", "digest")
        .limit(fit_vectors)
    )
    unit_vectors = (
        _to_unit_vectors(sample.select("embedding").toArrow()["embedding"], dim)
        if num_vectors
        else np.ones((1, 1))
    )
    codes = Codes.fit(unit_vectors, num_vectors, threshold, recall, seed)

    links = _links(nodes, codes, threshold)
    clusters = store(assign_clusters(nodes.drop("embedding"), links), "vector-classes")
    component_id = coalesce("class_first", "vec_id")
    return lookup_join(
        store(hashed.drop("embedding"), "vector-digests"), clusters, "digest", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad the vectors to `dim` dimensions and L2-normalise them."""
    padded = np.zeros((len(vectors), dim))
    padded[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return normalise_rows(padded)


def _links(nodes: DataFrame, codes: Codes, threshold: float) -> DataFrame:
    """Return `LINK_SUMMARY_SCHEMA` rows for the candidate pairs whose cosine similarity meets the threshold."""
    dim = len(codes.centre)

    def select_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(tile, codes)
        return tile.take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(tile, codes)
        unit_vectors = _to_unit_vectors(tile["embedding"], dim)
        lengths = pc.list_value_length(tile["embedding"]).to_numpy()
        is_similar = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            lengths[left, None] == lengths[right]
        )
        i, j = np.nonzero(is_candidate & is_similar)
        return summarise_links(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            np.stack([left[i], right[j]]),
        )

    encoded = store(
        nodes.select("node", _encode_vector(col("embedding"), codes).alias("code")),
        "binary-codes",
    )
    entries = encoded.select(
        "node", "code", posexplode("code").alias("table", "bucket")
    )
    balls = _build_balls(nodes, entries, threshold, dim)
    tiled = _tiled(balls.mark(entries), balls)
    candidates = store(
        tiled.groupBy(_TILE_KEY).applyInArrow(select_candidates, tiled.schema),
        "shortlisted-codes",
    )
    with_vectors = lookup_join(
        candidates, nodes.select("node", "copies", "embedding"), "node"
    )
    return (
        with_vectors.groupBy(_TILE_KEY)
        .applyInArrow(verify_candidates, LINK_SUMMARY_SCHEMA)
        .unionByName(balls.link_summaries())
    )


def _build_balls(
    nodes: DataFrame, entries: DataFrame, threshold: float, dim: int
) -> Balls:
    """Build metric balls from vectors within half the threshold angle of the first vector in an oversized bucket."""
    min_cosine = sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def is_in_ball(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            (_to_unit_vectors(vectors, dim) * _to_unit_vectors(centres, dim)).sum(
                axis=1
            )
            >= min_cosine
        )

    buckets = entries.groupBy(_BUCKET_KEY).agg(
        F.min("node").alias("ball"), count("*").alias("vectors")
    )
    oversized_buckets = store(
        buckets.filter(col("vectors") > _SLICE_VECTORS), "crowded-buckets"
    )
    candidates = store(
        lookup_join(entries, oversized_buckets, _BUCKET_KEY)
        .groupBy("node")
        .agg(F.min("ball").alias("ball")),
        "crowds",
    )
    centres = nodes.select(col("node").alias("ball"), col("embedding").alias("centre"))
    paired = (
        lookup_join(candidates, centres, "ball")
        .join(nodes, "node")
        .filter(size("embedding") == size("centre"))
    )
    return Balls(paired.filter(arrow_udf(is_in_ball, "boolean")("embedding", "centre")))


def _tiled(entries: DataFrame, balls: Balls) -> DataFrame:
    """Replicate each entry to every tile that includes its `side`, which is a slice of one ball within a bucket."""
    slices = Slices(entries, [*_BUCKET_KEY, "ball"], lit(1 / _SLICE_VECTORS))
    paired = slices.repeat(
        balls.face(slices.deal(entries, by="node"), entries, _BUCKET_KEY), "facing"
    )
    side = xxhash64("own_ball", "slice")
    other_side = xxhash64("ball", "facing")
    tile_cols = least(side, other_side).alias("low"), greatest(side, other_side).alias(
        "high"
    )
    return paired.select(*_BUCKET_KEY, *tile_cols, side.alias("side"), "node", "code")


def _encode_vector(vector: Column, codes: Codes) -> Column:
    def encode(vectors: pa.Array) -> pa.Array:
        substrings = codes.substrings(
            _to_unit_vectors(vectors, len(codes.centre))
        ).view(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * substrings.shape[1], substrings.ravel()
        )

    return arrow_udf(encode, "array<int>")(vector)


def _find_candidate_pairs(
    tile: pa.Table, codes: Codes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of both tile sides and a candidate mask. A pair is a candidate in at most one tile."""
    table_idx, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    substrings = (
        pc.list_flatten(tile["code"]).to_numpy().view(np.uint32).reshape(len(tile), -1)
    )
    left, right = (
        np.flatnonzero(tile["side"].to_numpy() == side) for side in (low, high)
    )
    is_candidate = codes.candidates(substrings[left], substrings[right], table_idx)
    return left, right, np.triu(is_candidate, 1) if low == high else is_candidate
