"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

import random
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from quaymart.operators.joins import lookup_join
from quaymart.storage.files import materialize

# Number of Arrow batches a task holds in memory at once: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as two columns of non-null bigint node ids.

    Returns `node` and `component`, which is the id of one of the component's nodes. A self-loop includes a node
    in the result without connecting it to any other.

    Each iteration merges every node into the locally connected node (possibly itself) that ranks first in a
    pseudo-random order, and keeps the edges between the merged nodes. This removes at least a constant fraction of
    the nodes, so the iteration count is logarithmic even for long chains, and each iteration is cheaper than the
    last. Every iteration is materialized to the shared scratch directory, which truncates the lineage and limits
    recomputation after an executor loss to one iteration.
    """
    edges = edges.toDF("node", "neighbour")
    root_mappings = []
    for iteration in count():
        root_mapping = materialize(
            _find_local_roots(edges, iteration), "component-merges"
        )
        root_mappings.append(root_mapping)
        edges = materialize(_contract_edges(root_mapping, edges), "component-links")
        if edges.isEmpty():
            break

    labels = root_mappings.pop()
    for previous_mapping in reversed(root_mappings):
        joined = lookup_join(
            previous_mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node reachable from each node. Nodes are zero-indexed; edges link `edges[0]` to `edges[1]`."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _find_local_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any one task, using this iteration's order."""
    # Multiplying by an odd number permutes the 64-bit integers, so every node gets a unique rank.
    multiplier = random.Random(iteration).getrandbits(63) | 1

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            ids = np.concatenate(
                [batch[column] for column in ("node", "neighbour") for batch in chunk]
            )
            ranks, first_indices, endpoints = np.unique(
                ids * multiplier, return_index=True, return_inverse=True
            )
            nodes = ids[first_indices]
            roots = find_component_roots(endpoints.reshape(2, -1), len(ranks))
            yield pa.record_batch(
                {"node": nodes, "first": nodes[roots], "place": ranks[roots]}
            )

    local_roots = edges.mapInArrow(
        find_partition_roots, "node bigint, first bigint, place bigint"
    )
    return local_roots.groupBy("node").agg(min_by("first", "place").alias("component"))


def _contract_edges(root_mapping: DataFrame, edges: DataFrame) -> DataFrame:
    with_node_root = lookup_join(edges, root_mapping.toDF("node", "here"), "node")
    with_both_roots = lookup_join(
        with_node_root,
        root_mapping.toDF("neighbour", "there"),
        "neighbour",
        keys_like=edges,
    )
    return (
        with_both_roots.filter(col("here") != col("there"))
        .select(
            least("here", "there").alias("node"),
            greatest("here", "there").alias("neighbour"),
        )
        .distinct()
    )
