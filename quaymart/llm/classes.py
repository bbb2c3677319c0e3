"""Build clusters from similarity join links without materializing the full edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from quaymart.llm.corpus import store
from quaymart.operators.components import connected_components, find_component_roots
from quaymart.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"


def summarise_links(
    nodes: np.ndarray, row_counts: np.ndarray, edges: np.ndarray
) -> pa.Table:
    """Reduce the links from `nodes[edges[0]]` to `nodes[edges[1]]` to one `LINK_SUMMARY_SCHEMA` row per linked node.

    `root` identifies the node's connected component within these links. Each node represents `row_counts` identical
    rows, and `links` is the total row count of its neighbours.
    """
    roots = find_component_roots(edges, len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, edges.ravel(), row_counts[edges[::-1].ravel()])
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": nodes[roots[is_linked]],
            "links": link_counts[is_linked],
        }
    )


def assign_clusters(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `class_first` and `n_links` to nodes with the columns `node`, `copies` and `first`.

    `summaries` holds the `summarise_links` output of all tasks, with each link counted exactly once. `class_first` is
    the minimum `first` in the node's connected component. `n_links` is the number of rows linked to each of the node's
    rows, including that row's exact duplicates.
    """
    summaries = store(summaries, "link-summaries")
    components = connected_components(summaries.select("node", "root"))
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = store(
        components.join(link_counts, "node").join(
            nodes.select("node", "first"), "node"
        ),
        "linked-nodes",
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first").alias("least_first")
    )
    assignments = lookup_join(linked_nodes.drop("first"), representatives, "component")
    return nodes.join(assignments, "node", "left").select(
        *nodes.columns,
        coalesce("least_first", "first").alias("class_first"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
