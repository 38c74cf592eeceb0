"""Connected components of a graph whose nodes are ``long`` ids.

Each iteration contracts the edges in every partition into stars, then merges neighbouring stars with the
small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Paths shrink geometrically, so even very long ones converge in a few iterations. No task needs to load a whole
component or all the edges of one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.workspace import materialize

# Maximum number of edges a task buffers in memory.
_EDGES_PER_CHUNK = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the lowest node id in its ``component``.

    Nodes that have only self-loops are omitted.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        links = materialize(
            links.hint("rebalance", "node").mapInArrow(
                _contract_partition, "node long, parent long"
            )
        )
        if _is_star_forest(links):
            labels = links.union(links.select("parent", "parent")).distinct()
            return labels.toDF("node", "component")
        links = _large_star(_small_star(links))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one parent, treating each parent as its own parent too."""
    by_node = links.union(links.select("parent", "parent")).groupBy("node")
    return (
        by_node.agg((F.min("parent") < F.max("parent")).alias("is_torn"))
        .filter("is_torn")
        .isEmpty()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the lowest of them."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(links, min_parents, ["node"])
        .select(child, "lowest")
        .toDF("node", "parent")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link the higher neighbours of every node to its lowest neighbour."""
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup_join(links, grandparents, ["parent"], "left").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        edge_count += batch.num_rows
        if edge_count >= _EDGES_PER_CHUNK:
            yield build_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield build_star_edges(np.hstack(buffer))


def build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link every node to the lowest node reachable through ``edges``, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (next_root := root[root])).any():
            root = next_root
    is_leaf = nodes != nodes[root]
    return pa.record_batch(
        [nodes[is_leaf], nodes[root][is_leaf]], names=["node", "parent"]
    )
