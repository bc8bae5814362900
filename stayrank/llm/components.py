"""Distributed connected components.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) connect every node to the minimum node of its component. Each step is an aggregation and a join,
so the neighbours of a high-degree node are never collected in one task. Between iterations, each
task contracts the edges in its partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.operators.joins import broadcast_if_small
from stayrank.session import ship_package
from stayrank.sources.storage import RollingStagingTable, Workspace

_MAX_EDGES_IN_MEMORY = 2_000_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node in the connected component of each node from 0 to ``n_nodes`` - 1."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each size-bounded chunk of edges into a star forest with the same connectivity."""

    def build_star_forest(edge_batches):
        edges = pa.concat_batches(edge_batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges[0].to_numpy(), edges[1].to_numpy()]),
            return_inverse=True,
        )
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            [nodes[roots < nodes], roots[roots < nodes]], ["node", "root"]
        )

    pending, n_pending = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending += len(batch)
        if n_pending >= _MAX_EDGES_IN_MEMORY:
            yield build_star_forest(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield build_star_forest(pending)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for an integer edge list, where ``root`` is the minimum node of the component.

    Roots have no row of their own. Edge direction, duplicate edges, self-loops and edges with a null
    endpoint are ignored.
    """
    ship_package(edges.sparkSession)
    staging = RollingStagingTable()
    edges = (
        edges.toDF("node", "root")
        .selectExpr("bigint(node)", "bigint(root)")
        .filter("node != root")
    )
    while True:
        edges = staging.replace(
            edges.hint("rebalance", "root").mapInArrow(
                _contract_edges, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        with Workspace(edges.sparkSession) as workspace:
            edges = staging.replace(_small_star(workspace.stage(_large_star(edges))))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS tangled")
    )
    return node_flags_df.filter("tangled").isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it has a smaller one."""
    joined_df = edges.join(
        _min_root_per_node(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its minimum root."""
    joined_df = edges.join(_min_root_per_node(edges), "node")
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
