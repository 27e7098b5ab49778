"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.llm.joins import materialize, materialize_with_metrics
from tallydock.llm.workers import map_batches
from tallydock.operators.graphs import connected_components

EDGE_SCHEMA = "node bigint, component bigint"
EDGES_PER_TASK = 1_000_000


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with an edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id reachable from it.

    ``edges`` follows :data:`EDGE_SCHEMA`. The minimum nodes themselves are omitted from the result.

    Each task contracts about ``edges_per_task`` edges to stars. With multiple tasks, iterative
    joins then merge the stars, so neither the graph nor any component has to fit in one task.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if batches := list(batches):
            yield contract_to_stars(
                *(col.to_numpy() for col in pa.Table.from_batches(batches).columns)
            )

    edges, metrics = materialize_with_metrics(edges)
    num_tasks = metrics["rows"] // edges_per_task + 1
    stars = materialize(
        map_batches(edges.repartition(num_tasks), contract_partition, EDGE_SCHEMA)
    )
    if num_tasks == 1:
        return stars
    return materialize(connected_components(stars).filter("node != component"))
