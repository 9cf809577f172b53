"""Group duplicate pairs into connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.operators.components import connected_components

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the smallest node in their component, given edges ``(src, dst)``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest ID in its connected component.

    ``edges`` should be a materialized table of ID pairs. Each task first contracts its own edges into star graphs,
    which reduces the work in the global iterations.
    """

    def build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(len(nodes), *np.split(node_indices, 2))
                ],
            }
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    star_edges = edges.repartition(num_partitions).mapInArrow(
        contract_partition, "node long, root long"
    )
    return connected_components(star_edges).toDF("node", "root")
