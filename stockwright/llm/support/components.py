"""Connected components, each labeled with its minimum node id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockwright.llm.support.execution import Columns, map_partitions, settle
from stockwright.operators.components import find_connected_components

MAX_LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` per node of materialized ``edges(a, b)``, ignoring self-loops.

    Up to ``max_task_edges`` edges (16 bytes each) are processed in a single task. Larger graphs use
    distributed contraction, which produces the same result.
    """
    edges = edges.select("a", "b").filter(col("a") != col("b"))
    if edges.count() <= max_task_edges:
        return settle(
            map_partitions(
                edges.repartition(1),
                _resolve_components_locally,
                "id long, component long",
            )
        )
    components = settle(find_connected_components(edges))
    min_ids = components.groupBy("group").agg(F.min("node").alias("component"))
    labeled = components.join(settle(min_ids), "group")
    return settle(labeled.select(col("node").alias("id"), "component"))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node below ``num_nodes`` to the minimum node reachable via ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
    return roots


def _resolve_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(edge_batches).columns]
        )
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        yield ids, ids[find_component_roots(len(ids), *np.split(node_indices, 2))]
