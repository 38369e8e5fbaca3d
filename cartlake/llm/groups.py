"""Connected components for graphs that consist mostly of small, dense clusters.

Each task first computes the components of its own partition. Only the edges that connect components
across partitions go to the iterative algorithm, so it starts on a much smaller graph.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, size

from cartlake.llm.batches import ship_library
from cartlake.operators.components import connected_components
from cartlake.operators.skew import lookup
from cartlake.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node ID in its component."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch([nodes, roots], ["node", "leader"])


def find_connected_groups(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in `edges` with its `group`, the smallest node ID in its component.

    `edges` must have two non-null bigint columns. Edges are repartitioned evenly, so each task
    processes about `links_per_task` of them regardless of skew in node degree.
    """
    ship_library(edges.sparkSession)
    edges = materialize(edges.toDF("a", "b"))
    num_tasks = max(1, math.ceil(edges.count() / links_per_task))
    roots = edges.repartition(num_tasks).mapInArrow(
        _find_local_roots, "node long, leader long"
    )
    nodes = materialize(
        roots.groupBy("node").agg(
            F.min("leader").alias("group"), collect_set("leader").alias("leaders")
        )
    )
    cross_edges = nodes.filter(size("leaders") > 1).select("group", explode("leaders"))
    if cross_edges.isEmpty():
        return nodes.select("node", "group")
    components = connected_components(cross_edges).select(
        col("node").alias("group"), "component"
    )
    joined = lookup(nodes.select("node", "group"), components, "group")
    return joined.select("node", coalesce("component", "group").alias("group"))
