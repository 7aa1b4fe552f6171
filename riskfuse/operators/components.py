"""Connected components of spatial graphs, such as road networks and grid cells.

Label propagation needs one Spark job per hop of the graph's diameter. Instead, the edges are
range-partitioned by a locality key, each task computes its local components, and only the nodes
shared between partitions form the next, much smaller graph. A few such iterations suffice.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import materialize, materialize_with_metrics
from riskfuse.operators.joins import join_aggregate

# The number of edges one task holds in memory, and the minimum that justifies a separate task.
EDGES_PER_TASK = 500_000
_MIN_EDGES_PER_TASK = 2_000


@dataclass(frozen=True)
class Graph:
    """Distinct, undirected edges between ``src`` and ``dst``, materialized and counted.

    An isolated node is represented as a self-loop. ``place`` is a numeric locality key that is
    similar for nearby edges; it only affects performance.
    """

    edges: DataFrame
    size: int

    @classmethod
    def of(cls, edges: DataFrame) -> "Graph":
        """Materialize and count the edges, keeping any extra columns."""
        edges, metrics = materialize_with_metrics(edges, size=F.count("*"))
        return cls(edges, metrics["size"])

    def task_count(self, edges_per_task: int) -> int:
        """Return the number of tasks needed to stay within ``edges_per_task`` and utilize the cluster's cores."""
        cores = self.edges.sparkSession.sparkContext.defaultParallelism
        parallelism = min(cores, math.ceil(self.size / _MIN_EDGES_PER_TASK))
        return max(1, parallelism, math.ceil(self.size / edges_per_task))


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    src, dst, locality = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_index, endpoints = np.unique(
        [src, dst], return_index=True, return_inverse=True
    )
    root = _find_component_roots(*endpoints.reshape(2, -1), len(nodes))
    yield pa.record_batch(
        {"node": nodes, "root": nodes[root], "place": locality[first_index % len(src)]}
    )


def _build_cross_partition_edges(local_components: DataFrame) -> DataFrame:
    """Build edges between the roots that different partitions assigned to the same node."""
    return (
        local_components.groupBy("node")
        .agg(F.collect_set("root").alias("roots"), F.min("place").alias("place"))
        .filter(F.size("roots") > 1)
        .select(
            F.array_min("roots").alias("src"), F.explode("roots").alias("dst"), "place"
        )
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("place").alias("place"))
    )


def connected_components(
    graph: Graph, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node id."""
    labels, previous_size = [], math.inf
    while graph.size or not labels:
        locality = F.col("place")
        if graph.size > previous_size / 2:
            # The locality key did not help. Partitioning by a random endpoint shrinks any graph by a constant factor.
            locality = F.least(
                *[
                    F.xxhash64(endpoint, F.lit(len(labels)))
                    for endpoint in ("src", "dst")
                ]
            )
        num_tasks = max(1, math.ceil(graph.size / edges_per_task))
        edges = graph.edges.select("src", "dst", "place")
        partitioned = (
            edges.repartitionByRange(num_tasks, locality, "src", "dst")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        local_components = materialize(
            partitioned.mapInArrow(
                _compute_local_components, "node long, root long, place long"
            )
        )
        labels.append(
            local_components.groupBy("node").agg(F.min("root").alias("component"))
        )
        if num_tasks == 1:
            break
        graph, previous_size = (
            Graph.of(_build_cross_partition_edges(local_components)),
            graph.size,
        )

    merged = labels.pop()
    for fine_labels in reversed(labels):
        coarse_labels = merged.toDF("component", "merged")
        merged = join_aggregate(
            fine_labels, coarse_labels, ["component"], "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return merged
