"""Multi-source shortest paths: the exact distance from every node to its nearest source.

The graph is partitioned into *blocks* of bounded size, and each block is solved with Dijkstra's
algorithm. A connected component that fits in a block takes one pass. A larger one is partitioned
spatially, and its blocks exchange the distances of their shared *boundary nodes* until
convergence. That takes one iteration per block that a path crosses, not one per edge.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.lake import materialize, materialize_with_metrics
from riskfuse.operators.components import EDGES_PER_TASK, Graph, connected_components
from riskfuse.operators.joins import Lookup, join_lookup


def _dijkstra(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Compute shortest distances from the seeds within one block. Unreachable nodes get infinity."""
    src, dst, length = (edges[name].to_numpy() for name in ("src", "dst", "length"))
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    sort_order = np.argsort(endpoints, kind="stable")
    offsets = np.searchsorted(endpoints[sort_order], np.arange(len(nodes) + 1)).tolist()
    neighbours = np.roll(endpoints, len(src))[sort_order].tolist()
    weights = np.tile(length, 2)[sort_order].tolist()

    seed_indices = np.searchsorted(nodes, seeds["node"].to_numpy()).tolist()
    queue = sorted(zip(seeds["distance"].to_pylist(), seed_indices))
    distances = [math.inf] * len(nodes)
    while queue:
        distance, node = heapq.heappop(queue)
        if distance < distances[node]:
            distances[node] = distance
            for i in range(offsets[node], offsets[node + 1]):
                if distances[neighbours[i]] == math.inf:
                    heapq.heappush(queue, (distance + weights[i], neighbours[i]))
    block = pa.repeat(edges["block"][0], len(nodes))
    return pa.table({"block": block, "node": nodes, "distance": np.array(distances)})


def _run_dijkstra_per_block(
    edges: DataFrame, seeds: DataFrame, num_partitions: int
) -> DataFrame:
    def group_by_block(df: DataFrame, *columns: str):
        # Alias the columns to avoid ambiguous references when both sides derive from the same table.
        aliased = df.select(*[F.col(name).alias(name) for name in ("block", *columns)])
        return aliased.repartition(num_partitions, "block").groupBy("block")

    cogrouped = group_by_block(edges, "src", "dst", "length").cogroup(
        group_by_block(seeds, "node", "distance")
    )
    return cogrouped.applyInArrow(_dijkstra, "block int, node long, distance double")


def _solve_small_components(
    edges: DataFrame, seeds: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute distances for components that fit in one block, hashing several into each block."""
    block = F.pmod(F.hash("component"), F.lit(4 * num_partitions))
    distances = _run_dijkstra_per_block(
        edges.withColumn("block", block),
        seeds.withColumn("block", block),
        num_partitions,
    )
    return distances.select("node", "distance")


def _solve_large_components(
    edges: DataFrame, seeds: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute distances for components of any size. Each iteration processes only blocks with updated distances."""
    partitioned_edges = materialize(edges).repartitionByRange(
        num_partitions, "place", "src", "dst"
    )
    edges = materialize(partitioned_edges.withColumn("block", F.spark_partition_id()))
    block_nodes = materialize(
        edges.select("block", F.explode(F.array("src", "dst")).alias("node"))
        .distinct()
        .withColumn("blocks", F.count("*").over(Window.partitionBy("node")))
    )
    sources = block_nodes.join(seeds, "node").select("block", "node", "distance")
    boundary_nodes = block_nodes.filter("blocks > 1").select(
        "block", "node", F.lit(math.inf).alias("distance")
    )

    frontier = sources
    while True:
        block_distances = _run_dijkstra_per_block(
            edges.join(frontier.select("block").distinct(), "block", "semi"),
            frontier,
            num_partitions,
        )
        local_min = F.least("distance", "reached")
        global_min = F.min(local_min).over(Window.partitionBy("node"))
        boundary_nodes, metrics = materialize_with_metrics(
            boundary_nodes.join(
                block_distances.toDF("block", "node", "reached"),
                ["block", "node"],
                "left",
            ).select(
                "block",
                "node",
                global_min.alias("distance"),
                (global_min < local_min).alias("improved"),
            ),
            improved=F.count_if("improved"),
        )
        if not metrics["improved"]:
            break
        frontier = boundary_nodes.filter("improved")

    distances = _run_dijkstra_per_block(
        edges, sources.unionByName(boundary_nodes.drop("improved")), num_partitions
    )
    return distances.groupBy("node").agg(F.min("distance").alias("distance"))


def distances_to_sources(
    graph: Graph, sources: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``distance`` to the nearest source, or null if none is reachable.

    Edges must have a non-negative ``length``, and ``sources`` must have a ``node`` column.
    """
    num_partitions = graph.task_count(edges_per_task)
    components = materialize(connected_components(graph, edges_per_task))
    edges = graph.edges.join(components.withColumnRenamed("node", "src"), "src")
    seeds = components.join(sources, "node", "semi").withColumn("distance", F.lit(0.0))

    if graph.size <= edges_per_task:
        distances = _solve_small_components(edges, seeds, num_partitions)
    else:
        edge_counts = edges.groupBy("component").count()
        large_components = Lookup.measure(
            edge_counts.filter(F.col("count") > edges_per_task).select("component")
        )

        def filter_components(how: str) -> list[DataFrame]:
            return [
                join_lookup(df, large_components, ["component"], how)
                for df in (edges, seeds)
            ]

        distances = _solve_small_components(*filter_components("anti"), num_partitions)
        if large_components.size_bytes:
            distances = distances.unionByName(
                _solve_large_components(*filter_components("semi"), num_partitions)
            )
    return distances.withColumn("distance", F.nullif("distance", F.lit(math.inf)))
