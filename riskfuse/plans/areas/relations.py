"""Assemble multipolygons from the member ways of OSM relations.

Member order and direction are arbitrary and roles are often wrong, so none of them are relied on.
Ways are stitched together at their end nodes, and the resulting rings are nested by containment.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskfuse.functions.geometry import part_counts, planar_area, signed_area
from riskfuse.functions.nesting import shell_indices
from riskfuse.functions.wkb import to_wkb
from riskfuse.lake import Lake, materialize
from riskfuse.operators.columns import alias_columns, with_column_once
from riskfuse.plans.maps.ways import build_way_lines
from riskfuse.sinks.files import overwrite_parquet

_RINGS_TYPE = pa.list_(
    pa.list_(pa.struct({"way_id": pa.int64(), "backwards": pa.bool_()}))
)


def _stitch_rings(ways: list[dict]) -> list[list[tuple[int, bool]]] | None:
    """Stitch ways into closed rings, or return None if there is a dangling endpoint.

    The traversal follows unvisited ways. Whenever it revisits a node on the current path, that cycle is
    extracted as a ring, so touching rings stay separate.
    """
    adjacency = defaultdict(dict)
    for way in ways:
        adjacency[way["last"]][way["way_id"]] = way["first"], True
        adjacency[way["first"]][way["way_id"]] = way["last"], False
    rings = []
    for node in adjacency:
        path, node_positions = [], {node: 0}
        while adjacency[node]:
            way_id, (node, is_reversed) = adjacency[node].popitem()
            adjacency[node].pop(way_id, None)
            path.append((way_id, is_reversed))
            if (cycle_start := node_positions.setdefault(node, len(path))) < len(path):
                rings.append(path[cycle_start:])
                del path[cycle_start:]
                while len(node_positions) > cycle_start + 1:
                    node_positions.popitem()
        if path:
            return None
    return rings


def _stitch_rings_batch(relations: pa.Array) -> pa.Array:
    return pa.array(
        [ways and _stitch_rings(ways) for ways in relations.to_pylist()], _RINGS_TYPE
    )


def _collect_sorted(value: Column, *order_by: Column | str) -> Column:
    """Aggregate values into an array sorted by ``order_by``, then by value."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("value"))))[
        "value"
    ]


def _build_member_lines(
    members: DataFrame, way_nodes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add each member's ``first`` and ``last`` node and its ``line``, which is null if the way is incomplete."""
    if "line" in members.columns:
        return members
    lines = build_way_lines(members, way_nodes, nodes).drop("in_box")
    return materialize(
        members.select("relation_id", "way_id").distinct().join(lines, "way_id", "left")
    )


def _assemble_rings(lines: DataFrame) -> DataFrame:
    """Return each relation's ``complete`` and ``closed`` flags, and its ``rings`` if both are true.

    Stitching collects only end nodes, not coordinates. A relation without rings still produces one row.
    """
    is_complete, is_closed = (F.every(F.isnotnull(name)) for name in ("line", "ring"))
    stitched_rings = F.arrow_udf(_stitch_rings_batch, from_arrow_type(_RINGS_TYPE))(
        "ways"
    )
    oriented_line = F.when(F.col("backwards"), F.reverse("line")).otherwise(
        F.col("line")
    )
    points_to_append = F.slice(
        oriented_line, F.when(F.col("step") == 0, 1).otherwise(2), F.size("line")
    )
    group_keys = ["relation_id", "complete"]
    return (
        lines.groupBy("relation_id")
        .agg(
            is_complete.alias("complete"),
            F.when(
                is_complete, _collect_sorted(F.struct("way_id", "first", "last"))
            ).alias("ways"),
        )
        .select(*group_keys, stitched_rings.alias("chains"))
        .select(*group_keys, F.posexplode_outer("chains").alias("number", "chain"))
        .select(*group_keys, "number", F.posexplode_outer("chain").alias("step", "way"))
        .select(*group_keys, "number", "step", "way.*")
        .join(lines, ["relation_id", "way_id"], "left")
        .groupBy(*group_keys, "number")
        .agg(F.flatten(_collect_sorted(points_to_append, "step")).alias("ring"))
        .groupBy(*group_keys)
        .agg(
            is_closed.alias("closed"),
            F.when(is_closed, _collect_sorted(F.col("ring"), "number")).alias("rings"),
        )
    )


def _build_polygons(rings: Column, shells: Column) -> Column:
    """Group rings into polygons by shell index, orienting shells counter-clockwise and holes clockwise."""
    ring_indices = F.transform(shells, lambda _, index: index)

    def orient_ring(index: Column) -> Column:
        ring = rings[index]
        return F.when(
            (shells[index] == index) == (signed_area(ring) > 0), ring
        ).otherwise(F.reverse(ring))

    def build_polygon(shell_index: Column) -> Column:
        hole_indices = F.filter(
            ring_indices,
            lambda index: (shells[index] == shell_index) & (index != shell_index),
        )
        return F.transform(F.array_prepend(hole_indices, shell_index), orient_ring)

    return F.transform(F.array_distinct(shells), build_polygon)


def assemble_relations(
    members: DataFrame, way_nodes: DataFrame, nodes: DataFrame, lake: Lake
) -> DataFrame:
    """Assemble multipolygons and write one row per ``relation_id`` with its ``status`` and, if 'ok', its ``wkb``.

    A relation is 'incomplete' if it has no ways or a way or node is missing, 'open' if its ways do not all close
    into rings, and 'invalid' if the rings do not form a valid multipolygon. Valid relations also have counts of
    ``polygons``, ``holes`` and ``points``, and their planar area in square degrees as ``area_deg2``. Existing lines
    from :func:`build_way_lines` are reused, in which case ``members`` must be deduplicated and materialized.
    """
    nested_rings = _assemble_rings(
        _build_member_lines(members, way_nodes, nodes)
    ).withColumn("shells", shell_indices(F.col("rings")))
    multipolygons = with_column_once(
        nested_rings, "geometry", _build_polygons(F.col("rings"), F.col("shells"))
    )
    geometry = F.col("geometry")
    counts = part_counts(F.col("geometry"))
    failure_reason = (
        F.when(F.col("closed"), "invalid")
        .when(F.col("complete"), "open")
        .otherwise("incomplete")
    )
    output_columns = {
        "status": F.when(geometry.isNull(), failure_reason).otherwise("ok"),
        "polygons": counts["polygons"],
        "holes": counts["rings"] - counts["polygons"],
        "points": counts["points"],
        "area_deg2": planar_area(geometry),
        "wkb": to_wkb(geometry),
    }
    return overwrite_parquet(
        multipolygons.select("relation_id", *alias_columns(output_columns)),
        lake.processed("relations"),
    )
