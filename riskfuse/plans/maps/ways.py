"""Transforms ingested ways and relations into the ``map_ways`` and ``way_nodes`` table schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.functions.geometry import point
from riskfuse.functions.grid import WORLD, BoundingBox
from riskfuse.operators.latest import latest_per_key
from riskfuse.plans.maps.nodes import get_current_nodes


def get_current_elements(ingested: DataFrame) -> DataFrame:
    """Return the latest version of each element, excluding deleted elements."""
    return latest_per_key(ingested, ["id", "kind"], "version", "object_key").filter(
        "NOT deleted"
    )


def select_node_versions(ingested: DataFrame) -> DataFrame:
    """Return all node versions, with null coordinates for deletions and invalid locations.

    ``version`` includes the object key so that :func:`get_current_nodes` breaks ties like :func:`get_current_elements`.
    """
    has_location = ~F.col("deleted") & WORLD.holds(F.col("lat"), F.col("lon"))
    location = [
        F.when(has_location, F.col(axis)).alias(axis) for axis in ("lat", "lon")
    ]
    return ingested.filter("kind = 'node'").select(
        "id", F.struct("version", "object_key").alias("version"), *location
    )


def select_ways(elements: DataFrame) -> DataFrame:
    """Filter elements to ways and rename ``id`` to ``way_id``."""
    return elements.filter("kind = 'way'").withColumnRenamed("id", "way_id")


def explode_way_nodes(ways: DataFrame) -> DataFrame:
    """Explode each way into one row per node reference, with its position ``seq`` and ``node_id``."""
    return ways.select("way_id", F.posexplode("refs").alias("seq", "node_id"))


def build_way_lines(
    way_ids: DataFrame,
    way_nodes: DataFrame,
    nodes: DataFrame,
    bbox: BoundingBox = WORLD,
) -> DataFrame:
    """Build the ``line`` and the ``first`` and ``last`` node IDs of each requested way found in ``way_nodes``.

    ``line`` is null if any node is missing. ``in_box`` indicates whether any node is inside the bounding box.
    """
    lat, lon = F.col("lat"), F.col("lon")
    line = F.sort_array(
        F.collect_list(F.struct("seq", point(lon, lat).alias("point")))
    )["point"]
    return (
        way_nodes.join(way_ids, "way_id", "semi")
        .distinct()
        .join(get_current_nodes(nodes), F.col("node_id") == F.col("id"), "left")
        .groupBy("way_id")
        .agg(
            F.min_by("node_id", "seq").alias("first"),
            F.max_by("node_id", "seq").alias("last"),
            F.when(F.every(F.isnotnull("id")), line).alias("line"),
            F.some(BoundingBox(*bbox).holds(lat, lon)).alias("in_box"),
        )
    )


def explode_relation_members(elements: DataFrame) -> DataFrame:
    """Return one row per ``relation_id`` and member ``way_id``, which is null if the relation has no ways."""
    relations = elements.filter("kind = 'relation'")
    return relations.select(
        F.col("id").alias("relation_id"), F.explode_outer("refs").alias("way_id")
    )
