"""Build polygons from closed OSM ways."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.geometry import signed_area
from riskfuse.functions.grid import GREATER_LONDON, WORLD, BoundingBox
from riskfuse.functions.projections import LON_LAT
from riskfuse.functions.tags import tag
from riskfuse.functions.wkb import to_wkb
from riskfuse.lake import Lake
from riskfuse.operators.columns import with_column_once
from riskfuse.plans.maps.ways import build_way_lines
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import read_tables

# Tag keys that mark a closed way as an area, in order of precedence.
LAYERS = ("boundary", "landuse", "natural", "leisure", "amenity", "building")


def area_layer() -> Column:
    """Return the first ``LAYERS`` key present in the tags, or null if the element is not an area."""
    return F.coalesce(*[F.when(tag(key).isNotNull(), key) for key in LAYERS])


def filter_area_ways(ways: DataFrame) -> DataFrame:
    """Return the distinct ways tagged as areas, with their ``layer``, ``name`` and ``tags``."""
    area_ways = with_column_once(ways, "layer", area_layer()).filter(
        F.isnotnull("layer")
    )
    return area_ways.select(
        "way_id", "layer", tag("name").alias("name"), "tags"
    ).distinct()


def _build_area_lines(
    ways: DataFrame, way_nodes: DataFrame, nodes: DataFrame, box: BoundingBox
) -> DataFrame:
    """Build lines for the area ways that have any node version inside the bounding box."""
    if "line" in ways.columns:
        return ways
    in_box = BoundingBox(*box).holds(F.col("lat"), F.col("lon"))
    candidate_ways = filter_area_ways(ways)
    if box != WORLD:
        way_nodes_in_box = way_nodes.join(
            nodes.filter(in_box).select(F.col("id").alias("node_id")), "node_id", "semi"
        )
        candidate_ways = candidate_ways.join(way_nodes_in_box, "way_id", "semi")
    return build_way_lines(candidate_ways, way_nodes, nodes, box).join(
        filter_area_ways(ways), "way_id"
    )


def build_way_polygons(
    ways: DataFrame, way_nodes: DataFrame, nodes: DataFrame, box: BoundingBox = WORLD
) -> DataFrame:
    """Build unclipped ``wkb`` polygons, with all ``tags``, for closed, fully resolved area ways with a node in ``box``.

    Ways are prefiltered to those with any node version in the box. A task collects only the ring that the
    way's output row contains anyway. If ``ways`` is the output of :func:`filter_area_ways` already joined
    with :func:`build_way_lines` for this box, the existing lines are reused.
    """
    lines = _build_area_lines(ways, way_nodes, nodes, box).withColumn(
        "points", F.array_size("line")
    )
    return lines.filter("points >= 4 AND first = last AND in_box").select(
        "way_id",
        "layer",
        "name",
        "tags",
        "points",
        F.abs(signed_area(F.col("line"))).alias("area_deg2"),
        F.lit(LON_LAT).alias("srid"),
        to_wkb(F.array(F.array("line"))).alias("wkb"),
    )


def boundaries_from_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    box: BoundingBox = GREATER_LONDON,
) -> DataFrame:
    """Build the polygon layer for a metropolitan bounding box from map ways and nodes."""
    layer = build_way_polygons(
        *read_tables(spark, data_dir, "map_ways", "way_nodes", "map_nodes"), box
    )
    outlines = overwrite_parquet(
        layer, Lake.at(spark, output_dir).processed("outlines")
    )
    return outlines.select(
        "way_id", "layer", "name", "points", F.hex("wkb").alias("wkb_hex")
    )
