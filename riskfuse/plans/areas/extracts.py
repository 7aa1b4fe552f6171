"""Build the polygon layer for a metropolitan bounding box from closed ways and relations in map extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import GREATER_LONDON, WORLD, BoundingBox
from riskfuse.functions.projections import LON_LAT
from riskfuse.functions.tags import tag
from riskfuse.lake import Lake, materialize
from riskfuse.operators.columns import union_all
from riskfuse.plans.areas.layer import convert_to_degrees, write_boundary_layer
from riskfuse.plans.areas.outlines import (
    area_layer,
    filter_area_ways,
    build_way_polygons,
)
from riskfuse.plans.areas.relations import assemble_relations
from riskfuse.plans.ingest.maps import NODES, WAYS, ingest_extracts
from riskfuse.plans.maps.nodes import get_current_nodes
from riskfuse.plans.maps.ways import (
    get_current_elements,
    select_node_versions,
    explode_relation_members,
    explode_way_nodes,
    build_way_lines,
    select_ways,
)
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import read_table

_LAYER_COLUMNS = [
    "element",
    "id",
    "layer",
    "name",
    "tags",
    "polygons",
    "holes",
    "points",
    "area_deg2",
]


def is_area_relation() -> Column:
    """Return whether a relation is tagged as a boundary or multipolygon."""
    return tag("type").isin("boundary", "multipolygon")


def build_osm_areas(
    nodes: DataFrame,
    elements: DataFrame,
    relations: DataFrame,
    box: BoundingBox,
    lake: Lake,
) -> DataFrame:
    """Build polygons for the ``relations`` and area ways in the current ``elements`` that have a node in ``box``.

    Each row includes ``tags`` and ``wkb``; ``wkb`` is null for a relation that cannot be assembled. Lines for
    area ways and relation members are looked up and built in a single pass.
    """
    ways = select_ways(elements)
    members = explode_relation_members(relations)
    way_nodes = explode_way_nodes(ways)
    nodes_in_box = get_current_nodes(nodes).filter(
        BoundingBox(*box).holds(F.col("lat"), F.col("lon"))
    )
    way_nodes_in_box = way_nodes.join(
        nodes_in_box, F.col("node_id") == F.col("id"), "semi"
    )
    candidate_members = members.join(
        members.join(way_nodes_in_box, "way_id", "semi"), "relation_id", "semi"
    ).distinct()
    candidate_ways = union_all(
        [
            candidate_members,
            filter_area_ways(ways.join(way_nodes_in_box, "way_id", "semi")),
        ]
    )
    lines = materialize(
        candidate_ways.join(
            build_way_lines(candidate_ways, way_nodes, nodes, box), "way_id", "left"
        )
    )
    relation_polygons = assemble_relations(
        lines.filter(F.isnotnull("relation_id")), way_nodes, nodes, lake
    )
    relation_tags = relations.filter("kind = 'relation'").selectExpr(
        "kind AS element", "id", "tags"
    )
    way_columns = {
        "element": F.lit("way"),
        "id": F.col("way_id"),
        "polygons": F.lit(1),
        "holes": F.lit(0),
    }
    polygons = union_all(
        [
            relation_polygons.join(relation_tags, F.col("relation_id") == F.col("id")),
            build_way_polygons(
                lines.filter(F.isnull("relation_id")), way_nodes, nodes, box
            ).withColumns(way_columns),
        ]
    )
    areas = polygons.withColumns(
        {"layer": area_layer(), "name": tag("name"), "srid": F.lit(LON_LAT)}
    )
    return areas.select(*_LAYER_COLUMNS, "srid", "wkb")


def _ingest_map_elements(
    files: DataFrame, lake: Lake
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest the new extracts; return all node versions, the current ways and relations, and the area relations.

    Selecting the latest node version is deferred to the node lookup join so that both share one shuffle. The
    area relations are small and reused several times, so they are materialized separately.
    """
    ingested = ingest_extracts(files, lake)
    elements = materialize(
        get_current_elements(ingested.filter("kind != 'node'")).select(
            "kind", "id", "tags", "refs"
        )
    )
    relations = materialize(
        elements.filter((F.col("kind") == "relation") & is_area_relation())
    )
    # Force a sort-merge join; the table's small compressed size would otherwise trigger a broadcast of its many members.
    return select_node_versions(ingested), elements, relations.hint("merge")


def build_layer_from_extracts(
    files: DataFrame, lake: Lake, box: BoundingBox = WORLD
) -> DataFrame:
    """Ingest new extracts from ``files`` and overwrite the polygon layer with the current areas in ``box``."""
    nodes, elements, relations = _ingest_map_elements(files, lake)
    areas = build_osm_areas(nodes, elements, relations, box, lake)
    return overwrite_parquet(
        areas.filter(F.isnotnull("polygons")), lake.processed("extract_areas")
    )


def build_boundary_table_from_lake(
    spark: SparkSession, lake: Lake, box: BoundingBox = GREATER_LONDON
) -> DataFrame:
    """Rebuild the boundary table from all ingested nodes, ways and relations, preserving their tags.

    Ways and relations have separate ID spaces, so ``area_id`` is twice the ID, plus one for a relation.
    Relations that cannot be assembled are quarantined as missing geometry.
    """
    nodes, ways_and_relations = (
        spark.read.parquet(lake.processed(table.name)) for table in (NODES, WAYS)
    )
    elements = materialize(get_current_elements(ways_and_relations))
    areas = build_osm_areas(
        nodes, elements, elements.filter(area_layer().isNotNull()), box, lake
    ).select(
        F.expr("2 * id + int(element = 'relation') AS area_id"),
        "name",
        F.col("layer").alias("kind"),
        *[
            tag(name).try_cast("int").alias(name)
            for name in ("admin_level", "flood_zone")
        ],
        "tags",
        "srid",
        "wkb",
    )
    return write_boundary_layer(convert_to_degrees(areas), lake)


def boundaries_from_relations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble the area relations in landed map extracts into valid multipolygons."""
    lake = Lake.at(spark, output_dir)
    nodes, elements, relations = _ingest_map_elements(
        read_table(spark, data_dir, "map_extracts"), lake
    )
    members = explode_relation_members(relations)
    way_nodes = explode_way_nodes(select_ways(elements))
    names = relations.select(
        F.col("id").alias("relation_id"), tag("name").alias("name")
    )
    return names.join(
        assemble_relations(members, way_nodes, nodes, lake), "relation_id"
    ).select(
        "relation_id",
        "name",
        "status",
        "polygons",
        "holes",
        "area_deg2",
        F.hex("wkb").alias("wkb_hex"),
    )


def boundaries_from_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    box: BoundingBox = GREATER_LONDON,
) -> DataFrame:
    """Build the polygon layer for a metropolitan bounding box from landed map extracts, preserving all tags."""
    layer = build_layer_from_extracts(
        read_table(spark, data_dir, "map_extracts"), Lake.at(spark, output_dir), box
    )
    return layer.select(*_LAYER_COLUMNS, F.hex("wkb").alias("wkb_hex"))
