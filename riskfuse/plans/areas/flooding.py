"""Flood zone coverage of administrative areas, land-use areas and buildings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.tags import tag
from riskfuse.lake import materialize
from riskfuse.operators.columns import union_all
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.latest import earliest_per_key
from riskfuse.operators.overlay import compute_coverage_fractions
from riskfuse.plans.areas.layer import (
    HIGHEST_FLOOD_ZONE,
    is_flood_area,
    standardise_areas,
    srid_or_default,
)
from riskfuse.plans.areas.outlines import build_way_polygons
from riskfuse.sources.tables import read_table, read_tables


def compute_flood_coverage(areas: DataFrame) -> DataFrame:
    """Compute the exact fraction of each boundary and land-use area in any flood zone and in the highest zone.

    Identical geometries are deduplicated before the overlay to avoid pairwise comparisons between copies.
    """
    is_land = F.col("kind").isin("boundary", "landuse")
    geometry_key = F.concat_ws(
        "/",
        F.sha2("wkb", 256),
        srid_or_default(),
        F.when(is_flood_area(), F.col("flood_zone")),
    )
    keyed_areas = areas.filter(is_land | is_flood_area()).withColumn(
        "shape", geometry_key
    )
    layer = materialize(
        standardise_areas(
            earliest_per_key(keyed_areas, ["shape"], "area_id"), F.lit(True)
        )
    )
    is_highest_zone = is_flood_area() & (F.col("flood_zone") == HIGHEST_FLOOD_ZONE)
    coverage_filters = {"flood_share": is_flood_area(), "high_share": is_highest_zone}
    coverage = layer.filter(is_land).join(
        compute_coverage_fractions(layer, is_land, coverage_filters), "area_id", "left"
    )
    land_areas = keyed_areas.filter(is_land).select("area_id", "kind", "shape")
    return join_lookup(
        land_areas, coverage.select("shape", *coverage_filters), ["shape"]
    ).drop("shape")


def compute_building_flood_coverage(
    ways: DataFrame, way_nodes: DataFrame, nodes: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the fraction of each building footprint in any flood zone and in the highest zone."""
    footprints = build_way_polygons(
        ways.filter(tag("building").isNotNull()), way_nodes, nodes
    )
    # Way and area IDs can collide, so assign even IDs to buildings and odd IDs to flood areas.
    building_areas = footprints.selectExpr(
        "2 * way_id AS area_id", "'landuse' AS kind", "srid", "wkb"
    )
    flood_areas = areas.filter(is_flood_area()).withColumn(
        "area_id", 2 * F.col("area_id") + 1
    )
    coverage = compute_flood_coverage(
        materialize(union_all([building_areas, flood_areas]))
    )
    return coverage.selectExpr("area_id DIV 2 AS way_id", "flood_share", "high_share")


def area_flood_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay administrative and land-use areas with flood zones to compute their flood coverage."""
    return compute_flood_coverage(read_table(spark, data_dir, "map_areas"))


def building_flood_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay building footprints with flood zones to identify buildings at risk."""
    return compute_building_flood_coverage(
        *read_tables(spark, data_dir, "map_ways", "way_nodes", "map_nodes", "map_areas")
    )
