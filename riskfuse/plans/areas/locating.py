"""Point-in-polygon joins against the boundaries and flood areas of the polygon layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.operators.containment import AreaIndex
from riskfuse.plans.areas.layer import is_boundary, is_flood_area, standardise_areas
from riskfuse.plans.steps import run_concurrently


def build_flood_index(areas: DataFrame) -> AreaIndex:
    """Build a spatial index of flood areas with their ``flood_zone``."""
    return AreaIndex.build(standardise_areas(areas, is_flood_area()), ["flood_zone"])


def build_boundary_index(areas: DataFrame, *attributes: str) -> AreaIndex:
    """Build a spatial index of boundaries with the given attribute columns."""
    return AreaIndex.build(standardise_areas(areas, is_boundary()), attributes)


def build_flood_and_boundary_indexes(areas: DataFrame) -> list[AreaIndex]:
    """Build the flood and boundary indexes concurrently."""
    return run_concurrently(
        areas.sparkSession,
        lambda: build_flood_index(areas),
        lambda: build_boundary_index(areas),
    )


def with_flood_zone(points: DataFrame, flood_index: AreaIndex) -> DataFrame:
    """Add the highest ``flood_zone`` containing each distinct point, or 0 if there is none."""
    return flood_index.summarise(points, flood_zone=F.zeroifnull(F.max("flood_zone")))


def aggregate_per_boundary(
    boundary_index: AreaIndex, points: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return every boundary with its geometry and aggregates over the points it contains (null if there are none)."""
    totals = boundary_index.locate(points).groupBy("area_id").agg(*aggregates)
    return boundary_index.areas.join(totals, "area_id", "left")
