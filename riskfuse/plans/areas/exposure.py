"""Spatial joins of infrastructure, weather points and population to boundaries and flood areas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.operators.columns import union_all
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.latest import latest_per_key
from riskfuse.operators.points import drop_null_coordinates
from riskfuse.plans.areas.layer import area_km2, is_boundary, standardise_areas
from riskfuse.plans.areas.locating import (
    build_boundary_index,
    build_flood_and_boundary_indexes,
    build_flood_index,
    aggregate_per_boundary,
)
from riskfuse.plans.maps.nodes import (
    get_current_facilities,
    flag_infrastructure,
    infrastructure_counts,
)
from riskfuse.plans.population.figures import get_current_figures
from riskfuse.plans.population.raster import explode_valid_pixels
from riskfuse.sources.tables import read_tables


def count_infrastructure_per_boundary(nodes: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the current nodes, facilities and hospitals inside each boundary."""
    count_cols = ["nodes", "facilities", "hospitals"]
    totals = aggregate_per_boundary(
        build_boundary_index(areas),
        flag_infrastructure(nodes),
        *infrastructure_counts()
    )
    return totals.select("area_id", "name", "admin_level", *count_cols).fillna(
        0, count_cols
    )


def _area_priority_key(level_col: str) -> Column:
    """Build a ``max_by`` key that prefers the highest level (nulls lowest), then the smallest ``area_id``."""
    return F.struct(level_col, F.bitwise_not("area_id"))


def find_flooded_facilities(nodes: DataFrame, areas: DataFrame) -> DataFrame:
    """Return facilities inside flood areas, with their most severe zone and its smallest matching ``area_id``."""
    return (
        build_flood_index(areas)
        .locate(get_current_facilities(nodes))
        .groupBy("id", "amenity", "name")
        .agg(
            F.max("flood_zone").alias("flood_zone"),
            F.max_by("area_id", _area_priority_key("flood_zone")).alias("area_id"),
            F.count("*").cast("int").alias("areas"),
        )
    )


def find_finest_boundaries(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each fetch with the most granular boundary containing its point, and the match count.

    A city is polled at the same few points for years, so points are deduplicated before the spatial join.
    """
    fetches = reports.select("fetch_id", "coord.lat", "coord.lon")
    boundary_index = build_boundary_index(areas, "name", "admin_level")
    boundary_struct = F.struct(
        "area_id", F.col("name").alias("area_name"), "admin_level"
    )
    point_boundaries = (
        boundary_index.locate(
            drop_null_coordinates(fetches.select("lat", "lon")).distinct()
        )
        .groupBy("lat", "lon")
        .agg(
            F.max_by(boundary_struct, _area_priority_key("admin_level")).alias(
                "finest"
            ),
            F.count("*").cast("int").alias("matches"),
        )
        .select("lat", "lon", "finest.*", "matches")
    )
    enriched_fetches = join_lookup(
        fetches.distinct(), point_boundaries, ["lat", "lon"], "left"
    )
    return enriched_fetches.drop("lat", "lon").fillna(0, ["matches"])


def sum_population_per_boundary(tiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum the raster population inside each boundary, both in total and within flood areas."""
    pixels = explode_valid_pixels(tiles)
    flood_index, boundary_index = build_flood_and_boundary_indexes(areas)
    # Union flooded pixels back in under a different column name to avoid grouping by pixel.
    flooded_pixels = flood_index.inside_any(pixels).withColumnRenamed(
        "people", "flooded_people"
    )
    totals = aggregate_per_boundary(
        boundary_index,
        union_all([pixels, flooded_pixels]),
        F.count("people").alias("pixels"),
        F.sum("people").alias("people"),
        F.sum("flooded_people").alias("flooded_people"),
    )
    totals = totals.select(
        "area_id", "name", "pixels", "people", "flooded_people"
    ).fillna(0)
    return totals.withColumn("flooded_share", F.try_divide("flooded_people", "people"))


def compute_population_density(
    areas: DataFrame, city_codes: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute the area and density of each boundary with a region code, using the region's latest population."""
    density = F.when(F.col("area_km2") > 0, F.col("population") / F.col("area_km2"))
    latest_population = latest_per_key(
        get_current_figures(demographics), ["region_code"], "year"
    )
    return (
        standardise_areas(areas, is_boundary())
        .select("area_id", "name", area_km2().alias("area_km2"))
        .join(city_codes, "name")
        .join(latest_population, "region_code", "left")
        .select("area_id", "region_code", "area_km2", "year", "population")
        .withColumn("people_per_km2", density)
    )


def boundary_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the map nodes and facilities inside each administrative area."""
    return count_infrastructure_per_boundary(
        *read_tables(spark, data_dir, "map_nodes", "map_areas")
    )


def facilities_in_flood_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospitals, schools and other facilities located in a flood zone."""
    return find_flooded_facilities(
        *read_tables(spark, data_dir, "map_nodes", "map_areas")
    )


def reports_to_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each weather report to its most granular administrative area, by coordinates."""
    return find_finest_boundaries(
        *read_tables(spark, data_dir, "weather_reports", "map_areas")
    )


def boundary_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total and flood-zone population of each administrative area."""
    return sum_population_per_boundary(
        *read_tables(spark, data_dir, "population_tiles", "map_areas")
    )


def area_population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's population density from its boundary area."""
    return compute_population_density(
        *read_tables(spark, data_dir, "map_areas", "city_codes", "demographics")
    )
