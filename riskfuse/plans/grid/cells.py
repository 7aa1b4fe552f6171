"""Interpolate weather onto populated grid cells and compute their multiplicative vulnerability index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import CELL_COLUMNS, cell_centre, cell_from_point
from riskfuse.functions.scores import product_score
from riskfuse.functions.times import utc_month
from riskfuse.lake import Lake
from riskfuse.operators.columns import with_column_once
from riskfuse.operators.points import drop_null_coordinates
from riskfuse.operators.proximity import PointIndex
from riskfuse.plans.areas.locating import build_flood_index, with_flood_zone
from riskfuse.plans.population.raster import get_populated_cells
from riskfuse.plans.steps import run_concurrently
from riskfuse.plans.weather.reports import get_latest_reports, rain_or_zero
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import read_tables

# Maximum distance from a cell to a weather point, and the minimum distance used to cap interpolation weights.
SEARCH_RADIUS_KM = 10.0
MIN_DISTANCE_KM = 0.1

CURATED_NAME = "cell_index"

_POINT = ["point_lat", "point_lon"]


def _get_point_readings(reports: DataFrame, value_column: str) -> DataFrame:
    latest_reports = drop_null_coordinates(
        get_latest_reports(reports, "lat", "lon", value_column)
    )
    return latest_reports.withColumnsRenamed({"lat": "point_lat", "lon": "point_lon"})


def build_rainfall_index(
    reports: DataFrame, reach_km: float = SEARCH_RADIUS_KM
) -> PointIndex:
    """Build a spatial index of weather points with their mean ``rainfall``."""
    points = (
        _get_point_readings(reports, "rain_mm")
        .groupBy(_POINT)
        .agg(F.avg(rain_or_zero()).alias("rainfall"))
    )
    return PointIndex.build(points, reach_km)


def interpolate_monthly_temperatures(
    cells: DataFrame, reports: DataFrame, reach_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Interpolate temperature per cell and calendar month, weighting points within ``reach_km`` by inverse squared distance.

    Each point's twelve monthly means are packed into an array so that it is joined to each cell only once.
    """
    monthly_means = F.array(
        *[
            F.avg(F.when(F.col("month") == month, F.col("temp")))
            for month in range(1, 13)
        ]
    )
    readings = _get_point_readings(reports, "temp").withColumn(
        "month", utc_month(F.col("dt"))
    )
    temperature_index = PointIndex.build(
        readings.groupBy(_POINT).agg(monthly_means.alias("temps")), reach_km
    )
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(MIN_DISTANCE_KM)), 2)
    weighted_pairs = with_column_once(
        temperature_index.within_reach(cells), "weight", weight
    )
    weighted_mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    return (
        weighted_pairs.select("*", F.posexplode("temps").alias("place", "value"))
        .filter(F.isnotnull("value"))
        .groupBy(*CELL_COLUMNS, (F.col("place") + 1).alias("month"))
        .agg(
            F.count("*").cast("int").alias("points"),
            # Clamp the mean to the input range to guard against floating-point rounding error.
            F.least(F.greatest(weighted_mean, F.min("value")), F.max("value")).alias(
                "temp"
            ),
        )
    )


def score_cells(
    tiles: DataFrame,
    reports: DataFrame,
    areas: DataFrame,
    reach_km: float = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Compute ``uvi`` for each populated cell as the product of rainfall, flood zone and population density."""
    cells = get_populated_cells(tiles).drop("pixels")
    rainfall_index, flood_index = run_concurrently(
        tiles.sparkSession,
        lambda: build_rainfall_index(reports, reach_km),
        lambda: build_flood_index(areas),
    )
    enriched_cells = with_flood_zone(
        rainfall_index.nearest(cells).select(*cells.columns, "rainfall"), flood_index
    )
    return enriched_cells.withColumn(
        "uvi", product_score("rainfall", "flood_zone", "density")
    )


def score_cells_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from ``data_dir`` and score the populated cells."""
    return score_cells(
        *read_tables(
            spark, data_dir, "population_tiles", "weather_reports", "map_areas"
        )
    )


def read_cell_index(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the scored cells written by :func:`cell_product_index`, for use in downstream maps and models."""
    index = spark.read.parquet(lake.curated(CURATED_NAME))
    centres = index.withColumnsRenamed({"lat_round": "lat", "lon_round": "lon"})
    return centres.select(*cell_from_point(), "*")


def cell_nearest_weather(
    spark: SparkSession, data_dir: str, reach_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Assign each populated cell the rainfall of its nearest weather point."""
    tiles, reports = read_tables(spark, data_dir, "population_tiles", "weather_reports")
    nearest = build_rainfall_index(reports, reach_km).nearest(
        get_populated_cells(tiles).select(*CELL_COLUMNS, "lat", "lon")
    )
    return nearest.select(*cell_centre(), *_POINT, "distance_km", "rainfall")


def cell_temperature_surface(
    spark: SparkSession, data_dir: str, reach_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Interpolate monthly temperatures from the weather points onto the populated grid."""
    tiles, reports = read_tables(spark, data_dir, "population_tiles", "weather_reports")
    surface = interpolate_monthly_temperatures(
        get_populated_cells(tiles), reports, reach_km
    )
    return surface.select(*cell_centre(), "month", "points", "temp")


def cell_product_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each cell's vulnerability index: the product of rainfall, flood zone and population density."""
    cells = score_cells_from_dir(spark, data_dir)
    index = cells.select(
        *cell_centre(), "rainfall", "flood_zone", "density", "people", "uvi"
    )
    return overwrite_parquet(index, Lake.at(spark, output_dir).curated(CURATED_NAME))
