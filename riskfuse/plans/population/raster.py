"""Converts the population density raster to pixels and index grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.grid import cell_centre, cell_from_point
from riskfuse.functions.sphere import KM_PER_DEGREE
from riskfuse.sources.tables import read_table


def explode_valid_pixels(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per valid ``pixel``, with its centre, density ``value`` and ``people`` count."""
    unique_tiles = tiles.dropDuplicates(["tile_id", "west", "north"])
    pixels = unique_tiles.select("*", F.posexplode("density").alias("pixel", "raw"))
    step = F.col("step")
    density = F.col("raw").cast("double")
    lat = F.col("north") - (F.expr("pixel DIV width") + 0.5) * step
    lon = F.col("west") + (F.expr("pixel % width") + 0.5) * step
    population = density * F.pow(KM_PER_DEGREE * step, 2) * F.cos(F.radians(lat))
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return pixels.filter((density >= 0) & (density < float("inf"))).select(
        "tile_id",
        "pixel",
        lat.alias("lat"),
        lon.alias("lon"),
        density.alias("value"),
        population.alias("people"),
    )


def get_populated_cells(tiles: DataFrame) -> DataFrame:
    """Aggregate valid pixels by grid cell and add the cell centre as ``lat`` and ``lon``."""
    return (
        explode_valid_pixels(tiles)
        .groupBy(cell_from_point())
        .agg(
            F.count("*").alias("pixels"),
            F.avg("value").alias("density"),
            F.sum("people").alias("people"),
        )
        .select("*", *cell_centre("lat", "lon"))
    )


def population_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the population raster into density and population counts on the index grid."""
    cells = get_populated_cells(read_table(spark, data_dir, "population_tiles"))
    return cells.select(*cell_centre(), "pixels", "density", "people")
