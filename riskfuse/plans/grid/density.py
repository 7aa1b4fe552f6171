"""Density index: the number of (weather report, map node) pairs in each grid cell.

The pairs are never materialized. Each input is counted per cell and the counts are multiplied, so the
single shuffle carries one row per cell per task, even for skewed cells such as city centres.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse import filesystem
from riskfuse.functions.grid import (
    CELL_COLUMNS,
    CELLS_PER_DEGREE,
    cell_centre,
    cell_from_point,
)
from riskfuse.functions.scores import density_score
from riskfuse.lake import Lake, cached, attach_observation
from riskfuse.operators.columns import union_all
from riskfuse.operators.points import drop_null_coordinates
from riskfuse.plans.ingest.maps import NODES, ingest_pbf, ingest_xml
from riskfuse.plans.ingest.raw_zone import RAW_MAPS, RAW_WEATHER, read_landed_files
from riskfuse.plans.ingest.weather import ingest_weather
from riskfuse.plans.maps.nodes import flag_infrastructure, infrastructure_counts
from riskfuse.plans.steps import run_steps, run_concurrently
from riskfuse.sinks import files
from riskfuse.sources.landing import MIN_EXTRACT_BYTES, list_landing_folder
from riskfuse.sources.tables import read_tables

log = logging.getLogger(__name__)

CURATED_NAME = "grid_density"
INDEX_COLUMNS = ["lat_round", "lon_round", "geo_density", "uvi"]


def _report_cells(reports: DataFrame) -> DataFrame:
    return drop_null_coordinates(
        reports.filter(F.isnotnull("dt")).select("coord.lat", "coord.lon")
    ).select(cell_from_point())


def count_per_cell(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count ``reports`` and ``nodes`` in each cell that has both. Also supports streaming DataFrames."""
    inputs = [
        _report_cells(reports).withColumn("is_node", F.lit(False)),
        drop_null_coordinates(nodes).select(
            *cell_from_point(), F.lit(True).alias("is_node")
        ),
    ]
    return (
        union_all(inputs)
        .groupBy(CELL_COLUMNS)
        .agg(
            F.count_if(~F.col("is_node")).alias("reports"),
            F.count_if("is_node").alias("nodes"),
        )
        .filter("reports > 0 AND nodes > 0")
    )


def compute_density_index(reports: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return per-cell counts with the cell centre, pair count (``geo_density``) and ``uvi`` score."""
    pair_count = F.col("reports") * F.col("nodes")
    return count_per_cell(reports, nodes).select(
        *cell_centre(),
        "*",
        pair_count.alias("geo_density"),
        density_score(pair_count).alias("uvi"),
    )


def write_density_index(reports: DataFrame, nodes: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the curated density index and log the total pair count."""
    total_pairs = F.sum(F.col("geo_density").cast("decimal(38, 0)"))
    index, observation = attach_observation(
        compute_density_index(reports, nodes).drop(*CELL_COLUMNS), pairs=total_pairs
    )
    stored = files.overwrite_parquet(index, lake.curated(CURATED_NAME))
    log.info("joined pairs of a report and a node: %d", observation.get["pairs"] or 0)
    return stored


def export_density_grid(index: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the CSV and GeoJSON exports of the density index and return the GeoJSON features."""
    # Adjacent cells derive their shared edge from the same value, so its coordinates match exactly.
    (south, north), (west, east) = (
        [(F.col(axis) + offset) / CELLS_PER_DEGREE for offset in (-0.5, 0.5)]
        for axis in CELL_COLUMNS
    )
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    ring = F.array(*[F.array(lon, lat) for lon, lat in corners])
    polygon = F.struct(
        F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")
    )
    with cached(index):
        files.export_csv(index.select(INDEX_COLUMNS), lake.export("grid_density_csv"))
        return files.export_geojson(
            index, lake.export("grid_density_geojson"), polygon, INDEX_COLUMNS
        )


def count_nodes_per_cell(nodes: DataFrame) -> DataFrame:
    """Count the current nodes, facilities and hospitals in each cell."""
    return (
        flag_infrastructure(nodes)
        .groupBy(cell_from_point())
        .agg(*infrastructure_counts())
    )


def compute_node_density(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the density index from distinct nodes instead of pairs, scoring only cells with weather reports."""
    observed_cells = (
        _report_cells(reports).distinct().withColumn("observed", F.lit(True))
    )
    return (
        count_nodes_per_cell(nodes)
        .join(observed_cells, CELL_COLUMNS, "left")
        .select(*cell_centre(), "nodes", "facilities", "hospitals", "observed")
        .fillna(False)
        .withColumn("uvi", F.when(F.col("observed"), density_score(F.col("nodes"))))
    )


def index_landed_files(
    weather_files: DataFrame,
    map_files: DataFrame,
    lake: Lake,
    max_files: int | None = None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run the ingest, compact and index steps. Safe to rerun after an interruption.

    PBF extracts in the lake's raw zone are also ingested. The node table is compacted into at most
    ``max_files`` files, which defaults to the number of cores with a minimum of ten.
    """
    spark = weather_files.sparkSession
    compacted_path = lake.processed(f"{NODES.name}_compact")

    def ingest() -> None:
        run_concurrently(
            spark,
            lambda: ingest_weather(weather_files, lake),
            lambda: ingest_xml(map_files, lake, min_bytes=MIN_EXTRACT_BYTES),
        )
        if filesystem.exists(spark, lake.raw(RAW_MAPS)):
            ingest_pbf(
                list_landing_folder(spark, lake.raw(RAW_MAPS), "*.osm.pbf"), lake
            )

    def compact() -> None:
        num_files = max_files or max(
            files.MAX_COMPACTED_FILES, spark.sparkContext.defaultParallelism
        )
        files.compact(spark, lake.processed(NODES.name), compacted_path, num_files)

    def index() -> DataFrame:
        reports, nodes = map(
            spark.read.parquet, (lake.processed("weather"), compacted_path)
        )
        return write_density_index(reports, nodes, lake)

    notices = lake.notices("landing_to_grid_index")
    return run_steps(spark, [ingest, compact, index], notices, stop_after=stop_after)


def grid_density_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate weather reports and map nodes by grid cell and write the density index."""
    reports, nodes = read_tables(spark, data_dir, "weather_reports", "map_nodes")
    return write_density_index(reports, nodes, Lake.at(spark, output_dir)).select(
        INDEX_COLUMNS
    )


def grid_geojson_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the density index as GeoJSON polygons and CSV for GIS tools."""
    index = compute_density_index(
        *read_tables(spark, data_dir, "weather_reports", "map_nodes")
    )
    ring = F.col("geometry.coordinates")[0]
    return export_density_grid(index, Lake.at(spark, output_dir)).select(
        "properties.*",
        ring[0][0].alias("west"),
        ring[0][1].alias("south"),
        ring[2][0].alias("east"),
        ring[2][1].alias("north"),
    )


def cell_infrastructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct map nodes and facilities in each grid cell."""
    return compute_node_density(
        *read_tables(spark, data_dir, "map_nodes", "weather_reports")
    )


def landing_to_grid_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Build the curated density index from landed weather and map files in one restartable run.

    Files are read from both the lake's raw zone and the archive tables in the data directory.
    """
    lake = Lake.at(spark, output_dir)
    weather_files = read_landed_files(
        spark, data_dir, "weather_files", lake.raw(RAW_WEATHER), "*.json"
    )
    map_files = read_landed_files(
        spark, data_dir, "map_files", lake.raw(RAW_MAPS), "*.osm"
    )
    return index_landed_files(weather_files, map_files, lake, stop_after=stop_after)
