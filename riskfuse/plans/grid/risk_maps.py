"""Risk maps built from scored cells: quantile classes, grid pyramids, contiguous zones and area scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.geometry import to_geojson
from riskfuse.functions.grid import (
    CELL_COLUMNS,
    cell_centre,
    cell_from_id,
    cell_id,
    z_order,
)
from riskfuse.functions.numbers import floor_div
from riskfuse.lake import Lake, cached
from riskfuse.operators.columns import alias_columns
from riskfuse.operators.components import Graph, connected_components
from riskfuse.operators.containment import AreaIndex
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.ranking import top_per_group, with_rank
from riskfuse.plans.areas.locating import build_boundary_index, aggregate_per_boundary
from riskfuse.plans.grid.cells import score_cells_from_dir
from riskfuse.plans.steps import run_concurrently
from riskfuse.sinks.files import export_csv, export_geojson
from riskfuse.sources.tables import read_table

HIGH_RISK_UVI = 250.0
BLOCK_SIZES = (4, 16, 64, 256)

# Corner IDs use the cell ID encoding, offset above all cell IDs so a component's minimum node ID is a cell.
_CORNER_ID_OFFSET = 2**62


def _filter_scored_cells(cells: DataFrame) -> DataFrame:
    return cells.filter(F.isnotnull("uvi"))


def _cell_aggregates() -> list[Column]:
    weighted_uvi = F.try_divide(F.sum(F.col("uvi") * F.col("people")), F.sum("people"))
    return [
        F.count("*").alias("cells"),
        F.sum("people").alias("people"),
        F.max("uvi").alias("max_uvi"),
        weighted_uvi.alias("weighted_uvi"),
    ]


def assign_quantile_classes(cells: DataFrame, classes: int = 5) -> DataFrame:
    """Assign each scored cell a ``risk_class``: its exact quantile among at-risk cells, or 0 if not at risk."""
    flagged = _filter_scored_cells(cells).select(
        *cell_centre(), "uvi", (F.col("uvi") > 0).alias("at_risk")
    )
    quantile = 1 + floor_div(classes * (F.col("rank") - 1), F.col("group_rows"))
    risk_class = F.when(F.col("at_risk"), quantile).otherwise(0).cast("int")
    ranked = with_rank(flagged, F.col("uvi"), ["at_risk"])
    return ranked.select(
        "lat_round", "lon_round", "uvi", risk_class.alias("risk_class")
    )


def build_pyramid(
    cells: DataFrame, block_sizes: Sequence[int] = BLOCK_SIZES
) -> DataFrame:
    """Roll up scored cells into square blocks of each size in a single aggregation."""
    block_size = F.col("block_size")
    row, col = (floor_div(F.col(axis), block_size).cast("int") for axis in CELL_COLUMNS)
    levels = _filter_scored_cells(cells).withColumn(
        "block_size", F.explode(F.lit(list(block_sizes)))
    )
    return levels.groupBy(
        block_size, row.alias("block_row"), col.alias("block_col")
    ).agg(*_cell_aggregates())


def find_contiguous_zones(
    cells: DataFrame, min_uvi: float = HIGH_RISK_UVI
) -> DataFrame:
    """Label each high-risk cell with its zone, a connected component of adjacent high-risk cells.

    Cells are adjacent if and only if they share a corner, so adding an edge from each cell to its
    four corners builds the graph without a join.
    """
    row, col = map(F.col, CELL_COLUMNS)
    corner_ids = [
        _CORNER_ID_OFFSET + cell_id(row + dy, col + dx)
        for dy in (0, 1)
        for dx in (0, 1)
    ]
    graph = Graph.of(
        cells.filter(F.col("uvi") >= min_uvi).select(
            cell_id(row, col).alias("src"),
            F.posexplode(F.array(*corner_ids)).alias("corner", "dst"),
            z_order(F.col("lat"), F.col("lon")).alias("place"),
            *cell_centre(),
            "people",
            "uvi",
        )
    )
    labels = connected_components(graph)
    members = graph.edges.filter("corner = 0").join(
        labels, F.col("src") == F.col("node")
    )
    zone_aggs = {
        "zone_cells": F.count("*"),
        "zone_people": F.sum("people"),
        "zone_peak": F.max("uvi"),
    }
    zones = (
        members.groupBy("component")
        .agg(*alias_columns(zone_aggs))
        .select("*", *cell_from_id(F.col("component")))
        .select("component", *cell_centre("zone_lat", "zone_lon"), *zone_aggs)
    )
    cell_coords = members.select("component", "lat_round", "lon_round")
    return join_lookup(cell_coords, zones, ["component"]).drop("component")


def get_highest_risk_cells(
    cells: DataFrame, boundaries: AreaIndex, count: int = 5
) -> DataFrame:
    """Return the ``count`` highest-risk cells within each boundary."""
    located_cells = boundaries.locate(cells.filter("uvi > 0"))
    top_cells = top_per_group(
        located_cells, ["area_id"], [F.desc("uvi"), *CELL_COLUMNS], count
    )
    return top_cells.select("area_id", "place", *cell_centre(), "uvi", "people")


def export_boundary_scores(
    cells: DataFrame, boundaries: AreaIndex, lake: Lake
) -> DataFrame:
    """Overwrite the CSV and GeoJSON exports of boundary scores and return the GeoJSON features."""
    properties = ["area_id", "name", "cells", "people", "max_uvi", "weighted_uvi"]
    layer = aggregate_per_boundary(
        boundaries, _filter_scored_cells(cells), *_cell_aggregates()
    ).fillna(0, ["cells", "people"])
    with cached(layer):
        export_csv(layer.select(properties), lake.export("boundary_index_csv"))
        geometry = to_geojson(F.col("geometry"))
        return export_geojson(
            layer, lake.export("boundary_index_geojson"), geometry, properties
        )


def _load_cells_and_boundaries(
    spark: SparkSession, data_dir: str
) -> list[DataFrame | AreaIndex]:
    areas = read_table(spark, data_dir, "map_areas")
    return run_concurrently(
        spark,
        lambda: score_cells_from_dir(spark, data_dir),
        lambda: build_boundary_index(areas),
    )


def risk_classes(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """Bin grid cells into vulnerability quantiles for a map legend."""
    return assign_quantile_classes(score_cells_from_dir(spark, data_dir), classes)


def risk_map_pyramid(
    spark: SparkSession, data_dir: str, block_sizes: Sequence[int] = BLOCK_SIZES
) -> DataFrame:
    """Roll up the cell index to coarser grids for country-scale maps."""
    return build_pyramid(score_cells_from_dir(spark, data_dir), block_sizes)


def high_risk_zones(
    spark: SparkSession, data_dir: str, min_uvi: float = HIGH_RISK_UVI
) -> DataFrame:
    """Group adjacent high-vulnerability cells into contiguous zones."""
    return find_contiguous_zones(score_cells_from_dir(spark, data_dir), min_uvi)


def top_risk_cells(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """List the most vulnerable cells in each administrative area, for planners."""
    return get_highest_risk_cells(*_load_cells_and_boundaries(spark, data_dir), count)


def boundary_index_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export administrative areas with their population-weighted vulnerability for GIS tools."""
    cells, boundaries = _load_cells_and_boundaries(spark, data_dir)
    return export_boundary_scores(cells, boundaries, Lake.at(spark, output_dir)).select(
        "properties.*"
    )
