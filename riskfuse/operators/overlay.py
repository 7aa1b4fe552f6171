"""Compute the exact fraction of each area covered by other areas, counting overlaps once.

1. *Join.* Match each target to the covers with overlapping bounding boxes, using an equi-join on tiles.
2. *Balance.* Split each target into rectangular *windows* until each holds a bounded number of edges.
3. *Collect.* Group each area's edges into horizontal bands, and collect those in each window's latitude range.
4. *Aggregate.* Compute the covered area of each window independently, then sum per target.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.functions.geometry import BOUNDS, array_sum, has_valid_bounds, map_edges
from riskfuse.functions.trapezoids import TARGET_BIT, covered_areas
from riskfuse.lake import materialize, materialize_with_metrics, attach_observation
from riskfuse.operators.columns import alias_columns, with_column_once
from riskfuse.operators.joins import Lookup, join_lookup, estimate_total_bytes
from riskfuse.operators.partitioning import estimate_num_partitions

log = logging.getLogger(__name__)

# Windows are split while they exceed AREAS_PER_WINDOW, then into strips of about EDGES_PER_STRIP edges.
AREAS_PER_WINDOW = 256
EDGES_PER_STRIP = 512

# Caps the average number of strips per edge, so the work stays proportional to the input size.
_STRIPS_PER_EDGE = 8

_TILE = ["tile_size", "tile_x", "tile_y"]
_WINDOW_BOUNDS = ["west", "south", "east", "north"]
_WINDOW = ["target_id", *_WINDOW_BOUNDS]
_INTERSECTS_WINDOW = (
    "min_lon < east AND west < max_lon AND min_lat < north AND south < max_lat"
)

# Tile sizes are powers of 8 degrees, starting at 8^-3 (about 200 m). Each area uses the smallest size
# that is at least half its extent, so its bounding box touches at most 3 by 3 tiles.
_TILE_RATIO, _FINEST_LEVEL = 8.0, -3

# Band height is 4 times the mean edge height, so on average an edge spans at most 2.25 bands.
_BAND_EDGE_HEIGHTS, _BAND_BYTES_PER_EDGE = 4, 124


def _grid_index(coordinate: Column | str, cell_size: Column | str) -> Column:
    """Return the index of the tile or band that contains the coordinate."""
    return F.floor(F.try_divide(coordinate, cell_size))


def _explode_grid_range(low: Column | str, high: Column | str, size_col: str) -> Column:
    """Explode a coordinate range into one row per tile or band that it touches."""
    return F.explode(
        F.sequence(_grid_index(low, size_col), _grid_index(high, size_col))
    )


def _prepare_shapes(areas: DataFrame) -> DataFrame:
    """Return valid areas of nonzero height with their non-horizontal ``edges``, tile size and band height."""

    def build_edge(a: Column, b: Column) -> Column:
        return F.struct(
            F.least(a["y"], b["y"]).alias("south"),
            F.greatest(a["y"], b["y"]).alias("north"),
            F.when(a["y"] < b["y"], a["x"]).otherwise(b["x"]).alias("x"),
            F.try_divide(b["x"] - a["x"], b["y"] - a["y"]).alias("slope"),
        )

    edges = F.flatten(
        F.transform(F.flatten("geometry"), lambda ring: map_edges(ring, build_edge))
    )
    non_horizontal_edges = F.filter(edges, lambda e: e["south"] < e["north"])
    extent = F.expr("greatest(max_lon - min_lon, max_lat - min_lat)")
    level = F.greatest(F.ceil(F.log(_TILE_RATIO, extent / 2)), F.lit(_FINEST_LEVEL))
    total_edge_height = array_sum(
        F.transform("edges", lambda e: e["north"] - e["south"])
    )
    size_cols = {
        "tile_size": F.pow(_TILE_RATIO, level),
        "band_height": _BAND_EDGE_HEIGHTS * total_edge_height / F.size("edges"),
        "edge_count": F.size("edges"),
    }
    return (
        with_column_once(
            areas.filter(has_valid_bounds()), "edges", non_horizontal_edges
        )
        .filter(F.size("edges") > 0)
        .select("area_id", "role", *BOUNDS, *alias_columns(size_cols), "edges")
    )


def _group_edges_by_band(shapes: DataFrame) -> DataFrame:
    """Collect the ``edges`` for each area and ``band``."""
    return (
        shapes.select("area_id", "band_height", F.explode("edges").alias("edge"))
        .withColumn(
            "band", _explode_grid_range("edge.south", "edge.north", "band_height")
        )
        .groupBy("area_id", "band")
        .agg(F.collect_list("edge").alias("edges"))
    )


def _explode_box_tiles(boxes: DataFrame) -> DataFrame:
    """Explode each bounding box into one row per tile that it touches on its ``tile_size`` grid."""
    with_tile_x = boxes.withColumn(
        "tile_x", _explode_grid_range("min_lon", "max_lon", "tile_size")
    )
    return with_tile_x.withColumn(
        "tile_y", _explode_grid_range("min_lat", "max_lat", "tile_size")
    )


def _join_intersecting_boxes(
    targets: DataFrame, covers: DataFrame, tile_sizes: list[float]
) -> DataFrame:
    """Join each target, as a window, to the covers whose bounding boxes intersect it.

    To avoid duplicates, a pair matches only on the coarser of its two grids, in the tile where the overlap starts.
    """
    window_renames = dict(zip(["area_id", *BOUNDS], _WINDOW))
    overlap_starts_in_tile = F.expr(_INTERSECTS_WINDOW)
    for tile_col, target_min, cover_min in (
        ("tile_x", "west", "min_lon"),
        ("tile_y", "south", "min_lat"),
    ):
        overlap_starts_in_tile &= F.col(tile_col) == _grid_index(
            F.greatest(target_min, cover_min), "tile_size"
        )

    def explode_to_grids(
        boxes: DataFrame, size_filter: Callable[[Column, Column], Column]
    ) -> DataFrame:
        sizes = F.filter(
            F.lit(tile_sizes), lambda size: size_filter(size, F.col("tile_size"))
        )
        return _explode_box_tiles(boxes.withColumn("tile_size", F.explode(sizes)))

    def join_on_tiles(target_tiles: DataFrame, cover_tiles: DataFrame) -> DataFrame:
        windows = target_tiles.withColumnsRenamed(window_renames).select(
            *_TILE, *_WINDOW
        )
        return windows.join(cover_tiles, _TILE).filter(overlap_starts_in_tile)

    smaller_covers = join_on_tiles(
        _explode_box_tiles(targets),
        explode_to_grids(covers, lambda size, base: size >= base),
    )
    larger_covers = join_on_tiles(
        explode_to_grids(targets, lambda size, base: size > base),
        _explode_box_tiles(covers),
    )
    return smaller_covers.unionByName(larger_covers)


def _split_windows(
    df: DataFrame,
    min_col: str,
    max_col: str,
    box_cols: tuple[str, str],
    num_parts: Column,
) -> DataFrame:
    """Split windows into equal parts along one axis, keeping each area in the parts that it intersects."""
    start = F.col(min_col)
    part_size = (F.col(max_col) - F.col(min_col)) / num_parts
    first, last = (_grid_index(F.col(bound) - start, part_size) for bound in box_cols)
    # Pad by one part on each side to allow for rounding; the exact intersection filter follows.
    candidate_parts = F.sequence(
        F.greatest(first - 1, F.lit(0)), F.least(last + 1, num_parts - 1)
    )

    def part_boundary(index: Column) -> Column:
        return F.when(index == num_parts, F.col(max_col)).otherwise(
            start + index * part_size
        )

    return (
        df.withColumn("_part", F.explode(candidate_parts))
        .withColumns(
            {
                min_col: part_boundary(F.col("_part")),
                max_col: part_boundary(F.col("_part") + 1),
            }
        )
        .filter(_INTERSECTS_WINDOW)
        .drop("_part")
    )


def _balance_windows(
    window_areas: DataFrame, areas_per_window: int, edges_per_strip: int
) -> tuple[DataFrame, int]:
    """Split overloaded windows until none remain, regardless of skew. Return the result and the window count."""
    lon_cols = ("min_lon", "max_lon")
    lat_cols = ("min_lat", "max_lat")
    # Count only small areas: splitting does not reduce the load from those that span much of the window.
    is_small = F.expr(
        "2 * (max_lon - min_lon) < east - west AND 2 * (max_lat - min_lat) < north - south"
    )
    overlap_fraction = F.expr(
        "(least(north, max_lat) - greatest(south, min_lat)) / (max_lat - min_lat)"
    )
    num_edges = F.col("edge_count") * overlap_fraction
    # Strips much shorter than the edge height would only duplicate the edges.
    height_ratio = F.least(
        F.col("band_height") / _BAND_EDGE_HEIGHTS / F.expr("north - south"), F.lit(1)
    )
    num_strips = F.sum(num_edges) / F.greatest(
        F.sum(num_edges * height_ratio) / _STRIPS_PER_EDGE, F.lit(edges_per_strip)
    )
    while True:
        window_areas = materialize(window_areas)
        split_counts = window_areas.groupBy(_WINDOW).agg(
            F.ceil(F.sqrt((F.count_if(is_small) + 1) / areas_per_window)).alias(
                "_sides"
            ),
            F.ceil(num_strips).alias("_strips"),
        )
        metric_exprs = {
            "sides": F.max("_sides"),
            "strips": F.zeroifnull(F.sum("_strips")),
            "size": estimate_total_bytes(split_counts),
        }
        split_counts, metrics = materialize_with_metrics(split_counts, **metric_exprs)
        window_areas = join_lookup(
            window_areas, Lookup(split_counts, metrics["size"]), _WINDOW
        )
        if (metrics["sides"] or 1) == 1:
            return (
                _split_windows(
                    window_areas, "south", "north", lat_cols, F.col("_strips")
                ),
                metrics["strips"],
            )
        window_areas = _split_windows(
            window_areas, "west", "east", lon_cols, F.col("_sides")
        )
        window_areas = _split_windows(
            window_areas, "south", "north", lat_cols, F.col("_sides")
        ).drop("_sides", "_strips")


def _collect_window_edges(
    window_areas: DataFrame, bands: Lookup, num_partitions: int
) -> DataFrame:
    """Return one row per window, with the ``edges`` of its intersecting areas that overlap its latitude range."""
    overlap_south = F.greatest("south", "min_lat")
    overlap_north = F.least("north", "max_lat")
    window_bands = window_areas.withColumn(
        "band", _explode_grid_range(overlap_south, overlap_north, "band_height")
    )
    # An edge can span several bands; deduplicate by keeping only its first band within the window.
    return (
        join_lookup(window_bands, bands, ["area_id", "band"])
        .withColumn("edge", F.explode("edges"))
        .filter("edge.south < north AND south < edge.north")
        .filter(
            F.col("band")
            == _grid_index(F.greatest("edge.south", "south"), "band_height")
        )
        .repartition(num_partitions, *_WINDOW)
        .groupBy(_WINDOW)
        .agg(F.collect_list(F.struct("edge.*", "area_id", "role")).alias("edges"))
    )


def compute_coverage_fractions(
    areas: DataFrame,
    is_target: Column,
    layers: Mapping[str, Column],
    areas_per_window: int = AREAS_PER_WINDOW,
    edges_per_strip: int = EDGES_PER_STRIP,
) -> DataFrame:
    """Return the fraction of each target ``area_id`` that each named layer covers.

    ``is_target`` and each layer are predicates on ``areas``. Surface areas use the even-odd rule in
    planar degrees. Targets with zero area are omitted.
    """
    role_predicates = enumerate([is_target, *layers.values()], TARGET_BIT)
    role_mask = sum(
        F.when(predicate, 1 << bit).otherwise(0) for bit, predicate in role_predicates
    )
    selected_areas, observation = attach_observation(
        areas.withColumn("role", role_mask).filter("role > 0"),
        absurd=F.count_if(~has_valid_bounds()),
    )
    shapes, metrics = materialize_with_metrics(
        _prepare_shapes(selected_areas),
        tile_sizes=F.collect_set("tile_size"),
        edges=F.zeroifnull(F.sum("edge_count")),
    )
    if observation.get["absurd"]:
        log.warning(
            "%d area(s) are not overlaid, since their coordinates cannot be degrees",
            observation.get["absurd"],
        )
    targets, covers = (
        shapes.drop("edges")
        .withColumn("role", F.col("role").bitwiseAND(mask))
        .filter("role > 0")
        for mask in (1 << TARGET_BIT, ~(1 << TARGET_BIT))
    )
    self_pairs = targets.withColumns(
        dict(zip(_WINDOW, map(F.col, ["area_id", *BOUNDS])))
    ).filter(_INTERSECTS_WINDOW)
    cover_pairs = _join_intersecting_boxes(
        targets, covers, sorted(metrics["tile_sizes"]) or [1.0]
    ).select(self_pairs.columns)
    window_areas, num_strips = _balance_windows(
        cover_pairs.unionByName(self_pairs), areas_per_window, edges_per_strip
    )
    # Set the partition count explicitly: windows cost far more to process than their size in bytes suggests.
    num_partitions = estimate_num_partitions(
        areas.sparkSession, num_strips * edges_per_strip * _BAND_BYTES_PER_EDGE
    )
    windows = _collect_window_edges(
        window_areas,
        Lookup(_group_edges_by_band(shapes), _BAND_BYTES_PER_EDGE * metrics["edges"]),
        num_partitions,
    )

    surface_areas = covered_areas(F.array(*_WINDOW_BOUNDS), F.col("edges"), len(layers))
    window_coverage = windows.select(
        F.col("target_id").alias("area_id"), surface_areas.alias("surfaces")
    )
    total_area, *layer_areas = (
        F.sum(F.col("surfaces")[i]) for i in range(len(layers) + 1)
    )
    fractions = {
        name: F.try_divide(layer_area, total_area)
        for name, layer_area in zip(layers, layer_areas)
    }
    return window_coverage.groupBy("area_id").agg(*alias_columns(fractions)).dropna()
