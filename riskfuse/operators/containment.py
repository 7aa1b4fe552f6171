"""Point-in-polygon lookup, implemented as a single equi-join on square tiles.

Each area is split into one *piece* per tile that it intersects. An interior piece contains every point
of its tile. A boundary piece stores the few edges that pass through the tile and whether the tile's
south-east corner is inside the area. A point is tested by tracing a path east to the tile's side and
then south to that corner; each edge that crosses the path flips the result. This is the even-odd
rule, so holes, exclaves and self-intersecting rings need no special handling.

The cost per point is therefore independent of an area's size and edge count. Areas are split in
tile coordinates. Tile sizes are powers of two, so the conversion from degrees is exact.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.functions.geometry import (
    BOUNDS,
    has_valid_bounds,
    part_counts,
    ring_edges,
)
from riskfuse.functions.grid import BoundingBox
from riskfuse.lake import materialize_with_metrics
from riskfuse.operators.joins import Lookup, join_lookup, estimate_total_bytes
from riskfuse.operators.points import aggregate_per_point

log = logging.getLogger(__name__)

# A tile at level n is 2^n degrees wide. The finest is about a metre.
_FINEST_LEVEL = -17

# Areas share one grid level so that each point needs a single lookup. Only areas whose ideal level
# is at least this much coarser, such as a continent with few vertices, get a separate grid.
_LEVEL_STEP = 5

# Most pieces have at most this many edges.
_FEW_EDGES = 6

# Coordinates outside these bounds cannot be degrees under any convention.
_COORDINATE_BOUNDS = BoundingBox(-360, -360, 360, 360)


def _choose_grid_level() -> Column:
    """Return the grid level at which an area intersects about as many tiles as it has edges."""
    width = F.expr("max_lon - min_lon")
    height = F.expr("max_lat - min_lat")
    num_edges = part_counts(F.col("geometry"))["points"]
    tile_size = F.greatest(
        F.sqrt(width * height / num_edges), 2 * (width + height) / num_edges
    )
    return F.greatest(F.log2(tile_size), F.lit(_FINEST_LEVEL))


def _tile_key(row: str, column: str) -> Column:
    """Pack a tile's ``level``, row and column into a single bigint, the fastest type of join key."""
    return F.expr(f"shiftleft(bigint(level), 56) + shiftleft({row}, 28) + {column}")


def _x_at(edge: str, y: str) -> str:
    """Return SQL that interpolates the x coordinate of a non-horizontal edge at ``y``."""
    fraction = f"({y} - {edge}.south) / ({edge}.north - {edge}.south)"
    return f"{edge}.south_x + {fraction} * ({edge}.north_x - {edge}.south_x)"


def _extract_edges(areas: DataFrame) -> DataFrame:
    """Return one row per ``edge``, with its direction normalized so that adjacent areas agree on a shared border."""
    edge = """struct(
        tiles_per_degree * least(a.y, b.y) AS south,
        tiles_per_degree * greatest(a.y, b.y) AS north,
        tiles_per_degree * if(a.y < b.y, a.x, b.x) AS south_x,
        tiles_per_degree * if(a.y < b.y, b.x, a.x) AS north_x
    )"""
    rings = areas.withColumn("ring", F.explode(F.flatten("geometry")))
    return rings.select("*", F.inline(ring_edges(F.col("ring")))).withColumn(
        "edge", F.expr(edge)
    )


def _edges_by_tile(areas: DataFrame) -> DataFrame:
    """Return one row per ``edge`` and tile it intersects, flagging whether it ``enters`` from the south.

    The corner accounts for the entire boundary east of the tile, but only up to the y coordinate of a
    vertex where that boundary joins one of the tile's own edges. That coordinate is the edge's ``turn``.
    """
    column_bounds = {
        "first": F.expr(
            f"floor(if(edge.south < row, {_x_at('edge', 'row')}, edge.south_x))"
        ),
        "last": F.expr(
            f"floor(if(row + 1 <= edge.north, {_x_at('edge', 'row + 1')}, edge.north_x))"
        ),
    }
    turn = "CASE WHEN first > column THEN edge.south WHEN last > column THEN edge.north ELSE double('inf') END"
    return (
        _extract_edges(areas)
        .withColumn(
            "row", F.expr("explode(sequence(floor(edge.south), floor(edge.north)))")
        )
        .withColumns(column_bounds)
        .withColumn("column", F.explode(F.sequence("first", "last")))
        .withColumn("enters", F.expr("edge.south < row AND column = first"))
        .withColumn("edge", F.col("edge").withField("turn", F.expr(turn)))
    )


def _split_areas_by_tile(areas: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per area and ``tile`` it intersects. Interior pieces have null ``edges``."""
    scanline_window = Window.partitionBy("area_id", "row").orderBy("column")
    corner_inside = (
        F.sum("entries").over(scanline_window.rowsBetween(Window.unboundedPreceding, 0))
        % 2
        == 1
    )
    boundary_pieces = (
        _edges_by_tile(areas)
        .repartition("area_id", "row")
        .groupBy("area_id", "row", "column", "level", *attributes)
        .agg(
            F.collect_list("edge").alias("edges"), F.count_if("enters").alias("entries")
        )
        .withColumns(
            {
                "corner_inside": corner_inside,
                "next": F.lead("column").over(scanline_window),
            }
        )
    )
    # Scanline fill: if a corner is inside, all tiles east of it up to the next boundary piece are interior.
    filled = F.expr("explode(sequence(column, if(corner_inside, next - 1, column)))")
    return boundary_pieces.withColumn("filled", filled).select(
        _tile_key("row", "filled").alias("tile"),
        "level",
        "area_id",
        *attributes,
        "corner_inside",
        F.expr("if(filled = column, edges, NULL) AS edges"),
    )


def _piece_contains_point(x: str, y: str) -> Column:
    """Return whether a piece contains the point, given in tile coordinates."""

    def crosses_path_to_corner(edge: str) -> str:
        crosses_east_ray = (
            f"{edge}.south <= {y} AND {y} < {edge}.north AND {x} < {_x_at(edge, y)}"
        )
        return f"({crosses_east_ray}) != ({edge}.turn <= {y})"

    # Spark compiles expressions but interprets lambdas, so unroll the first few edges and use a lambda for the rest.
    remaining = f"filter(slice(edges, {_FEW_EDGES + 1}, size(edges)), e -> {crosses_path_to_corner('e')})"
    counts = [
        f"int({crosses_path_to_corner(f'get(edges, {i})')})" for i in range(_FEW_EDGES)
    ]
    counts.append(f"size({remaining})")
    crossings = " + ".join(
        f"if(size(edges) > {i}, {count}, 0)" for i, count in enumerate(counts)
    )
    return F.expr(f"edges IS NULL OR corner_inside = (({crossings}) % 2 = 0)")


@dataclass(frozen=True)
class AreaIndex:
    """A spatial index for joining areas to points with ``lat`` and ``lon`` columns.

    ``areas`` holds the rows that the index was built from, materialized to avoid decoding them again.
    """

    areas: DataFrame
    attributes: Sequence[str]
    levels: Sequence[int]
    pieces: Lookup

    @classmethod
    def build(cls, areas: DataFrame, attributes: Sequence[str] = ()) -> "AreaIndex":
        """Build an index from rows with a unique ``area_id``, a ``geometry`` and its bounds."""
        is_valid = has_valid_bounds() & _COORDINATE_BOUNDS.meets(*map(F.col, BOUNDS))
        ideal_level = _choose_grid_level()
        num_edges = F.when(is_valid, part_counts(F.col("geometry"))["points"])
        mean_level = F.ceil(F.sum(num_edges * ideal_level) / F.sum(num_edges))
        areas, area_metrics = materialize_with_metrics(
            areas, level=mean_level, unusable=F.count_if(~is_valid)
        )
        if area_metrics["unusable"]:
            log.warning(
                "%d area(s) hold no point, since their coordinates cannot be degrees",
                area_metrics["unusable"],
            )
        base_level = area_metrics["level"] or 0
        level = base_level + _LEVEL_STEP * F.greatest(
            F.floor((ideal_level - base_level) / _LEVEL_STEP), F.lit(0)
        )
        grid_columns = {"level": level, "tiles_per_degree": F.pow(2.0, -level)}
        pieces = _split_areas_by_tile(
            areas.filter(is_valid).withColumns(grid_columns), attributes
        )

        pieces, piece_metrics = materialize_with_metrics(
            pieces, levels=F.collect_set("level"), size=estimate_total_bytes(pieces)
        )
        lookup = Lookup(pieces.drop("level"), piece_metrics["size"])
        return cls(
            areas, attributes, sorted(piece_metrics["levels"]) or [base_level], lookup
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing area."""
        return self._join(points, "inner").select(
            *points.columns, "area_id", *self.attributes
        )

    def inside_any(self, points: DataFrame) -> DataFrame:
        """Return the distinct points that lie in at least one area."""
        if len(self.levels) == 1:
            return self._join(points, "semi").select(points.columns)
        return aggregate_per_point(
            self._join(points, "semi"), points, _grids=F.count("*")
        ).drop("_grids")

    def summarise(self, points: DataFrame, **aggregates: Column) -> DataFrame:
        """Return every distinct point with aggregates over the areas that contain it.

        The aggregates must ignore rows in which ``area_id`` and the attributes are null.
        """
        return aggregate_per_point(self._join(points, "left"), points, **aggregates)

    def _join(self, points: DataFrame, how: str) -> DataFrame:
        grids = F.array(
            *[F.struct(F.lit(level), F.lit(2.0**-level)) for level in self.levels]
        )
        lat = F.col("lat")
        lon = F.col("lon")
        scale = F.col("tiles_per_degree")
        probes = (
            points.select("*", F.inline(grids).alias("level", "tiles_per_degree"))
            .withColumns({"_x": lon * scale, "_y": lat * scale})
            .withColumn(
                "tile",
                F.when(
                    _COORDINATE_BOUNDS.holds(lat, lon),
                    _tile_key("floor(_y)", "floor(_x)"),
                ),
            )
        )
        return join_lookup(
            probes, self.pieces, ["tile"], how, _piece_contains_point("_x", "_y")
        )
