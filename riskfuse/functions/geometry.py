"""Measurements and conversions for the geometry representation defined in :mod:`riskfuse.functions.wkb`."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BOUNDS = ["min_lon", "min_lat", "max_lon", "max_lat"]

_MAX_COORDINATE = 1e12
_EDGES_TYPE = (
    "array<struct<a: struct<x: double, y: double>, b: struct<x: double, y: double>>>"
)


def point(x: Column, y: Column) -> Column:
    """Build the ``(x, y)`` struct for a ring vertex."""
    return F.struct(x.alias("x"), y.alias("y"))


def map_points(geometry: Column, *transforms: Callable[[Column], Column]) -> Column:
    """Apply ``transforms`` in sequence to every point, preserving the geometry's structure and order."""
    return F.transform(
        geometry,
        lambda polygon: F.transform(
            polygon, lambda ring: reduce(F.transform, transforms, ring)
        ),
    )


def part_counts(geometry: Column) -> dict[str, Column]:
    """Count the ``polygons``, ``rings`` and ``points`` in the geometry."""
    rings = F.flatten(geometry)
    return {
        "polygons": F.array_size(geometry),
        "rings": F.array_size(rings),
        "points": F.array_size(F.flatten(rings)),
    }


def bounds(geometry: Column) -> dict[str, Column]:
    """Return the bounding box columns, keyed by the names in ``BOUNDS``."""
    points = F.flatten(F.flatten(geometry))
    x, y = points["x"], points["y"]
    return dict(
        zip(BOUNDS, [F.array_min(x), F.array_min(y), F.array_max(x), F.array_max(y)])
    )


def has_valid_bounds() -> Column:
    """Check whether the ``BOUNDS`` columns are finite and small enough for safe arithmetic."""
    return F.greatest(*map(F.abs, BOUNDS)) < _MAX_COORDINATE


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges as ``(a, b)`` structs, including the closing edge from the last point to the first."""
    next_points = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.arrays_zip(ring, next_points).cast(_EDGES_TYPE)


def map_edges(ring: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(a, b)`` to each edge of a ring."""
    return F.transform(ring_edges(ring), lambda edge: func(edge["a"], edge["b"]))


def signed_area(ring: Column) -> Column:
    """Compute a ring's signed planar area, which is positive for counter-clockwise rings."""
    # Measure y relative to the first point to preserve precision for small rings far from the origin.
    base_y = F.get(ring, 0)["y"]
    return array_sum(
        map_edges(
            ring,
            lambda a, b: (a["x"] - b["x"])
            * ((a["y"] - base_y) + (b["y"] - base_y))
            / 2,
        )
    )


def planar_area(geometry: Column) -> Column:
    """Compute the total planar area of all polygons: each shell (first ring) minus its holes."""

    def area_contribution(ring: Column, index: Column) -> Column:
        return F.when(index == 0, 1).otherwise(-1) * F.abs(signed_area(ring))

    return array_sum(
        F.flatten(
            F.transform(geometry, lambda rings: F.transform(rings, area_contribution))
        )
    )


def has_open_ring(geometry: Column) -> Column:
    """Check whether any ring has fewer than four points or is not closed."""
    return F.exists(
        F.flatten(geometry),
        lambda ring: (F.size(ring) < 4)
        | (F.get(ring, 0) != F.get(ring, F.size(ring) - 1)),
    )


def to_geojson(geometry: Column) -> Column:
    """Convert the geometry to a struct that serialises to a GeoJSON MultiPolygon."""
    positions = map_points(geometry, lambda p: F.array(p["x"], p["y"]))
    return F.struct(F.lit("MultiPolygon").alias("type"), positions.alias("coordinates"))
