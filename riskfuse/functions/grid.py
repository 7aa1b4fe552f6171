"""The 0.01-degree index grid and longitude/latitude bounding boxes.

Jobs key each cell by two integers, ``cell_row`` and ``cell_col``, which hash and compare exactly.
Outputs identify a cell by its centre coordinates, ``lat_round`` and ``lon_round``.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 100
CELL_COLUMNS = ["cell_row", "cell_col"]


class BoundingBox(NamedTuple):
    """A longitude/latitude range with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def holds(self, lat: Column, lon: Column) -> Column:
        """Check whether the box contains the point. Supports predicate pushdown to skip Parquet row groups."""
        return lat.between(self.south, self.north) & lon.between(self.west, self.east)

    def meets(self, west: Column, south: Column, east: Column, north: Column) -> Column:
        """Check whether another bounding box intersects or touches this one."""
        return (
            (west <= self.east)
            & (east >= self.west)
            & (south <= self.north)
            & (north >= self.south)
        )


WORLD = BoundingBox(-180.0, -90.0, 180.0, 90.0)
GREATER_LONDON = BoundingBox(-0.489, 51.28, 0.236, 51.686)


def cell_number(degrees: Column) -> Column:
    """Convert degrees to integer hundredths, rounding decimal halves away from zero (1.005 becomes 101).

    Comparing against the double nearest the midpoint matches ``round(degrees, 2)`` while avoiding
    the per-value decimal conversion that ``round`` performs.
    """
    magnitude = F.abs(degrees)
    truncated = F.floor(magnitude * CELLS_PER_DEGREE)
    rounds_up = magnitude >= (truncated + 0.5) / CELLS_PER_DEGREE
    return F.signum(degrees).cast("bigint") * (truncated + rounds_up.cast("bigint"))


def cell_from_point(lat_col: str = "lat", lon_col: str = "lon") -> list[Column]:
    """Return the ``cell_row`` and ``cell_col`` of a point."""
    return [
        cell_number(F.col(lat_col)).alias("cell_row"),
        cell_number(F.col(lon_col)).alias("cell_col"),
    ]


def cell_centre(
    lat_alias: str = "lat_round", lon_alias: str = "lon_round"
) -> list[Column]:
    """Compute the cell centre from ``cell_row`` and ``cell_col``, using the given column aliases."""
    return [
        (F.col("cell_row") / CELLS_PER_DEGREE).alias(lat_alias),
        (F.col("cell_col") / CELLS_PER_DEGREE).alias(lon_alias),
    ]


def cell_id(row: Column, col: Column) -> Column:
    """Encode a cell as a single integer that sorts by row, then by column."""
    return F.shiftleft(row, 32) + col


def cell_from_id(encoded_id: Column) -> list[Column]:
    """Decode a :func:`cell_id` into ``cell_row`` and ``cell_col``."""
    row = F.shiftright(encoded_id + 2**31, 32)
    return [
        row.alias("cell_row"),
        (encoded_id - F.shiftleft(row, 32)).alias("cell_col"),
    ]


def z_order(lat: Column, lon: Column) -> Column:
    """Compute a Z-order (Morton) sort key that clusters nearby points, at a resolution of about ten metres."""

    def spread_bits(degrees: Column) -> Column:
        quantised = F.pmod(F.floor((degrees + 180) * 8192), F.lit(2**30))
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits.
        return F.conv(F.bin(quantised), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lon)
