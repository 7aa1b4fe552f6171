"""Convert polygons between well-known binary (WKB) and nested Spark arrays.

A *geometry* is a list of polygons, each a list of rings, each a list of ``(x, y)``. Spark has no
built-in function to decode doubles from bytes, so both conversions run as Arrow UDFs.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
GEOMETRY = ArrayType(ArrayType(ArrayType(POINT)))

# Geometry type codes and byte order marks of the WKB standard.
_POLYGON, _MULTIPOLYGON = 3, 6
_BYTE_ORDERS = {b"\x00": ">", b"\x01": "<"}
_HEADER_BYTES = 9

Polygon = list[np.ndarray]


def _read_header(data: bytes, offset: int) -> tuple[str, int, int]:
    byte_order = _BYTE_ORDERS.get(data[offset : offset + 1])
    if byte_order is None:
        raise ValueError("no byte order mark")
    return byte_order, *struct.unpack_from(f"{byte_order}II", data, offset + 1)


def _read_polygon(data: bytes, offset: int) -> tuple[Polygon, int]:
    byte_order, geom_type, ring_count = _read_header(data, offset)
    if geom_type != _POLYGON:
        raise ValueError("not a two-dimensional polygon")
    rings, offset = [], offset + _HEADER_BYTES
    for _ in range(ring_count):
        (point_count,) = struct.unpack_from(f"{byte_order}I", data, offset)
        rings.append(
            np.frombuffer(data, f"{byte_order}f8", 2 * point_count, offset + 4).reshape(
                -1, 2
            )
        )
        offset += 4 + 16 * point_count
    return rings, offset


def _read_geometry(data: bytes | None) -> list[Polygon]:
    """Parse WKB into polygons. Return an empty list if it is null, malformed or has no points."""
    polygons = []
    try:
        _, geom_type, count = _read_header(data or b"", 0)
        count, offset = (count, _HEADER_BYTES) if geom_type == _MULTIPOLYGON else (1, 0)
        for _ in range(count):
            rings, offset = _read_polygon(data, offset)
            polygons.append(rings)
    except (ValueError, struct.error):
        return []
    return polygons if any(len(ring) for rings in polygons for ring in rings) else []


def _offsets(lists: list) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())


def _decode(values: pa.Array) -> pa.Array:
    geometries = [_read_geometry(data) for data in values.to_pylist()]
    polygons = [polygon for geometry in geometries for polygon in geometry]
    rings = [ring for polygon in polygons for ring in polygon]
    x, y = np.concatenate([np.empty((0, 2)), *rings], dtype=np.float64).T
    nested = pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])
    for level in (rings, polygons):
        nested = pa.ListArray.from_arrays(_offsets(level), nested)
    null_mask = pa.array([not geometry for geometry in geometries], pa.bool_())
    return pa.ListArray.from_arrays(_offsets(geometries), nested, mask=null_mask)


def _list_bounds(lists: pa.Array):
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return pairwise([0, *np.cumsum(lengths).tolist()])


def _encode(geometries: pa.Array) -> pa.Array:
    polygons = geometries.flatten()
    rings = polygons.flatten()
    points = np.column_stack(rings.flatten().flatten()).astype("<f8")
    parts = [
        struct.pack("<I", end - start) + points[start:end].tobytes()
        for start, end in _list_bounds(rings)
    ]
    for geom_type, lists in ((_POLYGON, polygons), (_MULTIPOLYGON, geometries)):
        parts = [
            struct.pack("<BII", 1, geom_type, end - start) + b"".join(parts[start:end])
            for start, end in _list_bounds(lists)
        ]
    return pa.array(parts, pa.binary(), mask=np.asarray(geometries.is_null()))


def from_wkb(wkb: Column) -> Column:
    """Decode a WKB Polygon or MultiPolygon in either byte order, returning null if it cannot be parsed."""
    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for each filter on the result.
    return F.arrow_udf(_decode, GEOMETRY).asNondeterministic()(wkb)


def to_wkb(geometry: Column) -> Column:
    """Encode a geometry as a little-endian WKB MultiPolygon."""
    return F.arrow_udf(_encode, BinaryType())(geometry)
