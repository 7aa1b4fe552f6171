"""Builders for small test input tables. All data is synthetic."""

import json
import random
import struct
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskfuse.schemas import TABLE_SCHEMAS

# Non-nullable columns per table, and the tables that may contain duplicate rows.
_NON_NULL_COLUMNS = {
    "weather_files": ["object_key", "landed_at", "body"],
    "weather_reports": ["fetch_id", "fetched_at"],
    "map_files": ["object_key", "landed_at", "body"],
    "map_extracts": ["object_key", "landed_at", "body"],
    "map_nodes": ["id", "version"],
    "map_ways": ["way_id"],
    "way_nodes": ["way_id", "seq", "node_id"],
    "map_areas": ["area_id"],
    "city_codes": ["name", "region_code"],
    "demographics": ["line_id"],
    "flood_risks": [],
    "population_tiles": ["tile_id", "west", "north", "step", "width"],
    "service_metrics": ["metric", "ts", "received_at"],
}
_TABLES_WITH_DUPLICATES = set(TABLE_SCHEMAS) - {
    "weather_files",
    "map_files",
    "map_extracts",
    "map_areas",
    "city_codes",
    "demographics",
}


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp in UTC into a datetime matching those in query results."""
    return datetime.fromisoformat(timestamp)


def to_epoch_seconds(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch seconds."""
    return int(at(timestamp).replace(tzinfo=UTC).timestamp())


@cache
def _get_arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))


def write_table(path: Path, name: str, rows: list) -> None:
    """Write rows to Parquet. Each row is a tuple or a dict; omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(_get_arrow_schema(name).names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, _get_arrow_schema(name)), path)


def write_tables(output_dir: Path, **rows: list) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Copy a dataset, injecting nulls at every nesting level and skewing some tables so one row makes up a third."""
    rng = random.Random(7)

    def inject_nulls(value):
        if rng.random() < 0.03:
            return None
        if isinstance(value, dict):
            return {name: inject_nulls(item) for name, item in value.items()}
        return (
            [inject_nulls(item) for item in value] if isinstance(value, list) else value
        )

    tables = {}
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        # Deduplicate before injecting nulls, since rows with the same key must stay identical.
        distinct_rows = {repr(row): row for row in read_rows(data_dir, name)}.values()
        rows = [
            {
                c: value if c in non_null_columns else inject_nulls(value)
                for c, value in row.items()
            }
            for row in distinct_rows
        ]
        if name in _TABLES_WITH_DUPLICATES:
            rows += [rng.choice(rows)] * (len(rows) // 2)
        tables[name] = rng.sample(rows, len(rows))
    return write_tables(output_dir, **tables)


def make_report(
    fetch_id: int, observed_at: str | None, temp: float | None = 280.0, **overrides
) -> dict:
    """Build a weather report, by default for city 1 (London) and fetched at its observation time."""
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(observed_at or "2025-01-01"),
        "id": 1,
        "name": "London",
        "dt": observed_at and to_epoch_seconds(observed_at),
        "coord": {"lat": 51.5, "lon": -0.1},
        "main": {"temp": temp, "humidity": 50},
        "clouds": {"all": 10},
    } | overrides


def node(
    node_id: int, lat: float | None, lon: float | None, version: int = 1, **tags: str
) -> tuple:
    """Build a map_nodes row."""
    return node_id, version, lat, lon, json.dumps(tags)


def ways(**ways_by_tag: dict[int, list[int]]) -> dict[str, list]:
    """Build the map_ways and way_nodes tables from a ``{way_id: node_ids}`` mapping per tag key."""
    entries = [
        (tag, way_id, node_ids)
        for tag, nodes_by_way in ways_by_tag.items()
        for way_id, node_ids in nodes_by_way.items()
    ]
    return {
        "map_ways": [(way_id, json.dumps({tag: "yes"})) for tag, way_id, _ in entries],
        "way_nodes": [
            (way_id, seq, node_id)
            for _, way_id, node_ids in entries
            for seq, node_id in enumerate(node_ids)
        ],
    }


def make_rectangle(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Build a rectangle as a closed, counter-clockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_polygon_wkb(*rings: list, order: str = "<") -> bytes:
    """Encode rings as a WKB Polygon."""
    encoded_rings = [
        struct.pack(
            f"{order}I{2 * len(ring)}d", len(ring), *(v for p in ring for v in p)
        )
        for ring in rings
    ]
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + b"".join(
        encoded_rings
    )


def make_multipolygon_wkb(*polygons: bytes, order: str = "<") -> bytes:
    """Combine WKB Polygons into a WKB MultiPolygon."""
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + b"".join(
        polygons
    )


def make_area(area_id: int, *rings: list, **overrides) -> dict:
    """Build a map_areas row, by default a single-polygon boundary in EPSG:4326."""
    return {
        "area_id": area_id,
        "kind": "boundary",
        "srid": 4326,
        "wkb": make_polygon_wkb(*rings),
    } | overrides


def make_flood_area(area_id: int, zone: int | None, *rings: list) -> dict:
    """Build a map_areas row for a flood area."""
    return make_area(area_id, *rings, kind="flood", flood_zone=zone)


def make_landed_files(bodies: dict[str, str | bytes]) -> list[tuple]:
    """Build landing zone rows from a mapping of object key to file body."""
    return [(key, at("2025-11-03 05:00"), body) for key, body in bodies.items()]
