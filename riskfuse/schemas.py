"""Explicit schemas for the input tables. Schemas are never inferred from text formats."""


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LANDED_FILES_SCHEMA = "object_key string, landed_at timestamp, body string"

# Nested reading types in a weather response. Temperatures are in kelvin and rainfall is in millimetres.
WEATHER_READING_TYPES = {
    "coord": "struct<lat: double, lon: double>",
    "main": "struct<temp: double, temp_min: double, temp_max: double, humidity: bigint>",
    "wind": "struct<speed: double, deg: bigint>",
    "clouds": "struct<`all`: bigint>",
    "rain": "struct<mm_1h: double>",
    "sys": "struct<country: string>",
}
WEATHER_CONDITION_TYPE = "struct<main: string, description: string>"

# Reports parsed from landed files. ``response`` holds the raw JSON payload with all of its fields.
PROCESSED_REPORTS_SCHEMA = (
    "object_key string, landed_at timestamp, fetched_at timestamp, id bigint, name string, dt timestamp, "
    f"{to_ddl(WEATHER_READING_TYPES)}, weather array<{WEATHER_CONDITION_TYPE}>, response string"
)

TABLE_SCHEMAS = {
    "weather_files": LANDED_FILES_SCHEMA,
    "weather_reports": (
        "fetch_id bigint, fetched_at timestamp, id bigint, name string, dt bigint, "
        f"{to_ddl(WEATHER_READING_TYPES)}, weather array<{WEATHER_CONDITION_TYPE}>"
    ),
    "map_files": LANDED_FILES_SCHEMA,
    "map_extracts": "object_key string, landed_at timestamp, body binary",
    "map_nodes": "id bigint, version int, lat double, lon double, tags string",
    "map_ways": "way_id bigint, tags string",
    "way_nodes": "way_id bigint, seq int, node_id bigint",
    "map_areas": (
        "area_id bigint, name string, kind string, admin_level int, flood_zone int, "
        "srid int, wkb binary"
    ),
    "city_codes": "name string, region_code string",
    "demographics": "line_id bigint, region_code string, year string, population string",
    "flood_risks": "region_code string, flood_year int, flood_risk double",
    "population_tiles": (
        "tile_id bigint, west double, north double, step double, width int, density array<float>"
    ),
    "service_metrics": (
        "resource string, metric string, ts timestamp, value double, received_at timestamp"
    ),
}
