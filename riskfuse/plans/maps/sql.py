"""DuckDB reference queries for the map jobs."""

# Round via the decimal string, because floating-point error can push a tie in either direction.
CELL_OF_POINT = """
    round(lat::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS lat_round,
    round(lon::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE AS lon_round
"""

IN_GREATER_LONDON = "lon BETWEEN -0.489 AND 0.236 AND lat BETWEEN 51.28 AND 51.686"

NODES_IN_BOX = f"SELECT * FROM map_nodes WHERE {IN_GREATER_LONDON}"

CURRENT_NODES = """
    SELECT *, tags ->> '$.amenity' AS amenity
    FROM map_nodes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
"""

LOCATED_NODES = (
    f"SELECT * FROM ({CURRENT_NODES}) WHERE lat IS NOT NULL AND lon IS NOT NULL"
)

TAG_COUNTS = f"""
    SELECT tag.key AS tag_key, tag.value ->> '$' AS tag_value, count(*) AS nodes,
           count(*) / sum(count(*)) OVER (PARTITION BY tag.key) AS key_share
    FROM ({CURRENT_NODES}), json_each(tags) AS tag
    GROUP BY 1, 2
"""

EXACT_TAG_CARDINALITIES = """
    SELECT tag.key AS tag_key, count(*) AS row_count, count(DISTINCT map_nodes.id) AS distinct_nodes,
           count(DISTINCT tag.value ->> '$') AS distinct_values
    FROM map_nodes, json_each(tags) AS tag
    GROUP BY 1
"""

EXACT_CELL_COUNTS = f"""
    SELECT {CELL_OF_POINT}, count(*) AS nodes
    FROM map_nodes WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""
