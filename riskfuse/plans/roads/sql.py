"""DuckDB SQL reference queries for road segments and their flood exposure."""

from riskfuse.plans.areas.sql import FLOOD_ZONES_AT_POINTS
from riskfuse.plans.maps.sql import LOCATED_NODES

# Haversine distance between the ``lat``/``lon`` coordinates of the table aliases ``a`` and ``b``.
GREAT_CIRCLE_KM = """
    2 * 6371.0088 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))
"""

ROAD_SEGMENTS = f"""
    WITH points AS ({LOCATED_NODES}),
    entries AS (
        SELECT *, row_number() OVER (PARTITION BY way_id ORDER BY seq) AS place
        FROM (SELECT DISTINCT * FROM way_nodes)
    ),
    stops AS (
        SELECT way_id, place, id, lat, lon, coalesce(flood_zone, 0) AS zone
        FROM entries JOIN points ON id = node_id LEFT JOIN ({FLOOD_ZONES_AT_POINTS}) USING (lat, lon)
    )
    SELECT way_id, highway, a.id AS src, b.id AS dst, a.zone AS src_zone, b.zone AS dst_zone,
           {GREAT_CIRCLE_KM} AS length
    FROM (SELECT DISTINCT way_id, tags ->> '$.highway' AS highway FROM map_ways)
    JOIN stops a USING (way_id)
    JOIN stops b USING (way_id)
    WHERE highway IS NOT NULL AND b.place = a.place + 1
"""

FLOODED_LENGTHS = f"""
    SELECT way_id, highway, count(*)::INT AS segments, sum(length) AS length_km,
           sum(if(greatest(src_zone, dst_zone) > 0, length, 0)) AS flooded_km,
           max(greatest(src_zone, dst_zone)) AS worst_zone
    FROM ({ROAD_SEGMENTS})
    GROUP BY ALL
"""
