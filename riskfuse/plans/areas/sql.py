"""Plain DuckDB SQL equivalents of the area jobs, with geometries parsed from WKT."""

from riskfuse.plans.maps.sql import IN_GREATER_LONDON, LOCATED_NODES
from riskfuse.plans.population.sql import CURRENT_FIGURES, VALID_PIXELS

_STORED_POINTS = r"""
    WITH shapes AS (
        SELECT * EXCLUDE (wkb), split(try(ST_AsText(ST_GeomFromWKB(wkb))), ')), ((') AS parts FROM map_areas
    ),
    polygons AS (
        SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS polygon,
               split(regexp_replace(unnest(parts), '^[A-Z (]+|\)+$', '', 'g'), '), (') AS rings
        FROM shapes
    ),
    rings AS (
        SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring, split(unnest(rings), ', ') AS points
        FROM polygons
    )
    SELECT * EXCLUDE (points), generate_subscripts(points, 1) AS place,
           split(unnest(points), ' ')[1]::DOUBLE AS x, split(unnest(points), ' ')[2]::DOUBLE AS y
    FROM rings
"""

_DEGREE_POINTS = f"""
    SELECT * REPLACE (
        if(srid = 3857, degrees(x / 6378137), x) AS x,
        if(srid = 3857, degrees(2 * atan(exp(y / 6378137)) - pi() / 2), y) AS y
    )
    FROM ({_STORED_POINTS})
    WHERE coalesce(srid, 4326) IN (4326, 3857)
"""

_EDGES_TEMPLATE = """
    SELECT *, coalesce(lead(x) OVER around, first(x) OVER around) AS x2,
           coalesce(lead(y) OVER around, first(y) OVER around) AS y2
    FROM ({points})
    WINDOW around AS (PARTITION BY area_id, polygon, ring ORDER BY place)
"""

AREA_EDGES = _EDGES_TEMPLATE.format(points=_DEGREE_POINTS)

STANDARDISED_AREAS = f"""
    SELECT area_id, name, kind, admin_level, flood_zone, max(polygon)::INT AS polygons,
           count(DISTINCT (polygon, ring))::INT AS rings, count(*)::INT AS points,
           min(x) AS min_lon, min(y) AS min_lat, max(x) AS max_lon, max(y) AS max_lat
    FROM ({_DEGREE_POINTS})
    GROUP BY ALL
"""

BOUNDARIES = f"SELECT * FROM ({STANDARDISED_AREAS}) WHERE kind = 'boundary'"

# Join each distinct location in a table named ``points`` to every area that contains it.
AREAS_CONTAINING_POINTS = f"""
    SELECT lat, lon, area.area_id, area.name, area.kind, area.admin_level, area.flood_zone
    FROM (SELECT DISTINCT lat, lon FROM points)
    JOIN ({STANDARDISED_AREAS}) area ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
    JOIN ({AREA_EDGES}) side USING (area_id)
    GROUP BY ALL
    HAVING count(*) FILTER ((y > lat) != (y2 > lat) AND lon < x + (lat - y) * (x2 - x) / (y2 - y)) % 2 = 1
"""

BOUNDARIES_CONTAINING_POINTS = (
    f"SELECT * FROM ({AREAS_CONTAINING_POINTS}) WHERE kind = 'boundary'"
)

FLOOD_ZONES_AT_POINTS = f"""
    SELECT lat, lon, max(flood_zone) AS flood_zone,
           first(area_id ORDER BY flood_zone DESC, area_id) AS area_id, count(*)::INT AS areas
    FROM ({AREAS_CONTAINING_POINTS})
    WHERE kind = 'flood' AND flood_zone IS NOT NULL
    GROUP BY lat, lon
"""

GEOMETRY_AUDIT = f"""
    WITH sides AS ({_EDGES_TEMPLATE.format(points=_STORED_POINTS)}),
    open_rings AS (
        SELECT area_id FROM sides GROUP BY area_id, polygon, ring
        HAVING count(*) < 4 OR arg_max(x != x2 OR y != y2, place)
    ),
    crossed AS (
        SELECT area_id
        FROM sides a JOIN sides b USING (area_id, polygon, ring)
        WHERE sign((a.x2 - a.x) * (b.y - a.y) - (a.y2 - a.y) * (b.x - a.x))
            * sign((a.x2 - a.x) * (b.y2 - a.y) - (a.y2 - a.y) * (b.x2 - a.x)) < 0
          AND sign((b.x2 - b.x) * (a.y - b.y) - (b.y2 - b.y) * (a.x - b.x))
            * sign((b.x2 - b.x) * (a.y2 - b.y) - (b.y2 - b.y) * (a.x2 - b.x)) < 0
    )
    SELECT area_id, kind,
           CASE WHEN wkb IS NULL THEN 'missing'
                WHEN area_id NOT IN (SELECT area_id FROM sides) THEN 'unreadable'
                WHEN srid NOT IN (4326, 3857) THEN 'unknown_srid'
                WHEN area_id IN (FROM open_rings) THEN 'open_ring'
                WHEN area_id IN (FROM crossed) THEN 'self_crossing'
                ELSE 'ok' END AS status
    FROM map_areas
"""

WAY_POLYGONS = f"""
    WITH ways AS (
        SELECT DISTINCT way_id, tags ->> '$.name' AS name,
               list_filter(['boundary', 'landuse', 'natural', 'leisure', 'amenity', 'building'],
                           lambda key: key IN json_keys(tags))[1] AS layer
        FROM map_ways
    )
    SELECT way_id, layer, name, count(*)::INT AS points,
           hex(ST_AsWKB(
               ('MULTIPOLYGON (((' || string_agg(lon || ' ' || lat, ', ' ORDER BY seq) || ')))')::GEOMETRY
           )) AS wkb_hex
    FROM ways
    JOIN (SELECT DISTINCT * FROM way_nodes) USING (way_id)
    LEFT JOIN ({LOCATED_NODES}) ON id = node_id
    WHERE layer IS NOT NULL
    GROUP BY way_id, layer, name
    HAVING count(*) >= 4 AND count(id) = count(*) AND arg_min(node_id, seq) = arg_max(node_id, seq)
       AND bool_or({IN_GREATER_LONDON})
"""

INFRASTRUCTURE_PER_BOUNDARY = f"""
    WITH points AS ({LOCATED_NODES})
    SELECT area_id, boundary.name, boundary.admin_level, count(id) AS nodes, count(amenity) AS facilities,
           count(*) FILTER (amenity = 'hospital') AS hospitals
    FROM ({BOUNDARIES}) boundary
    LEFT JOIN (FROM points JOIN ({BOUNDARIES_CONTAINING_POINTS}) USING (lat, lon)) USING (area_id)
    GROUP BY ALL
"""

FLOODED_FACILITIES = f"""
    WITH points AS (SELECT * FROM ({LOCATED_NODES}) WHERE amenity IS NOT NULL)
    SELECT id, amenity, tags ->> '$.name' AS name, flood_zone, area_id, areas
    FROM points JOIN ({FLOOD_ZONES_AT_POINTS}) USING (lat, lon)
"""

FINEST_BOUNDARIES = f"""
    WITH points AS (SELECT DISTINCT fetch_id, coord.lat AS lat, coord.lon AS lon FROM weather_reports)
    SELECT fetch_id, area_id, name AS area_name, admin_level,
           (count(area_id) OVER (PARTITION BY fetch_id))::INT AS matches
    FROM points LEFT JOIN ({BOUNDARIES_CONTAINING_POINTS}) USING (lat, lon)
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY admin_level DESC NULLS LAST, area_id) = 1
"""

POPULATION_PER_BOUNDARY = f"""
    WITH points AS ({VALID_PIXELS}),
    totals AS (
        SELECT boundary.area_id, count(*) AS pixels, sum(people) AS everyone,
               sum(if(flood.flood_zone IS NULL, 0, people)) AS flooded
        FROM points
        JOIN ({BOUNDARIES_CONTAINING_POINTS}) boundary USING (lat, lon)
        LEFT JOIN ({FLOOD_ZONES_AT_POINTS}) flood USING (lat, lon)
        GROUP BY ALL
    )
    SELECT area_id, name, coalesce(pixels, 0) AS pixels, coalesce(everyone, 0) AS people,
           coalesce(flooded, 0) AS flooded_people, flooded / nullif(everyone, 0) AS flooded_share
    FROM ({BOUNDARIES}) LEFT JOIN totals USING (area_id)
"""

POPULATION_DENSITY = f"""
    WITH rings AS (
        SELECT area_id, if(ring = 1, 1, -1) * abs(fsum((x - x2) * (y + y2)) / 2) AS size
        FROM ({AREA_EDGES}) GROUP BY area_id, polygon, ring
    ),
    latest AS (SELECT DISTINCT ON (region_code) * FROM ({CURRENT_FIGURES}) ORDER BY year DESC)
    SELECT area_id, region_code, size * 111.195 ^ 2 * cos(radians((min_lat + max_lat) / 2)) AS area_km2,
           year, population, if(area_km2 > 0, population / area_km2, NULL) AS people_per_km2
    FROM ({BOUNDARIES})
    JOIN (SELECT area_id, sum(size) AS size FROM rings GROUP BY ALL) USING (area_id)
    JOIN city_codes USING (name)
    LEFT JOIN latest USING (region_code)
"""
