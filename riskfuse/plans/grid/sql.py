"""DuckDB reference queries for the grid jobs."""

from riskfuse.plans.areas.sql import (
    BOUNDARIES,
    BOUNDARIES_CONTAINING_POINTS,
    FLOOD_ZONES_AT_POINTS,
)
from riskfuse.plans.maps.sql import CELL_OF_POINT, EXACT_CELL_COUNTS, LOCATED_NODES
from riskfuse.plans.population.sql import POPULATED_CELLS
from riskfuse.plans.roads.sql import GREAT_CIRCLE_KM
from riskfuse.plans.weather.sql import CURRENT_REPORTS

_REPORTS_PER_CELL = f"""
    SELECT {CELL_OF_POINT}, count(*) AS reports
    FROM (SELECT coord.* FROM weather_reports WHERE dt IS NOT NULL) GROUP BY ALL
"""

DENSITY_INDEX = f"""
    SELECT lat_round, lon_round, reports * nodes AS geo_density, geo_density * 0.1::DOUBLE AS uvi
    FROM ({_REPORTS_PER_CELL}) JOIN ({EXACT_CELL_COUNTS}) USING (lat_round, lon_round)
"""

DENSITY_SQUARES = f"""
    SELECT *, round(lon_round - 0.005, 3) AS west, round(lat_round - 0.005, 3) AS south,
           round(lon_round + 0.005, 3) AS east, round(lat_round + 0.005, 3) AS north
    FROM ({DENSITY_INDEX})
"""

NODE_DENSITY = f"""
    SELECT * EXCLUDE (reports), reports IS NOT NULL AS observed,
           if(observed, nodes * 0.1::DOUBLE, NULL) AS uvi
    FROM (
        SELECT {CELL_OF_POINT}, count(*) AS nodes, count(amenity) AS facilities,
               count(*) FILTER (amenity = 'hospital') AS hospitals
        FROM ({LOCATED_NODES}) GROUP BY ALL
    )
    LEFT JOIN ({_REPORTS_PER_CELL}) USING (lat_round, lon_round)
"""

_CELL_CENTRES = f"SELECT *, lat_round AS lat, lon_round AS lon FROM ({POPULATED_CELLS})"

_WITHIN_RADIUS = (
    f"b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1 AND {GREAT_CIRCLE_KM} <= 10"
)

NEAREST_RAINFALL = f"""
    SELECT DISTINCT ON (lat_round, lon_round) *
    FROM (
        SELECT lat_round, lon_round, b.lat AS point_lat, b.lon AS point_lon,
               {GREAT_CIRCLE_KM} AS distance_km, rainfall
        FROM ({_CELL_CENTRES}) a
        LEFT JOIN (SELECT coord.*, avg(rain_mm) AS rainfall FROM ({CURRENT_REPORTS}) GROUP BY ALL) b
               ON {_WITHIN_RADIUS}
        QUALIFY coalesce(distance_km <= min(distance_km) OVER (PARTITION BY a.lat, a.lon) + 1e-9, true)
    )
    ORDER BY point_lat, point_lon
"""

MONTHLY_TEMPERATURES = f"""
    SELECT lat_round, lon_round, month, count(*)::INT AS points,
           weighted_avg(value, 1 / greatest({GREAT_CIRCLE_KM}, 0.1) ^ 2) AS temp
    FROM ({_CELL_CENTRES}) a
    JOIN (
        SELECT coord.*, month(observed)::INT AS month, avg(main.temp) AS value
        FROM ({CURRENT_REPORTS}) WHERE main.temp IS NOT NULL GROUP BY ALL
    ) b ON {_WITHIN_RADIUS}
    GROUP BY ALL
"""

SCORED_CELLS = f"""
    WITH points AS ({_CELL_CENTRES})
    SELECT lat_round, lon_round, rainfall, coalesce(flood_zone, 0) AS flood_zone, density, people,
           rainfall * coalesce(flood_zone, 0) * density AS uvi
    FROM points
    JOIN ({NEAREST_RAINFALL}) USING (lat_round, lon_round)
    LEFT JOIN ({FLOOD_ZONES_AT_POINTS}) USING (lat, lon)
"""

_SCORED_POINTS = f"""
    SELECT *, lat_round AS lat, lon_round AS lon FROM ({SCORED_CELLS}) WHERE uvi IS NOT NULL
"""

_CELL_AGGREGATES = """
    count(uvi) AS cells, coalesce(sum(points.people), 0) AS people, max(uvi) AS max_uvi,
    sum(uvi * points.people) / nullif(sum(points.people), 0) AS weighted_uvi
"""

HIGHEST_RISK_CELLS = f"""
    WITH points AS ({_SCORED_POINTS})
    SELECT area_id, (row_number() OVER (PARTITION BY area_id ORDER BY uvi DESC, lat, lon))::INT AS place,
           lat_round, lon_round, uvi, people
    FROM points JOIN ({BOUNDARIES_CONTAINING_POINTS}) USING (lat, lon)
    WHERE uvi > 0
    QUALIFY place <= 5
"""

BOUNDARY_SCORES = f"""
    WITH points AS ({_SCORED_POINTS})
    SELECT area_id, boundary.name, {_CELL_AGGREGATES}
    FROM (SELECT area_id, name FROM ({BOUNDARIES})) boundary
    LEFT JOIN ({BOUNDARIES_CONTAINING_POINTS}) USING (area_id)
    LEFT JOIN points USING (lat, lon)
    GROUP BY ALL
"""

QUANTILE_CLASSES = f"""
    SELECT lat_round, lon_round, uvi,
           if(uvi > 0, 1 + 5 * (rank() OVER (peers ORDER BY uvi) - 1) // count(*) OVER peers, 0)::INT
               AS risk_class
    FROM ({_SCORED_POINTS})
    WINDOW peers AS (PARTITION BY uvi > 0)
"""

PYRAMID = f"""
    SELECT block_size, floor(round(100 * lat) / block_size)::INT AS block_row,
           floor(round(100 * lon) / block_size)::INT AS block_col, {_CELL_AGGREGATES}
    FROM (SELECT *, unnest([4, 16, 64, 256]) AS block_size FROM ({_SCORED_POINTS})) points
    GROUP BY ALL
"""
