"""DuckDB SQL equivalents of the population jobs."""

from riskfuse.plans.maps.sql import CELL_OF_POINT

_TYPED_LINES = r"""
    SELECT line_id, region_code, population != '' AS stated,
           try_cast(regexp_extract(year, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS year,
           try_cast(regexp_extract(population, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INT) AS population
    FROM demographics
    WHERE region_code != ''
"""

CLEAN_LINES = (
    f"SELECT line_id, region_code, year, population FROM ({_TYPED_LINES}) WHERE stated"
)

CURRENT_FIGURES = f"""
    SELECT region_code, year, arg_max(population, line_id) AS population, max(line_id) AS line_id,
           arg_min(population, line_id) AS first_population, count(*) FILTER (revised) AS revisions
    FROM (
        SELECT *, population != lag(population) OVER (PARTITION BY region_code, year ORDER BY line_id)
                      AS revised
        FROM ({CLEAN_LINES}) WHERE year IS NOT NULL AND population >= 0
    )
    GROUP BY region_code, year
"""

ALIGNED_POPULATION = f"""
    WITH lines AS ({_TYPED_LINES}),
    span AS (
        SELECT generate_series(min(year), max(year)) AS years
        FROM (SELECT name, year(make_timestamp(dt * 1000000)) AS year FROM weather_reports)
        WHERE name IN ('London', 'Manchester', 'Birmingham')
    ),
    spine AS (SELECT DISTINCT region_code, unnest((SELECT years FROM span))::INT AS year FROM lines)
    SELECT region_code, year, line_id, filled AS population, own IS NULL AND filled IS NOT NULL AS carried
    FROM (
        SELECT region_code, year, line_id, population AS own,
               last_value(population IGNORE NULLS) OVER (PARTITION BY region_code ORDER BY year, line_id)
                   AS filled
        FROM spine LEFT JOIN lines USING (region_code, year)
    )
"""

YEARLY_COVERAGE = f"""
    SELECT year, count(*) AS row_count, count(DISTINCT region_code) AS regions,
           count(population) FILTER (NOT carried) AS reported, count(*) FILTER (carried) AS carried,
           count(*) - count(population) AS missing
    FROM ({ALIGNED_POPULATION})
    GROUP BY year
"""

VALID_PIXELS = """
    SELECT north - (pixel // width + 0.5) * step AS lat, west + (pixel % width + 0.5) * step AS lon, value,
           value * (111.195 * step) ^ 2 * cos(radians(lat)) AS people
    FROM (
        SELECT *, unnest(density)::DOUBLE AS value, unnest(range(len(density))) AS pixel
        FROM (SELECT DISTINCT ON (tile_id) * FROM population_tiles)
    )
    WHERE isfinite(value) AND value >= 0
"""

POPULATED_CELLS = f"""
    SELECT {CELL_OF_POINT}, count(*) AS pixels, avg(value) AS density, sum(people) AS people
    FROM ({VALID_PIXELS}) GROUP BY ALL
"""
