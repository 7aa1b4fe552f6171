"""DuckDB SQL reference queries for the regional jobs."""

from riskfuse.plans.areas.sql import (
    BOUNDARIES_CONTAINING_POINTS,
    FLOOD_ZONES_AT_POINTS,
    POPULATION_DENSITY,
)
from riskfuse.plans.maps.sql import LOCATED_NODES
from riskfuse.plans.population.sql import (
    ALIGNED_POPULATION,
    CLEAN_LINES,
    CURRENT_FIGURES,
)
from riskfuse.plans.weather.sql import CURRENT_REPORTS

_CORE_REGION = "CASE name WHEN 'London' THEN 'LON' WHEN 'Manchester' THEN 'MAN' WHEN 'Birmingham' THEN 'BIR' END"

REPORTS_WITH_JOIN_KEYS = f"""
    SELECT *, coalesce({_CORE_REGION}, 'UNK') AS region_code, make_timestamp(dt * 1000000) AS observed,
           year(observed)::INT AS year
    FROM weather_reports
"""

_FLOODS = "SELECT region_code, flood_year AS year, flood_risk FROM flood_risks"

DAILY_SCORES = f"""
    SELECT region_code AS region, observed AS timestamp,
           0.3 * (coalesce(population, 0) / 1000)
           + if(region_code = 'LON' AND year = 2025 AND EXISTS (FROM map_nodes), 0.2, 0)
           + 0.1 * coalesce(flood_risk, 0) AS uvi_score
    FROM ({REPORTS_WITH_JOIN_KEYS})
    LEFT JOIN ({CLEAN_LINES}) USING (region_code, year)
    LEFT JOIN ({_FLOODS}) USING (region_code, year)
"""

JOIN_FANOUT = f"""
    SELECT region_code, year, reports, coalesce(lines, 0) AS population_rows,
           coalesce(nodes, 0) AS node_rows, coalesce(assessments, 0) AS flood_rows,
           reports * greatest(population_rows, 1) * greatest(node_rows, 1) * greatest(flood_rows, 1)
               AS joined_rows
    FROM (SELECT region_code, year, count(*) AS reports FROM ({REPORTS_WITH_JOIN_KEYS}) GROUP BY ALL)
    LEFT JOIN (SELECT region_code, year, count(*) AS lines FROM ({CLEAN_LINES}) GROUP BY ALL)
        USING (region_code, year)
    LEFT JOIN (SELECT region_code, year, count(*) AS assessments FROM ({_FLOODS}) GROUP BY ALL)
        USING (region_code, year)
    LEFT JOIN (SELECT 'LON' AS region_code, 2025 AS year, count(*) AS nodes FROM map_nodes)
        USING (region_code, year)
    WHERE year IS NOT NULL
"""

REPORT_SCORE = """
    population::DOUBLE * 0.0001 + main.temp * 0.001 - main.humidity * 0.0005 + clouds."all" * 0.0002
"""

CURATED_ROWS = f"""
    SELECT region_code, year, fetch_id, area_id, population, {REPORT_SCORE} AS uvi
    FROM ({REPORTS_WITH_JOIN_KEYS})
    JOIN ({ALIGNED_POPULATION}) USING (region_code, year)
    JOIN (SELECT area_id, {_CORE_REGION} AS region_code FROM map_areas) USING (region_code)
"""

NAME_COVERAGE = """
    SELECT name, coalesce(exact.region_code, 'UNK') AS region_code,
           (SELECT min(other.region_code) FROM city_codes other
            WHERE exact.region_code IS NULL AND lower(trim(other.name)) = lower(trim(seen.name)))
               AS suggested_code,
           reports
    FROM (SELECT name, count(*) AS reports FROM weather_reports GROUP BY name) seen
    LEFT JOIN city_codes exact USING (name)
"""

# Correlated subquery: the latest population for the region as of the year in ``region_year``.
POPULATION_AS_OF_YEAR = f"""
    SELECT arg_max(figure.population, figure.year) FROM ({CURRENT_FIGURES}) figure
    WHERE figure.region_code = region_year.region_code AND figure.year <= region_year.year
"""

REPORTS_WITH_REGION = f"""
    SELECT *, year(observed)::INT AS year FROM ({CURRENT_REPORTS}) JOIN city_codes USING (name)
"""

YEARLY_FEATURES = f"""
    SELECT region_year.*, ({POPULATION_AS_OF_YEAR}) AS population, flood_risk
    FROM (
        SELECT region_code, year, count(*) AS reports, avg(main.temp) AS mean_temp,
               avg(main.humidity) AS mean_humidity, avg(clouds."all") AS mean_clouds, avg(rain_mm) AS rainfall
        FROM ({REPORTS_WITH_REGION}) GROUP BY ALL
    ) region_year
    LEFT JOIN (SELECT region_code, year, max(flood_risk) AS flood_risk FROM ({_FLOODS}) GROUP BY ALL)
        USING (region_code, year)
"""

PRODUCT_SCORES = f"""
    SELECT region_code, year, rainfall, flood_risk, population, rainfall * flood_risk * population AS uvi
    FROM ({YEARLY_FEATURES})
"""

YEARLY_RANKING = f"""
    WITH ranked AS (
        SELECT region_code, year, uvi, rank() OVER (PARTITION BY year ORDER BY uvi DESC) AS risk_rank
        FROM ({PRODUCT_SCORES}) WHERE uvi IS NOT NULL
    )
    SELECT now.*, past.uvi AS previous_uvi, past.risk_rank AS previous_rank,
           past.risk_rank - now.risk_rank AS places_risen
    FROM ranked now LEFT JOIN ranked past ON past.region_code = now.region_code AND past.year = now.year - 1
"""

ANOMALY_SCORES = f"""
    WITH departures AS (
        SELECT *, year(observed) AS year,
               main.temp - avg(main.temp) OVER (PARTITION BY id, month(observed)) AS departure
        FROM ({CURRENT_REPORTS})
    )
    SELECT id, observed AS dt, region_code, if(abs(departure) < 1e-9, 0, departure) AS temp_anomaly,
           0.4 * coalesce(temp_anomaly, 0) + 0.3 * (coalesce(population, 0) / 1000) + 0.2
           + 0.1 * coalesce(flood_risk, 0) AS uvi_score
    FROM departures JOIN city_codes USING (name) JOIN ({YEARLY_FEATURES}) USING (region_code, year)
"""

MEASURED_SCORES = f"""
    WITH points AS (SELECT * FROM ({LOCATED_NODES}) WHERE amenity IS NOT NULL),
    counts AS (
        SELECT boundary.area_id, count(*) AS facilities, count(flood.flood_zone) AS flooded
        FROM points
        JOIN ({BOUNDARIES_CONTAINING_POINTS}) boundary USING (lat, lon)
        LEFT JOIN ({FLOOD_ZONES_AT_POINTS}) flood USING (lat, lon)
        GROUP BY ALL
    ),
    places AS (
        SELECT DISTINCT ON (name) region_code, area_km2, facilities, flooded
        FROM ({POPULATION_DENSITY}) JOIN map_areas USING (area_id) LEFT JOIN counts USING (area_id)
        WHERE area_km2 > 0
        ORDER BY area_km2 DESC, area_id DESC
    ),
    footprints AS (
        SELECT region_code, sum(area_km2) AS area_km2, sum(flooded) / sum(facilities) AS infra_exposure
        FROM places GROUP BY ALL
    ),
    anomalies AS (
        SELECT region_code, year(dt)::INT AS year, avg(temp_anomaly) AS temp_anomaly
        FROM ({ANOMALY_SCORES}) GROUP BY ALL
    )
    SELECT region_code, year, temp_anomaly, population / area_km2 AS population_density, infra_exposure, flood_risk,
           0.4 * coalesce(temp_anomaly, 0) + 0.3 * coalesce(population_density, 0) / 1000
           + 0.2 * coalesce(infra_exposure, 0) + 0.1 * coalesce(flood_risk, 0) AS uvi_score
    FROM anomalies JOIN ({YEARLY_FEATURES}) USING (region_code, year) LEFT JOIN footprints USING (region_code)
"""

HEAT_PERSON_DAYS = f"""
    SELECT *, hot_days::BIGINT * population AS person_days
    FROM (
        SELECT *, ({POPULATION_AS_OF_YEAR}) AS population
        FROM (
            SELECT region_code, year, count(DISTINCT observed::DATE)::INT AS observed_days,
                   (count(DISTINCT observed::DATE) FILTER (main.temp >= 298.15))::INT AS hot_days
            FROM ({REPORTS_WITH_REGION}) WHERE main.temp IS NOT NULL GROUP BY ALL
        ) region_year
    )
"""
