"""DuckDB SQL reference queries for the warehouse jobs."""

from riskfuse.plans.regional.sql import CURATED_ROWS, DAILY_SCORES

CURATED_PROFILE = f"""
    WITH curated AS ({CURATED_ROWS})
    SELECT 'region_code' AS column_name, 'string' AS data_type, count(*) AS row_count,
           count(*) - count(region_code) AS null_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
    FROM curated
    UNION ALL SELECT 'year', 'int', count(*), count(*) - count(year), min(year), max(year) FROM curated
    UNION ALL SELECT 'fetch_id', 'bigint', count(*), count(*) - count(fetch_id), min(fetch_id), max(fetch_id)
    FROM curated
    UNION ALL SELECT 'area_id', 'bigint', count(*), count(*) - count(area_id), min(area_id), max(area_id)
    FROM curated
    UNION ALL
    SELECT 'population', 'int', count(*), count(*) - count(population), min(population), max(population)
    FROM curated
    UNION ALL SELECT 'uvi', 'double', count(*), count(*) - count(uvi), min(uvi), max(uvi) FROM curated
"""

EXPECTATION_REPORT = f"""
    WITH curated AS ({CURATED_ROWS}),
    checks (expectation, column_name, unexpected_count, judged) AS (
        SELECT 'exists', unnest(['region_code', 'year']), 0, 0
        UNION ALL SELECT 'not_null', 'population', count(*) - count(population), count(*) FROM curated
        UNION ALL SELECT 'not_null', 'uvi', count(*) - count(uvi), count(*) FROM curated
        UNION ALL
        SELECT 'between', 'population', count(*) FILTER (population NOT BETWEEN 1000 AND 20000000),
               count(population)
        FROM curated
        UNION ALL
        SELECT 'between', 'uvi', count(*) FILTER (uvi NOT BETWEEN 0 AND 5000), count(uvi) FROM curated
    )
    SELECT expectation, column_name, (SELECT count(*) FROM curated) AS element_count, unexpected_count,
           if(judged = 0, 0, 100 * unexpected_count / judged) AS unexpected_pct,
           unexpected_count = 0 AS success
    FROM checks
"""

QUALITY_GATE_ROWS = f"""
    SELECT *,
           concat_ws(',',
               if(region_code IS NULL, 'region_code_null', NULL),
               if(year IS NULL, 'year_null', NULL),
               if(population IS NULL, 'population_null', NULL),
               if(population NOT BETWEEN 1000 AND 20000000, 'population_range', NULL),
               if(uvi IS NULL, 'uvi_null', NULL),
               if(uvi NOT BETWEEN 0 AND 5000, 'uvi_range', NULL)
           ) AS reasons,
           if(reasons = '', 'published', 'quarantined') AS destination
    FROM ({CURATED_ROWS})
"""

CURATED_PREVIEW = f"""
    SELECT region_code, year, population, uvi FROM ({CURATED_ROWS}) ORDER BY ALL NULLS LAST LIMIT 10
"""

ANALYTICS_SUMMARY = f"""
    SELECT region, year(timestamp)::INT AS year, count(*) AS row_count, min(uvi_score) AS min_uvi,
           avg(uvi_score) AS mean_uvi, max(uvi_score) AS max_uvi
    FROM ({DAILY_SCORES}) GROUP BY ALL
"""

STAGING_QUALITY = f"""
    SELECT count(*) AS row_count, min(uvi_score) AS min_uvi, max(uvi_score) AS max_uvi FROM ({DAILY_SCORES})
"""
