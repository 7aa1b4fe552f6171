"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from riskfuse.plans.monitoring.sql import EVALUATED_POINTS
from riskfuse.plans.regional.sql import REPORT_SCORE, POPULATION_AS_OF_YEAR

FIRST_FETCHES = """
    SELECT id, make_timestamp(report.dt * 1000000) AS dt, fetch_id, name, main.temp AS temp
    FROM weather_reports report
    WHERE id IS NOT NULL AND epoch_us(fetched_at) <= (report.dt + 604800) * 1000000
    QUALIFY row_number() OVER (PARTITION BY id, report.dt ORDER BY fetched_at, fetch_id) = 1
"""

LATEST_WEATHER = """
    SELECT id, make_timestamp(report.dt * 1000000) AS dt, fetch_id, name, main.temp AS temp,
           main.humidity AS humidity, rain.mm_1h AS rain_mm
    FROM weather_reports report
    WHERE id IS NOT NULL AND report.dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY report.dt DESC, fetch_id DESC) = 1
"""

REPORT_SCORES = f"""
    SELECT fetch_id, region_code, year, population, {REPORT_SCORE} AS uvi
    FROM (
        SELECT *, ({POPULATION_AS_OF_YEAR}) AS population
        FROM (
            SELECT *, year(make_timestamp(dt * 1000000))::INT AS year
            FROM weather_reports JOIN city_codes USING (name) WHERE dt IS NOT NULL
        ) region_year
    )
"""

TIMELY_ALARMS = f"""
    WITH points AS (
        FROM service_metrics WHERE epoch_us(received_at) <= (epoch_us(ts) // 300000000 + 3) * 300000000
    )
    SELECT resource, metric, period_start, statistic FROM ({EVALUATED_POINTS}) WHERE alarm
"""
