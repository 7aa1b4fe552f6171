"""Reference DuckDB SQL queries for the weather jobs."""

from riskfuse.plans.ingest.sql import INGESTED_REPORTS

CURRENT_REPORTS = """
    SELECT *, make_timestamp(dt * 1000000) AS observed, coalesce(rain.mm_1h, 0) AS rain_mm
    FROM weather_reports
    WHERE id IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY fetch_id DESC) = 1
"""

FLAT_REPORTS = """
    SELECT fetch_id, id, name, make_timestamp(dt * 1000000) AS dt, coord.lat AS lat, coord.lon AS lon,
           clouds."all" AS clouds_all, main.temp AS main_temp, main.temp_min AS main_temp_min,
           main.temp_max AS main_temp_max, main.humidity AS main_humidity,
           wind.speed AS wind_speed, wind.deg AS wind_deg,
           weather[1].main AS weather_main, weather[1].description AS weather_desc
    FROM weather_reports
    WHERE dt IS NOT NULL AND coord IS NOT NULL
"""

DEDUPLICATED_REPORTS = f"""
    SELECT id, observed AS dt, fetch_id, name, main.temp AS temp, main.humidity AS humidity,
           rows_seen, fetches
    FROM ({CURRENT_REPORTS})
    JOIN (
        SELECT id, dt, count(*) AS rows_seen, count(DISTINCT fetch_id) AS fetches
        FROM weather_reports GROUP BY ALL
    ) USING (id, dt)
"""

MERGED_REPORTS = f"""
    WITH stored AS (SELECT id, dt, name, temp, humidity FROM ({DEDUPLICATED_REPORTS})),
    incoming AS (
        SELECT DISTINCT ON (id, dt) id, dt, name, temp, humidity
        FROM ({INGESTED_REPORTS}) JOIN weather_files USING (object_key)
        WHERE id IS NOT NULL AND dt IS NOT NULL
        ORDER BY landed_at DESC, object_key DESC
    )
    SELECT *, 'kept' AS action FROM stored ANTI JOIN incoming USING (id, dt)
    UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN stored USING (id, dt)
    UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN stored USING (id, dt)
"""

_HOURLY_RAIN = f"""
    SELECT id, date_trunc('hour', observed) AS hour_start, max(rain_mm) AS rain_mm
    FROM ({CURRENT_REPORTS}) GROUP BY ALL
"""

DAILY_CLIMATE = f"""
    SELECT *
    FROM (
        SELECT id, observed::DATE AS day, count(*) AS reports, min(main.temp) AS temp_low,
               avg(main.temp) AS temp_mean, max(main.temp) AS temp_high,
               avg(main.humidity) AS humidity_mean, max(wind.speed) AS wind_high
        FROM ({CURRENT_REPORTS}) GROUP BY ALL
    )
    JOIN (
        SELECT id, hour_start::DATE AS day, sum(rain_mm) AS rain_mm FROM ({_HOURLY_RAIN}) GROUP BY ALL
    ) USING (id, day)
"""

MONTHLY_ANOMALIES = f"""
    WITH months AS (
        SELECT id, year(observed)::INT AS year, month(observed)::INT AS month,
               count(*) AS reports, avg(main.temp) AS mean_temp
        FROM ({CURRENT_REPORTS}) WHERE main.temp IS NOT NULL GROUP BY ALL
    )
    SELECT *, if(abs(mean_temp - baseline) < 1e-9, 0, mean_temp - baseline) AS anomaly
    FROM months
    JOIN (SELECT id, month, avg(mean_temp) AS baseline, count(*)::INT AS years FROM months GROUP BY ALL)
    USING (id, month)
"""

HEATWAVES = f"""
    WITH hot AS (
        SELECT id, observed::DATE AS day, max(main.temp) AS high
        FROM ({CURRENT_REPORTS}) GROUP BY ALL HAVING high >= 298.15
    )
    SELECT id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, max(high) AS peak_temp
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY id ORDER BY day))::INT AS spell FROM hot)
    GROUP BY id, spell
    HAVING count(*) >= 3
"""

TRAILING_RAINFALL = f"""
    WITH hours AS ({_HOURLY_RAIN})
    SELECT now.id, now.hour_start, now.rain_mm, round(sum(past.rain_mm), 2) AS rain_24h,
           count(*)::INT AS hours_seen, rain_24h >= 20 AS heavy
    FROM hours now
    JOIN hours past
      ON past.id = now.id AND past.hour_start BETWEEN now.hour_start - INTERVAL 23 HOURS AND now.hour_start
    GROUP BY 1, 2, 3
"""

CONDITION_SHARES = f"""
    WITH dated AS (
        SELECT *, year(observed)::INT AS year, count(*) OVER (PARTITION BY id, year(observed)) AS total
        FROM ({CURRENT_REPORTS})
    )
    SELECT id, year, entry.main AS condition, count(DISTINCT dt) AS reports,
           count(DISTINCT observed::DATE)::INT AS days, reports / any_value(total) AS share
    FROM (SELECT *, unnest(weather) AS entry FROM dated)
    WHERE entry.main IS NOT NULL
    GROUP BY 1, 2, 3
"""

REPORTING_GAPS = """
    SELECT id, make_timestamp(previous * 1000000) AS gap_start, make_timestamp(dt * 1000000) AS gap_end,
           dt - previous AS gap_seconds, (gap_end::DATE - gap_start::DATE - 1)::INT AS missed_days
    FROM (
        SELECT id, dt, lag(dt) OVER (PARTITION BY id ORDER BY dt) AS previous
        FROM weather_reports WHERE id IS NOT NULL AND dt IS NOT NULL
    )
    WHERE dt - previous > 86400
"""

HOURLY_TEMPERATURES = f"""
    SELECT id, make_timestamp(clock * 1000000) AS hour_start, arg_max(temp, dt) AS temp,
           max(observed) AS observed_at, (clock - max(dt))::INT AS age_seconds
    FROM (
        SELECT id, dt, observed, main.temp AS temp, (dt // 3600 + unnest(range(7))) * 3600 AS clock
        FROM ({CURRENT_REPORTS}) WHERE main.temp IS NOT NULL
    )
    WHERE clock - dt BETWEEN 0 AND 21599
    GROUP BY id, clock
"""

IMPLAUSIBLE_READINGS = f"""
    WITH readings AS (SELECT id, dt AS seconds, observed AS dt, main.* FROM ({CURRENT_REPORTS})),
    steps AS (
        SELECT *, round(temp - lag(temp) OVER city, 2) AS rise, round(temp - lead(temp) OVER city, 2) AS fall
        FROM readings
        WHERE temp IS NOT NULL
        WINDOW city AS (PARTITION BY id ORDER BY seconds)
        QUALIFY seconds - lag(seconds) OVER city <= 86400 AND lead(seconds) OVER city - seconds <= 86400
    )
    SELECT id, dt, 'temp_range' AS rule, temp AS reading FROM readings WHERE temp < 183 OR temp > 333
    UNION ALL
    SELECT id, dt, 'humidity_range', humidity FROM readings WHERE humidity < 0 OR humidity > 100
    UNION ALL
    SELECT id, dt, 'temp_order', temp FROM readings WHERE temp < temp_min OR temp > temp_max
    UNION ALL
    SELECT id, dt, 'temp_spike', temp FROM steps WHERE least(rise, fall) > 20 OR greatest(rise, fall) < -20
"""
