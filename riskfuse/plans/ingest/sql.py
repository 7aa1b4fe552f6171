"""DuckDB reference queries for the jobs that read landed JSON."""

_JSON_OBJECTS = """
    SELECT * FROM (SELECT object_key, landed_at, try_cast(body AS JSON) AS doc FROM weather_files)
    WHERE object_key LIKE '%.json' AND json_type(doc) = 'OBJECT'
"""

_INTEGER_FIELD = (
    "if(json_type(doc, '{0}') LIKE '%INT', try_cast(doc ->> '{0}' AS BIGINT), NULL)"
)
_NUMERIC_FIELD = "if(json_type(doc, '{0}') SIMILAR TO '.*INT|DOUBLE', try_cast(doc ->> '{0}' AS DOUBLE), NULL)"

INGESTED_REPORTS = rf"""
    SELECT object_key,
           try_strptime(regexp_extract(object_key, '(\d{{8}}T\d{{6}})Z\.json$', 1), '%Y%m%dT%H%M%S')
               AS fetched_at,
           {_INTEGER_FIELD.format("$.id")} AS id,
           doc ->> '$.name' AS name,
           if(abs(seconds) <= 9223372036, make_timestamp(seconds * 1000000), NULL) AS dt,
           {_NUMERIC_FIELD.format("$.coord.lat")} AS lat,
           {_NUMERIC_FIELD.format("$.coord.lon")} AS lon,
           {_NUMERIC_FIELD.format("$.main.temp")} AS temp,
           {_INTEGER_FIELD.format("$.main.humidity")} AS humidity,
           {_INTEGER_FIELD.format("$.clouds.all")} AS clouds_all,
           if(json_type(doc, '$.weather') = 'ARRAY', json_array_length(doc, '$.weather')::INT, NULL)
               AS conditions
    FROM (
        SELECT *, if((doc -> '$.dt') SIMILAR TO '-?\d+|"\d+"', try_cast(doc ->> '$.dt' AS BIGINT), NULL)
                      AS seconds
        FROM ({_JSON_OBJECTS})
    )
    WHERE len(list_filter(json_type(doc, '$.*'), lambda kind: kind != 'NULL')) > 0
"""

JSON_SCHEMA_PROFILE = rf"""
    SELECT replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN node.type LIKE '%INT' THEN 'integer' WHEN node.type = 'DOUBLE' THEN 'float'
                WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type,
           count(DISTINCT object_key) AS files,
           make_timestamp(epoch_us(min(landed_at))) AS first_seen,
           make_timestamp(epoch_us(max(landed_at))) AS last_seen
    FROM ({_JSON_OBJECTS}), json_tree(doc) AS node
    WHERE node.fullkey != '$'
    GROUP BY 1, 2
"""

DAILY_THROUGHPUT = r"""
    WITH files AS (
        SELECT 'weather' AS source, * FROM weather_files UNION ALL SELECT 'map', * FROM map_files
    ),
    stamped AS (
        SELECT *, try_strptime(regexp_extract_all(object_key, '\d{8}T\d{6}Z')[-1], '%Y%m%dT%H%M%SZ') AS stamp,
               floor(epoch(landed_at) - epoch(stamp))::BIGINT AS delay
        FROM files
    )
    SELECT source, make_timestamp(epoch_us(landed_at))::DATE AS day, count(*) AS files,
           sum(strlen(body))::BIGINT AS bytes, avg(delay) AS mean_delay, max(delay) AS max_delay,
           count(*) FILTER (delay > 3600) AS late_files
    FROM stamped
    GROUP BY ALL
"""
