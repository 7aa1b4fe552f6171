"""DuckDB SQL equivalents of the monitoring jobs."""

# Aggregates a relation named ``points`` by period and evaluates the platform's alarm rules.
EVALUATED_POINTS = """
    WITH rules (metric, threshold) AS (
        VALUES ('QueriesFailed', 0), ('CPUUtilization', 80), ('4xxErrors', 10), ('5xxErrors', 1),
               ('FailedSteps', 0), ('Errors', 1)
    ),
    periods AS (
        SELECT resource, metric, time_bucket(INTERVAL 5 MINUTES, make_timestamp(epoch_us(ts))) AS period_start,
               count(*) AS points, if(metric = 'CPUUtilization', avg(value), sum(value)) AS statistic,
               statistic > any_value(threshold) AS breached
        FROM points JOIN rules USING (metric)
        WHERE resource IS NOT NULL AND value IS NOT NULL
        GROUP BY 1, 2, 3
    )
    SELECT now.*, now.breached AND (now.metric != 'CPUUtilization' OR coalesce(past.breached, false)) AS alarm
    FROM periods now
    LEFT JOIN periods past ON past.resource = now.resource AND past.metric = now.metric
                          AND past.period_start = now.period_start - INTERVAL 5 MINUTES
"""

EVALUATED_PERIODS = f"WITH points AS (FROM service_metrics) FROM ({EVALUATED_POINTS})"

ALARM_EPISODES = f"""
    WITH judged AS ({EVALUATED_PERIODS}),
    runs AS (
        SELECT resource, metric, min(period_start) AS started_at,
               max(period_start) + INTERVAL 5 MINUTES AS ended_at, count(*)::INT AS periods,
               max(statistic) AS peak
        FROM (
            SELECT *, epoch(period_start)
                      - 300 * row_number() OVER (PARTITION BY resource, metric ORDER BY period_start) AS run
            FROM judged WHERE alarm
        )
        GROUP BY resource, metric, run
    )
    SELECT *, if((resource, metric, ended_at) IN (SELECT (resource, metric, period_start) FROM judged),
                 'recovered', 'no_data') AS outcome
    FROM runs
"""

SORTED_HOURLY_DURATIONS = """
    SELECT resource, date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
           list(value ORDER BY value) AS durations
    FROM service_metrics
    WHERE metric = 'QueryDuration' AND resource IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
"""
