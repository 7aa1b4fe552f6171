"""Threshold alarms, alarm episodes and query latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.functions.times import HOUR, period_number
from riskfuse.operators.alarms import (
    PERIOD_SECONDS,
    PLATFORM_ALARMS,
    SERIES_KEYS,
    AlarmRule,
    evaluate,
    aggregate_by_period,
    filter_monitored_points,
)
from riskfuse.operators.sequences import find_consecutive_runs
from riskfuse.sources.tables import read_table


def evaluate_alarm_periods(
    metrics: DataFrame, rules: Sequence[AlarmRule], period_seconds: int
) -> DataFrame:
    """Evaluate each monitored series against its metric's rule for every period that has data points."""
    return evaluate(
        aggregate_by_period(filter_monitored_points(metrics, rules, period_seconds)),
        rules,
    )


def find_alarm_episodes(periods: DataFrame, period_seconds: int) -> DataFrame:
    """Group consecutive alarm periods into episodes, each ending in either recovery or missing data."""
    next_period = F.lead("period").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("period")
    )
    alarms = periods.withColumn(
        "followed", next_period.eqNullSafe(F.col("period") + 1)
    ).filter("alarm")
    runs = find_consecutive_runs(
        alarms,
        SERIES_KEYS,
        "period",
        peak=F.max("statistic"),
        recovered=F.every("followed"),
    )
    return runs.select(
        *SERIES_KEYS,
        F.timestamp_seconds(F.col("first") * period_seconds).alias("started_at"),
        F.timestamp_seconds((F.col("last") + 1) * period_seconds).alias("ended_at"),
        F.col("length").alias("periods"),
        "peak",
        F.when(F.col("recovered"), "recovered").otherwise("no_data").alias("outcome"),
    )


def compute_hourly_latency(metrics: DataFrame) -> DataFrame:
    """Compute maximum query duration and approximate percentiles (0.1% rank error) per resource and hour."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    percentiles = F.percentile_approx("value", list(quantiles.values()), 1000)
    hour_start = F.timestamp_seconds(period_number(F.unix_seconds("ts"), HOUR) * HOUR)
    return (
        metrics.filter(
            "metric = 'QueryDuration' AND resource IS NOT NULL AND value IS NOT NULL"
        )
        .groupBy("resource", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("points"),
            F.max("value").alias("slowest"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def metric_alarms(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[AlarmRule] = PLATFORM_ALARMS,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Evaluate the platform's threshold alarms over tumbling windows."""
    periods = evaluate_alarm_periods(
        read_table(spark, data_dir, "service_metrics"), rules, period_seconds
    )
    period_start = F.timestamp_seconds(F.col("period") * period_seconds).alias(
        "period_start"
    )
    return periods.select(
        *SERIES_KEYS, period_start, "points", "statistic", "breached", "alarm"
    )


def alarm_episodes(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[AlarmRule] = PLATFORM_ALARMS,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Merge consecutive alarm periods into episodes, with their duration and outcome."""
    periods = evaluate_alarm_periods(
        read_table(spark, data_dir, "service_metrics"), rules, period_seconds
    )
    return find_alarm_episodes(periods, period_seconds)


def query_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of query duration per warehouse cluster."""
    return compute_hourly_latency(read_table(spark, data_dir, "service_metrics"))
