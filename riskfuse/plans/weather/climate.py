"""Climate summaries per city.

Each job first aggregates the deduplicated reports to one row per city and hour, day or month. Window
functions then run over those rows, so window partition size does not depend on how often a city is polled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.functions.times import (
    DAY,
    HOUR,
    date_from_epoch_day,
    period_number,
    utc_date,
    utc_month,
    utc_year,
)
from riskfuse.operators.sequences import find_consecutive_runs
from riskfuse.plans.weather.reports import get_latest_reports, rain_or_zero
from riskfuse.sources.tables import read_table

HOT_KELVIN = 298.15
HEAVY_RAIN_MM = 20.0


def deviation_from_baseline(value: Column, baseline: Column) -> Column:
    """Return ``value - baseline``, treating floating-point error from averaging as zero."""
    return F.when(F.abs(value - baseline) < 1e-9, 0.0).otherwise(value - baseline)


def aggregate_daily_climate(reports: DataFrame) -> DataFrame:
    """Aggregate reports to one row per city and day, counting rainfall once per clock hour."""
    # Deduplication leaves at most one report per city per second, so both aggregations can share a shuffle by day.
    hourly_stats = (
        get_latest_reports(reports, "temp", "humidity", "wind_speed", "rain_mm")
        .withColumn("day", utc_date(F.col("dt")))
        .repartition("id", "day")
        .groupBy("id", "day", period_number(F.col("dt"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("reports"),
            F.min("temp").alias("temp_low"),
            F.max("temp").alias("temp_high"),
            F.sum("temp").alias("temp_sum"),
            F.count("temp").alias("temps"),
            F.sum(F.col("humidity").cast("double")).alias("humidity_sum"),
            F.count("humidity").alias("humidities"),
            F.max("wind_speed").alias("wind_high"),
            F.max(rain_or_zero()).alias("rain_mm"),
        )
    )
    return hourly_stats.groupBy("id", "day").agg(
        F.sum("reports").alias("reports"),
        F.min("temp_low").alias("temp_low"),
        F.try_divide(F.sum("temp_sum"), F.sum("temps")).alias("temp_mean"),
        F.max("temp_high").alias("temp_high"),
        F.try_divide(F.sum("humidity_sum"), F.sum("humidities")).alias("humidity_mean"),
        F.max("wind_high").alias("wind_high"),
        F.sum("rain_mm").alias("rain_mm"),
    )


def compute_monthly_anomalies(reports: DataFrame) -> DataFrame:
    """Compare each month's mean temperature with the city's average for that month across all years."""
    month_window = Window.partitionBy("id", "month")
    return (
        get_latest_reports(reports, "temp")
        .filter(F.isnotnull("temp"))
        .groupBy(
            "id",
            utc_year(F.col("dt")).alias("year"),
            utc_month(F.col("dt")).alias("month"),
        )
        .agg(F.count("*").alias("reports"), F.avg("temp").alias("mean_temp"))
        .withColumn("baseline", F.avg("mean_temp").over(month_window))
        .withColumn("years", F.count("*").over(month_window).cast("int"))
        .withColumn(
            "anomaly", deviation_from_baseline(F.col("mean_temp"), F.col("baseline"))
        )
    )


def find_heatwaves(
    reports: DataFrame, hot_kelvin: float = HOT_KELVIN, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days that each reached ``hot_kelvin``."""
    hot_days = (
        get_latest_reports(reports, "temp")
        .filter(F.col("temp") >= hot_kelvin)
        .groupBy("id", period_number(F.col("dt"), DAY).alias("day"))
        .agg(F.max("temp").alias("temp"))
    )
    hot_runs = find_consecutive_runs(hot_days, ["id"], "day", peak_temp=F.max("temp"))
    return hot_runs.filter(F.col("length") >= min_days).select(
        "id",
        date_from_epoch_day(F.col("first")).alias("first_day"),
        date_from_epoch_day(F.col("last")).alias("last_day"),
        F.col("length").alias("days"),
        "peak_temp",
    )


def compute_rolling_rainfall(
    reports: DataFrame, heavy_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Sum rainfall over each reported hour and the preceding 23 clock hours."""
    trailing_24h_window = Window.partitionBy("id").orderBy("hour").rangeBetween(-23, 0)
    hourly_rain = (
        get_latest_reports(reports, "rain_mm")
        .groupBy("id", period_number(F.col("dt"), HOUR).alias("hour"))
        .agg(F.max(rain_or_zero()).alias("rain_mm"))
    )
    return hourly_rain.select(
        "id",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "rain_mm",
        F.round(F.sum("rain_mm").over(trailing_24h_window), 2).alias("rain_24h"),
        F.count("*").over(trailing_24h_window).cast("int").alias("hours_seen"),
    ).withColumn("heavy", F.col("rain_24h") >= heavy_mm)


def compute_condition_shares(reports: DataFrame) -> DataFrame:
    """Compute each condition's report count, day count and share of reports per city and year."""
    # Add a null sentinel condition to every report so the same aggregation also produces the totals.
    null_sentinel = F.array(F.lit(None).cast("string"))
    conditions = F.explode_outer(F.array_union("conditions", null_sentinel))
    total_reports = F.max("reports").over(Window.partitionBy("id", "year"))
    return (
        get_latest_reports(reports, "conditions")
        .withColumn("condition", conditions)
        .groupBy("id", utc_year(F.col("dt")).alias("year"), "condition")
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct(period_number(F.col("dt"), DAY)).cast("int").alias("days"),
        )
        .withColumn("share", F.col("reports") / total_reports)
        .filter(F.isnotnull("condition"))
    )


def city_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, humidity, wind and rainfall per city and day."""
    return aggregate_daily_climate(read_table(spark, data_dir, "weather_reports"))


def monthly_temp_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much warmer or colder than usual each month was in each city."""
    return compute_monthly_anomalies(read_table(spark, data_dir, "weather_reports"))


def heatwave_spells(
    spark: SparkSession,
    data_dir: str,
    hot_kelvin: float = HOT_KELVIN,
    min_days: int = 3,
) -> DataFrame:
    """Find each city's heatwaves."""
    return find_heatwaves(
        read_table(spark, data_dir, "weather_reports"), hot_kelvin, min_days
    )


def rolling_rainfall(
    spark: SparkSession, data_dir: str, heavy_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Compute rolling 24-hour rainfall per city and flag totals that may cause flooding."""
    return compute_rolling_rainfall(
        read_table(spark, data_dir, "weather_reports"), heavy_mm
    )


def weather_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each weather condition (rain, snow, etc.) was reported per city and year."""
    return compute_condition_shares(read_table(spark, data_dir, "weather_reports"))
