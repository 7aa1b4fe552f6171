"""Weather time series jobs: gap detection, hourly resampling and data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.functions.times import DAY, HOUR, period_number
from riskfuse.operators.sequences import with_neighbours
from riskfuse.plans.weather.reports import get_latest_reports, filter_valid_observations
from riskfuse.sources.tables import read_table

PLAUSIBLE_KELVIN_RANGE = (183, 333)
PLAUSIBLE_HUMIDITY_RANGE = (0, 100)
SPIKE_THRESHOLD_KELVIN = 20


def find_reporting_gaps(reports: DataFrame, max_seconds: int = DAY) -> DataFrame:
    """Find gaps longer than ``max_seconds`` between consecutive observations of a city.

    Observations are grouped into time buckets too short to contain such a gap. Only each bucket's first
    and last timestamps are shuffled and sorted, and no separate deduplication step is needed.
    """
    buckets = (
        filter_valid_observations(reports)
        .groupBy("id", period_number(F.col("dt"), max_seconds + 1))
        .agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
        .withColumn(
            "previous", F.lag("last").over(Window.partitionBy("id").orderBy("first"))
        )
    )
    start, end = F.col("previous"), F.col("first")
    missed_days = F.greatest(
        period_number(end, DAY) - period_number(start, DAY) - 1, F.lit(0)
    )
    return buckets.filter(end - start > max_seconds).select(
        "id",
        F.timestamp_seconds(start).alias("gap_start"),
        F.timestamp_seconds(end).alias("gap_end"),
        (end - start).alias("gap_seconds"),
        missed_days.cast("int").alias("missed_days"),
    )


def resample_hourly_temperatures(
    reports: DataFrame, max_age_hours: int = 6
) -> DataFrame:
    """Resample each city's temperature to hourly intervals using forward fill.

    Each hour uses the latest reading at or before its start. A reading is carried forward until it is
    ``max_age_hours`` old or a newer one supersedes it.
    """
    readings = get_latest_reports(reports, "temp").filter(F.isnotnull("temp"))
    bucketed_readings = readings.withColumn("due", F.ceil(F.col("dt") / HOUR))
    next_reading_hour = F.lead("due").over(Window.partitionBy("id").orderBy("due"))
    hour_start = F.col("hour") * HOUR
    return (
        bucketed_readings.groupBy("id", "due")
        .agg(F.max("dt").alias("dt"), F.max_by("temp", "dt").alias("temp"))
        .withColumn("until", F.least(next_reading_hour, F.col("due") + max_age_hours))
        .filter("until > due")
        .withColumn("hour", F.explode(F.sequence("due", F.col("until") - 1)))
        .select(
            "id",
            F.timestamp_seconds(hour_start).alias("hour_start"),
            "temp",
            F.timestamp_seconds("dt").alias("observed_at"),
            (hour_start - F.col("dt")).cast("int").alias("age_seconds"),
        )
    )


def _exceeds_spike_threshold(higher_col: str, lower_col: str) -> Column:
    difference = F.col(higher_col) - F.col(lower_col)
    # The unrounded comparison short-circuits the much more expensive round() for nearly all rows.
    return (difference > SPIKE_THRESHOLD_KELVIN) & (
        F.round(difference, 2) > SPIKE_THRESHOLD_KELVIN
    )


def find_implausible_readings(reports: DataFrame) -> DataFrame:
    """Return one row per deduplicated report and violated rule, with the offending reading."""
    latest_reports = get_latest_reports(
        reports, "temp", "temp_min", "temp_max", "humidity"
    )
    # Partition null temperatures separately so they are never the previous or next value of a real reading.
    series = latest_reports.withColumn("measured", F.isnotnull("temp"))
    temp = F.col("temp")
    humidity = F.col("humidity").cast("double")
    is_peak = _exceeds_spike_threshold("temp", "previous") & _exceeds_spike_threshold(
        "temp", "next"
    )
    is_dip = _exceeds_spike_threshold("previous", "temp") & _exceeds_spike_threshold(
        "next", "temp"
    )
    rules = {
        "temp_range": (~temp.between(*PLAUSIBLE_KELVIN_RANGE), temp),
        "humidity_range": (~humidity.between(*PLAUSIBLE_HUMIDITY_RANGE), humidity),
        "temp_order": (~temp.between(F.col("temp_min"), F.col("temp_max")), temp),
        "temp_spike": (is_peak | is_dip, temp),
    }
    violations = [
        F.when(
            is_violated, F.struct(F.lit(rule).alias("rule"), reading.alias("reading"))
        )
        for rule, (is_violated, reading) in rules.items()
    ]
    return (
        with_neighbours(series, ["id", "measured"], "dt", "temp", reach=DAY)
        .select(
            "id", F.timestamp_seconds("dt").alias("dt"), F.inline(F.array(*violations))
        )
        .filter(F.isnotnull("rule"))
    )


def weather_gaps(
    spark: SparkSession, data_dir: str, max_seconds: int = DAY
) -> DataFrame:
    """Find each city's reporting gaps for backfilling."""
    return find_reporting_gaps(
        read_table(spark, data_dir, "weather_reports"), max_seconds
    )


def weather_hourly_fill(
    spark: SparkSession, data_dir: str, max_age_hours: int = 6
) -> DataFrame:
    """Resample irregular reports to hourly intervals, forward-filling the temperature."""
    return resample_hourly_temperatures(
        read_table(spark, data_dir, "weather_reports"), max_age_hours
    )


def weather_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible readings and sensor spikes before they affect a downstream index."""
    return find_implausible_readings(read_table(spark, data_dir, "weather_reports"))
