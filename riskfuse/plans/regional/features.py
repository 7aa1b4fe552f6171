"""Climate, population and flood risk features per region and year, and the indices derived from them.

Reports are pre-aggregated by name before the join to region codes. This avoids join key skew, even
when one city accounts for a third of all reports.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.functions.regions import REGION_YEAR, UNKNOWN_REGION
from riskfuse.functions.scores import REGIONAL_TERMS, product_score, weighted_score
from riskfuse.functions.times import utc_date, utc_month, utc_year
from riskfuse.lake import Lake, materialize
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.ranking import with_rank
from riskfuse.plans.population.figures import with_population
from riskfuse.plans.weather.climate import HOT_KELVIN, deviation_from_baseline
from riskfuse.plans.weather.reports import get_latest_reports, rain_or_zero
from riskfuse.sinks.files import export_csv
from riskfuse.sources.tables import read_tables

FEATURE_TABLES = ("weather_reports", "city_codes", "demographics", "flood_risks")

# Default for regions with no measured infrastructure exposure.
FALLBACK_EXPOSURE = 1.0

_CITY_MONTH_KEYS = ["id", "name", "year", "month"]


def audit_name_coverage(reports: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Map reported names to region codes, suggesting a trimmed, case-insensitive match for unmatched names."""
    normalized_name = F.lower(F.trim("name")).alias("loose_name")
    suggestions = city_codes.groupBy(normalized_name).agg(
        F.min("region_code").alias("similar")
    )
    return (
        reports.groupBy("name")
        .agg(F.count("*").alias("reports"))
        .join(city_codes, "name", "left")
        .select("*", normalized_name)
        .join(suggestions, "loose_name", "left")
        .select(
            "name",
            F.coalesce("region_code", F.lit(UNKNOWN_REGION)).alias("region_code"),
            F.when(F.isnull("region_code"), F.col("similar")).alias("suggested_code"),
            "reports",
        )
    )


def with_flood_risk(region_years: DataFrame, floods: DataFrame) -> DataFrame:
    """Add the maximum assessed ``flood_risk``, matching on region and exact year."""
    grouped_risks = floods.groupBy("region_code", F.col("flood_year").alias("year"))
    return region_years.join(
        grouped_risks.agg(F.max("flood_risk").alias("flood_risk")), REGION_YEAR, "left"
    )


def build_yearly_features(
    reports: DataFrame,
    city_codes: DataFrame,
    demographics: DataFrame,
    floods: DataFrame,
) -> DataFrame:
    """Return climate averages, population and flood risk for each region and year that has reports."""
    metrics = {
        "mean_temp": F.col("temp"),
        "mean_humidity": F.col("humidity").cast("double"),
        "mean_clouds": F.col("clouds_all").cast("double"),
        "rainfall": rain_or_zero(),
    }
    climate = (
        get_latest_reports(
            reports, "name", "fetched_at", "temp", "humidity", "clouds_all", "rain_mm"
        )
        .groupBy("name", utc_year(F.col("dt")).alias("year"))
        .agg(
            F.count("*").alias("reports"),
            *[F.sum(metric).alias(f"{name}_sum") for name, metric in metrics.items()],
            *[
                F.count(metric).alias(f"{name}_count")
                for name, metric in metrics.items()
            ],
            F.max("fetched_at").alias("fetched_at"),
        )
        .join(city_codes, "name")
        .groupBy(REGION_YEAR)
        .agg(
            F.sum("reports").alias("reports"),
            *[
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in metrics
            ],
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return with_flood_risk(with_population(climate, demographics), floods)


def build_yearly_features_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly features from the tables in ``data_dir``."""
    return build_yearly_features(*read_tables(spark, data_dir, *FEATURE_TABLES))


def with_product_score(features: DataFrame) -> DataFrame:
    """Add ``uvi``, the product of rainfall, flood risk and population."""
    return features.withColumn(
        "uvi", product_score("rainfall", "flood_risk", "population")
    )


def rank_regions_by_year(scores: DataFrame) -> DataFrame:
    """Rank regions by descending ``uvi`` within each year, and compare with the previous year's rank."""
    non_null_scores = scores.select(*REGION_YEAR, "uvi").filter(F.isnotnull("uvi"))
    previous_year_window = (
        Window.partitionBy("region_code").orderBy("year").rangeBetween(-1, -1)
    )
    ranked = with_rank(non_null_scores, -F.col("uvi"), ["year"]).select(
        *non_null_scores.columns,
        F.col("rank").alias("risk_rank"),
        F.max("uvi").over(previous_year_window).alias("previous_uvi"),
        F.max("rank").over(previous_year_window).alias("previous_rank"),
    )
    return ranked.withColumn(
        "places_risen", F.col("previous_rank") - F.col("risk_rank")
    )


def get_dated_temperatures(reports: DataFrame) -> DataFrame:
    """Return ``name`` and ``temp`` from the latest version of each report, with its ``year`` and ``month``."""
    date_columns = {"year": utc_year(F.col("dt")), "month": utc_month(F.col("dt"))}
    return get_latest_reports(reports, "name", "temp").withColumns(date_columns)


def compute_monthly_baselines(temperatures: DataFrame) -> DataFrame:
    """Compute the temperature sum (``total``) and count (``temps``) per city, name, year and month.

    ``baseline`` is the city's mean temperature for that calendar month across all years.
    """
    month_window = Window.partitionBy("id", "month")
    baseline = F.try_divide(
        F.sum("total").over(month_window), F.sum("temps").over(month_window)
    )
    monthly = temperatures.groupBy(_CITY_MONTH_KEYS).agg(
        F.sum("temp").alias("total"), F.count("temp").alias("temps")
    )
    return monthly.withColumn("baseline", baseline)


def compute_anomaly_scores(
    reports: DataFrame,
    city_codes: DataFrame,
    demographics: DataFrame,
    floods: DataFrame,
) -> DataFrame:
    """Compute the weighted score of each report with a region code, using its monthly temperature anomaly.

    Baselines and regional features are precomputed per city, name and month, so scoring the reports
    takes a single lookup join and no window function.
    """
    temperatures = materialize(get_dated_temperatures(reports))
    baselines = (
        compute_monthly_baselines(temperatures)
        .drop("total", "temps")
        .join(city_codes, "name")
    )
    monthly_features = with_flood_risk(with_population(baselines, demographics), floods)
    terms = join_lookup(temperatures, monthly_features, _CITY_MONTH_KEYS).withColumns(
        {
            "temp_anomaly": deviation_from_baseline(F.col("temp"), F.col("baseline")),
            "population_density": F.col("population"),
            "infra_exposure": F.lit(FALLBACK_EXPOSURE),
        }
    )
    return terms.select(
        "id",
        F.timestamp_seconds("dt").alias("dt"),
        "region_code",
        "temp_anomaly",
        weighted_score(REGIONAL_TERMS).alias("uvi_score"),
    )


def compute_heat_person_days(
    reports: DataFrame,
    city_codes: DataFrame,
    demographics: DataFrame,
    hot_kelvin: float = HOT_KELVIN,
) -> DataFrame:
    """Multiply population by the number of days any city reached ``hot_kelvin``, per region and year.

    Each month's days are encoded as a bitmask, then combined across a region's cities with a bitwise OR.
    """
    day = utc_date(F.col("dt"))
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day))
    is_hot = F.col("temp") >= hot_kelvin
    day_masks = {
        "observed_days": day_bit,
        "hot_days": F.when(is_hot, day_bit).otherwise(0),
    }
    yearly_counts = (
        get_latest_reports(reports, "name", "temp")
        .filter(F.isnotnull("temp"))
        .groupBy("name", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(*[F.bit_or(mask).alias(name) for name, mask in day_masks.items()])
        .join(city_codes, "name")
        .groupBy(*REGION_YEAR, "month")
        .agg(*[F.bit_count(F.bit_or(name)).alias(name) for name in day_masks])
        .groupBy(REGION_YEAR)
        .agg(*[F.sum(name).cast("int").alias(name) for name in day_masks])
    )
    person_days = F.col("hot_days").cast("bigint") * F.col("population")
    return with_population(yearly_counts, demographics).withColumn(
        "person_days", person_days
    )


def region_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map place names to region codes, and flag unmatched names that the indices would drop."""
    return audit_name_coverage(
        *read_tables(spark, data_dir, "weather_reports", "city_codes")
    )


def region_year_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export climate, population and flood risk per region and year as CSV, for analysis."""
    features = build_yearly_features_from_dir(spark, data_dir).drop("last_fetched_at")
    return export_csv(
        features, Lake.at(spark, output_dir).export("region_year_features")
    )


def product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of rainfall, flood risk and population per region and year."""
    scores = with_product_score(build_yearly_features_from_dir(spark, data_dir))
    return scores.select(*REGION_YEAR, "rainfall", "flood_risk", "population", "uvi")


def region_index_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by their product index each year, with year-over-year rank changes."""
    return rank_regions_by_year(product_index(spark, data_dir))


def anomaly_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted score for all mapped regions, using the measured temperature anomaly."""
    return compute_anomaly_scores(*read_tables(spark, data_dir, *FEATURE_TABLES))


def heat_exposure(
    spark: SparkSession, data_dir: str, hot_kelvin: float = HOT_KELVIN
) -> DataFrame:
    """Compute heat exposure in person-days (hot days times population) per region and year."""
    tables = read_tables(
        spark, data_dir, "weather_reports", "city_codes", "demographics"
    )
    return compute_heat_person_days(*tables, hot_kelvin)
