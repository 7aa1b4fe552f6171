"""The weighted regional index with all four terms computed from measured data.

The daily index uses placeholders: zero anomaly, total population for density, and a constant exposure.
This module computes the actual values, so that regions of different sizes are comparable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.regions import REGION_YEAR
from riskfuse.functions.scores import REGIONAL_TERMS, weighted_score
from riskfuse.operators.latest import latest_per_key
from riskfuse.plans.areas.layer import area_km2
from riskfuse.plans.areas.locating import (
    build_flood_and_boundary_indexes,
    aggregate_per_boundary,
    with_flood_zone,
)
from riskfuse.plans.maps.nodes import get_current_facilities
from riskfuse.plans.population.figures import with_population
from riskfuse.plans.regional.features import (
    FEATURE_TABLES,
    get_dated_temperatures,
    compute_monthly_baselines,
    with_flood_risk,
)
from riskfuse.sources.tables import read_tables


def compute_yearly_anomalies(reports: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Compute the mean temperature deviation from each city's monthly baseline, per region and year."""
    deviation_sum = F.sum(F.col("total") - F.col("temps") * F.col("baseline"))
    baselines = compute_monthly_baselines(get_dated_temperatures(reports)).join(
        city_codes, "name"
    )
    return baselines.groupBy(REGION_YEAR).agg(
        F.try_divide(deviation_sum, F.sum("temps")).alias("temp_anomaly")
    )


def compute_region_footprints(
    nodes: DataFrame, areas: DataFrame, city_codes: DataFrame
) -> DataFrame:
    """Compute each mapped region's ``area_km2`` and the fraction of its facilities in a flood zone.

    Totals are summed over the region's places, using the largest boundary for each place name.
    """
    flood_index, boundary_index = build_flood_and_boundary_indexes(areas)
    facilities = with_flood_zone(
        get_current_facilities(nodes).select("id", "lat", "lon"), flood_index
    )
    count_exprs = F.count("*").alias("facilities"), F.count_if(
        F.col("flood_zone") > 0
    ).alias("flooded")
    area_stats = aggregate_per_boundary(
        boundary_index, facilities, *count_exprs
    ).withColumn("area_km2", area_km2())
    places = latest_per_key(
        area_stats.filter("area_km2 > 0"), ["name"], "area_km2", "area_id"
    ).join(city_codes, "name")
    return places.groupBy("region_code").agg(
        F.sum("area_km2").alias("area_km2"),
        F.try_divide(F.sum("flooded"), F.sum("facilities")).alias("infra_exposure"),
    )


def measured_regional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each region and year by measured anomaly, population density, facility exposure and flood risk."""
    reports, city_codes, demographics, floods = read_tables(
        spark, data_dir, *FEATURE_TABLES
    )
    footprints = compute_region_footprints(
        *read_tables(spark, data_dir, "map_nodes", "map_areas"), city_codes
    )
    features = with_flood_risk(
        with_population(compute_yearly_anomalies(reports, city_codes), demographics),
        floods,
    )
    term_columns = [term.column for term in REGIONAL_TERMS]
    return (
        features.join(footprints, "region_code", "left")
        .withColumn("population_density", F.col("population") / F.col("area_km2"))
        .select(
            *REGION_YEAR,
            *term_columns,
            weighted_score(REGIONAL_TERMS).alias("uvi_score")
        )
    )
