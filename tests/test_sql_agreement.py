"""Compare each job's output with its reference SQL query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from riskfuse.jobs import JOBS
from riskfuse.operators.joins import BROADCAST_SETTING
from riskfuse.plans.areas import sql as areas_sql
from riskfuse.plans.grid import sql as grid_sql
from riskfuse.plans.ingest import sql as ingest_sql
from riskfuse.plans.maps import sql as maps_sql
from riskfuse.plans.monitoring import sql as monitoring_sql
from riskfuse.plans.population import sql as population_sql
from riskfuse.plans.regional import sql as regional_sql
from riskfuse.plans.roads import sql as roads_sql
from riskfuse.plans.warehouse import sql as warehouse_sql
from riskfuse.plans.weather import sql as weather_sql
from tests.support import assert_matches_sql, settings

SQL_BY_JOB = {
    "weather_ingest": ingest_sql.INGESTED_REPORTS,
    "weather_schema_census": ingest_sql.JSON_SCHEMA_PROFILE,
    "ingest_throughput": ingest_sql.DAILY_THROUGHPUT,
    "weather_flatten": weather_sql.FLAT_REPORTS,
    "weather_dedupe": weather_sql.DEDUPLICATED_REPORTS,
    "weather_upsert": weather_sql.MERGED_REPORTS,
    "city_daily_climate": weather_sql.DAILY_CLIMATE,
    "monthly_temp_anomaly": weather_sql.MONTHLY_ANOMALIES,
    "heatwave_spells": weather_sql.HEATWAVES,
    "rolling_rainfall": weather_sql.TRAILING_RAINFALL,
    "weather_condition_mix": weather_sql.CONDITION_SHARES,
    "weather_gaps": weather_sql.REPORTING_GAPS,
    "weather_hourly_fill": weather_sql.HOURLY_TEMPERATURES,
    "weather_value_checks": weather_sql.IMPLAUSIBLE_READINGS,
    "population_upsert": population_sql.CURRENT_FIGURES,
    "population_year_fill": population_sql.ALIGNED_POPULATION,
    "population_coverage": population_sql.YEARLY_COVERAGE,
    "population_cells": population_sql.POPULATED_CELLS,
    "nodes_in_bbox": maps_sql.NODES_IN_BOX,
    "tag_census": maps_sql.TAG_COUNTS,
    "boundaries_from_map": areas_sql.WAY_POLYGONS,
    "boundaries_reproject": areas_sql.STANDARDISED_AREAS,
    "area_geometry_audit": areas_sql.GEOMETRY_AUDIT,
    "boundary_infrastructure": areas_sql.INFRASTRUCTURE_PER_BOUNDARY,
    "facilities_in_flood_zones": areas_sql.FLOODED_FACILITIES,
    "reports_to_boundaries": areas_sql.FINEST_BOUNDARIES,
    "boundary_population": areas_sql.POPULATION_PER_BOUNDARY,
    "area_population_density": areas_sql.POPULATION_DENSITY,
    "road_flood_exposure": roads_sql.FLOODED_LENGTHS,
    "regional_index": regional_sql.DAILY_SCORES,
    "join_fanout_audit": regional_sql.JOIN_FANOUT,
    "vulnerability_index": regional_sql.CURATED_ROWS,
    "region_code_mapping": regional_sql.NAME_COVERAGE,
    "region_year_features": regional_sql.YEARLY_FEATURES,
    "product_index": regional_sql.PRODUCT_SCORES,
    "region_index_ranking": regional_sql.YEARLY_RANKING,
    "anomaly_index": regional_sql.ANOMALY_SCORES,
    "measured_regional_index": regional_sql.MEASURED_SCORES,
    "heat_exposure": regional_sql.HEAT_PERSON_DAYS,
    "grid_density_index": grid_sql.DENSITY_INDEX,
    "grid_geojson_export": grid_sql.DENSITY_SQUARES,
    "cell_infrastructure": grid_sql.NODE_DENSITY,
    "cell_nearest_weather": grid_sql.NEAREST_RAINFALL,
    "cell_temperature_surface": grid_sql.MONTHLY_TEMPERATURES,
    "cell_product_index": grid_sql.SCORED_CELLS,
    "risk_classes": grid_sql.QUANTILE_CLASSES,
    "risk_map_pyramid": grid_sql.PYRAMID,
    "top_risk_cells": grid_sql.HIGHEST_RISK_CELLS,
    "boundary_index_export": grid_sql.BOUNDARY_SCORES,
    "curated_profile": warehouse_sql.CURATED_PROFILE,
    "curated_expectations": warehouse_sql.EXPECTATION_REPORT,
    "curated_quality_gate": warehouse_sql.QUALITY_GATE_ROWS,
    "catalog_preview_export": warehouse_sql.CURATED_PREVIEW,
    "daily_warehouse_load": warehouse_sql.ANALYTICS_SUMMARY,
    "staging_load_check": warehouse_sql.STAGING_QUALITY,
    "metric_alarms": monitoring_sql.EVALUATED_PERIODS,
    "alarm_episodes": monitoring_sql.ALARM_EPISODES,
}

# Use a time zone far from UTC, disable ANSI mode and force shuffle joins.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "-1",
}

# Disable broadcasting and adaptive query execution so that every lookup uses a salted join.
SALTING_SETTINGS = {"spark.sql.adaptive.enabled": "false", BROADCAST_SETTING: "-1"}


def check(spark, data_dir: str, name: str) -> None:
    result = JOBS[name](spark, data_dir)
    if name in SQL_BY_JOB:
        assert_matches_sql(result, data_dir, SQL_BY_JOB[name])
    else:
        assert len(result.collect()) == (4 if name == "dev_sample" else 0)


def check_selected_jobs(spark, data_dir: str, request) -> dict[str, Future]:
    """Check the jobs whose tests use the calling fixture, concurrently since each needs only about one core."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in names}


@pytest.fixture(scope="module")
def ordinary_checks(spark, medium_data, request):
    return check_selected_jobs(spark, medium_data, request)


@pytest.fixture(scope="module")
def edge_checks(spark, edge_data, request):
    return check_selected_jobs(spark, edge_data, request)


@pytest.fixture(scope="module")
def odd_checks(spark, odd_data, request):
    with settings(spark, NON_DEFAULT_SETTINGS):
        return check_selected_jobs(spark, odd_data, request)


@pytest.fixture(scope="module")
def salted_checks(spark, odd_data, request):
    with settings(spark, SALTING_SETTINGS):
        return check_selected_jobs(spark, odd_data, request)


@pytest.fixture(scope="module")
def empty_checks(spark, empty_data, request):
    return check_selected_jobs(spark, empty_data, request)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_typical_data(ordinary_checks, name):
    ordinary_checks[name].result()


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_boundary_values(edge_checks, name):
    edge_checks[name].result()


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_irregular_data_with_non_default_settings(odd_checks, name):
    odd_checks[name].result()


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_irregular_data_with_salted_joins(salted_checks, name):
    salted_checks[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(empty_checks, name):
    empty_checks[name].result()
