"""Registry of the batch jobs that run on a data directory, keyed by name."""

from riskfuse.plans.areas import (
    exposure,
    extracts,
    flooding,
    layer,
    national_grids,
    outlines,
)
from riskfuse.plans.grid import cells, density, risk_maps
from riskfuse.plans.ingest import audits, maps, weather
from riskfuse.plans.maps import census, nodes
from riskfuse.plans.models import cells as cell_models
from riskfuse.plans.models import regions as region_models
from riskfuse.plans.monitoring import metrics
from riskfuse.plans.population import alignment, figures, raster
from riskfuse.plans.regional import curated, daily, features, from_landing, measured
from riskfuse.plans.roads import network
from riskfuse.plans.warehouse import catalog, loads, validation
from riskfuse.plans.weather import climate, reports, timeline

JOBS_BY_SUBJECT = {
    "Ingest": (
        weather.weather_ingest,
        weather.weather_all_members,
        maps.map_nodes_ingest,
        maps.map_ways_ingest,
        audits.landing_file_audit,
        audits.weather_schema_census,
        audits.ingest_throughput,
    ),
    "Weather": (
        reports.weather_flatten,
        reports.weather_dedupe,
        reports.weather_upsert,
        climate.city_daily_climate,
        climate.monthly_temp_anomaly,
        climate.heatwave_spells,
        climate.rolling_rainfall,
        climate.weather_condition_mix,
        timeline.weather_gaps,
        timeline.weather_hourly_fill,
        timeline.weather_value_checks,
    ),
    "Population": (
        figures.population_upsert,
        alignment.population_year_fill,
        alignment.population_coverage,
        raster.population_cells,
    ),
    "Map nodes": (
        nodes.nodes_in_bbox,
        nodes.map_nodes_upsert,
        census.tag_census,
        census.tag_cardinality_approx,
        census.hot_cells_approx,
    ),
    "Areas": (
        outlines.boundaries_from_map,
        extracts.boundaries_from_relations,
        extracts.boundaries_from_extracts,
        layer.boundaries_reproject,
        national_grids.boundaries_reproject_any_crs,
        layer.area_geometry_audit,
        exposure.boundary_infrastructure,
        exposure.facilities_in_flood_zones,
        exposure.reports_to_boundaries,
        exposure.boundary_population,
        exposure.area_population_density,
        flooding.area_flood_share,
        flooding.building_flood_share,
    ),
    "Roads": (
        network.road_flood_exposure,
        network.flood_road_islands,
        network.hospital_road_distance,
    ),
    "Regional indices": (
        daily.regional_index,
        daily.join_fanout_audit,
        daily.dev_sample,
        curated.vulnerability_index,
        from_landing.landing_to_vulnerability_index,
        curated.index_quantiles_approx,
        features.region_code_mapping,
        features.region_year_features,
        features.product_index,
        features.region_index_ranking,
        features.anomaly_index,
        measured.measured_regional_index,
        features.heat_exposure,
    ),
    "Grid indices": (
        density.grid_density_index,
        density.landing_to_grid_index,
        density.grid_geojson_export,
        density.cell_infrastructure,
        cells.cell_nearest_weather,
        cells.cell_temperature_surface,
        cells.cell_product_index,
        risk_maps.risk_classes,
        risk_maps.risk_map_pyramid,
        risk_maps.high_risk_zones,
        risk_maps.top_risk_cells,
        risk_maps.boundary_index_export,
    ),
    "Quality and warehouse": (
        validation.curated_profile,
        validation.curated_expectations,
        validation.curated_quality_gate,
        catalog.catalog_preview_export,
        loads.daily_warehouse_load,
        loads.staging_load_check,
    ),
    "Monitoring": (
        metrics.metric_alarms,
        metrics.alarm_episodes,
        metrics.query_latency_approx,
    ),
    "Models": (
        cell_models.vulnerability_regression,
        cell_models.high_risk_classifier,
        region_models.flood_risk_retrain,
        region_models.region_risk_clusters,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
