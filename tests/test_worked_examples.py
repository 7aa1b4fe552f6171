"""Compare job output on small synthetic datasets with hand-calculated results."""

from datetime import date

import pytest

from riskfuse.jobs import JOBS
from tests.builders import (
    make_area,
    at,
    make_flood_area,
    node,
    make_rectangle,
    make_report,
    write_tables,
)
from tests.support import assert_rows_equal

# Area in square kilometres, at the equator, of one square degree and of one 0.01-degree pixel.
DEGREE, PIXEL = 12_364.328025, 1.2364328025


def make_weather_conditions(*conditions: str) -> list[dict]:
    return [{"main": condition} for condition in conditions]


@pytest.fixture(scope="module")
def regions(spark, tmp_path_factory) -> str:
    """Write a dataset with four observations for London (one revised) and two for Leeds."""
    leeds = {"id": 2, "name": "Leeds"}
    return write_tables(
        tmp_path_factory.mktemp("regions"),
        weather_reports=[
            make_report(
                1,
                "2024-07-01 10:00",
                500.0,
                rain={"mm_1h": 99.0},
                weather=make_weather_conditions("Snow"),
            ),
            make_report(
                2,
                "2024-07-01 10:00",
                290.0,
                rain={"mm_1h": 1.0},
                weather=make_weather_conditions("Rain", "Rain"),
                wind={"speed": 3.0},
            ),
            make_report(
                3,
                "2024-07-01 10:30",
                300.0,
                rain={"mm_1h": 2.0},
                weather=make_weather_conditions("Rain", "Mist"),
            ),
            make_report(4, "2024-07-02 09:00", 286.0),
            make_report(5, "2025-07-01 00:00", 296.0, rain={"mm_1h": 0.5}),
            make_report(6, "2024-01-01 00:00", 270.0, rain={"mm_1h": 1.0}, **leeds),
            make_report(7, "2025-02-01 00:00", None, rain={"mm_1h": 4.0}, **leeds),
        ],
        city_codes=[("London", "LON"), ("Leeds", "LDS")],
        demographics=[
            (1, "LON", "2024", "1000"),
            (2, "LON", "2024", "2000"),
            (3, "LON", "2024", "2000"),
            (4, "LON", "2024", "-5"),
            (5, "LDS", "2020", "500"),
        ],
        flood_risks=[
            ("LON", 2024, 0.25),
            ("LON", 2024, 0.5),
            ("LON", 2025, 0.5),
            ("LDS", 2024, 1.0),
            ("LDS", 2025, 0.5),
        ],
        map_nodes=[
            node(1, 0.1, 0.1, amenity="school"),
            node(2, 0.1, 1.1, amenity="school"),
            node(3, 0.1, 1.2, amenity="school"),
            node(4, 0.1, 0.2, amenity="school"),
            node(4, 0.1, 1.3, version=2, amenity="Cafe", name=""),
            node(5, 51.5, -0.1),
        ],
        map_areas=[
            make_area(1, make_rectangle(0, -0.5, 2, 0.5), name="London"),
            make_area(
                2,
                make_rectangle(0, -0.5, 1, 0.5),
                make_rectangle(0, 0, 0.5, 0.5),
                name="London",
            ),
            make_flood_area(3, 1, make_rectangle(0, 0, 1, 1)),
        ],
    )


EXPECTED_REGIONAL_ROWS = {
    "city_daily_climate": [
        (1, date(2024, 7, 1), 2, 290.0, 295.0, 300.0, 50.0, 3.0, 2.0),
        (1, date(2024, 7, 2), 1, 286.0, 286.0, 286.0, 50.0, None, 0.0),
        (1, date(2025, 7, 1), 1, 296.0, 296.0, 296.0, 50.0, None, 0.5),
        (2, date(2024, 1, 1), 1, 270.0, 270.0, 270.0, 50.0, None, 1.0),
        (2, date(2025, 2, 1), 1, None, None, None, 50.0, None, 4.0),
    ],
    "monthly_temp_anomaly": [
        (1, 2024, 7, 3, 292.0, 294.0, 2, -2.0),
        (1, 2025, 7, 1, 296.0, 294.0, 2, 2.0),
        (2, 2024, 1, 1, 270.0, 270.0, 1, 0.0),
    ],
    "weather_condition_mix": [
        (1, 2024, "Rain", 2, 1, 2 / 3),
        (1, 2024, "Mist", 1, 1, 1 / 3),
    ],
    "population_upsert": [
        ("LON", 2024, 2000, 3, 1000, 1),
        ("LDS", 2020, 500, 5, 500, 0),
    ],
    "population_coverage": [(2024, 5, 2, 4, 0, 1), (2025, 2, 2, 0, 1, 1)],
    "tag_census": [
        ("amenity", "school", 3, 0.75),
        ("amenity", "Cafe", 1, 0.25),
        ("name", "", 1, 1.0),
    ],
    "area_population_density": [
        (1, "LON", 2 * DEGREE, 2024, 2000, 1000 / DEGREE),
        (2, "LON", 0.75 * DEGREE, 2024, 2000, 8000 / 3 / DEGREE),
    ],
    "join_fanout_audit": [
        ("LON", 2024, 4, 4, 0, 2, 32),
        ("LON", 2025, 1, 0, 6, 1, 6),
        ("UNK", 2024, 1, 0, 0, 0, 1),
        ("UNK", 2025, 1, 0, 0, 0, 1),
    ],
    "region_year_features": [
        ("LON", 2024, 3, 292.0, 50.0, 10.0, 1.0, 2000, 0.5),
        ("LON", 2025, 1, 296.0, 50.0, 10.0, 0.5, 2000, 0.5),
        ("LDS", 2024, 1, 270.0, 50.0, 10.0, 1.0, 500, 1.0),
        ("LDS", 2025, 1, None, 50.0, 10.0, 4.0, 500, 0.5),
    ],
    "region_index_ranking": [
        ("LON", 2024, 1000.0, 1, None, None, None),
        ("LDS", 2024, 500.0, 2, None, None, None),
        ("LDS", 2025, 1000.0, 1, 500.0, 2, 1),
        ("LON", 2025, 500.0, 2, 1000.0, 1, -1),
    ],
    "anomaly_index": [
        (1, at("2024-07-01 10:00"), "LON", -3.0, -0.35),
        (1, at("2024-07-01 10:30"), "LON", 7.0, 3.65),
        (1, at("2024-07-02 09:00"), "LON", -7.0, -1.95),
        (1, at("2025-07-01"), "LON", 3.0, 2.05),
        (2, at("2024-01-01"), "LDS", 0.0, 0.45),
        (2, at("2025-02-01"), "LDS", None, 0.4),
    ],
    "heat_exposure": [
        ("LON", 2024, 2, 1, 2000, 2000),
        ("LON", 2025, 1, 0, 2000, 0),
        ("LDS", 2024, 1, 0, 500, 0),
    ],
    "measured_regional_index": [
        ("LON", 2024, -1.0, 1000 / DEGREE, 0.25, 0.5, -0.3 + 0.3 / DEGREE),
        ("LON", 2025, 3.0, 1000 / DEGREE, 0.25, 0.5, 1.3 + 0.3 / DEGREE),
        ("LDS", 2024, 0.0, None, None, 1.0, 0.1),
        ("LDS", 2025, None, None, None, 0.5, 0.05),
    ],
    "staging_load_check": [(35, 0.0, 0.65)],
    "grid_geojson_export": [(51.5, -0.1, 7, 0.7, -0.105, 51.495, -0.095, 51.505)],
}


@pytest.fixture(scope="module")
def cells(spark, tmp_path_factory) -> str:
    """Write a dataset with five equatorial cells (one NoData) between two weather points, plus two flood zones."""
    rain = {"mm_1h": 2.0}
    return write_tables(
        tmp_path_factory.mktemp("cells"),
        population_tiles=2
        * [(1, -0.015, 0.005, 0.01, 5, [100.0, 200.0, 300.0, 400.0, -99999.0])],
        weather_reports=[
            make_report(
                1, "2024-07-01", 280.0, coord={"lat": 0.0, "lon": -0.02}, rain=rain
            ),
            make_report(
                2, "2025-07-01", 297.0, coord={"lat": 0.0, "lon": 0.03}, rain=rain
            ),
        ],
        map_areas=[
            make_area(1, make_rectangle(-1, -1, 0.004, 1), name='West "End"'),
            make_area(2, make_rectangle(-0.004, -1, 1, 1)),
            make_area(3, make_rectangle(5, 5, 6, 6), name="Empty"),
            make_flood_area(4, 1, make_rectangle(-1, -1, 0.014, 1)),
            make_flood_area(5, 3, make_rectangle(-1, -1, -0.006, 1)),
        ],
    )


EXPECTED_GRID_ROWS = {
    "population_cells": [
        (0.0, -0.01, 1, 100.0, 100 * PIXEL),
        (0.0, 0.0, 1, 200.0, 200 * PIXEL),
        (0.0, 0.01, 1, 300.0, 300 * PIXEL),
        (0.0, 0.02, 1, 400.0, 400 * PIXEL),
    ],
    "boundary_population": [
        (1, 'West "End"', 2, 300 * PIXEL, 300 * PIXEL, 1.0),
        (2, None, 3, 900 * PIXEL, 500 * PIXEL, 5 / 9),
        (3, "Empty", 0, 0.0, 0.0, None),
    ],
    # Inverse-distance-squared weighting: the two weather points are 1 and 4, or 2 and 3, cells away.
    "cell_temperature_surface": [
        (0.0, -0.01, 7, 2, 281.0),
        (0.0, 0.0, 7, 2, 280 + 17 * 4 / 13),
        (0.0, 0.01, 7, 2, 280 + 17 * 9 / 13),
        (0.0, 0.02, 7, 2, 296.0),
    ],
    "risk_classes": [
        (0.0, -0.01, 600.0, 2),
        (0.0, 0.0, 400.0, 1),
        (0.0, 0.01, 600.0, 2),
        (0.0, 0.02, 0.0, 0),
    ],
    "risk_map_pyramid": [
        block
        for size in (4, 16, 64, 256)
        for block in (
            (size, 0, -1, 1, 100 * PIXEL, 600.0, 600.0),
            (size, 0, 0, 3, 900 * PIXEL, 600.0, 2600 / 9),
        )
    ],
    "top_risk_cells": [
        (1, 1, 0.0, -0.01, 600.0, 100 * PIXEL),
        (1, 2, 0.0, 0.0, 400.0, 200 * PIXEL),
        (2, 1, 0.0, 0.01, 600.0, 300 * PIXEL),
        (2, 2, 0.0, 0.0, 400.0, 200 * PIXEL),
    ],
    "boundary_index_export": [
        (1, 'West "End"', 2, 300 * PIXEL, 600.0, 1400 / 3),
        (2, None, 3, 900 * PIXEL, 600.0, 2600 / 9),
        (3, "Empty", 0, 0.0, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_REGIONAL_ROWS)
def test_city_and_regional_jobs_return_expected_rows(spark, regions, name):
    assert_rows_equal(JOBS[name](spark, regions), EXPECTED_REGIONAL_ROWS[name])


@pytest.mark.parametrize("name", EXPECTED_GRID_ROWS)
def test_grid_jobs_return_expected_rows(spark, cells, name):
    assert_rows_equal(JOBS[name](spark, cells), EXPECTED_GRID_ROWS[name])
