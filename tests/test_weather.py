"""Edge-case tests for the weather jobs."""

import json
from datetime import date

from riskfuse.plans.weather import climate, reports, timeline
from tests.builders import at, make_report, to_epoch_seconds
from tests.support import assert_rows_equal


def make_rain_fields(rain_mm: float) -> dict:
    return {"rain": {"mm_1h": rain_mm}}


def test_dedupe_replaces_entire_report_with_latest_revision(spark, tables):
    original = make_report(1, "2024-01-01")
    revised = make_report(2, "2024-01-01", temp=None, name=None)
    data_dir = tables(
        weather_reports=[
            revised,
            original,
            original,
            make_report(3, None),
            make_report(4, "2024-01-01", id=None),
        ]
    )
    assert_rows_equal(
        reports.weather_dedupe(spark, data_dir),
        [(1, at("2024-01-01"), 2, None, None, 50, 3, 2)],
    )


def test_flattening_keeps_reports_without_conditions(spark, tables):
    rows = [
        make_report(1, "2024-01-01", weather=[]),
        make_report(2, "2024-01-01", coord={}),
        make_report(3, "2024-01-01", coord=None),
    ]
    flattened_df = reports.weather_flatten(spark, tables(weather_reports=rows))
    assert_rows_equal(
        flattened_df.select("fetch_id", "lat", "weather_main"),
        [(1, 51.5, None), (2, None, None)],
    )


def test_upsert_uses_latest_landed_file_and_is_idempotent(spark, tables, lake):
    def make_file_row(key, landed_at, day, temp):
        return (
            key,
            at(landed_at),
            json.dumps({"id": 1, "dt": to_epoch_seconds(day), "main": {"temp": temp}}),
        )

    files = [
        make_file_row("z.json", "2025-01-01", "2024-01-01", 1),
        make_file_row("a.json", "2025-01-02", "2024-01-01", 2),
        make_file_row("b.json", "2025-01-02", "2024-01-01", 3),
        make_file_row("c.json", "2025-01-01", "2025-01-01", 4),
    ]
    data_dir = tables(
        weather_reports=[make_report(1, "2023-01-01"), make_report(2, "2024-01-01")],
        weather_files=files,
    )
    expected = [
        ("London", 280.0, "kept"),
        (None, 3.0, "updated"),
        (None, 4.0, "inserted"),
    ]
    assert_rows_equal(
        reports.weather_upsert(spark, data_dir, lake.root).select(
            "name", "temp", "action"
        ),
        expected,
    )
    rerun_df = reports.weather_upsert(spark, data_dir, lake.root)
    assert_rows_equal(rerun_df.select("name", "temp"), [row[:2] for row in expected])


def test_heatwave_spans_year_boundary_but_ends_at_missing_day(spark, tables):
    days = [
        "2023-12-30",
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-01-03",
        "2024-01-04",
    ]
    rows = [make_report(i, day, 298.15 + i) for i, day in enumerate(days)]
    rows += [make_report(10, "2024-01-02", 310.0), make_report(11, "2024-01-02", None)]
    expected = [(1, date(2023, 12, 30), date(2024, 1, 1), 3, 300.15)]
    assert_rows_equal(
        climate.heatwave_spells(spark, tables(weather_reports=rows)), expected
    )


def test_rolling_rainfall_counts_each_hour_once_in_24_hour_window(spark, tables):
    rain_by_time = {
        "2024-01-01 00:00": 5,
        "2024-01-01 00:59": 12,
        "2024-01-01 23:59": 8,
        "2024-01-02 00:00": 1,
    }
    rows = [
        make_report(i, timestamp, **make_rain_fields(rain_mm))
        for i, (timestamp, rain_mm) in enumerate(rain_by_time.items())
    ]
    result = climate.rolling_rainfall(spark, tables(weather_reports=rows)).select(
        "rain_24h", "hours_seen", "heavy"
    )
    assert_rows_equal(result, [(12.0, 1, False), (20.0, 2, True), (9.0, 2, False)])


def test_interval_of_exactly_one_day_is_not_a_gap(spark, tables):
    timestamps = ["2024-01-01", "2024-01-02", "2024-01-03 00:00:01", "2024-01-06"]
    gaps_df = timeline.weather_gaps(
        spark,
        tables(weather_reports=[make_report(*row) for row in enumerate(timestamps)]),
    )
    assert_rows_equal(
        gaps_df.select("gap_seconds", "missed_days"), [(86_401, 0), (259_199, 2)]
    )


def test_forward_fills_temperature_until_max_age_or_next_reading(spark, tables):
    rows = [
        make_report(1, "2024-01-01 00:00", 1.0),
        make_report(2, "2024-01-01 04:30", 2.0),
        make_report(3, "2024-01-01 06:00", 3.0),
    ]
    data_dir = tables(weather_reports=[*rows, make_report(4, "2024-01-01 00:30", None)])
    hourly_df = timeline.weather_hourly_fill(
        spark, data_dir, max_age_hours=2
    ).selectExpr("hour(hour_start)", "temp")
    assert_rows_equal(hourly_df, [(0, 1.0), (1, 1.0), (5, 2.0), (6, 3.0), (7, 3.0)])


def test_spike_must_differ_from_both_nearby_readings_by_over_20_kelvin(spark, tables):
    temps = {
        "01": 280.1,
        "02": 300.1,
        "03": 280.1,
        "03 12:00": None,
        "04": 300.11,
        "05": 280.1,
        "06 00:01": 320.0,
    }
    rows = [
        make_report(i, f"2024-01-{day}", temp)
        for i, (day, temp) in enumerate(temps.items())
    ]
    violations_df = timeline.weather_value_checks(spark, tables(weather_reports=rows))
    assert_rows_equal(violations_df, [(1, at("2024-01-04"), "temp_spike", 300.11)])
