"""Tests for streaming jobs across micro-batches, restarts and crashes before a commit."""

import os
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskfuse.operators.alarms import AlarmRule
from riskfuse.plans.grid.sql import DENSITY_INDEX
from riskfuse.plans.ingest.sql import INGESTED_REPORTS
from riskfuse.plans.ingest.weather import flatten_reports
from riskfuse.plans.monitoring.metrics import alarm_episodes, metric_alarms
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.sources.tables import read_tables, stream_table
from riskfuse.streaming import sql
from riskfuse.streaming.alarms import AlarmStream
from riskfuse.streaming.indices import score_report_stream, track_grid_density
from riskfuse.streaming.weather import (
    deduplicate_stream,
    ingest_weather_stream,
    track_latest_weather,
)
from tests.builders import at, node, read_rows, make_report, write_table
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes batches to a table's source folder and streams one file per micro-batch."""
    mtimes = count(1_000_000)

    def stream_batches(name: str, *batches: list):
        (tmp_path / name).mkdir(exist_ok=True)
        for rows, mtime in zip(batches, mtimes):
            write_table(tmp_path / name / f"{mtime}.parquet", name, rows)
            os.utime(tmp_path / name / f"{mtime}.parquet", (mtime, mtime))
        return stream_table(spark, str(tmp_path / name), name, files_per_batch=1)

    return stream_batches


def delete_last_commit(lake) -> None:
    """Delete the latest checkpoint commit to simulate a crash, so the last processed batch is replayed."""
    (commits_dir,) = Path(lake.root).glob("progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.fixture
def replayed(deliver, lake, odd_data):
    """Return a function that runs a job on empty input, then two batches, then two more after a simulated crash."""

    def run_with_replay(job, **sort_keys_by_table: tuple[str, ...]):
        batches_by_table = {}
        for name, sort_keys in sort_keys_by_table.items():
            rows = sorted(
                read_rows(odd_data, name),
                key=lambda row: [row[column] for column in sort_keys],
            )
            batches_by_table[name] = [
                rows[len(rows) * i // 4 : len(rows) * (i + 1) // 4] for i in range(4)
            ]
        assert job(*map(deliver, batches_by_table)).isEmpty()
        job(
            *(deliver(name, *batches[:2]) for name, batches in batches_by_table.items())
        )
        delete_last_commit(lake)
        return job(
            *(deliver(name, *batches[2:]) for name, batches in batches_by_table.items())
        )

    return run_with_replay


def test_ingests_each_file_exactly_once(replayed, lake, odd_data):
    processed_df = replayed(
        lambda files: ingest_weather_stream(files, lake), weather_files=()
    )
    assert_matches_sql(flatten_reports(processed_df), odd_data, INGESTED_REPORTS)


def test_single_cell_batch_rewrites_one_partition(spark, deliver, lake):
    points = [{"lat": 51.5, "lon": lon} for lon in (0.5, 1.5, 2.5)]
    reports = deliver(
        "weather_reports",
        [make_report(i, "2025-01-01", coord=point) for i, point in enumerate(points)],
    )
    folders = []
    for nodes in (
        [node(i, **point) for i, point in enumerate(points)],
        [node(9, **points[0])],
    ):
        index_df = track_grid_density(reports, deliver("map_nodes", nodes), lake)
        folders.append(
            set(VersionedTable(spark, lake.curated("grid_density_current")).folders())
        )
    assert_rows_equal(index_df.select("geo_density"), [(2,), (1,), (1,)])
    assert (len(folders[1]), len(folders[1] - folders[0])) == (3, 1)


@pytest.fixture
def track_places(deliver, lake):
    """Return a function that streams one report and one node per coordinate and returns the density index."""

    def update_index(coordinates: list[tuple[float, float]], **options):
        points = [{"lat": lat, "lon": lon} for lat, lon in coordinates]
        reports = deliver(
            "weather_reports",
            [
                make_report(i, "2025-01-01", coord=point)
                for i, point in enumerate(points)
            ],
        )
        nodes = deliver(
            "map_nodes", [node(i, **point) for i, point in enumerate(points)]
        )
        return track_grid_density(reports, nodes, lake, **options).drop("uvi")

    return update_index


COORDINATES = [(lat + 0.5, lon + 0.5) for lat in range(-5, 5) for lon in range(-5, 5)]


def test_small_index_file_count_is_independent_of_area_and_batch_count(track_places):
    for batch_index in range(3):
        index_df = track_places(COORDINATES[batch_index::3])
        assert len(index_df.inputFiles()) == 16
    assert_rows_equal(index_df, [(*coord, 1) for coord in COORDINATES])


def test_growing_index_is_repartitioned_without_duplicating_cells(track_places):
    assert len(track_places(COORDINATES[::2], cells_per_partition=4).inputFiles()) == 8
    assert (
        len(track_places(COORDINATES[1::2], cells_per_partition=4).inputFiles()) == 64
    )
    index_df = track_places(COORDINATES[:7], cells_per_partition=4)
    assert_rows_equal(
        index_df,
        [(*coord, 4 if coord in COORDINATES[:7] else 1) for coord in COORDINATES],
    )


def test_index_without_layout_metadata_is_migrated(spark, track_places, lake):
    track_places(COORDINATES)
    partition_expr = F.expr(
        "pmod(floor(cell_row / 100), 64) * 64 + pmod(floor(cell_col / 100), 64)"
    )
    legacy_table = VersionedTable(
        spark, lake.curated("grid_density_current"), partition_expr
    )
    legacy_table.replace(legacy_table.read())
    index_df = track_places(COORDINATES[:7])
    assert_rows_equal(
        index_df,
        [(*coord, 4 if coord in COORDINATES[:7] else 1) for coord in COORDINATES],
    )
    assert (len(legacy_table.folders()), len(index_df.inputFiles())) == (100, 16)


def test_emits_each_observation_exactly_once(replayed, lake, odd_data):
    output_df = replayed(
        lambda reports: deduplicate_stream(reports, lake),
        weather_reports=("fetched_at", "fetch_id"),
    )
    assert_matches_sql(
        output_df.select("id", "dt", "fetch_id", "name", "main.temp"),
        odd_data,
        sql.FIRST_FETCHES,
    )


def test_latest_weather_is_independent_of_arrival_order(replayed, lake, odd_data):
    latest_df = replayed(
        lambda reports: track_latest_weather(reports, lake), weather_reports=()
    )
    assert_matches_sql(latest_df, odd_data, sql.LATEST_WEATHER)


def test_scores_each_report_exactly_once(spark, replayed, lake, odd_data):
    lookup_dfs = read_tables(spark, odd_data, "city_codes", "demographics")
    scores_df = replayed(
        lambda reports: score_report_stream(reports, *lookup_dfs, lake),
        weather_reports=(),
    )
    assert_matches_sql(scores_df, odd_data, sql.REPORT_SCORES)


def test_incremental_density_index_matches_batch_result(replayed, lake, odd_data):
    index_df = replayed(
        lambda reports, nodes: track_grid_density(reports, nodes, lake),
        weather_reports=(),
        map_nodes=(),
    )
    assert_matches_sql(index_df, odd_data, DENSITY_INDEX)


def test_raises_each_alarm_exactly_once(replayed, deliver, lake, odd_data):
    replayed(AlarmStream(lake).run, service_metrics=("received_at",))
    for _ in range(2):
        alarms_df = AlarmStream(lake).run(deliver("service_metrics"), ended=True)
        assert_matches_sql(alarms_df, odd_data, sql.TIMELY_ALARMS)


def test_future_dated_report_does_not_make_other_reports_late(spark, deliver, lake):
    batches = [
        [
            make_report(1, "2024-01-01"),
            make_report(2, "2200-01-01", fetched_at=at("2024-01-02")),
        ],
        [
            make_report(
                2 + city_id, "2024-01-01", id=city_id, fetched_at=at("2024-01-08")
            )
            for city_id in (1, 2)
        ],
        [
            make_report(
                5, "2024-01-01", id=3, fetched_at=at("2024-01-08 00:00:00.000001")
            )
        ],
        [make_report(6, "2200-01-01", fetched_at=at("2025-01-01"))],
    ]
    assert_rows_equal(
        deduplicate_stream(deliver("weather_reports", *batches), lake).select(
            "fetch_id"
        ),
        [(1,), (2,), (4,)],
    )
    assert_rows_equal(
        spark.read.parquet(lake.quarantine("late_reports")).select("fetch_id"), [(5,)]
    )
    assert_rows_equal(
        VersionedTable(spark, lake.progress("seen_observations")).read(),
        [(at("2200-01-01"), 1)],
    )


START = at("2025-12-29")
LOAD_ALARM_RULES = [AlarmRule("Load", "mean", 80, periods=3)]


def make_metric_point(
    minute: float, value: float, received: float | None = None
) -> tuple:
    timestamps = (
        START + timedelta(minutes=offset) for offset in (minute, received or minute)
    )
    return "db", "Load", next(timestamps), value, next(timestamps)


def test_breach_streak_survives_restarts_and_includes_points_within_allowed_lateness(
    spark, deliver, lake
):
    batches = [
        (
            [
                make_metric_point(0, 90),
                make_metric_point(5, 90),
                make_metric_point(10, 70),
                make_metric_point(9000, 0, received=11),
            ],
            0,
        ),
        ([make_metric_point(25, 0)], 0),
        ([make_metric_point(14, 100, received=25)], 0),
        ([make_metric_point(14, 0, received=25.01), make_metric_point(26, 0)], 1),
    ]
    for points, expected_count in batches:
        alarms_df = AlarmStream(lake, LOAD_ALARM_RULES).run(
            deliver("service_metrics", points)
        )
        assert alarms_df.count() == expected_count
    assert_rows_equal(alarms_df, [("db", "Load", at("2025-12-29 00:10"), 85.0)])
    assert spark.read.parquet(lake.quarantine("late_metrics")).count() == 1


def test_missing_period_resets_breach_streak_and_ends_episode(spark, tables):
    values = {0: 81, 5: 81, 10: 82, 15: 99, 25: 81, 30: 81, 35: 83, 40: 80}
    data_dir = tables(
        service_metrics=[
            make_metric_point(minute, value) for minute, value in values.items()
        ]
    )
    assert_rows_equal(
        metric_alarms(spark, data_dir, LOAD_ALARM_RULES)
        .filter("alarm")
        .select("statistic"),
        [(82.0,), (99.0,), (83.0,)],
    )
    episodes_df = alarm_episodes(spark, data_dir, LOAD_ALARM_RULES).select(
        "periods", "peak", "outcome"
    )
    assert_rows_equal(episodes_df, [(2, 99.0, "no_data"), (1, 83.0, "recovered")])
