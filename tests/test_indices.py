"""Tests for population figures, index jobs, the quality gate and warehouse loads."""

import logging
import random
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from riskfuse.operators.quality import QualityError
from riskfuse.plans.grid.cells import cell_product_index, read_cell_index
from riskfuse.plans.grid.density import grid_density_index
from riskfuse.plans.grid.risk_maps import build_pyramid
from riskfuse.plans.grid.sql import PYRAMID
from riskfuse.plans.population.alignment import population_year_fill
from riskfuse.plans.population.figures import LINES_PER_BLOCK, apply_population_lines
from riskfuse.plans.population.sql import CURRENT_FIGURES
from riskfuse.plans.regional import curated, daily
from riskfuse.plans.regional.features import build_yearly_features_from_dir
from riskfuse.plans.steps import run_steps, run_concurrently
from riskfuse.plans.warehouse import catalog, loads, validation
from riskfuse.sinks.warehouse import Warehouse
from riskfuse.sources.tables import read_table
from tests.builders import make_area, node, make_report
from tests.support import assert_matches_sql, assert_rows_equal, notices, collect_rows


@pytest.fixture
def london(tables):
    """Create London input tables with weather reports for 2023-2025 and a population figure for 2024 only."""
    return tables(
        weather_reports=[
            make_report(year, f"{year}-06-01") for year in (2023, 2024, 2025)
        ],
        demographics=[(1, "LON", "2024", "8900")],
        map_areas=[make_area(7, name="London")],
        map_nodes=[node(1, 0.0, 0.0), node(2, 0.0, 0.0)],
        city_codes=[("London", "LON")],
    )


def test_population_forward_fill_ignores_figures_before_first_weather_year(
    spark, tables
):
    rows = [
        (1, "X", "2015", "5"),
        (2, "X", "2020", "9"),
        (3, "X", "2022", "11"),
        (4, "X", "2022", "n/a"),
    ]
    data_dir = tables(
        demographics=rows,
        weather_reports=[make_report(1, "2019-01-01"), make_report(2, "2023-12-31")],
    )
    unfilled_rows = [(2019, None, False), (2020, 9, False), (2022, 11, False)]
    filled_df = population_year_fill(spark, data_dir).select(
        "year", "population", "carried"
    )
    assert_rows_equal(
        filled_df, [*unfilled_rows, (2021, 9, True), (2022, 11, True), (2023, 11, True)]
    )


def test_overlapping_population_batches_match_single_load(spark, tables, lake):
    rng = random.Random(10)
    line_ids = sorted(rng.sample(range(9 * LINES_PER_BLOCK), 90))
    data_dir = tables(
        demographics=[
            (line_id, rng.choice("AB"), "2020", rng.choice(["1", "2", "-3"]))
            for line_id in line_ids
        ]
    )
    feed_df = read_table(spark, data_dir, "demographics")
    for batch_df in (
        feed_df.filter(F.col("line_id") < line_ids[50]),
        feed_df.filter(F.col("line_id") > line_ids[30]),
        feed_df,
    ):
        population_df = apply_population_lines(batch_df, lake)
    assert_matches_sql(population_df, data_dir, CURRENT_FIGURES)
    assert (
        spark.read.parquet(lake.quarantine("demographics")).count()
        == feed_df.filter("population = '-3'").count()
    )


def test_grid_density_counts_all_report_node_pairs_per_cell(spark, tables, caplog):
    reports = [make_report(1, "2024-01-01", coord={"lat": 1.005, "lon": -0.004})] * 2
    nodes = [
        node(1, 1.01, 0.0),
        node(1, 1.01, 0.0),
        node(2, 1.0149, 0.004),
        node(3, 1.015, 0.0),
    ]
    with caplog.at_level(logging.INFO, "riskfuse"):
        index_df = grid_density_index(
            spark, tables(weather_reports=reports, map_nodes=nodes)
        )
    assert repr(collect_rows(index_df)) == repr([(1.01, 0.0, 6, 6 * 0.1)])
    assert "pairs of a report and a node: 6" in caplog.text


def test_daily_index_accepts_alternate_column_names_and_weather_without_timestamps(
    spark, lake
):
    inputs = daily.DailyInputs(*map(lake.processed, daily.DailyInputs._fields))
    spark.sql("SELECT 'London' name").write.parquet(inputs.weather)
    population_df = spark.sql(
        "SELECT 'LON' region_code, 2025 pop_year, 8900 population_density, 1 population"
    )
    population_df.write.parquet(inputs.demographics)
    assert_rows_equal(
        daily.write_daily_index(spark, inputs, lake.curated("uvi")),
        [("LON", None, 2.67)],
    )
    spark.range(5).write.parquet(inputs.nodes)
    assert_rows_equal(
        daily.write_daily_index(spark, inputs, lake.curated("uvi")),
        [("LON", None, 2.87)],
    )


def test_daily_index_runs_on_dev_sample(spark, small_data, lake):
    counts = collect_rows(daily.dev_sample(spark, small_data, lake.root, rows=100))
    assert [min(total, 100) for _, total, _ in counts] == [
        sampled for *_, sampled in counts
    ]
    for name in daily.INPUT_TABLES:
        sample_df = read_table(spark, lake.processed("sample"), name)
        assert sample_df.exceptAll(read_table(spark, small_data, name)).isEmpty()
    assert daily.regional_index(spark, lake.processed("sample")).count() >= 100


def test_curated_table_is_partitioned_and_preserves_source_columns(
    spark, london, lake, caplog
):
    with caplog.at_level(logging.INFO, "riskfuse"):
        index_df = curated.vulnerability_index(spark, london, lake.root)
    assert_rows_equal(
        index_df.select("year", "uvi"), [(2023, None), (2024, 1.147), (2025, 1.147)]
    )
    partition_df = spark.read.parquet(
        f"{lake.curated(curated.CURATED_NAME)}/region_code=LON/year=2025"
    )
    assert {"main", "coord", "kind", "admin_level"} <= set(partition_df.columns)
    assert (
        "'weather': 3" in caplog.text and caplog.text.count("population coverage") == 3
    )


def test_curated_table_accepts_timestamp_dt_column(spark, london):
    reports_df, *other_inputs = curated.read_curated_inputs(spark, london)
    result_df = curated.build_curated_rows(
        reports_df.withColumn("dt", F.timestamp_seconds("dt")), *other_inputs
    )
    assert_rows_equal(
        result_df.drop("dt"),
        collect_rows(curated.build_curated_rows(reports_df, *other_inputs).drop("dt")),
    )


def test_jobs_reuse_stored_curated_table_when_rebuild_is_disabled(
    spark, london, empty_data, lake
):
    for job in (
        validation.curated_profile,
        validation.curated_expectations,
        catalog.catalog_preview_export,
    ):
        expected = collect_rows(job(spark, london, lake.root))
        assert_rows_equal(job(spark, empty_data, lake.root, rebuild=False), expected)


def test_pyramid_builds_from_stored_cell_index(spark, small_data, lake):
    cell_product_index(spark, small_data, lake.root)
    assert_matches_sql(build_pyramid(read_cell_index(spark, lake)), small_data, PYRAMID)


def test_strict_quality_gate_publishes_nothing_on_failure(spark, london, lake):
    with pytest.raises(QualityError, match="population"):
        validation.curated_quality_gate(spark, london, lake.root, strict=True)
    assert not Path(lake.curated("published")).exists()


def test_refresh_rewrites_only_affected_partitions(spark, london, lake):
    reports_df, *other_inputs = curated.read_curated_inputs(spark, london)
    catalog.write_and_register_curated(
        curated.build_curated_rows(reports_df.filter("fetch_id < 2025"), *other_inputs),
        lake,
    )
    files_before = set(Path(lake.root).rglob("*.parquet"))
    for _ in range(2):
        partitions_df = catalog.refresh_curated(
            reports_df.filter("fetch_id = 2025"), reports_df, *other_inputs, lake
        )
        expected = [(2023, 1, False), (2024, 1, False), (2025, 1, True)]
        assert_rows_equal(
            partitions_df.select("year", "row_count", "rewritten"), expected
        )
    assert files_before < set(Path(lake.root).rglob("*.parquet"))


def test_staging_is_merged_into_analytics(spark, london, lake):
    features_df = build_yearly_features_from_dir(spark, london)
    loads.load_product_index(features_df.filter("year < 2025"), lake)
    recent_df = features_df.filter("year > 2023")
    assert_rows_equal(
        loads.load_product_index(recent_df, lake).select("year", "action"),
        [(2024, "kept"), (2025, "inserted")],
    )
    loads.load_product_index(
        recent_df.withColumn("reports", F.col("year") - 2023 + F.lit(0).cast("long")),
        lake,
    )
    assert_rows_equal(
        spark.table("analytics.product_index").select("reports", "action"),
        [(1, "kept"), (2, "updated")],
    )
    assert_rows_equal(loads.load_product_index(recent_df.limit(0), lake), [])


@pytest.mark.parametrize("resume", [False, True])
def test_restarted_daily_load_does_not_duplicate_rows(spark, london, lake, resume):
    loads.daily_warehouse_load(spark, london, lake.root, stop_after="load")
    loads.daily_warehouse_load(spark, london, lake.root, resume=resume)
    assert spark.table("analytics.uvi").count() == 3
    assert notices(lake.notices("daily_warehouse_load")) == [
        ("stopped", "load"),
        ("success", "validate"),
    ]


@pytest.mark.parametrize(
    "job, table, attempts",
    [
        (loads.daily_warehouse_load, "analytics.uvi", 2),
        (loads.staging_load_check, "staging.uvi_curated", 3),
    ],
)
def test_mid_load_failure_leaves_table_intact(
    spark, london, lake, monkeypatch, job, table, attempts
):
    job(spark, london, lake.root)
    rows_before = collect_rows(spark.table(table))
    attempted_tables = []
    original_replace = Warehouse.replace

    def fail_midway(warehouse, name, df):
        attempted_tables.append(name)
        return original_replace(
            warehouse,
            name,
            df.filter("if(year(timestamp) = 2025, raise_error('disk full'), true)"),
        )

    monkeypatch.setattr(Warehouse, "replace", fail_midway)
    with pytest.raises(Exception, match="disk full"):
        job(spark, london, lake.root, retry_delay=0)
    assert attempted_tables == [table] * attempts and notices(
        lake.notices(job.__name__)
    )[-1] == ("failure", "load")
    assert len(rows_before) == 3
    assert_rows_equal(spark.table(table), rows_before)
    assert_rows_equal(Warehouse(spark, lake).open(table), rows_before)


def test_quality_gate_publishes_full_curated_rows(spark, london, lake):
    assert validation.curated_quality_gate(spark, london, lake.root).count() == 3
    assert_rows_equal(
        spark.read.parquet(lake.curated("published")).select("main.temp", "kind"),
        [(280.0, "boundary")] * 2,
    )


def test_curated_build_stays_under_spark_job_limit(spark, london):
    spark.sparkContext.setJobGroup("curated", "counted")
    curated.vulnerability_index(spark, london).toArrow()
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("curated")) < 20


def test_check_load_raises_on_row_count_or_schema_mismatch(spark):
    written_df = spark.range(3)
    for loaded_df in (spark.range(2), written_df.toDF("other")):
        with pytest.raises(QualityError):
            loads.check_load(written_df, loaded_df, written_df.schema)


def test_run_steps_retries_and_aborts_on_persistent_failure(spark, lake):
    calls = []

    def flaky():
        calls.append("flaky")
        if len(calls) == 1:
            raise OSError("once")

    def broken():
        calls.append("broken")
        raise OSError("always")

    with pytest.raises(OSError, match="always"):
        run_steps(spark, [flaky, broken, flaky], lake.root, retries=1)
    assert calls == ["flaky", "flaky", "broken", "broken"]
    assert notices(lake.root) == [("failure", "broken")]


def test_run_steps_resumes_from_failed_step(spark, lake):
    calls = []

    def first():
        calls.append("first")

    def second():
        calls.append("second")
        if len(calls) == 2:
            raise OSError("once")

    with pytest.raises(OSError):
        run_steps(spark, [first, second], lake.root, resume=True)
    for _ in range(2):
        run_steps(spark, [first, second], lake.root, resume=True)
    assert calls == ["first", "second", "second", "first", "second"]


def test_run_concurrently_runs_steps_in_parallel_and_propagates_errors(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
