"""Tests for physical plan properties that affect job scalability."""

import pytest

from riskfuse.jobs import JOBS
from riskfuse.operators.joins import BROADCAST_SETTING
from riskfuse.operators.partitioning import coalesce_input_splits, spread
from riskfuse.plans.areas.locating import build_boundary_index
from riskfuse.plans.grid.density import compute_density_index
from riskfuse.plans.regional import curated, daily
from riskfuse.plans.weather.reports import get_latest_reports
from riskfuse.sources.tables import read_table, read_tables
from riskfuse.sources.weather_json import extract_valid_reports, parse_weather_files
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def shuffles(plan: str) -> int:
    return plan.count("- Exchange ")


def test_bbox_filter_is_pushed_down(spark, small_data):
    plan = get_physical_plan(JOBS["nodes_in_bbox"](spark, small_data))
    assert "GreaterThanOrEqual(lat,51.28)" in plan and shuffles(plan) == 0


def test_unused_nested_fields_are_pruned(spark, small_data):
    plan = get_physical_plan(JOBS["heatwave_spells"](spark, small_data))
    assert (
        "ReadSchema: struct<fetch_id:bigint,id:bigint,dt:bigint,main:struct<temp:double>>"
        in plan
    )


def test_density_index_uses_one_shuffle_and_no_join(spark, small_data):
    plan = get_physical_plan(
        compute_density_index(
            *read_tables(spark, small_data, "weather_reports", "map_nodes")
        )
    )
    assert shuffles(plan) == 1 and "Join" not in plan and "partial_count" in plan


def test_report_scoring_does_not_shuffle(spark, small_data):
    scores_df = daily.compute_daily_scores(
        *daily.DailyInputs.under(small_data).read(spark)
    )
    for df in (
        scores_df,
        curated.build_curated_rows(*curated.read_curated_inputs(spark, small_data)),
    ):
        assert shuffles(get_physical_plan(df)) == 0


def test_partition_refresh_pushes_down_city_and_year_filters(spark, small_data):
    reports_df = read_table(spark, small_data, "weather_reports")
    pushed_filters = get_physical_plan(
        curated.filter_reports_by_partitions(reports_df, [("MAN", 2024)])
    ).partition("PushedFilters")[2]
    for predicate in (
        "EqualTo(name,Manchester)",
        "GreaterThanOrEqual(dt,1704067200)",
        "LessThan(dt,1735689600)",
    ):
        assert predicate in pushed_filters


def test_coalesced_partition_count_scales_with_input_size(spark, medium_data):
    nodes_df = read_table(spark, medium_data, "map_nodes")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        base_partitions, union_partitions = (
            coalesce_input_splits(df.select("id")).rdd.getNumPartitions()
            for df in (nodes_df, nodes_df.union(nodes_df))
        )
    assert (
        base_partitions > 2 * spark.sparkContext.defaultParallelism
        and union_partitions >= 2 * base_partitions - 1
    )


def test_filters_do_not_reparse_json(spark, small_data):
    parsed_df = parse_weather_files(read_table(spark, small_data, "weather_files"))
    plan = get_physical_plan(
        extract_valid_reports(parsed_df)
        .filter("id > 0 AND dt IS NOT NULL")
        .select("id")
    )
    assert plan.count("from_json") == 2


def test_reports_are_partially_deduplicated_before_shuffle(spark, small_data):
    plan = get_physical_plan(
        get_latest_reports(
            read_table(spark, small_data, "weather_reports"), "name", "temp"
        )
    )
    assert shuffles(plan) == 1 and "Partial" in plan.split("Exchange")[1]


def test_point_in_polygon_lookup_uses_one_join(spark, small_data):
    areas_df, nodes_df = read_tables(spark, small_data, "map_areas", "map_nodes")
    index = build_boundary_index(areas_df)
    assert (
        len(index.levels) == 1
        and shuffles(get_physical_plan(index.locate(nodes_df))) == 0
    )
    with settings(spark, {BROADCAST_SETTING: "0"}):
        assert shuffles(get_physical_plan(index.locate(nodes_df))) == 2


def test_spread_repartitions_only_large_inputs_with_few_files(
    spark, medium_data, tmp_path
):
    single_file_df = read_table(spark, medium_data, "map_files")
    single_file_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "many")
    )
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    cases = [(single_file_df, 1000), (single_file_df, 10**9), (multi_file_df, 1000)]
    plans = [get_physical_plan(spread(df, bytes_per_task=size)) for df, size in cases]
    assert list(map(shuffles, plans)) == [1, 0, 0]


@pytest.mark.parametrize(
    "name",
    [
        "boundary_infrastructure",
        "cell_temperature_surface",
        "road_flood_exposure",
        "risk_classes",
    ],
)
def test_spatial_joins_and_ranks_avoid_udfs_cross_joins_and_single_partitions(
    spark, small_data, name
):
    plan = get_physical_plan(JOBS[name](spark, small_data))
    assert not [
        op
        for op in ("Cartesian", "NestedLoop", "Python", "InArrow", "SinglePartition")
        if op in plan
    ]
