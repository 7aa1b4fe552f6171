"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfuse.plans.maps.census import (
    find_heavy_hitter_cells,
    hot_cells_approx,
    estimate_tag_cardinalities,
    tag_cardinality_approx,
)
from riskfuse.plans.maps.sql import EXACT_CELL_COUNTS, EXACT_TAG_CARDINALITIES
from riskfuse.plans.models import cells, regions
from riskfuse.plans.monitoring.metrics import query_latency_approx
from riskfuse.plans.monitoring.sql import SORTED_HOURLY_DURATIONS
from riskfuse.plans.regional.curated import index_quantiles_approx
from riskfuse.plans.regional.features import build_yearly_features_from_dir
from riskfuse.plans.regional.sql import CURATED_ROWS, YEARLY_FEATURES
from riskfuse.schemas import TABLE_SCHEMAS
from riskfuse.sources.tables import create_empty_df
from tests.support import assert_rows_equal, collect_rows, run_sql, fetch_sql_rows


def assert_quantiles(
    sorted_values: list[float], estimates: dict[float, float], tolerance: float
) -> None:
    max_rank_error = tolerance * len(sorted_values) + 1
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - max_rank_error
            <= quantile * len(sorted_values)
            <= max_rank + max_rank_error
        )


def root_mean_square(errors) -> float:
    return math.sqrt((errors**2).mean())


def test_score_quantile_rank_error_is_within_one_percent(spark, medium_data):
    sorted_scores_sql = f"""
        SELECT region_code, year, list(uvi ORDER BY uvi) FROM ({CURATED_ROWS}) WHERE uvi IS NOT NULL GROUP BY ALL
    """
    actual = sorted(collect_rows(index_quantiles_approx(spark, medium_data)))
    for row, (*key, scores) in zip(
        actual, sorted(fetch_sql_rows(medium_data, sorted_scores_sql)), strict=True
    ):
        assert row[:3] == (*key, len(scores))
        assert_quantiles(scores, dict(zip([0.05, 0.5, 0.95], row[3:])), 0.01)


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, medium_data):
    actual = sorted(collect_rows(query_latency_approx(spark, medium_data)))
    for row, (*key, durations) in zip(
        actual,
        sorted(fetch_sql_rows(medium_data, SORTED_HOURLY_DURATIONS)),
        strict=True,
    ):
        assert row[:4] == (*key, len(durations), durations[-1])
        assert_quantiles(durations, dict(zip([0.5, 0.95, 0.99], row[4:])), 0.005)


def test_tag_cardinalities_are_within_five_percent(spark, medium_data):
    actual = sorted(collect_rows(tag_cardinality_approx(spark, medium_data)))
    for row, exact in zip(
        actual,
        sorted(fetch_sql_rows(medium_data, EXACT_TAG_CARDINALITIES)),
        strict=True,
    ):
        assert row[:2] == exact[:2] and row[2:] == pytest.approx(exact[2:], rel=0.05)
    large_df = spark.range(300_000).selectExpr(
        "id % 200000 AS id", """'{"note": ""}' AS tags"""
    )
    assert collect_rows(estimate_tag_cardinalities(large_df)) == [
        ("note", 300_000, pytest.approx(200_000, rel=0.05), 1)
    ]


def test_hot_cells_include_all_heavy_hitters_and_exclude_sparse_cells(
    spark, medium_data
):
    exact_counts = {
        (lat, lon): count
        for lat, lon, count in fetch_sql_rows(medium_data, EXACT_CELL_COUNTS)
    }
    total = sum(exact_counts.values())
    hot_cells = collect_rows(hot_cells_approx(spark, medium_data))
    assert {cell for cell, count in exact_counts.items() if count >= total / 500} <= {
        row[:2] for row in hot_cells
    }
    for lat, lon, count, reported_total in hot_cells:
        assert (
            reported_total == total
            and abs(count - exact_counts[lat, lon])
            <= total / 1000
            <= exact_counts[lat, lon]
        )


def test_finds_heavy_hitter_when_cell_count_exceeds_sketch_capacity(spark):
    lat_expr = "CASE WHEN id % 500 = 0 THEN -5 WHEN id % 1001 = 1 THEN -6 ELSE id % 997 / 100 END AS lat"
    nodes_df = spark.range(500_000).selectExpr(
        lat_expr, "if(lat < 0, -7, id DIV 997 / 100) AS lon"
    )
    assert collect_rows(find_heavy_hitter_cells(nodes_df)) == [
        (-5, -7, pytest.approx(1000, abs=500), 500_000)
    ]


def test_regression_rmse_is_at_most_half_of_mean_baseline(spark, medium_data, lake):
    predictions_pdf = cells.vulnerability_regression(
        spark, medium_data, lake.root
    ).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    train_pdf = predictions_pdf[~predictions_pdf.held_out]
    baseline_rmse = root_mean_square(holdout_pdf.label - train_pdf.label.mean())
    assert (
        root_mean_square(holdout_pdf.label - holdout_pdf.prediction)
        <= baseline_rmse / 2
    )
    assert (
        np.isfinite(predictions_pdf.prediction).all()
        and Path(lake.model("vulnerability_regression")).is_dir()
    )


def test_high_risk_classifier_meets_auc_threshold(spark, medium_data):
    holdout_pdf = (
        cells.high_risk_classifier(spark, medium_data).where("held_out").toPandas()
    )
    positive_probs, negative_probs = (
        holdout_pdf.probability[holdout_pdf.label == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2 >= 0.8
    assert holdout_pdf.probability.between(0, 1).all()


@pytest.mark.parametrize(
    "estimate", [cells.estimate_vulnerability, cells.estimate_high_risk]
)
@pytest.mark.parametrize(
    "ids",
    [range(20), range(1, 2), range(1)],
    ids=["some of each", "none held out", "all held out"],
)
def test_holdout_labels_do_not_leak_into_training(spark, lake, estimate, ids):
    scored_df = spark.range(ids.start, ids.stop).selectExpr(
        "id cell_row",
        "0L cell_col",
        "1D rainfall",
        "1 flood_zone",
        "if(id % 5 = 0, 999D, 0D) uvi",
    )
    result = collect_rows(
        estimate(
            scored_df, create_empty_df(spark, TABLE_SCHEMAS["map_nodes"]), lake.root
        )
    )
    assert [row[-1] for row in result] == [0] * len(ids)


def test_flood_forecasts_beat_mean_baseline_without_label_leakage(
    spark, medium_data, lake
):
    labelled_pdf = (
        run_sql(medium_data, YEARLY_FEATURES)
        .df()
        .dropna(subset=[*regions.CLIMATE_FEATURES, "flood_risk"])
    )
    forecasts_df = regions.flood_risk_retrain(spark, medium_data, lake.root)
    forecasts_pdf = forecasts_df.toPandas()
    prior_labels = {
        year: labelled_pdf.flood_risk[labelled_pdf.year < year]
        for year in set(forecasts_pdf.year)
    }
    assert list(forecasts_pdf.trained_on) == [
        len(prior_labels[year]) for year in forecasts_pdf.year
    ]
    baseline_rmse = root_mean_square(
        forecasts_pdf.flood_risk
        - [prior_labels[year].mean() for year in forecasts_pdf.year]
    )
    assert (
        root_mean_square(forecasts_pdf.flood_risk - forecasts_pdf.prediction)
        <= 0.85 * baseline_rmse
    )
    assert {path.name for path in Path(lake.model("flood_risk")).iterdir()} == {
        f"year={year}" for year in prior_labels
    }

    tampered_labels = F.expr("if(year >= 2024, 1, flood_risk)")
    tampered_df = build_yearly_features_from_dir(spark, medium_data).withColumn(
        "flood_risk", tampered_labels
    )
    rerun_df = regions.forecast_flood_risk(tampered_df, lake.model("tampered"))
    assert_rows_equal(
        *(
            collect_rows(df.where("year <= 2024").drop("flood_risk"))
            for df in (rerun_df, forecasts_df)
        )
    )


def test_risk_clusters_are_compact_and_report_distance_to_centroid(spark, medium_data):
    feature_cols = ["mean_temp", "rainfall", "flood_risk", "population"]
    means_pdf = (
        run_sql(medium_data, YEARLY_FEATURES)
        .df()
        .groupby("region_code")[feature_cols]
        .mean()
        .dropna()
        .astype(float)
    )
    means_pdf["population"] = np.log1p(means_pdf["population"])
    points = ((means_pdf - means_pdf.mean()) / means_pdf.std(ddof=0)).to_numpy()
    clusters_pdf = (
        regions.region_risk_clusters(spark, medium_data)
        .toPandas()
        .set_index("region_code")
        .loc[means_pdf.index]
    )

    centroids = np.array(
        [points[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(clusters_pdf.distance) == pytest.approx(
        distances[np.arange(len(points)), clusters_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == clusters_pdf.cluster).mean() >= 0.95
    assert (clusters_pdf.distance**2).sum() <= 0.65 * (points**2).sum()


@pytest.mark.parametrize("count", [1, 3])
def test_identical_regions_have_zero_distance_to_centroid(spark, count):
    identical_df = spark.range(count).selectExpr(
        "string(id) region_code",
        "280.1D mean_temp",
        "0D rainfall",
        ".1D flood_risk",
        "9 population",
    )
    assert_rows_equal(
        regions.cluster_risk_profiles(identical_df).select("distance"), [(0.0,)] * count
    )
