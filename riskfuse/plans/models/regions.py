"""Regional models: yearly flood risk forecasting and risk profile clustering."""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.regions import REGION_YEAR
from riskfuse.lake import Lake, materialize, materialize_with_metrics
from riskfuse.operators.columns import alias_columns, union_all
from riskfuse.plans.models.training import root_mean_square, with_features
from riskfuse.plans.regional.features import build_yearly_features_from_dir
from riskfuse.plans.steps import run_concurrently
from riskfuse.sources.tables import create_empty_df

log = logging.getLogger(__name__)

CLIMATE_FEATURES = ["mean_temp", "mean_humidity", "mean_clouds", "rainfall"]
MIN_TRAINING_ROWS = 10

_FORECAST_SCHEMA = "region_code string, year int, trained_on bigint, flood_risk double, prediction double"


class _TrainingStats(NamedTuple):
    """Row count and mean flood risk of the labelled rows before ``year``."""

    year: int
    rows: int
    mean_risk: float


def _iter_training_stats(examples: DataFrame) -> Iterator[_TrainingStats]:
    """Yield training statistics for each year with at least ``MIN_TRAINING_ROWS`` earlier labelled rows."""
    yearly_totals = examples.groupBy("year").agg(
        F.count("flood_risk"), F.zeroifnull(F.sum("flood_risk"))
    )
    total_rows, total_risk = 0, 0.0
    for year, labelled_count, risk_sum in sorted(yearly_totals.collect()):
        if total_rows >= MIN_TRAINING_ROWS:
            yield _TrainingStats(year, total_rows, total_risk / total_rows)
        total_rows = total_rows + labelled_count
        total_risk = total_risk + risk_sum


def _forecast_year(
    examples: DataFrame, history: _TrainingStats, folder: str
) -> DataFrame:
    """Fit and save one year's model, and return its predictions for that year."""
    year = F.col("year")
    # The ridge penalty stabilises the small training sets of early years and decays as they grow.
    estimator = LinearRegression(labelCol="flood_risk", regParam=0.5 / history.rows)
    model = estimator.fit(
        examples.filter((year < history.year) & F.isnotnull("flood_risk"))
    )
    model.write().overwrite().save(f"{folder}/year={history.year}")
    return model.transform(examples.filter(year == history.year)).select(
        *REGION_YEAR,
        F.lit(history.rows).cast("bigint").alias("trained_on"),
        "flood_risk",
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("prediction"),
        F.lit(history.mean_risk).alias("baseline"),
    )


def forecast_flood_risk(features: DataFrame, folder: str) -> DataFrame:
    """Predict each year's flood risk from its climate features, using a model trained on earlier years.

    Each year's model is saved in its own subdirectory of ``folder``, alongside the earlier models.
    """
    spark = features.sparkSession
    complete_rows = features.select(
        *REGION_YEAR, *CLIMATE_FEATURES, "flood_risk"
    ).dropna(subset=CLIMATE_FEATURES)
    examples = with_features(materialize(complete_rows), CLIMATE_FEATURES)
    if not (
        tasks := [
            partial(_forecast_year, examples, stats, folder)
            for stats in _iter_training_stats(examples)
        ]
    ):
        return create_empty_df(spark, _FORECAST_SCHEMA)
    forecasts = union_all(run_concurrently(spark, *tasks))

    rmse_exprs = [
        root_mean_square(F.col("flood_risk") - F.col(name))
        for name in ("prediction", "baseline")
    ]
    for year_metrics in sorted(forecasts.groupBy("year").agg(*rmse_exprs).collect()):
        log.info(
            "flood risk model of %d: RMSE %s; of the training mean: %s", *year_metrics
        )
    return forecasts.drop("baseline")


def cluster_risk_profiles(features: DataFrame, profiles: int = 4) -> DataFrame:
    """Run k-means on standardised features and return each region's ``cluster`` and ``distance`` to its centroid."""
    feature_exprs = {
        "warmth": F.avg("mean_temp"),
        "rain": F.avg("rainfall"),
        "flooding": F.avg("flood_risk"),
        "size": F.log1p(F.avg("population")),
    }
    regions, feature_stats = materialize_with_metrics(
        features.groupBy("region_code").agg(*alias_columns(feature_exprs)).dropna(),
        **{name: F.array(F.avg(name), F.stddev_pop(name)) for name in feature_exprs},
    )
    if feature_stats["size"][0] is None:
        return create_empty_df(
            features.sparkSession, "region_code string, cluster int, distance double"
        )
    # Treat a feature as constant if its standard deviation is only floating-point noise.
    z_scores = [
        (F.col(name) - mean) / stddev if stddev > 1e-12 * abs(mean) else F.lit(0.0)
        for name, (mean, stddev) in sorted(feature_stats.items())
    ]
    scaled = with_features(regions, z_scores)
    # Unlike the block solver, the row solver handles having fewer distinct regions than clusters.
    k_means = KMeans(
        k=profiles,
        predictionCol="cluster",
        seed=1,
        maxIter=100,
        tol=0.005,
        solver="row",
    )
    clustered = k_means.fit(scaled).transform(scaled)

    # The model's centroids lag one iteration behind, so recompute them from the final assignments.
    centroids = (
        clustered.groupBy("cluster").agg(F.array(*map(F.avg, z_scores))).collect()
    )
    centroid = F.coalesce(
        *[
            F.when(F.col("cluster") == cluster, F.lit(mean))
            for cluster, mean in centroids
        ]
    )
    distance = F.sqrt(
        sum((z_score - centroid[i]) ** 2 for i, z_score in enumerate(z_scores))
    )
    return clustered.select("region_code", "cluster", distance.alias("distance"))


def flood_risk_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the flood risk model for each year and forecast that year, including unlabelled rows."""
    model_dir = Lake.at(spark, output_dir).model("flood_risk")
    return forecast_flood_risk(
        build_yearly_features_from_dir(spark, data_dir), model_dir
    )


def region_risk_clusters(
    spark: SparkSession, data_dir: str, profiles: int = 4
) -> DataFrame:
    """Cluster regions into risk profiles by climate, flood risk and population."""
    return cluster_risk_profiles(
        build_yearly_features_from_dir(spark, data_dir), profiles
    )
