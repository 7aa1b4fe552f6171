"""Load indices into the warehouse's staging and analytics schemas, and validate the loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfuse.functions.regions import REGION_YEAR
from riskfuse.functions.times import utc_year
from riskfuse.lake import Lake, materialize
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.quality import QualityError
from riskfuse.plans.regional import daily
from riskfuse.plans.regional.features import with_product_score
from riskfuse.plans.steps import run_steps, run_concurrently
from riskfuse.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

CURATED_DAILY = "curated.uvi"
STAGING_DAILY = "staging.uvi_curated"
ANALYTICS_DAILY = "analytics.uvi"
STAGING_PRODUCT = "staging.product_index"
ANALYTICS_PRODUCT = "analytics.product_index"

_QUALITY_QUERY = f"""
    SELECT count(*) AS row_count, min(uvi) AS min_uvi, max(uvi) AS max_uvi FROM {STAGING_DAILY}
"""


def check_load(source_df: DataFrame, target_df: DataFrame, schema: StructType) -> None:
    """Raise :class:`QualityError` unless both DataFrames match ``schema`` and have the same row count."""
    for df in (source_df, target_df):
        if df.schema.simpleString() != schema.simpleString():
            raise QualityError(
                f"expected {schema.simpleString()}, found {df.schema.simpleString()}"
            )
    source_count, target_count = run_concurrently(
        source_df.sparkSession, source_df.count, target_df.count
    )
    if source_count != target_count:
        raise QualityError(
            f"{source_count} rows were written, but the table holds {target_count}"
        )


def join_region_codes(reports: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Add the ``region_code`` and ``year`` load keys, dropping reports with no timestamp or region code."""
    matched_reports = join_lookup(
        reports.filter(F.isnotnull("dt")), city_codes, ["name"]
    )
    return matched_reports.withColumn("year", utc_year(F.col("dt")))


def load_product_index(features: DataFrame, lake: Lake) -> DataFrame:
    """Compute and stage the product index, merge it into the analytics table and return that table.

    The catalog is updated only after the merged data is fully written.
    """
    warehouse = Warehouse(features.sparkSession, lake)
    scores = with_product_score(features).drop(
        "mean_temp", "mean_humidity", "mean_clouds"
    )
    is_unchanged = F.expr(
        "stored.reports = incoming.reports AND stored.last_fetched_at = incoming.last_fetched_at"
    )
    staged_df = warehouse.replace(STAGING_PRODUCT, scores)
    warehouse.files(ANALYTICS_PRODUCT).merge(
        staged_df, REGION_YEAR, update_when=~is_unchanged, delete_absent=True
    )
    return warehouse.open(ANALYTICS_PRODUCT)


def daily_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retries: int = 1,
    stop_after: str | None = None,
    resume: bool = False,
    retry_delay: float = 300,
) -> DataFrame | None:
    """Run the nightly pipeline: transform, load the analytics table, validate and record the run status.

    Every step overwrites its output, so retries and reruns are idempotent. With ``resume``, a rerun
    also skips completed steps. Returns a summary of the loaded table per region and year.
    """
    lake = Lake.at(spark, output_dir)
    schema = StructType.fromDDL(daily.SCHEMA)
    curated_dir = lake.curated(daily.CURATED_NAME)
    warehouse = Warehouse(spark, lake)

    def transform() -> None:
        daily.write_daily_index(spark, daily.DailyInputs.under(data_dir), curated_dir)

    def load() -> None:
        warehouse.replace(
            ANALYTICS_DAILY, spark.read.schema(schema).parquet(curated_dir)
        )

    def validate() -> DataFrame:
        target_df = warehouse.open(ANALYTICS_DAILY)
        check_load(spark.read.parquet(curated_dir), target_df, schema)
        return target_df.groupBy(
            "region", utc_year(F.unix_seconds("timestamp")).alias("year")
        ).agg(
            F.count("*").alias("row_count"),
            F.min("uvi_score").alias("min_uvi"),
            F.avg("uvi_score").alias("mean_uvi"),
            F.max("uvi_score").alias("max_uvi"),
        )

    status_dir = lake.notices("daily_warehouse_load")
    return run_steps(
        spark,
        [transform, load, validate],
        status_dir,
        retries,
        stop_after,
        resume,
        retry_delay,
    )


def staging_load_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retries: int = 2,
    retry_delay: float = 600,
) -> DataFrame:
    """Run the staging pipeline: transform, refresh the catalog, load, check quality and record the run status."""
    lake = Lake.at(spark, output_dir)
    curated_dir = lake.curated(daily.CURATED_NAME)
    warehouse = Warehouse(spark, lake)

    def transform() -> None:
        daily.write_daily_index(spark, daily.DailyInputs.under(data_dir), curated_dir)

    def refresh_catalog() -> None:
        warehouse.register(CURATED_DAILY, curated_dir, StructType.fromDDL(daily.SCHEMA))

    def load() -> None:
        warehouse.replace(
            STAGING_DAILY,
            spark.table(CURATED_DAILY).withColumnRenamed("uvi_score", "uvi"),
        )

    def quality_check() -> DataFrame:
        metrics = materialize(spark.sql(_QUALITY_QUERY))
        log.info("quality of %s: %s", STAGING_DAILY, metrics.first().asDict())
        return metrics

    steps = [transform, refresh_catalog, load, quality_check]
    return run_steps(
        spark,
        steps,
        lake.notices("staging_load_check"),
        retries,
        retry_delay=retry_delay,
    )
