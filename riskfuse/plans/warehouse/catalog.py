"""Catalog queries and incremental partition refreshes for the curated vulnerability table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.regions import REGION_YEAR
from riskfuse.lake import Lake
from riskfuse.plans.population.alignment import align_population, get_report_year_range
from riskfuse.plans.regional.curated import (
    CURATED_NAME,
    repartition_by_region_year,
    load_or_rebuild_curated,
    get_core_reports,
    filter_reports_by_partitions,
    score_reports,
    write_curated,
)
from riskfuse.sinks.files import export_csv, overwrite_partitions
from riskfuse.sinks.warehouse import Warehouse, quoted_name

CURATED_TABLE = f"curated.{CURATED_NAME}"

_PREVIEW = """
    SELECT region_code, year, population, uvi
    FROM {table}
    ORDER BY region_code NULLS LAST, year NULLS LAST, population NULLS LAST, uvi NULLS LAST
    LIMIT :count
"""


def write_and_register_curated(
    df: DataFrame, lake: Lake, table: str = CURATED_TABLE
) -> DataFrame:
    """Overwrite the curated data with ``df``, and register the table and all its partitions in the catalog."""
    write_curated(df, lake)
    warehouse = Warehouse(df.sparkSession, lake)
    return warehouse.register(table, lake.curated(CURATED_NAME), df.schema, REGION_YEAR)


def refresh_curated(
    new_reports: DataFrame,
    all_reports: DataFrame,
    demographics: DataFrame,
    areas: DataFrame,
    lake: Lake,
    table: str = CURATED_TABLE,
) -> DataFrame:
    """Rebuild only the partitions affected by ``new_reports``, using ``all_reports`` as the source.

    Returns one summary row per table partition, with a ``rewritten`` flag.
    """
    # Safe to collect: bounded by three regions and the year range, regardless of the number of reports.
    partitions = get_core_reports(new_reports).select(REGION_YEAR).distinct().collect()
    aligned_population = align_population(
        demographics, get_report_year_range(all_reports)
    )
    scores = score_reports(
        filter_reports_by_partitions(all_reports, partitions), aligned_population, areas
    )
    curated_dir = lake.curated(CURATED_NAME)
    overwrite_partitions(repartition_by_region_year(scores), curated_dir, REGION_YEAR)
    return (
        Warehouse(scores.sparkSession, lake)
        .register(table, curated_dir, scores.schema, REGION_YEAR)
        .groupBy(REGION_YEAR)
        .agg(F.count("*").alias("row_count"), F.avg("uvi").alias("mean_uvi"))
        .withColumn(
            "rewritten",
            F.concat_ws("/", *REGION_YEAR).isin(
                [f"{code}/{year}" for code, year in partitions]
            ),
        )
    )


def catalog_preview_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 10,
    table: str = CURATED_TABLE,
    rebuild: bool = True,
) -> DataFrame:
    """Query the curated table through the catalog, and export its first ``count`` rows as CSV."""
    lake = Lake.at(spark, output_dir)
    schema = load_or_rebuild_curated(spark, data_dir, lake, rebuild).schema
    Warehouse(spark, lake).register(
        table, lake.curated(CURATED_NAME), schema, REGION_YEAR
    )
    preview = spark.sql(_PREVIEW.format(table=quoted_name(table)), {"count": count})
    return export_csv(preview, lake.export("preview"))
