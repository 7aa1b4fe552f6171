"""End-to-end pipeline from landed files to the validated vulnerability table."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from riskfuse.functions.grid import GREATER_LONDON, BoundingBox
from riskfuse.functions.regions import REGION_YEAR
from riskfuse.lake import Lake
from riskfuse.plans.areas.extracts import build_layer_from_extracts
from riskfuse.plans.ingest.raw_zone import RAW_EXTRACTS, RAW_WEATHER, read_landed_files
from riskfuse.plans.ingest.weather import ingest_weather
from riskfuse.plans.regional.curated import (
    CURATED_NAME,
    build_curated_rows,
    write_curated,
)
from riskfuse.plans.steps import run_steps
from riskfuse.plans.warehouse.validation import report_expectations
from riskfuse.schemas import PROCESSED_REPORTS_SCHEMA
from riskfuse.sources.tables import read_table


def landing_to_vulnerability_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    box: BoundingBox = GREATER_LONDON,
    retry_delay: float = 300,
    stop_after: str | None = None,
    resume: bool = False,
) -> DataFrame | None:
    """Build and validate the vulnerability table from landed weather files, map extracts and population records.

    Input files come from the lake's raw zone and from the file tables in ``data_dir``. Each step (weather,
    boundaries, curate, validate) is retried once on failure, after ``retry_delay`` seconds. Invalid files
    are quarantined and failed expectations are reported; neither stops the run. Reruns are idempotent.
    """
    lake = Lake.at(spark, output_dir)

    @cache
    def get_scored_rows() -> DataFrame:
        reports = (
            spark.read.schema(PROCESSED_REPORTS_SCHEMA)
            .parquet(lake.processed("weather"))
            .drop("response")
        )
        areas = spark.read.parquet(lake.processed("extract_areas")).withColumnRenamed(
            "id", "area_id"
        )
        return build_curated_rows(
            reports, read_table(spark, data_dir, "demographics"), areas
        )

    def weather() -> None:
        ingest_weather(
            read_landed_files(
                spark, data_dir, "weather_files", lake.raw(RAW_WEATHER), "*.json"
            ),
            lake,
        )

    def boundaries() -> None:
        build_layer_from_extracts(
            read_landed_files(spark, data_dir, "map_extracts", lake.raw(RAW_EXTRACTS)),
            lake,
            box,
        )

    def curate() -> None:
        write_curated(get_scored_rows(), lake)

    def validate() -> DataFrame:
        curated = spark.read.schema(get_scored_rows().schema).parquet(
            lake.curated(CURATED_NAME)
        )
        report_expectations(curated, lake)
        return curated.select(
            *REGION_YEAR, "object_key", "element", "area_id", "population", "uvi"
        )

    steps = [weather, boundaries, curate, validate]
    status_dir = lake.notices("landing_to_vulnerability_index")
    return run_steps(spark, steps, status_dir, 1, stop_after, resume, retry_delay)
