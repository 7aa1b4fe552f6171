"""Ingest landed weather responses into the processed weather table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.json_paths import json_leaves
from riskfuse.lake import Lake, cached, attach_observation
from riskfuse.operators.partitioning import spread
from riskfuse.sinks.files import append_parquet, filter_new_rows
from riskfuse.sources.tables import read_table
from riskfuse.sources.weather_json import (
    extract_valid_reports,
    parse_weather_files,
    get_rejected_files,
)

log = logging.getLogger(__name__)


def ingest_weather(files: DataFrame, lake: Lake) -> DataFrame:
    """Append the report from each new file, quarantine invalid files, and return the processed table.

    Ingestion is idempotent: the processed and quarantine tables track which files have been handled,
    so a rerun appends only the missing data, even after a failure between the two writes.
    """
    processed_path = lake.processed("weather")
    quarantine_path = lake.quarantine("weather")
    new_files = spread(
        filter_new_rows(files, "object_key", processed_path, quarantine_path)
    )
    with cached(parse_weather_files(new_files)) as parsed:
        rejected, observation = attach_observation(
            get_rejected_files(parsed).hint("rebalance"), files=F.count("*")
        )
        append_parquet(rejected, quarantine_path)
        log.info(
            "%d weather file(s) put in %s", observation.get["files"], quarantine_path
        )
        return append_parquet(extract_valid_reports(parsed), processed_path)


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten the main fields of processed reports into top-level columns."""
    return reports.select(
        "object_key",
        "fetched_at",
        "id",
        "name",
        "dt",
        "coord.lat",
        "coord.lon",
        "main.temp",
        "main.humidity",
        F.col("clouds.all").alias("clouds_all"),
        F.array_size("weather").alias("conditions"),
    )


def weather_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed weather files into the processed weather table, quarantining invalid files."""
    files = read_table(spark, data_dir, "weather_files")
    return flatten_reports(ingest_weather(files, Lake.at(spark, output_dir)))


def weather_all_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest landed weather files and list every stored JSON field by path, including fields not in the schema."""
    processed = ingest_weather(
        read_table(spark, data_dir, "weather_files"), Lake.at(spark, output_dir)
    )
    return processed.select("object_key", F.inline(json_leaves(F.col("response"))))
