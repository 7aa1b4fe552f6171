"""Parquet, CSV and GeoJSON writers. Returned DataFrames are read back from the output folder."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse import filesystem
from riskfuse.operators.joins import join_lookup
from riskfuse.schemas import CSV_DIALECT

MAX_COMPACTED_FILES = 10

# Matches data files, marker files and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=")


def _validate_overwrite_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or raise if it contains anything but Spark output. Guards against mistyped paths."""
    for name in filesystem.list_names(spark, folder):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"will not replace {folder}: {name} in it is not the output of a job"
            )
    return folder


def _read_back(rows: DataFrame, folder: str) -> DataFrame:
    # An explicit schema prevents partition values such as '007' from being inferred as numbers.
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


def overwrite_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire folder with ``rows`` as Parquet."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        _validate_overwrite_path(rows.sparkSession, folder),
        "overwrite",
        list(partition_by),
    )
    return _read_back(rows, folder)


def overwrite_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, "overwrite", list(partition_by))


def append_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Append ``rows`` to the folder as Parquet."""
    rows.write.parquet(folder, "append")
    return _read_back(rows, folder)


def filter_new_rows(rows: DataFrame, key: str, *folders: str) -> DataFrame:
    """Return rows whose key is not in any of the Parquet folders, for idempotent appends."""
    spark = rows.sparkSession
    if not (
        existing_folders := [
            folder for folder in folders if filesystem.exists(spark, folder)
        ]
    ):
        return rows
    existing_keys = spark.read.schema(rows.select(key).schema).parquet(
        *existing_folders
    )
    return join_lookup(rows, existing_keys.distinct(), [key], "anti")


def compact(
    spark: SparkSession, source: str, target: str, max_files: int = MAX_COMPACTED_FILES
) -> DataFrame:
    """Compact a folder of small Parquet files into at most ``max_files`` files, without a shuffle.

    One task writes each file, so set ``max_files`` according to the data volume. Schemas are merged to
    preserve columns that appear in only some source files.
    """
    if filesystem.paths_overlap(spark, source, target):
        raise ValueError(
            f"cannot compact {source} into {target}: one lies inside the other"
        )
    rows = spark.read.option("mergeSchema", True).parquet(source)
    return overwrite_parquet(rows.coalesce(max_files), target)


def export_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder with CSV files that include a header row."""
    rows.write.options(**CSV_DIALECT).csv(
        _validate_overwrite_path(rows.sparkSession, folder), "overwrite"
    )
    # Unquoted empty fields are always null. A custom nullValue stops quoted empty strings from being read as null too.
    return rows.sparkSession.read.options(**CSV_DIALECT).csv(
        folder, rows.schema, multiLine=True, nullValue="\0"
    )


def export_geojson(
    rows: DataFrame, folder: str, geometry: Column, properties: Sequence[str]
) -> DataFrame:
    """Overwrite the folder with newline-delimited GeoJSON Features, including null properties."""
    features = rows.select(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    features.write.json(
        _validate_overwrite_path(rows.sparkSession, folder),
        "overwrite",
        ignoreNullFields=False,
    )
    return rows.sparkSession.read.json(folder, features.schema)
