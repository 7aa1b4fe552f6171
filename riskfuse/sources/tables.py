"""Parquet readers for named input tables, optional inputs and batches with schema drift."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from riskfuse.functions.times import event_time
from riskfuse.operators.columns import union_all
from riskfuse.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader that processes files oldest first, regardless of age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``folder`` using the table's declared schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(folder)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).filter(F.lit(False)).select(null_columns)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet with its stored schema, or return an empty DataFrame with ``schema`` if the path is missing.

    Other errors, such as corrupt files or denied access, are still raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    log.warning("%s does not exist and is read as empty", path)
    return create_empty_df(spark, schema)


def read_batches(
    spark: SparkSession, folders: Sequence[str], time_column: str = "dt"
) -> DataFrame:
    """Union Parquet folders with schema drift into one DataFrame containing all of their columns.

    ``batch`` is the folder's 1-based index. The time column is converted to a timestamp before the
    union because Parquet schema merging can add columns but cannot reconcile types.
    """
    batches = (
        spark.read.option("mergeSchema", True).parquet(folder) for folder in folders
    )
    return union_all(
        batch_df.withColumns(
            {"batch": F.lit(batch_id), time_column: event_time(batch_df, time_column)}
        )
        for batch_id, batch_df in enumerate(batches, start=1)
    )
