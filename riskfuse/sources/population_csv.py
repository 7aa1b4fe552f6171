"""Reader for the landed population feed: CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfuse.lake import materialize
from riskfuse.operators.columns import require_columns
from riskfuse.operators.joins import join_lookup
from riskfuse.schemas import CSV_DIALECT, TABLE_SCHEMAS

REQUIRED_COLUMNS = ["region_code", "year", "population"]


def _with_line_id(df: DataFrame) -> DataFrame:
    """Add a sequential, 1-based ``line_id`` across all files, ordered by file path.

    Only one summary row per file split is sorted, which avoids shuffling the data rows.
    """
    split_keys = ["file_path", "file_block_start"]
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = materialize(
        df.select(
            *REQUIRED_COLUMNS, *[f"_metadata.{name}" for name in split_keys], row_id
        )
    )
    cumulative_count = F.sum("lines").over(
        Window.partitionBy(F.lit(0)).orderBy(split_keys)
    )
    offsets = (
        indexed.groupBy(split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select(*split_keys, (cumulative_count - F.col("last")).alias("offset"))
    )
    return join_lookup(indexed, offsets, split_keys).withColumn(
        "line_id", F.col("serial") + F.col("offset")
    )


def read_population_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the population feed, leaving its values as strings and generating ``line_id`` if it is missing.

    Columns are matched by name and extra columns are ignored. The read fails if headers differ
    between files. ``multiline`` allows line breaks in quoted fields, but prevents Spark from
    splitting a file across tasks.
    """
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS["demographics"])
    reader = spark.read.options(**CSV_DIALECT, multiLine=multiline)
    header_df = require_columns(
        reader.csv(path), REQUIRED_COLUMNS, f"the population CSV at {path}"
    )
    fields = [
        declared_schema[field.name] if field.name in declared_schema.names else field
        for field in header_df.schema
    ]
    df = reader.csv(path, StructType(fields), enforceSchema=False)
    return (df if "line_id" in df.columns else _with_line_id(df)).select(
        declared_schema.names
    )
