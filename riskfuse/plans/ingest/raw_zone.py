"""Read landed files from a lake's raw zone and from archive tables."""

from pyspark.sql import DataFrame, SparkSession

from riskfuse.schemas import TABLE_SCHEMAS
from riskfuse.sources.landing import read_landing_folder
from riskfuse.sources.tables import read_or_empty, get_table_path

RAW_WEATHER = "weather"
RAW_MAPS = "geospatial"
RAW_EXTRACTS = "extracts"


def read_landed_files(
    spark: SparkSession, data_dir: str, table: str, landing_dir: str, pattern: str = "*"
) -> DataFrame:
    """Union the files archived in ``table`` with those in ``landing_dir``. Either source may be missing."""
    archived = read_or_empty(
        spark, get_table_path(data_dir, table), TABLE_SCHEMAS[table]
    )
    return archived.unionByName(
        read_landing_folder(
            spark, landing_dir, pattern, ("body", "binary") in archived.dtypes
        )
    )
