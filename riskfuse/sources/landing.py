"""Readers that load landing folders as rows of ``object_key``, ``landed_at`` and ``body``.

The parsers accept these rows from either a landing folder or an archive table, and assign each
file one of the statuses below.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse import filesystem
from riskfuse.operators.columns import ensure_columns, union_all
from riskfuse.sources.tables import create_empty_df, create_file_stream_reader

OK = "ok"
IGNORED = "ignored"
UNDERSIZED = "undersized"
UNREADABLE = "unreadable"
BLANK = "blank"

# The node table only accepts whole-city XML extracts; downloads below this size are too small to qualify.
MIN_EXTRACT_BYTES = 50_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def skip_reason(suffix: str, size: Column, min_bytes: int) -> Column:
    """Return the reason to skip a file without parsing it, or null if it should be parsed."""
    return F.when(~F.col("object_key").endswith(suffix), IGNORED).when(
        size < min_bytes, UNDERSIZED
    )


def with_size(files: DataFrame) -> DataFrame:
    """Add the file size as a ``bytes`` column if missing. File listings already include it."""
    return ensure_columns(files, {"bytes": F.octet_length("body").cast("bigint")})


def _select_landed_columns(files: DataFrame, *columns: Column) -> DataFrame:
    return files.select(
        F.col("path").alias("object_key"),
        F.col("modificationTime").alias("landed_at"),
        *columns,
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    if not filesystem.exists(spark, folder):
        return create_empty_df(spark, _FILE_LISTING_SCHEMA)
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    # Spark includes empty files in inputFiles(), with URL-encoded paths, but returns no rows for them.
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]
    empty_files = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    ).join(files, "path", "anti")
    return union_all(
        [files, empty_files.withColumns({"length": F.lit(0), "content": F.lit(b"")})]
    )


def read_landing_folder(
    spark: SparkSession, folder: str, pattern: str = "*", binary: bool = False
) -> DataFrame:
    """Recursively read files matching ``pattern``, one row per file. A missing folder yields no rows."""
    body = F.col("content").cast("binary" if binary else "string")
    return _select_landed_columns(
        _list_files(spark, folder, pattern), body.alias("body")
    )


def list_landing_folder(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Recursively list matching files with a size in ``bytes`` instead of a body, for formats read by byte range."""
    return _select_landed_columns(
        _list_files(spark, folder, pattern), F.col("length").alias("bytes")
    )


def stream_landing_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read landed text files as a stream, with the same schema as :func:`read_landing_folder`."""
    files = create_file_stream_reader(spark, files_per_batch).load(
        folder, "binaryFile", _FILE_LISTING_SCHEMA, pathGlobFilter=pattern
    )
    return _select_landed_columns(files, F.col("content").cast("string").alias("body"))
