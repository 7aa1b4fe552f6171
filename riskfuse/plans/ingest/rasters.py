"""Ingest landed population rasters into the tile table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import Lake, cached
from riskfuse.sinks.files import append_parquet, filter_new_rows
from riskfuse.sources import geotiff
from riskfuse.sources.chunks import find_corrupt_files, filter_valid_chunks
from riskfuse.sources.landing import IGNORED, with_size


def ingest_rasters(files: DataFrame, lake: Lake) -> DataFrame:
    """Append the tiles of each new GeoTIFF, record skipped files with a reason, and return the tile table."""
    processed_path = lake.processed("population_tiles")
    quarantine_path = lake.quarantine("population_rasters")
    new_files = with_size(
        filter_new_rows(files, "object_key", processed_path, quarantine_path)
    )
    is_raster = F.col("object_key").rlike(geotiff.NAME_PATTERN)
    ignored = new_files.filter(~is_raster).select(
        "object_key", "bytes", F.lit(IGNORED), F.lit("not named as a GeoTIFF")
    )
    with cached(geotiff.decode_rasters(new_files.filter(is_raster))) as chunks:
        append_parquet(find_corrupt_files(chunks).union(ignored), quarantine_path)
        return append_parquet(
            geotiff.to_population_tiles(filter_valid_chunks(chunks)), processed_path
        )
