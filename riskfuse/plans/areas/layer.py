"""Reproject the polygon layer to longitude/latitude and validate its geometries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.crossings import has_self_crossing
from riskfuse.functions.geometry import (
    BOUNDS,
    bounds,
    has_open_ring,
    map_points,
    part_counts,
    planar_area,
)
from riskfuse.functions.projections import LON_LAT, WEB_MERCATOR, from_web_mercator
from riskfuse.functions.sphere import KM_PER_DEGREE
from riskfuse.functions.wkb import from_wkb, to_wkb
from riskfuse.lake import Lake, cached
from riskfuse.operators.columns import with_column_once
from riskfuse.operators.partitioning import spread
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import read_table

ATTRIBUTES = ["area_id", "name", "kind", "admin_level", "flood_zone"]
HIGHEST_FLOOD_ZONE = 3

# Bytes of stored geometry needed to justify a separate task.
_BYTES_PER_TASK = 2**20


def is_boundary() -> Column:
    """Return whether an area is an administrative boundary."""
    return F.col("kind") == "boundary"


def is_flood_area() -> Column:
    """Return whether an area is a flood area with a non-null ``flood_zone``."""
    return (F.col("kind") == "flood") & F.isnotnull("flood_zone")


def srid_or_default() -> Column:
    """Return an area's SRID, defaulting to longitude/latitude when null."""
    return F.coalesce("srid", F.lit(LON_LAT))


def area_km2() -> Column:
    """Return the area of ``geometry`` in square kilometres, scaling longitude at the bounding box's mid-latitude."""
    mid_lat_rad = F.radians((F.col("min_lat") + F.col("max_lat")) / 2)
    return planar_area(F.col("geometry")) * KM_PER_DEGREE**2 * F.cos(mid_lat_rad)


def decode_geometries(areas: DataFrame) -> DataFrame:
    """Decode ``wkb`` into a ``stored`` geometry column in the source CRS; null if it cannot be parsed."""
    return spread(areas, "area_id", _BYTES_PER_TASK).withColumn(
        "stored", from_wkb(F.col("wkb"))
    )


def convert_to_degrees(areas: DataFrame) -> DataFrame:
    """Decode areas and add ``geometry`` in degrees; null unless the CRS is longitude/latitude or Web Mercator."""
    source_geometry = F.col("stored")
    geometry = F.when(srid_or_default() == LON_LAT, source_geometry).when(
        srid_or_default() == WEB_MERCATOR,
        map_points(source_geometry, from_web_mercator),
    )
    return with_column_once(decode_geometries(areas), "geometry", geometry)


def _filter_usable_areas(reprojected_areas: DataFrame) -> DataFrame:
    usable_areas = reprojected_areas.filter(F.isnotnull("geometry")).drop(
        "srid", "wkb", "stored"
    )
    return usable_areas.withColumns(bounds(F.col("geometry")))


def _geometry_defect(is_known_srid: Column) -> Column:
    return (
        F.when(F.isnull("wkb"), "missing")
        .when(F.isnull("stored"), "unreadable")
        .when(~is_known_srid, "unknown_srid")
    )


def standardise_areas(areas: DataFrame, condition: Column) -> DataFrame:
    """Return the matching areas that can be decoded and reprojected, with ``geometry`` in degrees and bounds."""
    return _filter_usable_areas(convert_to_degrees(areas.filter(condition)))


def write_boundary_layer(reprojected_areas: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the standard boundary table with the decoded areas that have a ``geometry`` in degrees.

    Rows with a null geometry are quarantined unchanged, with the rejection reason in ``status``.
    """
    with cached(reprojected_areas):
        rejected_areas = reprojected_areas.filter(F.isnull("geometry")).withColumn(
            "status", _geometry_defect(F.lit(False))
        )
        overwrite_parquet(
            rejected_areas.drop("stored", "geometry"), lake.quarantine("map_areas")
        )
        geometry = F.col("geometry")
        layer = _filter_usable_areas(reprojected_areas).withColumns(
            {**part_counts(geometry), "srid": F.lit(LON_LAT), "wkb": to_wkb(geometry)}
        )
        boundaries = overwrite_parquet(
            layer.drop("geometry"), lake.processed("boundaries")
        )
    return boundaries.select(*ATTRIBUTES, "polygons", "rings", "points", *BOUNDS)


def audit_geometries(areas: DataFrame) -> DataFrame:
    """Return the first failed geometry check for each area as ``status``, or 'ok' if all checks pass."""
    status = (
        _geometry_defect(srid_or_default().isin(LON_LAT, WEB_MERCATOR))
        .when(has_open_ring(F.col("stored")), "open_ring")
        .when(has_self_crossing(F.col("stored")), "self_crossing")
        .otherwise("ok")
    )
    return decode_geometries(areas).select("area_id", "kind", status.alias("status"))


def boundaries_reproject(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reproject the polygon layer from Web Mercator to degrees and write it to the boundary table."""
    return write_boundary_layer(
        convert_to_degrees(read_table(spark, data_dir, "map_areas")),
        Lake.at(spark, output_dir),
    )


def area_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the polygon layer's geometries before they are used in spatial joins."""
    return audit_geometries(read_table(spark, data_dir, "map_areas"))
