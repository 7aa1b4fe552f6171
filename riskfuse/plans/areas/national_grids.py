"""Reproject polygon layers from national and continental grids to longitude/latitude."""

import inspect
import json
import math
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.functions.projections import (
    LON_LAT,
    SYSTEM_TYPE,
    WEB_MERCATOR,
    WGS84,
    CoordinateSystem,
    Datum,
    geographic,
    lambert_azimuthal,
    lambert_conic,
    mercator,
    to_lon_lat,
    transverse_mercator,
)
from riskfuse.lake import Lake
from riskfuse.operators.columns import with_column_once
from riskfuse.plans.areas.layer import (
    decode_geometries,
    srid_or_default,
    write_boundary_layer,
)
from riskfuse.sources.tables import read_table

# Datum and CRS definitions from the EPSG registry. A seven-parameter datum shift is accurate to a few metres.
GRS80 = Datum(6_378_137.0, 298.257222101)
OSGB36 = Datum(
    6_377_563.396, 299.3249646, (446.448, -125.157, 542.06, 0.15, 0.247, 0.842, -20.489)
)
TM75 = Datum(
    6_377_340.189, 299.3249646, (482.5, -130.6, 564.6, -1.042, -0.214, -0.631, 8.15)
)


def _utm_zones(
    base_srid: int, datum: Datum, zones: range, northing: int = 0
) -> dict[int, CoordinateSystem]:
    return {
        base_srid
        + z: transverse_mercator(datum, 0, 6 * z - 183, 0.9996, 500_000, northing)
        for z in zones
    }


CRS_BY_SRID = {
    2154: lambert_conic(GRS80, 46.5, 3, (49, 44), 700_000, 6_600_000),
    2157: transverse_mercator(GRS80, 53.5, -8, 0.99982, 600_000, 750_000),
    2193: transverse_mercator(GRS80, 0, 173, 0.9996, 1_600_000, 10_000_000),
    3034: lambert_conic(GRS80, 52, 10, (35, 65), 4_000_000, 2_800_000),
    3035: lambert_azimuthal(GRS80, 52, 10, 4_321_000, 3_210_000),
    3395: mercator(WGS84),
    WEB_MERCATOR: mercator(Datum(WGS84.radius, math.inf)),
    4258: geographic(GRS80),
    4269: geographic(GRS80),
    4277: geographic(OSGB36),
    27700: transverse_mercator(OSGB36, 49, -2, 0.9996012717, 400_000, -100_000),
    29903: transverse_mercator(TM75, 53.5, -8, 1.000035, 200_000, 250_000),
    **_utm_zones(25800, GRS80, range(28, 38)),
    **_utm_zones(26900, GRS80, range(1, 24)),
    **_utm_zones(32600, WGS84, range(1, 61)),
    **_utm_zones(32700, WGS84, range(1, 61), northing=10_000_000),
}

CRS_DEFINITION_SCHEMA = (
    "srid int, projection string, radius double, inverse_flattening double, shift array<double>, "
    "lat double, lon double, scale double, parallels array<double>, easting double, northing double"
)
_PROJECTIONS = {
    factory.__name__: factory
    for factory in (
        geographic,
        mercator,
        transverse_mercator,
        lambert_conic,
        lambert_azimuthal,
    )
}


def read_coordinate_systems(
    spark: SparkSession, path: str
) -> dict[int, CoordinateSystem]:
    """Read CRS definitions from a small JSON Lines table with schema ``CRS_DEFINITION_SCHEMA``.

    ``projection`` selects a CRS factory function, which is called with the columns matching its parameter
    names. All lengths, including the datum's radius, are in the grid's native unit.
    """
    systems = {}
    for row in spark.read.json(path, CRS_DEFINITION_SCHEMA, mode="FAILFAST").collect():
        fields = row.asDict() | {
            "datum": Datum(row.radius, row.inverse_flattening, row.shift)
        }
        if row.projection not in _PROJECTIONS:
            raise ValueError(
                f"system {row.srid} needs one of the projections {list(_PROJECTIONS)}"
            )
        param_names = list(inspect.signature(_PROJECTIONS[row.projection]).parameters)
        if missing := [
            name
            for name in ("srid", "radius", "inverse_flattening", *param_names)
            if fields[name] is None
        ]:
            raise ValueError(f"system {row.srid} lacks {missing}")
        systems[row.srid] = _PROJECTIONS[row.projection](
            *(fields[name] for name in param_names)
        )
    return systems


def reproject_areas(
    areas: DataFrame, systems: Mapping[int, CoordinateSystem] = CRS_BY_SRID
) -> DataFrame:
    """Decode areas and add ``geometry`` in degrees; null unless the SRID is longitude/latitude or in ``systems``."""
    systems_json = json.dumps(
        {srid: asdict(system) for srid, system in systems.items()}
    )
    registry = F.from_json(F.lit(systems_json), f"map<string, {SYSTEM_TYPE}>")
    areas_with_crs = with_column_once(
        decode_geometries(areas), "system", registry[F.col("srid").cast("string")]
    )
    source_geometry = F.col("stored")
    geometry = F.when(srid_or_default() == LON_LAT, source_geometry).otherwise(
        to_lon_lat(source_geometry, F.col("system"))
    )
    return areas_with_crs.withColumn("geometry", geometry).drop("system")


def boundaries_reproject_any_crs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    systems: Mapping[int, CoordinateSystem] = CRS_BY_SRID,
    definitions: str | None = None,
) -> DataFrame:
    """Reproject a polygon layer with mixed coordinate systems and write it to the boundary table.

    ``definitions`` is an optional path to additional CRS definitions; see :func:`read_coordinate_systems`.
    """
    custom_systems = read_coordinate_systems(spark, definitions) if definitions else {}
    reprojected_areas = reproject_areas(
        read_table(spark, data_dir, "map_areas"), {**systems, **custom_systems}
    )
    return write_boundary_layer(reprojected_areas, Lake.at(spark, output_dir))
