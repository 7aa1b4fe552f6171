"""Distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = 111.195


def arc_km(chord_km: Column) -> Column:
    """Convert a chord length to the great-circle distance between its endpoints."""
    # For antipodal points, rounding error can push the sine slightly above 1, where asin returns NaN.
    return (
        2
        * EARTH_RADIUS_KM
        * F.nanvl(F.asin(chord_km / (2 * EARTH_RADIUS_KM)), F.pi() / 2)
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the haversine distance between two points given in degrees."""
    hav_dlat = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    hav_dlon = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    half_chord = F.sqrt(
        hav_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * hav_dlon
    )
    return arc_km(2 * EARTH_RADIUS_KM * half_chord)


def position_km(lat: Column, lon: Column) -> Column:
    """Convert a point to geocentric ``x``, ``y`` and ``z``, which are continuous at the antimeridian and poles."""
    lat, lon = F.radians(lat), F.radians(lon)
    parallel_radius = EARTH_RADIUS_KM * F.cos(lat)
    x = parallel_radius * F.cos(lon)
    y = parallel_radius * F.sin(lon)
    z = EARTH_RADIUS_KM * F.sin(lat)
    return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
