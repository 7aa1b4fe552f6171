"""Convert projected coordinates to WGS 84 longitude and latitude using Spark expressions.

The formulas follow IOGP Guidance Note 7-2. Every coordinate system uses the same steps: normalize to
a unit sphere, apply the inverse projection, convert to geodetic latitude, and apply the datum shift.
Each system is therefore described by a row of constants, and a layer may mix any number of systems.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfuse.functions.geometry import map_points, point

# EPSG codes.
LON_LAT, WEB_MERCATOR = 4326, 3857


@dataclass(frozen=True)
class Datum:
    """An ellipsoid and its position-vector Helmert parameters to WGS 84 (metres, arc seconds, parts per million)."""

    radius: float
    inverse_flattening: float
    shift: tuple[float, float, float, float, float, float, float] | None = None

    @property
    def e2(self) -> float:
        """The squared eccentricity."""
        return (2 - 1 / self.inverse_flattening) / self.inverse_flattening

    @property
    def n(self) -> float:
        """The third flattening."""
        return 1 / (2 * self.inverse_flattening - 1)

    def parallel_radius(self, lat: float) -> float:
        """Return the radius of the parallel at a latitude given in radians."""
        return self.radius * math.cos(lat) / math.sqrt(1 - self.e2 * math.sin(lat) ** 2)


WGS84 = Datum(6_378_137.0, 298.257223563)


@dataclass(frozen=True)
class CoordinateSystem:
    """Constants for one coordinate system. Create instances with the projection's factory function.

    ``origin`` and ``unit`` normalize coordinates to a unit sphere, ``terms`` holds the coefficients for ``method``,
    and ``latitude_series`` converts spherical to geodetic latitude. ``radius``, ``e2`` and ``shift`` define the datum.
    """

    method: str
    origin: tuple[float, ...]
    unit: tuple[float, ...]
    terms: tuple[float, ...]
    central_lon: float
    latitude_series: tuple[float, ...]
    radius: float
    e2: float
    shift: tuple[float, ...] | None


SYSTEM_TYPE = (
    "struct<method: string, origin: array<double>, unit: array<double>, terms: array<double>, "
    "central_lon: double, latitude_series: array<double>, radius: double, e2: double, shift: array<double>>"
)


def _build_coordinate_system(
    method: str,
    datum: Datum,
    lon: float,
    origin: Sequence[float],
    unit: Sequence[float],
    terms: Sequence[float] = (),
    series: Sequence[float] | None = None,
) -> CoordinateSystem:
    def to_floats(values: Sequence[float]) -> tuple[float, ...]:
        return tuple(map(float, values))

    n = datum.n
    conformal_series = (
        2 * n - 2 * n**2 / 3 - 2 * n**3,
        7 * n**2 / 3 - 8 * n**3 / 5,
        56 * n**3 / 15,
    )
    return CoordinateSystem(
        method=method,
        origin=to_floats(origin),
        unit=to_floats(unit),
        terms=to_floats(terms),
        central_lon=math.radians(lon),
        latitude_series=to_floats(series or conformal_series),
        radius=float(datum.radius),
        e2=datum.e2,
        shift=datum.shift and to_floats(datum.shift),
    )


def geographic(datum: Datum) -> CoordinateSystem:
    """Build a geographic coordinate system (longitude and latitude in degrees) on the given datum."""
    return _build_coordinate_system(
        "geographic", datum, 0, (0, 0), (math.degrees(1),) * 2, series=(0, 0, 0)
    )


def mercator(datum: Datum) -> CoordinateSystem:
    """Build a Mercator coordinate system with true scale at the equator."""
    return _build_coordinate_system("mercator", datum, 0, (0, 0), (datum.radius,) * 2)


def transverse_mercator(
    datum: Datum, lat: float, lon: float, scale: float, easting: float, northing: float
) -> CoordinateSystem:
    """Build a Transverse Mercator system (UTM, most national grids) from its origin, scale factor and false origin."""
    n, phi = datum.n, math.radians(lat)
    unit = scale * datum.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    rectifying_series = (-3 * n / 2 + 9 * n**3 / 16, 15 * n**2 / 16, -35 * n**3 / 48)
    rectifying_lat = phi + sum(
        term * math.sin(2 * k * phi) for k, term in enumerate(rectifying_series, 1)
    )
    kruger_series = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
        n**2 / 48 + n**3 / 15,
        17 * n**3 / 480,
    )
    return _build_coordinate_system(
        "transverse",
        datum,
        lon,
        (easting, northing - rectifying_lat * unit),
        (unit, unit),
        kruger_series,
    )


def lambert_conic(
    datum: Datum,
    lat: float,
    lon: float,
    parallels: tuple[float, float],
    easting: float,
    northing: float,
) -> CoordinateSystem:
    """Build a Lambert conformal conic coordinate system with two standard parallels."""

    def isometric_latitude(phi: float) -> float:
        e = math.sqrt(datum.e2)
        return math.asinh(math.tan(phi)) - e * math.atanh(e * math.sin(phi))

    phi1, phi2 = map(math.radians, parallels)
    cone_constant = math.log(datum.parallel_radius(phi1) / datum.parallel_radius(phi2))
    cone_constant /= isometric_latitude(phi2) - isometric_latitude(phi1)
    unit = (
        datum.parallel_radius(phi1)
        * math.exp(cone_constant * isometric_latitude(phi1))
        / cone_constant
    )
    apex_northing = northing + unit * math.exp(
        -cone_constant * isometric_latitude(math.radians(lat))
    )
    return _build_coordinate_system(
        "conic", datum, lon, (easting, apex_northing), (unit, -unit), (cone_constant,)
    )


def lambert_azimuthal(
    datum: Datum, lat: float, lon: float, easting: float, northing: float
) -> CoordinateSystem:
    """Build an oblique Lambert azimuthal equal-area coordinate system from its centre and false origin."""

    def authalic_q(sin_lat: float) -> float:
        e = math.sqrt(datum.e2)
        return (1 - e**2) * (
            sin_lat / (1 - (e * sin_lat) ** 2) + math.atanh(e * sin_lat) / e
        )

    phi, e2 = math.radians(lat), datum.e2
    authalic_lat = math.asin(authalic_q(math.sin(phi)) / authalic_q(1))
    x_unit = datum.parallel_radius(phi) / math.cos(authalic_lat)
    unit = (x_unit, datum.radius**2 * authalic_q(1) / 2 / x_unit)
    authalic_series = (
        e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040,
        23 * e2**2 / 360 + 251 * e2**3 / 3780,
        761 * e2**3 / 45360,
    )
    terms = math.sin(authalic_lat), math.cos(authalic_lat)
    return _build_coordinate_system(
        "azimuthal", datum, lon, (easting, northing), unit, terms, authalic_series
    )


def _mercator_latitude(isometric_lat: Column) -> Column:
    return 2 * F.atan(F.exp(isometric_lat)) - math.pi / 2


def _unproject(x: Column, y: Column, system: Column) -> Column:
    """Apply the inverse projection on the unit sphere. Returns radians, with longitude from the central meridian."""
    terms, method = system["terms"], system["method"]
    xi = y - sum(terms[k - 1] * F.sin(2 * k * y) * F.cosh(2 * k * x) for k in (1, 2, 3))
    eta = x - sum(
        terms[k - 1] * F.cos(2 * k * y) * F.sinh(2 * k * x) for k in (1, 2, 3)
    )
    transverse = point(F.atan2(F.sinh(eta), F.cos(xi)), F.asin(F.sin(xi) / F.cosh(eta)))
    conic = point(
        F.atan2(x, y) / terms[0],
        math.pi / 2 - 2 * F.atan(F.pow(F.hypot(x, y), 1 / terms[0])),
    )
    cos_angle = 1 - (x * x + y * y) / 2
    cos_half_angle = F.sqrt(1 - (x * x + y * y) / 4)
    azimuthal = point(
        F.atan2(
            x * cos_half_angle, terms[1] * cos_angle - terms[0] * y * cos_half_angle
        ),
        F.asin(terms[0] * cos_angle + terms[1] * y * cos_half_angle),
    )
    return (
        F.when(method == "mercator", point(x, _mercator_latitude(y)))
        .when(method == "transverse", transverse)
        .when(method == "conic", conic)
        .when(method == "azimuthal", azimuthal)
        .otherwise(point(x, y))
    )


def _to_geocentric(lon: Column, lat: Column, system: Column) -> Column:
    normal_radius = system["radius"] / F.sqrt(1 - system["e2"] * F.sin(lat) ** 2)
    xy_radius = normal_radius * F.cos(lat)
    return F.array(
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        normal_radius * (1 - system["e2"]) * F.sin(lat),
    )


def _helmert_transform(xyz: Column, shift: Column) -> Column:
    def transform_axis(i: int, j: int, k: int) -> Column:
        rotated = xyz[i] + (
            shift[3 + j] * xyz[k] - shift[3 + k] * xyz[j]
        ) * math.radians(1 / 3600)
        return shift[i] + (1 + shift[6] / 1e6) * rotated

    return F.array(
        transform_axis(0, 1, 2), transform_axis(1, 2, 0), transform_axis(2, 0, 1)
    )


def _geocentric_to_wgs84(xyz: Column) -> Column:
    # Bowring's formula needs no iteration for points near the ellipsoid surface.
    xy_radius = F.hypot(xyz[0], xyz[1])
    axis_ratio = math.sqrt(1 - WGS84.e2)
    reduced_lat = F.atan2(xyz[2], xy_radius * axis_ratio)
    e2_a = WGS84.e2 * WGS84.radius
    lat = F.atan2(
        xyz[2] + e2_a / axis_ratio * F.sin(reduced_lat) ** 3,
        xy_radius - e2_a * F.cos(reduced_lat) ** 3,
    )
    return point(F.atan2(xyz[1], xyz[0]), lat)


def to_lon_lat(geometry: Column, system: Column) -> Column:
    """Reproject a geometry to WGS 84 degrees, given its coordinate system as a ``SYSTEM_TYPE`` column."""

    def normalize(p: Column) -> Column:
        return point(
            *[
                (p[axis] - system["origin"][i]) / system["unit"][i]
                for i, axis in enumerate("xy")
            ]
        )

    def to_geodetic(p: Column) -> Column:
        correction = sum(
            system["latitude_series"][k - 1] * F.sin(2 * k * p["y"]) for k in (1, 2, 3)
        )
        return point(p["x"] + system["central_lon"], p["y"] + correction)

    geodetic = map_points(
        geometry, normalize, lambda p: _unproject(p["x"], p["y"], system), to_geodetic
    )
    datum_shifted = map_points(
        geodetic,
        lambda p: _to_geocentric(p["x"], p["y"], system),
        lambda p: _helmert_transform(p, system["shift"]),
        _geocentric_to_wgs84,
    )
    wgs84_radians = F.when(system["shift"].isNull(), geodetic).otherwise(datum_shifted)
    return F.when(
        system.isNotNull(),
        map_points(
            wgs84_radians, lambda p: point(F.degrees(p["x"]), F.degrees(p["y"]))
        ),
    )


def from_web_mercator(metres: Column) -> Column:
    """Convert a Web Mercator point to degrees. This is a fast path for by far the most common projection."""
    lon = metres["x"] / WGS84.radius
    lat = _mercator_latitude(metres["y"] / WGS84.radius)
    return point(F.degrees(lon), F.degrees(lat))
