"""Points within a great-circle distance of other points, as an equi-join.

Space is cut into cubes twice as wide as the reach, and each point is filed under the at most eight
cubes that its reach touches. Cubes have no seam at the date line and no pinch at the poles. Candidates
are compared by the straight chord between them, which needs no trigonometry.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.functions.sphere import (
    EARTH_RADIUS_KM,
    arc_km,
    great_circle_km,
    position_km,
)
from riskfuse.operators.columns import with_column_once
from riskfuse.operators.joins import Lookup, join_lookup
from riskfuse.operators.points import aggregate_per_point

# Distances this close count as equal.
TIE_TOLERANCE_KM = 1e-9


def _chord_km() -> Column:
    x, y, z = (F.col(f"place.{axis}") - F.col(f"point_{axis}") for axis in "xyz")
    return F.sqrt(x * x + y * y + z * z)


def _cube_index(coordinate: Column, reach_km: float) -> Column:
    return F.floor(coordinate / (2 * reach_km))


@dataclass(frozen=True)
class PointIndex:
    """Points, given by ``point_lat`` and ``point_lon``, prepared for searches up to ``reach_km``."""

    columns: list[str]
    reach_km: float
    cubes: Lookup

    @classmethod
    def build(cls, points: DataFrame, reach_km: float) -> "PointIndex":
        """Index the points with all their columns."""
        if reach_km <= 0:
            raise ValueError(f"the reach must be positive, not {reach_km} km")
        position = position_km(F.col("point_lat"), F.col("point_lon"))
        cubes = points.withColumns({f"point_{axis}": position[axis] for axis in "xyz"})
        for axis in "xyz":
            at = F.col(f"point_{axis}")
            first = _cube_index(at - reach_km, reach_km)
            last = _cube_index(at + reach_km, reach_km)
            cubes = cubes.withColumn(f"cube_{axis}", F.explode(F.sequence(first, last)))
        return cls(points.columns, reach_km, Lookup.measure(cubes))

    def within_reach(self, places: DataFrame) -> DataFrame:
        """One row per place, given by ``lat`` and ``lon``, and point in reach, with ``distance_km``."""
        pairs = self._pairs(places, "inner")
        return pairs.select(
            *places.columns, *self.columns, arc_km(_chord_km()).alias("distance_km")
        )

    def nearest(self, places: DataFrame) -> DataFrame:
        """Each of the distinct places with its nearest point in reach and ``distance_km``, or nulls.

        Ties go to the southernmost and then the westernmost point.
        """
        if self.cubes.fits_broadcast:
            found = self._winners(places, "left")
        else:
            # Only in an inner join can a cube that is crowded with points be split between tasks.
            found = places.join(
                self._winners(places.select("lat", "lon"), "inner"),
                ["lat", "lon"],
                "left",
            )
        distance = great_circle_km(
            *map(F.col, ("lat", "lon", "point_lat", "point_lon"))
        )
        return found.select(
            *places.columns, *self.columns, distance.alias("distance_km")
        )

    def _winners(self, places: DataFrame, how: str) -> DataFrame:
        """The least distance and then the winner are both aggregates, so no candidates are gathered."""
        least = aggregate_per_point(
            self._pairs(places, how), places, _least=F.min(_chord_km())
        )
        tied = self._pairs(least, how, F.col("_least") + TIE_TOLERANCE_KM)
        winner = F.min_by(F.struct(*self.columns), F.struct("point_lat", "point_lon"))
        return aggregate_per_point(tied, places, _point=winner).select(
            *places.columns, "_point.*"
        )

    def _pairs(
        self, places: DataFrame, how: str, longest_chord: Column | None = None
    ) -> DataFrame:
        probes = with_column_once(
            places, "place", position_km(F.col("lat"), F.col("lon"))
        )
        cubes = {
            f"cube_{axis}": _cube_index(F.col(f"place.{axis}"), self.reach_km)
            for axis in "xyz"
        }
        half_angle = min(self.reach_km / EARTH_RADIUS_KM, math.pi) / 2
        limit = F.least(
            F.lit(2 * EARTH_RADIUS_KM * math.sin(half_angle)), F.lit(longest_chord)
        )
        return join_lookup(
            probes.withColumns(cubes),
            self.cubes,
            list(cubes),
            how,
            _chord_km() <= limit,
        )
