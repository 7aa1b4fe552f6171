"""Scoring formulas for the urban vulnerability index (UVI)."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    """A score term, ``weight * column / per``. Nulls use ``default`` if set, and otherwise make the score null."""

    column: str
    weight: float
    per: float = 1.0
    default: float | None = None

    def value(self) -> Column:
        """Return this term's contribution to the score."""
        filled_value = F.coalesce(
            F.col(self.column).cast("double"), F.lit(self.default)
        )
        return self.weight * (filled_value / self.per)


# Weights for the daily regional score.
REGIONAL_TERMS = (
    Term("temp_anomaly", 0.4, default=0.0),
    Term("population_density", 0.3, per=1000.0, default=0.0),
    Term("infra_exposure", 0.2, default=0.0),
    Term("flood_risk", 0.1, default=0.0),
)

# Weights for the curated score of a single weather report.
REPORT_TERMS = (
    Term("population", 0.0001),
    Term("main.temp", 0.001),
    Term("main.humidity", -0.0005),
    Term("clouds.all", 0.0002),
)

# Contribution to a grid cell's score per unit of density.
DENSITY_WEIGHT = 0.1


def weighted_score(terms: Sequence[Term]) -> Column:
    """Sum the weighted terms in the given order."""
    return reduce(operator.add, (term.value() for term in terms))


def product_score(*factors: str) -> Column:
    """Multiply the given columns, returning null if any of them is null."""
    return reduce(operator.mul, (F.col(factor).cast("double") for factor in factors))


def density_score(density: Column) -> Column:
    """Compute a grid cell's score from its density."""
    return density * DENSITY_WEIGHT
