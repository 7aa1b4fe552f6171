"""Shared helpers for spatial joins on points: rows with ``lat`` and ``lon`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.operators.columns import alias_columns, shuffle_safe_columns


def drop_null_coordinates(points: DataFrame) -> DataFrame:
    """Drop rows where ``lat`` or ``lon`` is null."""
    return points.filter(F.isnotnull("lat") & F.isnotnull("lon"))


def aggregate_per_point(
    pairs: DataFrame, points: DataFrame, **aggregates: Column
) -> DataFrame:
    """Group joined pairs back into one row per point, adding the given aggregates.

    Points must be uniquely identified by their coordinates and non-floating-point columns.
    """
    keys = ["lat", "lon", *shuffle_safe_columns(points)]
    passthrough_cols = {
        name: F.first(name) for name in points.columns if name not in keys
    }
    return (
        pairs.groupBy(keys)
        .agg(*alias_columns(passthrough_cols | aggregates))
        .select(*points.columns, *aggregates)
    )
