"""Deduplicate to the latest or earliest row per key.

Spark keeps only each task's top row per key before the shuffle, so duplicates or revisions of a hot
key are dropped on the map side. List the highest-cardinality key column first: sorts are fastest when
the first column decides the comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.operators.ranking import top_per_group


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, into="_place"
    ).drop("_place")


def earliest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. Tied rows must be exact duplicates."""
    return top_per_group(df, keys, order_by, 1, into="_place").drop("_place")
