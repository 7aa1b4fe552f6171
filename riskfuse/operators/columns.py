"""Schema adjustments for inputs whose columns vary. They look at the schema and start no job."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, FloatType


def require_columns(
    rows: DataFrame, names: Iterable[str], what: str = "the input"
) -> DataFrame:
    """The rows unchanged, or an error naming every column that ``what`` lacks."""
    if missing := [name for name in names if name not in rows.columns]:
        raise ValueError(
            f"{what} lacks the required column(s) {missing}; it has {rows.columns}"
        )
    return rows


def rename_if_present(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename those columns that exist, unless the new name is already taken."""
    return rows.withColumnsRenamed(
        {old: new for old, new in names.items() if new not in rows.columns}
    )


def ensure_columns(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add those columns that are absent."""
    absent = [
        value.alias(name)
        for name, value in defaults.items()
        if name not in rows.columns
    ]
    return rows.select("*", *absent)


def shuffle_safe_columns(rows: DataFrame) -> list[str]:
    """The flat columns that are safe to shuffle by.

    A floating-point sum can differ in its last digit when a lost task is run again, and its row would
    then go to another partition than before.
    """
    flat = (field for field in rows.schema if isinstance(field.dataType, AtomicType))
    return [
        field.name
        for field in flat
        if not isinstance(field.dataType, DoubleType | FloatType)
    ]


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Expressions, or paths of nested fields, under the names that they are keyed by."""
    return [
        (F.col(c) if isinstance(c, str) else c).alias(name)
        for name, c in columns.items()
    ]


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is computed once per row.

    Filters on an ordinary column are pushed below it and compute it again. They stop at a generator.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of the frames, matched by name, with null for the columns that a frame lacks."""
    return reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), frames
    )
