"""Data quality expectations, profiling and reconciliation, each computed in a single pass."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from riskfuse.operators.columns import alias_columns, union_all

_FAILURE_REASONS = {"exists": "absent", "not_null": "null", "between": "range"}


class QualityError(Exception):
    """Raised when data fails an enforced quality check."""


@dataclass(frozen=True)
class Expectation:
    """A validation rule for one column. Bounds are inclusive, and nulls violate only ``not_null``."""

    kind: Literal["exists", "not_null", "between"]
    column: str
    low: float = float("-inf")
    high: float = float("inf")

    def __post_init__(self):
        if self.kind not in _FAILURE_REASONS:
            raise ValueError(
                f"unknown expectation {self.kind!r}; choose one of {list(_FAILURE_REASONS)}"
            )

    @property
    def fault(self) -> str:
        """The failure reason code, such as ``population_range``."""
        return f"{self.column}_{_FAILURE_REASONS[self.kind]}"

    def broken(self, df: DataFrame) -> Column:
        """Return a predicate for rows that violate the rule. A missing column is treated as all nulls."""
        value = self._value(df)
        if self.kind == "between":
            return (~value.between(self.low, self.high)).eqNullSafe(True)
        return value.isNull() if self.kind == "not_null" else F.lit(False)

    def judged(self, df: DataFrame) -> Column:
        """Return a predicate for rows that the rule applies to."""
        return self._value(df).isNotNull() if self.kind == "between" else F.lit(True)

    def _value(self, df: DataFrame) -> Column:
        return (
            F.col(self.column)
            if self.column in df.columns
            else F.lit(None).cast("double")
        )


def _aggregate_to_rows(
    df: DataFrame, summaries: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all summaries in a single aggregation and return one row per summary."""
    summary_structs = F.array(
        *[F.struct(*alias_columns(summary)) for summary in summaries]
    )
    return df.agg(summary_structs.alias("summaries")).select(F.inline("summaries"))


def validate(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one row per expectation, with its violation count and whether it passed."""

    def build_result_columns(expectation: Expectation) -> dict[str, Column]:
        unexpected_count = F.count_if(expectation.broken(df))
        unexpected_pct = F.try_divide(
            100.0 * unexpected_count, F.count_if(expectation.judged(df))
        )
        return {
            "expectation": F.lit(expectation.kind),
            "column_name": F.lit(expectation.column),
            "element_count": F.count("*"),
            "unexpected_count": unexpected_count,
            "unexpected_pct": F.zeroifnull(unexpected_pct),
            "success": (unexpected_count == 0) & (expectation.column in df.columns),
        }

    return _aggregate_to_rows(
        df, [build_result_columns(expectation) for expectation in expectations]
    )


def format_failures(report: DataFrame) -> list[str]:
    """Return a message for each failed expectation in a :func:`validate` report."""
    return [
        f"{row.expectation}({row.column_name}): {row.unexpected_count} unexpected"
        for row in report.filter(~F.col("success")).collect()
    ]


def enforce(report: DataFrame) -> None:
    """Raise :class:`QualityError` if any expectation in the report failed."""
    if failures := format_failures(report):
        raise QualityError("; ".join(failures))


def violates_any(df: DataFrame, expectations: Sequence[Expectation]) -> Column:
    """Return a predicate for rows that violate at least one expectation."""
    return reduce(
        operator.or_, (rule.broken(df) for rule in expectations), F.lit(False)
    )


def with_failure_reasons(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Add ``reasons``: the row's comma-separated failure reasons in expectation order, empty if none."""
    reasons = [F.when(rule.broken(df), rule.fault) for rule in expectations]
    return df.withColumn("reasons", F.concat_ws(",", *reasons))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column, with its type, row and null counts and, if numeric, its min and max."""

    def profile_column(field: StructField) -> dict[str, Column]:
        column = df[field.name]
        numeric_value = (
            column if isinstance(field.dataType, NumericType) else F.lit(None)
        ).cast("double")
        return {
            "column_name": F.lit(field.name),
            "data_type": F.lit(field.dataType.simpleString()),
            "row_count": F.count("*"),
            "null_count": F.count_if(column.isNull()),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }

    return _aggregate_to_rows(df, [profile_column(field) for field in df.schema])


def row_counts(tables: Mapping[str, DataFrame], output_col: str = "rows") -> DataFrame:
    """Return one row per table, with its name as ``source`` and its row count."""
    return union_all(
        table.agg(F.lit(name).alias("source"), F.count("*").alias(output_col))
        for name, table in tables.items()
    )


def reconcile(source: DataFrame, loaded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare source and loaded row counts, marking each partition as ok, missing, short or excess."""
    combined = source.select(*keys, F.lit(False).alias("_loaded")).unionByName(
        loaded.select(*keys, F.lit(True).alias("_loaded"))
    )
    source_count = F.count_if(~F.col("_loaded"))
    loaded_count = F.count_if("_loaded")
    status = (
        F.when(loaded_count == source_count, "ok")
        .when(loaded_count == 0, "missing")
        .when(loaded_count < source_count, "short")
        .otherwise("excess")
    )
    return combined.groupBy(*keys).agg(
        source_count.alias("source_rows"),
        loaded_count.alias("loaded_rows"),
        status.alias("status"),
    )
