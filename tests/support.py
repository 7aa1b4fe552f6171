"""Test helpers for comparing Spark results with reference SQL or hand-computed rows."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def _normalize_value(value):
    """Convert timezone-aware timestamps to naive UTC to match the SQL results."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples."""
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_path.stem)
    return connection.execute(sql)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL against the tables in `data_dir` and return all rows."""
    return run_sql(data_dir, sql).fetchall()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        # Compare doubles last and at reduced precision so floating-point error does not reorder rows.
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        doubles = [value for value in row if isinstance(value, float)]
        return (
            exact_values,
            [float(f"{value * math.e:.8g}") for value in doubles],
            doubles,
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    result = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows_equal(df, result.fetchall())


def notices(directory: str) -> list[tuple[str, str]]:
    """Return the status and step of each notification written by a job, oldest first."""
    notifications = [
        json.loads(path.read_text()) for path in sorted(Path(directory).glob("*.json"))
    ]
    return [
        (notification["status"], notification["step"]) for notification in notifications
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
