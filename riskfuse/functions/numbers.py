"""Numeric parsing of dirty strings, and integer arithmetic. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, truncating any fraction ('12.6' becomes 12)."""
    integer_part = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z", 1)
    return F.nullif(integer_part, F.lit("")).try_cast("int")


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform integer floor division, so -1 divided by 4 is -1. Exact for all bigint values."""
    divisor = F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("bigint")
