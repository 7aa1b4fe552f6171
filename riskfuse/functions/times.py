"""Timestamp conversions and UTC calendar functions.

Days and hours are derived from epoch seconds, so no result depends on the session's time zone.
"""

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Upper limit of a 64-bit nanosecond timestamp. Larger values are milliseconds or invalid data.
MAX_EPOCH_SECONDS = 9_223_372_036

# Fetch timestamp embedded in landing file names, e.g. London_20251103T042320Z.json.
STAMP_PATTERN = "[0-9]{8}T[0-9]{6}Z"
STAMP_FORMAT = "yyyyMMdd'T'HHmmssX"


def period_number(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``period_seconds`` that contains ``seconds``."""
    return F.floor(seconds / period_seconds)


def date_from_epoch_day(epoch_day: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_epoch_day(period_number(seconds, DAY))


def utc_year(seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds."""
    return F.year(utc_date(seconds))


def utc_month(seconds: Column) -> Column:
    """Extract the UTC month (1 to 12) from epoch seconds."""
    return F.month(utc_date(seconds))


def checked_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(in_range, seconds))


def _wall_clock_to_timestamp(wall_clock: Column) -> Column:
    epoch_micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), wall_clock
    )
    return F.timestamp_micros(epoch_micros)


def event_time(df: DataFrame, col_name: str = "dt") -> Column:
    """Convert a time column of any supported type to a timestamp. Values without a time zone are read as UTC."""
    column = F.col(col_name)
    match df.schema[col_name].dataType:
        case TimestampType():
            return column
        case LongType() | IntegerType():
            return checked_timestamp(column)
        case StringType() | TimestampNTZType():
            return _wall_clock_to_timestamp(column.try_cast("timestamp_ntz"))
        case other:
            raise TypeError(
                f"column {col_name} is {other.simpleString()}; "
                "expected epoch seconds, a timestamp or UTC text"
            )


def epoch_seconds(df: DataFrame, col_name: str = "dt") -> Column:
    """Convert a time column of any supported type to epoch seconds."""
    if df.schema[col_name].dataType == LongType():
        return F.col(col_name)
    return F.unix_seconds(event_time(df, col_name))


def in_year(df: DataFrame, year: int, col_name: str = "dt") -> Column:
    """Build a filter for a UTC year. Supports predicate pushdown on epoch-second and timestamp columns."""
    start, end = (F.lit(calendar.timegm((y, 1, 1, 0, 0, 0))) for y in (year, year + 1))
    if df.schema[col_name].dataType == TimestampType():
        return (F.col(col_name) >= F.timestamp_seconds(start)) & (
            F.col(col_name) < F.timestamp_seconds(end)
        )
    return (epoch_seconds(df, col_name) >= start) & (epoch_seconds(df, col_name) < end)


def parse_stamp(text: Column) -> Column:
    """Parse a file name timestamp, returning null if it is invalid."""
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit(STAMP_FORMAT))


def format_stamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC for use in a file name."""
    seconds = F.unix_seconds(timestamp)
    second_of_day = F.pmod(seconds, F.lit(DAY))
    return F.format_string(
        "%sT%02d%02d%02dZ",
        F.replace(utc_date(seconds).cast("string"), F.lit("-")),
        period_number(second_of_day, HOUR),
        period_number(second_of_day % HOUR, 60),
        second_of_day % 60,
    )
