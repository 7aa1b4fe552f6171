"""Operators for rows that are ordered within a key.

A window partitioned only by key would sort a hot key in a single task. These operators split each
key into blocks instead, and carry only what the next block needs across each boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.functions.numbers import floor_div
from riskfuse.operators.columns import alias_columns, union_all


def fill_missing_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, periods: range
) -> DataFrame:
    """Return the rows within ``periods``, plus a null-filled row for each period missing from a key."""
    in_range = F.col(period_col).isin(list(periods))
    existing_periods = F.collect_set(F.when(in_range, F.col(period_col)))
    missing_periods = F.array_except(F.lit(list(periods)), existing_periods)
    gaps = (
        df.groupBy(*keys)
        .agg(missing_periods.alias(period_col))
        .withColumn(period_col, F.explode(period_col))
    )
    return union_all([df.filter(in_range), gaps])


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Column,
    value_col: str,
    into: str,
) -> DataFrame:
    """Add ``into``: the row's ``value_col``, with nulls filled from the key's last non-null value.

    Rows are ordered by ``block`` and then ``order_by``, both of which must be non-null. The per-key
    window sorts only one summary row per block.
    """
    df = df.withColumns({"_block": block, "_order": order_by})
    order_if_not_null = F.when(F.isnotnull(value_col), F.col("_order"))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        df.groupBy(*keys, "_block")
        .agg(F.max_by(value_col, order_if_not_null).alias("_last"))
        .select(
            *keys,
            "_block",
            F.last("_last", True).over(preceding_blocks).alias(value_col)
        )
    )
    # A seed row has a null _order, so it sorts first in its block.
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first("_order")
    )
    return (
        union_all([df, seeds])
        .withColumn(into, F.last(value_col, True).over(block_window))
        .filter(F.isnotnull("_order"))
        .drop("_block", "_order")
    )


def find_consecutive_runs(
    periods: DataFrame, keys: Sequence[str], step_col: str, **aggregates: Column
) -> DataFrame:
    """Return one row per run of consecutive steps, with ``first``, ``last``, ``length`` and aggregates.

    The input must have one row per key and step, such as a day, so the rows per key are bounded by
    the time range rather than the data volume.
    """
    run_id = F.col(step_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(step_col)
    )
    run_stats = {
        "first": F.min(step_col),
        "last": F.max(step_col),
        "length": F.count("*").cast("int"),
    }
    runs = periods.withColumn("_run", run_id).groupBy(*keys, "_run")
    return runs.agg(*alias_columns(run_stats | aggregates)).drop("_run")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    reach: int,
    block_reaches: int = 16,
) -> DataFrame:
    """Add the key's ``previous`` and ``next`` values, or null where the time gap exceeds ``reach``.

    Time is split into blocks, and rows within ``reach`` of a boundary are replicated to the adjacent block.
    """
    event_time = F.col(time_col)
    block_size = reach * block_reaches
    blocks = F.sequence(
        floor_div(event_time - reach, block_size),
        floor_div(event_time + reach, block_size),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)

    def neighbour_value(offset_fn) -> Column:
        in_range = F.abs(offset_fn(time_col).over(block_window) - event_time) <= reach
        return F.when(in_range, offset_fn(value_col).over(block_window))

    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(
            {"previous": neighbour_value(F.lag), "next": neighbour_value(F.lead)}
        )
        .filter(F.col("_block") == floor_div(event_time, block_size))
        .drop("_block")
    )


def assign_overlapping_blocks(
    df: DataFrame, keys: Sequence[str], position_col: str, block_size: int
) -> DataFrame:
    """Assign a ``block`` per ``block_size`` positions, copying each block's first row to the previous block.

    Any two adjacent rows then share exactly one block, regardless of the gap between their
    zero-based positions. Keys that fit in one block add no overhead.
    """
    with_blocks = df.withColumn(
        "block", F.greatest(floor_div(F.col(position_col), block_size), F.lit(0))
    )
    previous_block = F.lag("block", default=0).over(
        Window.partitionBy(*keys).orderBy("block")
    )
    overlap_rows = (
        with_blocks.filter(F.col(position_col) >= block_size)
        .groupBy(*keys, "block")
        .agg(F.min_by(F.struct(*df.columns), position_col).alias("head"))
        .select("head.*", previous_block.alias("block"))
    )
    return with_blocks.unionByName(overlap_rows)
