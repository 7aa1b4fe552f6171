"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.operators.joins import join_lookup
from riskfuse.operators.ranking import top_per_group

_HASH_RANGE = 2**53


def _with_sample_hash(df: DataFrame, content_col: Column | str) -> DataFrame:
    return df.withColumn("lot", F.pmod(F.xxhash64(content_col), F.lit(_HASH_RANGE)))


def _approx_distinct_hashes() -> Column:
    return F.approx_count_distinct("lot", 0.1).alias("lots")


def _is_sampled(distinct_count: Column | int, sample_size: int) -> Column:
    return F.col("lot") / _HASH_RANGE * distinct_count <= sample_size


def _oversampled_count(sample_size: int) -> int:
    """Return an oversampled target that yields at least ``sample_size`` rows with very high probability."""
    return 2 * sample_size + 20


def _take_lowest_hashes(
    hashed_df: DataFrame, group_cols: list[str], sample_size: int
) -> DataFrame:
    return top_per_group(
        hashed_df.dropDuplicates([*group_cols, "lot"]), group_cols, ["lot"], sample_size
    ).drop("lot")


def approx_sample_per_group(
    df: DataFrame, group_col: str, content_col: Column | str, sample_size: int
) -> DataFrame:
    """Return the rows for about ``sample_size`` distinct ``content_col`` values in each non-null group.

    The content hash is added as ``lot``. The first pass estimates each group's cardinality; the second only filters.
    """
    hashed_df = _with_sample_hash(df.filter(F.col(group_col).isNotNull()), content_col)
    with_counts_df = join_lookup(
        hashed_df,
        hashed_df.groupBy(group_col).agg(_approx_distinct_hashes()),
        [group_col],
    )
    return with_counts_df.filter(_is_sampled(F.col("lots"), sample_size)).drop("lots")


def sample_per_group(
    df: DataFrame, group_col: str, content_col: Column | str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows with distinct content per non-null group, numbered from 1 in ``place``.

    Only about twice that many rows are shuffled, regardless of group size.
    """
    return _take_lowest_hashes(
        approx_sample_per_group(
            df, group_col, content_col, _oversampled_count(sample_size)
        ),
        [group_col],
        sample_size,
    )


def sample_rows(
    df: DataFrame, content_col: Column | str, sample_size: int
) -> DataFrame:
    """Sample like :func:`sample_per_group`, treating all rows as a single group."""
    hashed_df = _with_sample_hash(df, content_col)
    (distinct_count,) = hashed_df.agg(_approx_distinct_hashes()).first()
    return _take_lowest_hashes(
        hashed_df.filter(_is_sampled(distinct_count, _oversampled_count(sample_size))),
        [],
        sample_size,
    )
