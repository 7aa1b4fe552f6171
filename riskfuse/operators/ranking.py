"""Exact ranking for groups too large to sort in one task, and top-N selection per group."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.lake import materialize_with_metrics
from riskfuse.operators.joins import join_lookup


def with_rank(df: DataFrame, score: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows in the group with a lower score) and ``group_rows``.

    Scores must be non-null and are bucketed by approximate quantiles. Each bucket is ranked
    independently and offset by the exact row count of earlier buckets, so the approximation only
    affects load balancing. A very frequent score is always a bucket boundary; its rows need no
    sorting and are salted across many tasks.
    """
    num_buckets = max(2, df.sparkSession.sparkContext.defaultParallelism)
    quantiles = F.percentile_approx(
        "_score", [i / num_buckets for i in range(1, num_buckets)]
    )
    # Adding zero normalizes -0.0 to 0.0; the bucket search would treat them as different values.
    scored, metrics = materialize_with_metrics(
        df.withColumn("_score", score + 0.0), cuts=quantiles
    )
    boundaries = sorted({0.0, *filter(math.isfinite, metrics["cuts"] or ())})

    bucketed = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_score",
        outputCol="_range",
        handleInvalid="keep",
    ).transform(scored)
    is_boundary = F.col("_score").isin(boundaries)
    bucketed = bucketed.withColumns(
        {
            "_range": F.col("_range").cast("int") * 2 - is_boundary.cast("int"),
            "_salt": F.when(
                is_boundary, F.pmod(F.hash(*df.columns), F.lit(num_buckets))
            ).otherwise(0),
        }
    )

    group_window = Window.partitionBy(*keys, F.lit(0))
    offsets = (
        bucketed.groupBy(*keys, "_range")
        .count()
        .select(
            *keys,
            "_range",
            (
                F.sum("count").over(group_window.orderBy("_range")) - F.col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_range", "_salt").orderBy("_score")
    rank = F.col("_before") + F.rank().over(bucket_window)
    with_offsets = join_lookup(bucketed, offsets, [*keys, "_range"])
    return with_offsets.select(*df.columns, rank.alias("rank"), "group_rows")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    into: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``into``.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(into, row_number).filter(F.col(into) <= limit)
