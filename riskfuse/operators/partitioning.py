"""Helpers for choosing partition counts when file size alone is a poor guide."""

import math

from pyspark.sql import DataFrame, SparkSession

# A Parquet row group is read by one task, and is usually at most this large.
_ROW_GROUP_BYTES = 128 * 2**20

_TASKS_PER_CORE = 2
_SPLITS_PER_COALESCED_TASK = 16

# Cap the task count, since Spark reports Long.MaxValue bytes for an input of unknown size.
_MAX_TASKS = 2**24


def spread(
    rows: DataFrame, key: str = "object_key", bytes_per_task: int = 2**17
) -> DataFrame:
    """Repartition by a unique ``key`` if the input may have too few row groups to keep all cores busy.

    The shuffle is skipped for inputs that are large or have many files, which already have enough
    splits, and for inputs no larger than ``bytes_per_task``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if (
        not bytes_per_task < size_bytes < num_cores * _ROW_GROUP_BYTES
        or len(rows.inputFiles()) >= num_cores
    ):
        return rows
    return rows.repartition(min(num_cores, math.ceil(size_bytes / bytes_per_task)), key)


def estimate_num_partitions(
    spark: SparkSession, size_bytes: int, splits_per_task: float = 1
) -> int:
    """Return a partition count that targets ``splits_per_task`` file splits per task and keeps all cores busy."""
    task_bytes = (
        splits_per_task
        * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(
        max(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            math.ceil(size_bytes / task_bytes),
        ),
        _MAX_TASKS,
    )


def coalesce_input_splits(rows: DataFrame) -> DataFrame:
    """Coalesce the input so that each task reads several splits, without a shuffle.

    Useful when every task emits a sizeable partial aggregate, such as a sketch. This leaves fewer
    to merge, while the input per task stays constant as the table grows.
    """
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    return rows.coalesce(
        estimate_num_partitions(
            rows.sparkSession, size_bytes, _SPLITS_PER_COALESCED_TASK
        )
    )
