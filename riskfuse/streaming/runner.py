"""Shared streaming utilities: a query runner and an idempotent Parquet sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskfuse import filesystem
from riskfuse.sinks.files import overwrite_parquet
from riskfuse.sources.tables import create_empty_df


def run_available_now(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
) -> None:
    """Process all available micro-batches with ``on_batch``, checkpointing to ``checkpoint_path``.

    After a crash, Spark replays the last micro-batch with the same batch ID.
    """
    writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.start(
        outputMode=output_mode, checkpointLocation=checkpoint_path
    ).awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own Parquet partition, which is overwritten on replay."""
    return overwrite_parquet(df, f"{path}/batch={batch_id}")


def read_written_batches(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all micro-batches written to ``path``, or return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).drop("batch")
