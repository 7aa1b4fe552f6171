"""Small, deterministic samples for development runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.operators.partitioning import coalesce_input_splits


def stable_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by content hash, independent of row order and file layout.

    Each task emits only its ``sample_size`` smallest hashes, which avoids a full sort.
    """
    hashed = coalesce_input_splits(df).withColumn("_hash", F.xxhash64(*df.columns))
    return hashed.orderBy("_hash", *df.columns).limit(sample_size).drop("_hash")
