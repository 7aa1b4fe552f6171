"""Joins between a large, skewed table and a lookup table whose size is only known at runtime.

The lookup is measured first. If it fits within ``spark.riskfuse.broadcastBytes``, it is broadcast and
the large table is not shuffled. Otherwise both sides are shuffled and hot keys are split across tasks,
by adaptive query execution (AQE) or, if AQE skew join handling is disabled, by salting.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from riskfuse.lake import materialize, materialize_with_metrics
from riskfuse.operators.columns import shuffle_safe_columns

BROADCAST_SETTING = "spark.riskfuse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# A key is hot if it has at least this fraction of the rows, so there are at most 500 hot keys.
HOT_KEY_FRACTION = 0.002

# Salts are hash-partitioned, so with only one per core, collisions would leave many cores idle.
_SALTS_PER_CORE = 4

JOIN_STRATEGIES = ("merge", "shuffle_hash", "salted")


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(setting).lower() == "true" for setting in settings)


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | int:
    match data_type:
        case StringType() | BinaryType():
            return F.zeroifnull(F.octet_length(value))
        case AtomicType():
            return 0
        case ArrayType(elementType=NumericType()):
            return 16 + 8 * F.zeroifnull(F.array_size(value))
        case ArrayType(elementType=StructType(fields=fields)) if all(
            isinstance(field.dataType, NumericType) for field in fields
        ):
            return 16 + (16 + 8 * len(fields)) * F.zeroifnull(F.array_size(value))
    raise TypeError(f"cannot measure a column of the type {data_type.simpleString()}")


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` as an in-memory hash table."""
    variable_bytes = (
        _variable_length_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.zeroifnull(F.sum(F.lit(sum(variable_bytes, 24 + 8 * len(df.columns)))))


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its estimated in-memory size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and estimate its size in the same pass."""
        df, metrics = materialize_with_metrics(df, size=estimate_total_bytes(df))
        return cls(df, metrics["size"])

    @property
    def fits_broadcast(self) -> bool:
        """Whether the lookup is within the session's broadcast threshold."""
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(threshold)


def _equi_join(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return facts.join(side, list(keys), how)
    key_aliases = {key: f"_side_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    condition = reduce(operator.and_, [*key_conditions, where])
    return facts.join(side.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join with the hot keys of ``facts`` salted across tasks. Only ``side`` rows with hot keys are replicated."""
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
    hot_key_hashes = (
        facts.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    cores = facts.sparkSession.sparkContext.defaultParallelism
    num_salts = F.when(
        key_hash.isin(hot_key_hashes), _SALTS_PER_CORE * cores
    ).otherwise(1)
    # Deterministic, so a retried task assigns the same salts; the partition id spreads out duplicate rows.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *shuffle_safe_columns(facts)), num_salts
    )
    replicated = side.withColumn(
        "_join_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = _equi_join(
        facts.withColumn("_join_salt", salt),
        replicated,
        [*keys, "_join_salt"],
        how,
        where,
    )
    return joined.drop("_join_salt")


def _shuffled_join(
    facts: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    join_fn = (
        _equi_join if _is_aqe_skew_join_enabled(facts.sparkSession) else salted_join
    )
    return join_fn(facts, side, keys, how, where)


def join_lookup(
    facts: DataFrame,
    lookup: Lookup | DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup (inner, left, semi or anti) on ``keys`` and the optional ``where`` condition."""
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.measure(lookup)
    if lookup.fits_broadcast:
        return _equi_join(facts, F.broadcast(lookup.rows), keys, how, where)
    # The hint stops the planner from auto-broadcasting the lookup based on its compressed size.
    return _shuffled_join(facts, lookup.rows.hint("merge"), keys, how, where)


def join_aggregate(
    facts: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed table to its own aggregate, which grows with the table and so is never broadcast.

    The aggregate is materialized first: Spark cannot split a skewed partition read by an aggregate in the same stage.
    """
    return _shuffled_join(
        facts, materialize(aggregated).hint("shuffle_hash"), keys, how, None
    )


def star_join(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    keys: Sequence[str],
    strategy: str | None = None,
) -> DataFrame:
    """Left-join ``facts`` to every dimension on the same keys. Duplicate dimension keys multiply rows.

    The dimensions are joined to each other first, so the fact table goes through a single join however
    many there are. ``strategy``, one of ``JOIN_STRATEGIES``, overrides the size-based choice.
    """
    if strategy not in (None, *JOIN_STRATEGIES):
        raise ValueError(
            f"unknown join strategy {strategy!r}; choose one of {JOIN_STRATEGIES}"
        )
    combined = reduce(
        lambda left, right: left.join(right, list(keys), "full"), dimensions
    )
    if strategy is None:
        return join_lookup(facts, combined, keys, "left")
    if strategy == "salted":
        return salted_join(facts, combined, keys, "left")
    return facts.join(combined.hint(strategy), list(keys), "left")
