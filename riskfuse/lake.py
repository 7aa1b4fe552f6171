"""Storage locations for job output: data lake zones and scratch tables on shared storage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from riskfuse import filesystem

_RUN_ID = uuid4().hex


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='riskfuse-')}"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = _local_temp_folder()
    return path.rstrip("/")


def _run_folder(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark)}/riskfuse-{_RUN_ID}/{purpose}"


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this run's directory on shared storage."""
    return f"{_run_folder(spark, purpose)}/{uuid4().hex}"


def cleanup_scratch_tables(spark: SparkSession) -> None:
    """Delete this run's scratch tables. DataFrames backed by them can no longer be read."""
    fs, scratch_path = filesystem.resolve_path(spark, _run_folder(spark, "scratch"))
    fs.delete(scratch_path, True)


@dataclass(frozen=True)
class Lake:
    """A data lake root divided into zones, each with one directory per dataset."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at ``root``, defaulting to a new, empty lake on shared storage."""
        return cls(root.rstrip("/") if root else new_scratch_folder(spark, "lake"))

    def raw(self, name: str) -> str:
        """Return the path for unmodified landing files."""
        return f"{self.root}/raw/{name}"

    def processed(self, name: str) -> str:
        """Return the path for parsed and typed inputs."""
        return f"{self.root}/processed/{name}"

    def curated(self, name: str) -> str:
        """Return the path for query-ready indices."""
        return f"{self.root}/curated/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path for rejected files and rows."""
        return f"{self.root}/quarantine/{name}"

    def export(self, name: str) -> str:
        """Return the path for CSV and GeoJSON exports."""
        return f"{self.root}/exports/{name}"

    def warehouse(self, name: str) -> str:
        """Return the path for a warehouse schema or ``schema.table``."""
        return f"{self.root}/warehouse/{name.replace('.', '/')}"

    def model(self, name: str) -> str:
        """Return the path for a trained model."""
        return f"{self.root}/models/{name}"

    def progress(self, name: str) -> str:
        """Return the path for a stream's checkpoint state."""
        return f"{self.root}/progress/{name}"

    def notices(self, name: str) -> str:
        """Return the path for a job's run status notifications."""
        return f"{self.root}/notices/{name}"


def attach_observation(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across writes and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage.

    The table survives executor loss, gives the optimizer accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "scratch")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics collected in the same pass."""
    observed_df, observation = attach_observation(rows, **metrics)
    return materialize(observed_df), observation.get
