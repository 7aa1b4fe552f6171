"""A versioned Parquet table with atomic, copy-on-write merges.

Each change writes the affected partitions to a new folder, then commits a small manifest that maps
each partition to its folder. Readers see the previous snapshot until the commit, so a job that fails
midway loses no data. Superseded folders are retained for in-flight readers. A run can delete the
ones it wrote itself and list the rest for cleanup with external storage tools.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfuse import filesystem
from riskfuse.lake import materialize_with_metrics
from riskfuse.operators.columns import union_all
from riskfuse.operators.joins import Lookup, join_lookup, estimate_total_bytes
from riskfuse.operators.merge import DELETED, KEPT, merge_rows
from riskfuse.sources.tables import create_empty_df

# Per table, maps each partition folder written by this run to the last version that referenced it.
_OWNED_FOLDERS: dict[str, dict[str, int]] = defaultdict(dict)


class VersionedTable:
    """A versioned Parquet table that supports one writer at a time.

    ``partition`` is a non-null integer expression derived from the key, with at most a few thousand
    distinct values. Without it, every merge rewrites the whole table. ``notes`` are small metadata
    values, such as the last batch applied, that are committed atomically with the data.
    """

    def __init__(self, spark: SparkSession, root: str, partition: Column | None = None):
        self._spark, self._root = spark, root
        self._partitioned = partition is not None
        self._part = F.lit(0) if partition is None else partition
        empty_manifest = {"version": 0, "folders": {}, "notes": {}}
        self._manifest = (
            filesystem.read_last_json(spark, f"{root}/_versions") or empty_manifest
        )

    @property
    def version(self) -> int:
        """The current version, incremented on every commit; 0 if the table does not exist yet."""
        return self._manifest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata committed with the current version."""
        return self._manifest["notes"]

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current folder paths of the given partitions, or of all partitions by default."""
        current_folders = self._manifest["folders"]
        selected = current_folders if partitions is None else partitions
        return [
            f"{self._root}/{current_folders[partition]}"
            for partition in selected
            if partition in current_folders
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. The DataFrame remains valid after later commits."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written at {self._root}")
        schema = StructType.fromJson(self._manifest["schema"])
        folders = self.folders(partitions)
        if not folders:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*folders)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with ``schema`` if the table does not exist."""
        return self.read() if self.version else create_empty_df(self._spark, schema)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(self._by_partition(df), {}, notes)

    def merge(
        self,
        incoming: DataFrame,
        keys: Sequence[str],
        update_when: Column | None = None,
        delete_when: Column | None = None,
        delete_absent: bool = False,
        compact: bool = False,
        notes: dict[str, Any] | None = None,
    ) -> DataFrame:
        """Apply :func:`merge_rows` and return the table, with this merge's outcome for each row in ``action``.

        Only partitions with changed rows are rewritten. If the changed keys are small enough to broadcast,
        unchanged rows in those partitions are copied to new files without a shuffle. This can add a file per
        partition on every merge; for frequently merged tables, set ``compact`` to shuffle those rows too.
        """
        next_version = F.lit(self.version + 1)
        partition_value = self._part.cast("string")

        def materialize_changes(df: DataFrame) -> tuple[DataFrame, Lookup, list[str]]:
            df, metrics = materialize_with_metrics(
                df,
                size=estimate_total_bytes(df.select(*keys)),
                parts=F.collect_set(partition_value),
            )
            return df, Lookup(df.select(*keys), metrics["size"]), metrics["parts"]

        def apply_merge(target: DataFrame, source: DataFrame) -> DataFrame:
            merge_options = {
                "update_when": update_when,
                "delete_when": delete_when,
                "delete_absent": True,
            }
            merged = merge_rows(
                target.drop("action", "merged_in"),
                source,
                keys,
                list_deleted=True,
                **merge_options,
            )
            return merged.withColumn("merged_in", next_version)

        if not self.version or delete_absent:
            changes = apply_merge(self.read_or_empty(incoming.schema), incoming)
            unchanged_dfs = []
            retained_folders = {}
        else:
            incoming, affected_keys, partitions = materialize_changes(incoming)
            changes = apply_merge(
                join_lookup(self.read(partitions), affected_keys, keys, "semi"),
                incoming,
            )
            if update_when is not None or delete_when is not None:
                changes, affected_keys, partitions = materialize_changes(
                    changes.filter(F.col("action") != KEPT)
                )
            unchanged_dfs = [
                join_lookup(self.read(partitions), affected_keys, keys, "anti")
            ]
            retained_folders = {
                name: path
                for name, path in self._manifest["folders"].items()
                if name not in partitions
            }

        output_rows = changes.filter(F.col("action") != DELETED)
        if compact:
            output_rows = union_all([output_rows, *unchanged_dfs])
            unchanged_dfs = []
        self._publish(
            union_all([self._by_partition(output_rows), *unchanged_dfs]),
            retained_folders,
            notes or {},
        )
        action = F.when(F.col("merged_in") == self.version, F.col("action")).otherwise(
            KEPT
        )
        return self.read().withColumn("action", action).drop("merged_in")

    def retire(self, keep_versions: int = 3) -> None:
        """Delete folders written by this run that none of the last ``keep_versions`` versions references."""
        owned_folders = _OWNED_FOLDERS[self._root]
        in_use = set(self._manifest["folders"].values())
        for folder in [
            name
            for name, last_version in owned_folders.items()
            if last_version <= self.version - keep_versions and name not in in_use
        ]:
            fs, path = filesystem.resolve_path(self._spark, f"{self._root}/{folder}")
            fs.delete(path, True)
            del owned_folders[folder]

    def superseded(self) -> list[str]:
        """List folders from earlier versions that the current one no longer references, across all runs."""
        names = filesystem.list_names(self._spark, self._root)
        older_versions = [
            name
            for name in names
            if (match := re.match(r"v(\d+)-", name)) and int(match[1]) < self.version
        ]
        folders = {
            f"{self._root}/{folder}"
            for name in older_versions
            for folder in self._partitions_in(name).values()
        }
        return sorted(folders - set(self.folders()))

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Repartition by the partition expression to avoid every task writing a file to every partition."""
        if not self._partitioned:
            return df
        # The rebalance hint is ignored without AQE, which Spark disables in stateful streaming micro-batches.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
            return df.repartition(self._part)
        return df.withColumn("part", self._part).hint("rebalance", "part").drop("part")

    def _partitions_in(self, folder: str) -> dict[str, str]:
        names = filesystem.list_names(self._spark, f"{self._root}/{folder}")
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in names
            if name.startswith("part=")
        }

    def _publish(
        self, df: DataFrame, retained_folders: dict[str, str], notes: dict[str, Any]
    ) -> None:
        version = self.version + 1
        folder = f"v{version}-{uuid4().hex}"
        df.withColumn("part", self._part).write.parquet(
            f"{self._root}/{folder}", partitionBy="part"
        )
        new_folders = self._partitions_in(folder)
        manifest = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "folders": retained_folders | new_folders,
            "notes": notes,
        }
        manifest_path = f"{self._root}/_versions/{version:012d}.json"
        filesystem.write_text_atomically(
            self._spark, manifest_path, json.dumps(manifest)
        )
        self._manifest, owned_folders = manifest, _OWNED_FOLDERS[self._root]
        owned_folders |= dict.fromkeys(
            [*new_folders.values(), *owned_folders.keys() & retained_folders.values()],
            version,
        )
