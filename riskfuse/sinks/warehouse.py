"""Catalog tables, named ``schema.table``, backed by Parquet folders in the lake.

The tables are external: the catalog references their files but does not manage them. A load writes
a new version of the files before updating the table location, so a failed load loses no data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskfuse.lake import Lake
from riskfuse.sinks.files import append_parquet
from riskfuse.sinks.versioned import VersionedTable


def quoted_name(name: str) -> str:
    """Quote each part of a dotted name for use as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A wrapper around the session catalog whose schemas are stored in a lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self._spark, self._lake = spark, lake

    def register(
        self,
        table: str,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register ``table`` as an external table at ``folder``, including all existing partitions."""
        spark = self._spark
        namespace = table.rpartition(".")[0]
        namespace_location = _quote_sql_string(self._lake.warehouse(namespace))
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted_name(namespace)} LOCATION {namespace_location}"
        )
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table; replacing it would lose data"
                )
            if not partition_by and self._is_plain_table_of(table, schema):
                spark.sql(
                    f"ALTER TABLE {quoted_name(table)} SET LOCATION {_quote_sql_string(folder)}"
                )
                return self.refresh(table)
            spark.sql(f"DROP TABLE {quoted_name(table)}")
        partition_cols = ", ".join(map(quoted_name, partition_by))
        partition_clause = f"PARTITIONED BY ({partition_cols})" if partition_by else ""
        spark.sql(
            f"CREATE TABLE {quoted_name(table)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(folder)}"
        )
        return self.refresh(table, partitioned=bool(partition_by))

    def refresh(self, table: str, partitioned: bool = False) -> DataFrame:
        """Refresh table metadata to pick up files and partitions written directly to storage."""
        if partitioned:
            self._spark.catalog.recoverPartitions(table)
        self._spark.catalog.refreshTable(table)
        return self._spark.table(table)

    def files(self, table: str) -> VersionedTable:
        """Return the ``VersionedTable`` that stores the table's data files."""
        return VersionedTable(self._spark, self._lake.warehouse(table))

    def open(self, table: str) -> DataFrame:
        """Register the table at its latest committed version, which another session may have written."""
        versioned_table = self.files(table)
        (folder,) = versioned_table.folders() or [
            f"{self._lake.warehouse(table)}/empty"
        ]
        return self.register(table, folder, versioned_table.read().schema)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, so repeated loads are idempotent."""
        self.files(table).replace(df)
        return self.open(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table."""
        if not (folders := self.files(table).folders()):
            return self.replace(table, df)
        append_parquet(df, *folders)
        return self.open(table)

    def _is_plain_table_of(self, table: str, schema: StructType) -> bool:
        # DESCRIBE TABLE returns extra rows for a partitioned table, so it never matches.
        catalog_columns = [
            row[:2]
            for row in self._spark.sql(f"DESCRIBE TABLE {quoted_name(table)}").collect()
        ]
        return catalog_columns == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
