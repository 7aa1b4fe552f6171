"""SQL MERGE semantics (upsert and delete) for DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"


def merge_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_when: Column | None = None,
    delete_when: Column | None = None,
    delete_absent: bool = False,
    list_deleted: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` and add an ``action`` column. Both sides must be unique by ``keys``.

    An incoming row is applied if its key is new or ``update_when`` is true (always, by default). It then
    replaces the entire stored row, or deletes it if ``delete_when`` is true. Both conditions can reference
    ``stored.<column>`` and ``incoming.<column>``. ``delete_absent`` also deletes keys that are missing from
    ``incoming``. With ``list_deleted``, stored keys deleted by ``delete_when`` stay in the output as tombstones.
    """
    target, source = (
        df.withColumn(f"_{side}", F.lit(True)).alias(side)
        for side, df in (("stored", stored), ("incoming", incoming))
    )
    joined = target.join(source, list(keys), "right" if delete_absent else "full")
    is_new = F.isnull("_stored")
    should_update = F.lit(True) if update_when is None else update_when.eqNullSafe(True)
    should_apply = F.isnotnull("_incoming") & (is_new | should_update)
    should_delete = (
        F.lit(False)
        if delete_when is None
        else should_apply & delete_when.eqNullSafe(True)
    )
    joined = joined.filter(
        ~(should_delete & is_new) if list_deleted else ~should_delete
    )

    def merge_column(name: str) -> Column:
        return (
            F.when(should_apply, F.col(f"incoming.{name}"))
            .otherwise(F.col(f"stored.{name}"))
            .alias(name)
        )

    action = (
        F.when(is_new, INSERTED)
        .when(should_delete, DELETED)
        .when(should_apply, UPDATED)
        .otherwise(KEPT)
        .alias("action")
    )
    return joined.select(
        *[name if name in keys else merge_column(name) for name in stored.columns],
        action,
    )
