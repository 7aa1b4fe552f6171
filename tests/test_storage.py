"""Tests for optional inputs, output folders, exports, versioned tables and the catalog."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskfuse import filesystem
from riskfuse.lake import Lake, cleanup_scratch_tables, materialize, shared_folder
from riskfuse.plans.weather.reports import union_processed_batches
from riskfuse.sinks import files, versioned
from riskfuse.sinks.versioned import VersionedTable
from riskfuse.sinks.warehouse import Warehouse
from riskfuse.sources.tables import read_or_empty
from tests.builders import at
from tests.support import assert_rows_equal, collect_rows, settings


def test_scratch_tables_are_written_to_shared_folder(spark, tmp_path):
    (location,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in location


def test_scratch_cleanup_preserves_outputs(spark):
    scratch_df = materialize(spark.range(3, numPartitions=1))
    result = files.overwrite_parquet(scratch_df, Lake.at(spark).curated("numbers"))
    cleanup_scratch_tables(spark)
    assert (
        not filesystem.exists(spark, *scratch_df.inputFiles()) and result.count() == 3
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_missing_input_reads_as_empty_but_corrupt_input_raises(spark, tmp_path, caplog):
    empty_df = read_or_empty(spark, str(tmp_path / "absent"), "code string, year int")
    assert (empty_df.dtypes, empty_df.count()) == (
        [("code", "string"), ("year", "int")],
        0,
    )
    assert "read as empty" in caplog.text
    (tmp_path / "broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="FOOTER"):
        read_or_empty(spark, str(tmp_path), "code string")


def test_unions_batches_with_schema_drift(spark, tmp_path):
    batches = [
        "86400L dt, 1L id",
        "TIMESTAMP '1970-01-02 00:00:00Z' dt, struct(2D mm_1h) rain",
        "'1970-01-02 00:00:00' dt",
    ]
    folders = [str(tmp_path / str(i)) for i in range(3)]
    for batch, folder in zip(batches, folders):
        spark.sql(f"SELECT {batch}").write.parquet(folder)
    day = at("1970-01-02")
    assert_rows_equal(
        union_processed_batches(spark, folders).select(
            "batch", "dt", "year", "id", "rain_mm"
        ),
        [
            (1, day, 1970, 1, None),
            (2, day, 1970, None, 2.0),
            (3, day, 1970, None, None),
        ],
    )


def test_partitions_preserve_leading_zeros_and_can_be_overwritten_individually(
    spark, lake
):
    df = spark.createDataFrame([("007", 1), ("008", 2)], "code string, value int")
    assert_rows_equal(
        files.overwrite_parquet(df, lake.root, ["code"]), collect_rows(df)
    )
    files.overwrite_partitions(
        spark.sql("SELECT '008' code, 3 value"), lake.root, ["code"]
    )
    assert_rows_equal(spark.read.parquet(lake.root).select("value"), [(1,), (3,)])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert_rows_equal(
            files.overwrite_parquet(df.filter("value = 2"), lake.root, ["code"]),
            [("008", 2)],
        )


@pytest.mark.parametrize("write", [files.overwrite_parquet, files.export_csv])
def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path, write):
    for i in range(2000):
        (tmp_path / ("thesis.txt" if i == 1000 else f"part-{i}.parquet")).write_text(
            "the only copy"
        )
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_compaction_preserves_all_rows_and_columns(spark, tmp_path):
    source = tmp_path / "nodes"
    target = tmp_path / "nodes_compact"
    spark.range(40, numPartitions=20).write.parquet(str(source))
    spark.sql("SELECT 1L id, 'x' extra").write.parquet(str(source), "append")
    files_before = sorted(source.iterdir())
    for _ in range(2):
        assert_rows_equal(
            files.compact(spark, str(source), str(target), 3),
            [(1, "x"), *((n, None) for n in range(40))],
        )
    assert (
        len(list(target.glob("*.parquet"))) <= 3
        and sorted(source.iterdir()) == files_before
    )
    for overlapping_path in (f"{source}/cleaned", f"file:{source}/", str(tmp_path)):
        with pytest.raises(ValueError, match="one lies inside the other"):
            files.compact(spark, str(source), overlapping_path)


def test_exports_preserve_special_characters_nulls_and_precision(spark, tmp_path):
    values = [(' "Île", \\ \n', 0.1 + 0.2), ("007", None), (None, 1e-300), ("", 1.0)]
    df = spark.createDataFrame(values, "name string, value double")
    assert_rows_equal(files.export_csv(df, str(tmp_path / "csv")), collect_rows(df))
    geometry_col = F.struct(
        F.lit("Point").alias("type"), F.lit([1.0, 2.0]).alias("coordinates")
    )
    files.export_geojson(df, str(tmp_path / "map"), geometry_col, df.columns)
    lines = [
        line
        for part in (tmp_path / "map").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    geometry = {"type": "Point", "coordinates": [1, 2]}
    feature = {
        "type": "Feature",
        "geometry": geometry,
        "properties": {"name": "007", "value": None},
    }
    assert feature in map(json.loads, lines)


@pytest.fixture
def table(spark, lake):
    """Create a versioned table with IDs 0 to 29, ten per partition, and return a function that opens it."""

    def open_table():
        return VersionedTable(spark, lake.root, F.expr("id DIV 10"))

    open_table().replace(spark.range(30).withColumn("value", F.lit("old")))
    return open_table


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_folders = table().folders(["0"])
    changes_df = spark.range(10, 21).withColumn(
        "value", F.expr("if(id < 20, NULL, 'new')")
    )
    merged_df = table().merge(
        changes_df, ["id"], delete_when=F.isnull("incoming.value")
    )
    assert_rows_equal(
        merged_df.groupBy("value", "action").count(),
        [("old", "kept", 19), ("new", "updated", 1)],
    )
    assert table().folders(["0", "1"]) == unaffected_folders


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_merge_writes_one_file_per_partition_regardless_of_task_count(
    spark, lake, adaptive
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    merged_df = VersionedTable(session, lake.root, F.col("id") % 3).merge(
        session.range(30, numPartitions=4), ["id"]
    )
    assert (merged_df.count(), len(merged_df.inputFiles())) == (30, 3)


def test_merge_skips_rewrite_for_unchanged_rows(spark, table):
    folders_before = table().folders()
    incoming_df = spark.range(40).withColumn(
        "value", F.expr("CASE WHEN id = 5 THEN 'new' WHEN id < 30 THEN 'old' END")
    )
    conditions = {
        "update_when": F.expr("incoming.value != stored.value"),
        "delete_when": F.isnull("incoming.value"),
    }
    assert (
        table()
        .merge(incoming_df, ["id"], **conditions)
        .filter("action != 'kept'")
        .count()
        == 1
    )
    folders_after = table().folders()
    assert len(set(folders_after) - set(folders_before)) == 1
    assert (
        table()
        .merge(incoming_df, ["id"], **conditions)
        .filter("action = 'kept'")
        .count()
        == 30
    )
    assert table().folders() == folders_after


def test_retire_deletes_only_superseded_folders_written_by_current_run(
    spark, table, lake, monkeypatch
):
    (previous_run_folder,) = table().folders(["0"])
    monkeypatch.delitem(versioned._OWNED_FOLDERS, lake.root)
    for value in "abcd":
        table().merge(spark.range(1).withColumn("value", F.lit(value)), ["id"])
    assert len(table().superseded()) == 4
    table().retire(keep_versions=2)
    assert (
        len(table().superseded()) == 2 and previous_run_folder in table().superseded()
    )
    assert_rows_equal(table().read().groupBy("value").count(), [("old", 29), ("d", 1)])


def test_merge_deletes_absent_keys_across_all_partitions(spark, table):
    merged_df = table().merge(
        spark.sql("SELECT 3L id, 'new' value"), ["id"], delete_absent=True
    )
    assert_rows_equal(merged_df, [(3, "new", "updated")])


def test_failed_merge_leaves_table_unchanged(table):
    failing_condition = F.expr(
        "if(incoming.id = 25, raise_error('lost an executor'), true)"
    )
    with pytest.raises(Exception, match="lost an executor"):
        table().merge(
            table().read().withColumn("value", F.lit("new")),
            ["id"],
            update_when=failing_condition,
        )
    assert_rows_equal(table().read().groupBy("value").count(), [("old", 30)])


def test_conflicting_concurrent_write_is_rejected(table):
    first_writer, second_writer = table(), table()
    first_writer.replace(first_writer.read().limit(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(second_writer.read())
    assert table().read().count() == 1


def test_warehouse_loads_replace_or_append(spark, lake):
    warehouse = Warehouse(spark, lake)
    loads = [warehouse.replace, warehouse.replace, warehouse.append]
    assert [load("staging.numbers", spark.range(3)).count() for load in loads] == [
        3,
        3,
        6,
    ]


def test_warehouse_replace_rejects_managed_table(spark, lake):
    spark.range(3).write.saveAsTable("default.owned", mode="overwrite")
    with pytest.raises(ValueError, match="would lose data"):
        Warehouse(spark, lake).replace("default.owned", spark.range(1))
    assert spark.table("default.owned").count() == 3
