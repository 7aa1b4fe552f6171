"""Tests for join, sequence, ranking, merge and data quality operators, using skewed keys and small block sizes."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskfuse.operators import columns, joins, quality, ranking, sequences
from riskfuse.operators.latest import earliest_per_key, latest_per_key
from riskfuse.operators.merge import merge_rows
from riskfuse.operators.quality import Expectation
from riskfuse.operators.sampling import stable_sample
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, settings

NO_BROADCAST_SETTINGS = {joins.BROADCAST_SETTING: "0"}
NO_AQE_SETTINGS = NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows are duplicates sharing one key, and some keys are null."""
    range_df = spark.range(400, numPartitions=8)
    return range_df.selectExpr(
        "if(id % 2 = 0, 1, nullif(id % 7, 0)) AS key", "id % 2 * id AS fact"
    )


@pytest.fixture
def side(spark):
    return spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (9, "d"), (None, "e")], "key int, label string"
    )


@pytest.fixture
def series(spark):
    """Return irregularly spaced series for two keys, with mostly null values."""
    rng = random.Random(1)
    rows = [
        (key, pos, rng.choice([None, None, pos]))
        for key in "ab"
        for pos in rng.sample(range(900), 120)
    ]
    return spark.createDataFrame(rows, "key string, at long, value long")


@pytest.mark.parametrize(
    "session",
    [{}, NO_BROADCAST_SETTINGS, NO_AQE_SETTINGS],
    ids=["broadcast", "adaptive", "salted"],
)
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_strategies_match_plain_join(spark, facts, side, session, how):
    with settings(spark, session):
        joined_df = joins.join_lookup(facts, side, ["key"], how)
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (not session)
        assert_rows_equal(joined_df, collect_rows(facts.join(side, "key", how)))


def test_lookup_size_estimate_uses_string_length_not_file_size(spark, facts):
    wide_lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 10_000).alias("label")
    )
    with settings(spark, {joins.BROADCAST_SETTING: "500000"}):
        assert "Broadcast" not in get_physical_plan(
            joins.join_lookup(facts, wide_lookup_df, ["key"])
        )


def test_salting_distributes_identical_rows_across_partitions(spark, facts, side):
    with settings(spark, NO_AQE_SETTINGS):
        hot_key_df = (
            joins.join_lookup(facts, side, ["key"])
            .withColumn("task", F.spark_partition_id())
            .filter("fact = 0")
        )
        assert hot_key_df.select("task").distinct().count() > 1


def test_salted_join_supports_map_columns(facts, side):
    tagged_df = facts.selectExpr("*", "map('a', fact) AS tags")
    assert_rows_equal(
        joins.salted_join(tagged_df, side, ["key"]).drop("tags"),
        collect_rows(facts.join(side, "key")),
    )


def test_aqe_splits_skewed_partition_in_shuffle_join(spark, side):
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1, id) AS key", "id"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, NO_BROADCAST_SETTINGS | skew_settings):
        joined_df = joins.join_lookup(facts_df, side, ["key"], "left").withColumn(
            "task", F.spark_partition_id()
        )
        assert (
            len(
                {
                    partition_id
                    for key, *_, partition_id in collect_rows(joined_df)
                    if key == 1
                }
            )
            >= 4
        )


@pytest.mark.parametrize("strategy", [None, *joins.JOIN_STRATEGIES])
def test_star_join_matches_chained_left_joins(spark, facts, side, strategy):
    risk_df = spark.createDataFrame(
        [(1, 0.5), (1, 0.5), (3, 0.7)], "key int, risk double"
    )
    expected_df = facts.join(side, "key", "left").join(risk_df, "key", "left")
    assert_rows_equal(
        joins.star_join(facts, [side, risk_df], ["key"], strategy),
        collect_rows(expected_df),
    )


def test_unknown_join_strategy_raises(facts, side):
    with pytest.raises(ValueError, match="unknown join strategy"):
        joins.star_join(facts, [side], ["key"], "nested")


def test_schema_helpers_preserve_existing_columns(side):
    assert columns.rename_if_present(
        side, {"label": "key", "absent": "other"}
    ).columns == ["key", "label"]
    filled_df = columns.ensure_columns(
        side.filter("key = 2"), {"key": F.lit(0), "year": F.lit(2025)}
    )
    assert collect_rows(filled_df) == [(2, "c", 2025)]
    with pytest.raises(ValueError, match=r"the feed lacks .*'year'"):
        columns.require_columns(side, ["key", "year"], "the feed")


def test_latest_per_key_preserves_nulls(spark):
    versions = [(1, 1, "old", 5), (1, 2, None, 6), (1, 2, None, 6)]
    df = spark.createDataFrame(versions, "key int, v int, a string, b int")
    assert collect_rows(earliest_per_key(df, ["key"], "v")) == [(1, 1, "old", 5)]
    assert collect_rows(latest_per_key(df, ["key"], "v")) == [(1, 2, None, 6)]


def test_merge_inserts_updates_keeps_and_deletes_rows(spark):
    stored_df = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 5), (4, 5), (5, 5)], "key int, v int"
    )
    changes = [
        (2, 6, False),
        (3, 4, False),
        (4, 6, True),
        (5, 5, True),
        (6, 1, False),
        (7, 1, True),
    ]
    incoming_df = spark.createDataFrame(changes, "key int, v int, gone boolean")
    conditions = {
        "update_when": F.expr("incoming.v > stored.v"),
        "delete_when": F.col("incoming.gone"),
    }
    expected = [(2, 6, "updated"), (3, 5, "kept"), (5, 5, "kept"), (6, 1, "inserted")]
    assert_rows_equal(
        merge_rows(stored_df, incoming_df, ["key"], **conditions),
        [(1, 5, "kept"), *expected],
    )
    assert_rows_equal(
        merge_rows(stored_df, incoming_df, ["key"], delete_absent=True, **conditions),
        expected,
    )


def test_forward_fill_crosses_block_boundaries(series):
    last_non_null = F.last("value", True).over(Window.partitionBy("key").orderBy("at"))
    filled_df = sequences.forward_fill(
        series, ["key"], F.expr("at DIV 10"), F.col("at"), "value", "filled"
    )
    assert_rows_equal(
        filled_df, collect_rows(series.withColumn("filled", last_non_null))
    )


def test_neighbours_match_lag_and_lead_across_blocks(series):
    expected_df = series.selectExpr(
        "*",
        *[
            f"if(abs({window_fn}(at) OVER (PARTITION BY key ORDER BY at) - at) <= 9, "
            f"{window_fn}(value) OVER (PARTITION BY key ORDER BY at), NULL)"
            for window_fn in ("lag", "lead")
        ],
    )
    assert_rows_equal(
        sequences.with_neighbours(series, ["key"], "at", "value", 9, block_reaches=2),
        collect_rows(expected_df),
    )


def test_overlapping_blocks_contain_each_adjacent_pair_once(series):
    def get_adjacent_pairs(df, *keys):
        return df.select(
            "key", "at", F.lead("at").over(Window.partitionBy(*keys).orderBy("at"))
        ).dropna()

    blocks_df = sequences.assign_overlapping_blocks(series, ["key"], "at", 8)
    assert_rows_equal(
        get_adjacent_pairs(blocks_df, "key", "block"),
        collect_rows(get_adjacent_pairs(series, "key")),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ranks_are_exact_with_skewed_scores(spark, keys):
    df = spark.range(600).selectExpr(
        "id", "id % 2 AS key", "if(id % 3 = 0, 4.5D, hash(id) % 50 / 4) AS score"
    )
    window = Window.partitionBy(*keys, F.lit(0))
    expected_df = df.select(
        "*", F.rank().over(window.orderBy(F.desc("score"))), F.count("*").over(window)
    )
    assert_rows_equal(
        ranking.with_rank(df, -F.col("score"), keys), collect_rows(expected_df)
    )


def test_top_per_group_applies_limit_before_shuffle(facts):
    top_df = ranking.top_per_group(facts, ["key"], [F.desc("fact")], 2)
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    assert_rows_equal(top_df.filter("key = 1"), [(1, 393, 1), (1, 379, 2)])


def test_stable_sample_is_independent_of_row_order(series):
    sample = collect_rows(stable_sample(series, 25))
    assert len(sample) == 25 and set(sample) <= set(collect_rows(series))
    assert_rows_equal(
        stable_sample(series.repartition(7).sortWithinPartitions("value"), 25), sample
    )


def test_range_expectations_are_inclusive_and_skip_nulls(spark):
    values = [1000.0, 999.0, 2e7, None, float("nan")]
    df = spark.createDataFrame([(value,) for value in values], "people double")
    expectations = [
        Expectation("between", "people", 1000, 2e7),
        Expectation("not_null", "people"),
        Expectation("exists", "year"),
    ]
    report_df = quality.validate(df, expectations)
    assert get_physical_plan(report_df).count("Scan") == 1
    assert collect_rows(report_df) == [
        ("between", "people", 5, 2, 50.0, False),
        ("not_null", "people", 5, 1, 20.0, False),
        ("exists", "year", 5, 0, 0.0, False),
    ]
    reasons = [
        reason
        for _, reason in collect_rows(quality.with_failure_reasons(df, expectations))
    ]
    assert reasons == ["", "people_range", "", "people_null", "people_range"]
    with pytest.raises(quality.QualityError, match=r"not_null\(people\): 1 unexpected"):
        quality.enforce(report_df)


def test_reconcile_classifies_row_count_mismatches(spark):
    source_df, loaded_df = (
        spark.createDataFrame(list(zip(keys)), "key string")
        for keys in ("aabbcd", "aabdde")
    )
    assert_rows_equal(
        quality.reconcile(source_df, loaded_df, ["key"]),
        [
            ("a", 2, 2, "ok"),
            ("b", 2, 1, "short"),
            ("c", 1, 0, "missing"),
            ("d", 1, 2, "excess"),
            ("e", 0, 1, "excess"),
        ],
    )
