"""Tests for exact deduplication, checked against grouping in plain Python."""

import random
from collections import Counter

import pytest

from riskfuse.llm import exact_dedup, queries, sql
from riskfuse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_spacing,
)
from tests.llm.corpora import make_df, make_edge_case_rows
from tests.support import assert_matches_sql, assert_rows_equal, settings

SMALL_TASK_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_exact_duplicate_groups_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, medium_data),
        medium_data,
        sql.EXACT_DUPLICATE_GROUPS,
    )


@pytest.mark.parametrize("keep", [min, max])
@pytest.mark.parametrize("hashes_clash", [False, True])
def test_groups_duplicates_across_batches_and_partitions(
    spark, monkeypatch, keep, hashes_clash
):
    if hashes_clash:
        monkeypatch.setattr(exact_dedup.F, "xxhash64", exact_dedup.F.length)
    rng = random.Random(1)
    texts = [
        "the same long opening, and then " + rng.choice(["hot", str(rng.randrange(90))])
        for _ in range(400)
    ]
    groups = {
        text: [i for i, other in enumerate(texts) if other == text] for text in texts
    }
    expected = [
        (i, keep(groups[text]), len(groups[text]), i == keep(groups[text]))
        for i, text in enumerate(texts)
    ]
    with settings(spark, SMALL_TASK_SETTINGS):
        result_df = find_exact_duplicates(
            make_df(spark, enumerate(texts)), keep_largest_id=keep is max
        )
        assert_rows_equal(result_df.drop("text_sha256"), expected)


def test_normalisation_determines_duplicates(spark):
    docs_df = make_df(spark, [(1, "A  b"), (2, " a\nB"), (3, "ab")])
    assert_rows_equal(
        drop_exact_duplicates(docs_df).select("doc_id"), [(1,), (2,), (3,)]
    )
    assert_rows_equal(
        drop_exact_duplicates(docs_df, fold_case_and_spacing).select("doc_id", "text"),
        [(1, "A  b"), (3, "ab")],
    )


def test_edge_case_rows_deduplicate_to_one_row_per_text(odd_docs):
    result_rows = find_exact_duplicates(odd_docs).collect()
    assert len(result_rows) == len(make_edge_case_rows())
    assert Counter(
        (row.keep_id, row.group_size) for row in result_rows if row.group_size > 1
    ) == {(1, 3): 3, (4, 4): 4}
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id"), [(1,), (3,), (4,), (5,), (None,), (6,), (-7,)]
    )
    assert_rows_equal(
        deduped_df.select("doc_id"), [(row.doc_id,) for row in result_rows if row.kept]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
