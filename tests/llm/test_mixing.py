"""Tests for source mixing: word budgets, flow optimality against brute force, and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from riskfuse.llm import queries
from riskfuse.llm.mixing import (
    Census,
    allocate_word_budget,
    mix_sources,
    resample_documents,
    route_words,
)
from tests.llm.corpora import make_df, make_edge_case_rows, split_words
from tests.support import assert_rows_equal, collect_rows


def test_budget_above_source_capacity_is_redistributed_by_weight():
    targets = allocate_word_budget(
        {"a": 10, "b": 40, "c": 150, "d": 0, "e": 9},
        {"a": 5, "b": 2, "c": 1, "d": 5},
        300,
        2,
    )
    assert targets == {"a": 20, "b": 80, "c": 200, "d": 0, "e": 0}
    assert allocate_word_budget({"a": 100, "b": 100}, {"a": 3, "b": 1}, 200, 2) == {
        "a": 150,
        "b": 50,
    }


def test_job_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sizes = {"B": 100, "a": 100, "é": 100, None: 20}
    rows = [
        (f"w{i}\tx", source)
        for source, word_count in sizes.items()
        for i in range(word_count // 2)
    ] + [(None, "a")]
    docs = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, source string",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mix = queries.source_mix(spark, str(tmp_path))
    source_totals = (
        mix.join(docs, "doc_id").groupBy("source", "source_size", "target").sum("taken")
    )
    assert_rows_equal(
        source_totals,
        [
            ("B", 100, 200.0, 200),
            ("a", 100, 160.0, 160),
            ("é", 100, 80.0, 80),
            (None, 20, 40.0, 40),
        ],
    )
    assert (
        mix.count() == len(rows)
        and mix.filter("taken NOT BETWEEN 0 AND 2 * size").isEmpty()
    )


def test_shared_words_are_routed_to_minimize_repeats():
    flow = route_words(
        {("a", "b"): 160, ("a",): 160, ("b",): 16}, {"a": 160, "b": 176}, max_repeats=4
    )
    assert flow == {("a", "b"): {"b": 160}, ("a",): {"a": 160}, ("b",): {"b": 16}}


@pytest.mark.parametrize("seed", range(12))
def test_route_words_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    supply = {
        pattern: rng.choice([1, 2, 4])
        for pattern in (("a",), ("a", "b"), ("b", "c"), ("c",))
    }
    quotas = {source: rng.randrange(6) for source in "abc"}
    arcs = [(pattern, source) for pattern in supply for source in pattern]

    def score_flow(amounts) -> tuple[int, float]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * supply[p] for p in supply) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return sum(amounts), -sum(
            word_count * (word_count + 1) / supply[pattern]
            for pattern, word_count in outflow.items()
        )

    flow = route_words(supply, quotas, max_repeats=2)
    best_score = max(
        map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_overlapping_sources_meet_targets_from_their_own_documents(spark):
    rng = random.Random(5)
    patterns = [["web"], ["web", "code"], ["code", "web", "code"], ["books"], [], None]
    rows = [(i, "w " * rng.randrange(60), rng.choice(patterns)) for i in range(600)]
    docs = make_df(spark, rows, "doc_id long, text string, tags array<string>")
    targets = {"web": 3000, "code": 9000}
    mix = mix_sources(Census.of(docs, F.col("tags")), targets)
    assert dict(
        collect_rows(mix.select(F.inline("credits")).groupBy("source").sum("words"))
    ) == targets | {"books": 0}
    assert all(
        sum(credit.words for credit in row.credits) == row.taken <= 2 * row.size
        for row in mix.collect()
    )
    assert mix.filter("size > 0 AND taken % size != 0").count() <= 2

    repartitioned = Census.of(docs.repartition(7), F.col("tags"))
    mixes = (
        mix,
        mix_sources(repartitioned, targets),
        mix_sources(repartitioned, targets, seed=1),
    )
    baseline, same_seed, different_seed = (
        dict(collect_rows(df.select("doc_id", "taken"))) for df in mixes
    )
    assert baseline == same_seed != different_seed
    with pytest.raises(ValueError, match="combinations"):
        Census.of(docs, F.col("tags"), max_patterns=3)


def test_edge_case_rows_are_counted_per_occurrence(odd_docs):
    docs = odd_docs.withColumn("source", F.lit(None).cast("string"))
    census = Census.of(docs)
    mix = mix_sources(census, {None: 2 * census.source_sizes[None]})
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in make_edge_case_rows()]
    assert_rows_equal(
        mix.select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in sizes],
    )
    resampled = resample_documents(docs, census, mix)
    assert resampled.columns == docs.columns
    assert_rows_equal(
        resampled.select("doc_id"), 2 * [(doc_id,) for doc_id, size in sizes if size]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(Census.of(no_docs), {"absent": 10}).isEmpty()
