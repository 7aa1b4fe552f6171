"""Tests for toxicity scoring: maximal segments against brute force, and held-out accuracy. The insults are made up."""

import math
import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskfuse.llm import queries
from riskfuse.llm.documents import assign_fold, read_corpus_table
from riskfuse.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm.corpora import make_df, make_edge_case_rows, generate_prose
from tests.support import assert_rows_equal, collect_rows


def brute_force_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [
        (sum(scores[low:high]), low - high, low, high)
        for high in range(end + 1)
        for low in range(start, high)
    ]
    score, _, low, high = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *brute_force_segments(scores, start, low),
        (low, high - 1, score),
        *brute_force_segments(scores, high, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    clean = [(generate_prose(rng, 100), False) for _ in range(300)]
    toxic = [
        (
            f"{generate_prose(rng, 50)} Grawlix{i}, you blorf! {generate_prose(rng, 50)}",
            True,
        )
        for i in range(40)
    ]
    return fit_toxicity(
        make_df(
            spark,
            [*clean, *toxic, (None, True), ("blorf", None)],
            "text string, label boolean",
        )
    )


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last], score)
        for first, last, score in segments
    ] == brute_force_segments(scores, 0, len(scores))


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = read_corpus_table(spark, medium_data, "labels")
    predictions = queries.predicted_toxicity(spark, medium_data)
    positive_rates = dict(
        collect_rows(
            predictions.filter("held_out")
            .join(labels, "doc_id")
            .groupBy("toxic")
            .avg("predicted")
        )
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6
    read_corpus_table(spark, medium_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(assign_fold(5) == 0, 1 - labels.toxic).otherwise(
        labels.toxic
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        queries.predicted_toxicity(spark, str(tmp_path)), collect_rows(predictions)
    )


def test_model_learns_stems_and_scores_are_log_odds(model):
    assert {
        "grawlix",
        "blorf.",
    } <= model.log_odds.keys() and "graw" not in model.log_odds
    assert model.other_words == pytest.approx(math.log(1 - model.rate), abs=0.002)


def test_benign_words_in_duplicated_toxic_text_are_not_learned(spark):
    rng = random.Random(20)
    rows = [
        (f"{generate_prose(rng, 30)} {'blorf' * (i < 200)}", i < 200)
        for i in range(1500)
    ]
    duplicates = [("blorf said the zookeeper", True)] * 20
    assert list(
        fit_toxicity(
            make_df(spark, rows + duplicates, "text string, label boolean")
        ).log_odds
    ) == ["blorf."]


def test_training_examples_are_deduplicated(spark):
    rng = random.Random(24)
    rows = [
        (f"{generate_prose(rng, 30)} {'blorf' * (i < 20)}", i < 20) for i in range(200)
    ] + [("zookeeper", True)]
    unique_df, duplicated_df = (
        make_df(spark, rows + rows[-1:] * num_copies, "text string, label boolean")
        for num_copies in (0, 30)
    )
    assert fit_toxicity(duplicated_df) == fit_toxicity(unique_df)


def test_rare_toxic_word_is_learned_despite_many_stronger_tokens(spark):
    rng = random.Random(25)
    long_toxic_text = " ".join(
        "".join(rng.choices("cdfghjpqvwxyz", k=9)) for _ in range(15_000)
    )
    rows = [(f"{long_toxic_text} {i}", True) for i in range(8)] + [
        (f"blorf blorf blorf {i}", True) for i in range(4)
    ]
    rows += [(generate_prose(rng, 2000), False) for _ in range(300)]
    model = fit_toxicity(make_df(spark, rows, "text string, label boolean"))
    assert (
        "blorf." in model.log_odds
        and score_toxicity(make_df(spark, [(1, "blorf")]), model).first().score > 0
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(13)
    insult = "GRAWLIXES, blorf, grawlixed"
    texts = [
        " ".join(
            [generate_prose(rng, 20_000), insult, generate_prose(rng, 9000), insult]
        ),
        generate_prose(rng, 30_000),
    ]
    toxic, clean = (
        score_toxicity(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (toxic.predicted, clean.predicted, clean.passages) == (1, 0, [])
    assert len(toxic.passages) == 2
    for passage, start in zip(toxic.passages, (20_000, 29_003)):
        assert (
            start - 200 < passage.start <= start
            and start + 3 <= passage.end < start + 200
        )
        assert passage.e_value < 0.01


def test_edge_case_rows_are_not_flagged(odd_docs, model):
    predictions = score_toxicity(odd_docs, model)
    assert_rows_equal(
        predictions.select("doc_id", "predicted"),
        [(doc_id, 0) for doc_id, _ in make_edge_case_rows()],
    )
    assert_rows_equal(
        predictions.filter("doc_id IN (1, 2, 3)").select("score").distinct(), [(0.0,)]
    )


def test_empty_or_single_class_training_set_yields_zero_scores(
    odd_docs, no_docs, model
):
    for examples in (no_docs, odd_docs):
        degenerate_model = fit_toxicity(examples.withColumn("label", F.lit(True)))
        assert score_toxicity(odd_docs, degenerate_model).filter("score != 0").isEmpty()
    assert score_toxicity(no_docs, model).isEmpty()
