"""Tests for the pairwise quality classifier: held-out accuracy and quantile thresholding."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfuse.llm import queries
from riskfuse.llm.documents import assign_fold, read_corpus_table, join_labels
from riskfuse.llm.quality_ranking import Ranking, fit_ranker, preferences_from_labels
from tests.llm.corpora import make_df, make_edge_case_rows, generate_prose
from tests.support import assert_rows_equal, collect_rows


def generate_noisy_prose(rng: random.Random, noise_rate: float) -> str:
    """Generate prose in which each word is corrupted with probability `noise_rate`."""
    return " ".join(
        word + "#%" * (rng.random() < noise_rate)
        for word in generate_prose(rng, 300).split()
    )


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(10)
    noise_rates = [sorted((rng.random(), rng.random())) for _ in range(300)]
    pairs = [
        (generate_noisy_prose(rng, low), generate_noisy_prose(rng, high))
        for low, high in noise_rates
    ]
    return fit_ranker(
        make_df(spark, [*pairs, (None, None)], "better string, worse string")
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = read_corpus_table(spark, medium_data, "labels")
    predictions = queries.predicted_quality(spark, medium_data)
    positive_rates = (
        predictions.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .avg("predicted")
    )
    assert dict(collect_rows(positive_rates)) == {
        0: pytest.approx(0, abs=0.1),
        1: pytest.approx(1, abs=0.02),
    }
    read_corpus_table(spark, medium_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(assign_fold(3) == 1, 1 - labels.quality).otherwise(
        labels.quality
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        queries.predicted_quality(spark, str(tmp_path)), collect_rows(predictions)
    )


def test_ranking_is_learned_from_preferences_and_thresholded_by_quantile(
    spark, weights
):
    rng = random.Random(11)
    ranking = Ranking.of(
        make_df(spark, [(i, generate_noisy_prose(rng, i / 4)) for i in range(5)]),
        weights,
    )
    predictions = (
        ranking.classify(quantile=0.4)
        .orderBy(F.desc("score"))
        .select("doc_id", "predicted")
    )
    assert collect_rows(predictions) == [(0, 1), (1, 1), (2, 1), (3, 0), (4, 0)]
    assert [
        ranking.classify(quantile).filter("predicted = 1").count()
        for quantile in (0, 1)
    ] == [5, 0]
    assert (
        ranking.best_quantile(
            ranking.strengths.withColumn("label", F.col("doc_id") < 1)
        )
        == 0.8
    )


def test_pair_count_is_linear_in_sample_size(spark):
    rows = [
        (f"{'good' if i % 10 else 'bad'} {i}", bool(i % 10)) for i in range(500)
    ] + [("neither", None)]
    pairs = collect_rows(
        preferences_from_labels(
            make_df(spark, rows, "text string, label boolean"), 100, rivals=3
        )
    )
    assert len(set(pairs)) == 300 and len({worse for _, worse in pairs}) == 50
    assert all(
        better.startswith("good") and worse.startswith("bad") for better, worse in pairs
    )


def test_null_and_conflicting_labels_are_dropped(spark):
    labels = make_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (4, 0)],
        "doc_id long, quality int",
    )
    docs = make_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d"), (4, None)])
    assert_rows_equal(
        join_labels(docs, labels, "quality"), [("a", True), (None, False)]
    )


def test_edge_case_rows_get_valid_scores(odd_docs, weights):
    predictions = Ranking.of(odd_docs, weights).classify(0.5).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.strength for row in predictions if row.doc_id in (1, 2)} == {0.0}
    assert len({row.score for row in predictions if row.doc_id == 4}) == 1


def test_empty_training_set_keeps_all_documents(odd_docs, no_docs):
    weights = fit_ranker(
        preferences_from_labels(no_docs.withColumn("label", F.lit(True)))
    )
    ranking = Ranking.of(odd_docs, weights)
    quantile = ranking.best_quantile(
        ranking.strengths.withColumn("label", F.lit(True)).limit(0)
    )
    assert (
        not np.any(weights)
        and ranking.classify(quantile).filter("predicted = 0").isEmpty()
    )
    assert Ranking.of(no_docs, weights).classify(0.5).isEmpty()
