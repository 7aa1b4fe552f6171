"""Tests for language identification: phrase parsing against substring search, and held-out accuracy."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskfuse.llm import queries
from riskfuse.llm.documents import assign_fold, read_corpus_table
from riskfuse.llm.language import (
    LanguageModel,
    PhraseCounter,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from riskfuse.llm.sampling import sample_per_group
from tests.llm.corpora import make_df, generate_prose
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

SYLLABLES = {
    "aa": "ta ke ri mo nu sa le",
    "bb": "zor blü gna ost ich",
    "cc": "да ко ли ну ре",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (generate_prose(rng, 200, SYLLABLES[lang]), lang)
        for lang in ["aa"] * 200 + ["bb"] * 20 + ["cc"]
    ]
    rows += [(None, "dd"), ("12", "dd"), ("unlabelled", None)]
    return fit_languages(make_df(spark, rows, "text string, lang string"))


@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=60))
def test_phrase_counter_uses_greedy_longest_match(exemplar, text):
    expected_count, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in exemplar
        )
        expected_count, remaining = (
            expected_count + 1,
            remaining[max(match_length, 1) :],
        )
    counter = PhraseCounter(np.frombuffer(exemplar.encode(), np.uint8))
    assert counter.phrases(
        np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    ).tolist() == [expected_count]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = read_corpus_table(spark, medium_data, "documents")
    predictions_df = queries.predicted_languages(spark, medium_data)
    held_out_df = predictions_df.filter("held_out").join(docs_df, "doc_id")
    count, accuracy = held_out_df.agg(
        F.count("*"), F.avg(F.expr("int(lang = lang_pred)"))
    ).first()
    assert 200 < count < 300 and accuracy > 0.98
    relabelled_df = docs_df.withColumn(
        "lang", F.when(assign_fold(4) == 2, "xx").otherwise(docs_df.lang)
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.predicted_languages(spark, str(tmp_path)), collect_rows(predictions_df)
    )


def test_identifies_rare_language_and_scores_full_text(spark, model):
    rng = random.Random(8)
    texts = [generate_prose(rng, 12, syllables) for syllables in SYLLABLES.values()]
    texts.append(generate_prose(rng, 3000) + generate_prose(rng, 9000, SYLLABLES["bb"]))
    predictions_df = identify_languages(make_df(spark, enumerate(texts)), model)
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred").filter("score > 0.9"),
        enumerate(["aa", "bb", "cc", "bb"]),
    )
    assert list(model.exemplars) == list(
        SYLLABLES
    ) and "Exchange" not in get_physical_plan(predictions_df)


def test_unwanted_and_unknown_languages_are_rejected(spark, model):
    rng = random.Random(9)
    texts = [
        generate_prose(rng, 30),
        generate_prose(rng, 30, SYLLABLES["bb"]),
        "文字" * 30,
        "1 + 2",
        None,
    ]
    docs_df = make_df(spark, enumerate(texts))
    assert_rows_equal(filter_by_language(docs_df, model).select("doc_id"), [(0,), (1,)])
    assert_rows_equal(
        filter_by_language(docs_df, model, ["bb"]),
        collect_rows(docs_df.filter("doc_id = 1")),
    )
    assert_rows_equal(
        filter_by_language(docs_df, LanguageModel({})).select("doc_id"),
        [(0,), (1,), (2,)],
    )


@pytest.mark.parametrize("unlearned", ["en", "fr"])
def test_unseen_language_in_same_script_is_rejected(spark, medium_data, unlearned):
    docs_df = read_corpus_table(spark, medium_data, "documents").filter(
        "length(text) > 200"
    )
    filtered_df = filter_by_language(
        docs_df, fit_languages(docs_df.filter(docs_df.lang != unlearned))
    )
    counts_before, counts_after = (
        dict(collect_rows(df.groupBy("lang").count())) for df in (docs_df, filtered_df)
    )
    assert counts_after.get(unlearned, 0) < 0.03 * counts_before.pop(unlearned)
    assert all(
        counts_after[lang] > 0.98 * count for lang, count in counts_before.items()
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel({"later": "the same words", "earlier": "the same words"})
    prediction = identify_languages(
        make_df(spark, [(1, "the same words")]), tied_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("earlier", pytest.approx(0.5))


def test_handles_edge_case_rows(odd_docs, model):
    predictions_df = identify_languages(odd_docs, model).filter("NOT doc_id <=> -7")
    undetermined = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3, None)]
    identified = [(doc_id, "aa", 1.0) for doc_id in (4, 4, 5, 5, None, None, 6)]
    assert_rows_equal(predictions_df.drop("bits_per_byte"), undetermined + identified)


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs, model):
    assert_rows_equal(
        identify_languages(odd_docs, fit_languages(no_docs))
        .select("lang_pred")
        .distinct(),
        [("und",)],
    )
    assert identify_languages(no_docs, model).isEmpty()


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id < 3, 'rare', 'hot') AS kind", "if(id < 500, id, -1) AS value"
    )
    sample, repartitioned_sample = (
        collect_rows(sample_per_group(df, "kind", "value", 20))
        for df in (skewed_df, skewed_df.repartition(7))
    )
    assert_rows_equal(sample, repartitioned_sample)
    assert (
        sorted(rank for *_, rank in sample) == sorted([1, 2, 3, *range(1, 21)])
        and len({row[1] for row in sample}) == 23
    )
