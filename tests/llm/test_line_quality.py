"""Tests for line labelling: the CRF against exhaustive enumeration, and the metrics against plain Python."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from riskfuse.llm import queries
from riskfuse.llm.documents import read_corpus_table
from riskfuse.llm.line_chain import LineChain
from riskfuse.llm.line_quality import (
    fit_line_chain,
    score_line_quality,
    label_lines_by_rule,
)
from tests.llm.corpora import make_df, make_edge_case_rows, generate_prose, split_words
from tests.support import assert_rows_equal, collect_rows


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


@pytest.mark.parametrize("seed", range(10))
def test_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 1, 1, 7, 10])
    crf = LineChain(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 3))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        paths = list(product((0, 1), repeat=end - start))
        emissions = features[start:end] @ crf.weights
        potentials = np.exp(
            [
                emissions @ path
                + sum(crf.transitions[transition] for transition in pairwise(path))
                for path in paths
            ]
        )
        best_labels += paths[potentials.argmax()]
        marginals += list(potentials @ paths / potentials.sum())
        for path, probability in zip(paths, potentials / potentials.sum()):
            for transition in pairwise(path):
                transition_counts[transition] += probability
    assert crf.decode(features, offsets).tolist() == best_labels
    for actual, expected in zip(
        crf.expectations(features, offsets), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_metrics_match_python_reference(spark, tmp_path):
    rng, fragments = random.Random(14), [
        "a",
        "b",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x1c",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(500)))) for i in range(300)
    ] + make_edge_case_rows()
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.line_quality_verdicts(spark, str(tmp_path))
    assert_rows_equal(
        result_df.drop("kept", "content_share"),
        [reference_metrics(*row) for row in rows],
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_keeps_good_documents_and_drops_bad_ones_without_labels(spark, medium_data):
    result_df = queries.line_quality_verdicts(spark, medium_data).filter(
        "NOT base_failed"
    )
    labelled_df = result_df.join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_line_labels_depend_on_neighbouring_lines(spark):
    rng = random.Random(15)

    def generate_labelled_page() -> tuple[str, list[bool]]:
        menu = ["HOME | NEWS | SHOP", generate_prose(rng, 2), "LOG IN | CART"]
        article = [
            generate_prose(rng, 40),
            generate_prose(rng, 2),
            generate_prose(rng, 40),
        ]
        return "\n\n".join(menu + article), [False] * 3 + [True] * 3

    crf = fit_line_chain(
        make_df(
            spark,
            [generate_labelled_page() for _ in range(60)],
            "text string, marks array<boolean>",
        )
    )
    text, labels = generate_labelled_page()
    result = score_line_quality(make_df(spark, [(1, text)]), crf).first()
    assert (result.content_lines, result.content) == (
        labels,
        "\n".join(text.split("\n\n")[3:]),
    )
    assert result.kept and result.content_share == 82 / 93
    assert (
        not score_line_quality(make_df(spark, [(1, text)]), crf, min_content_share=0.9)
        .first()
        .kept
    )
    with pytest.raises(ValueError, match="one mark"):
        fit_line_chain(
            make_df(spark, [(text, [True])], "text string, marks array<boolean>")
        )


def test_line_frequency_is_counted_over_all_distinct_texts(spark):
    rng = random.Random(23)
    boilerplate = generate_prose(rng, 9)
    quote = generate_prose(rng, 9)
    sampled_text = "\n".join(
        [generate_prose(rng, 40), quote, generate_prose(rng, 40), boilerplate]
    )
    too_long_to_sample = [
        f"{generate_prose(rng, 5000)}\n{line}"
        for line in (boilerplate, boilerplate, quote)
    ]
    labelled_df = label_lines_by_rule(
        make_df(spark, enumerate([sampled_text, *too_long_to_sample * 3]))
    )
    assert [tuple(row) for row in labelled_df.collect()] == [
        (sampled_text, [True, True, True, False])
    ]


def test_empty_training_set_labels_every_line_as_content(odd_docs, no_docs):
    crf = fit_line_chain(label_lines_by_rule(no_docs))
    assert (
        score_line_quality(odd_docs, crf)
        .filter("content_share != int(n_words > 0)")
        .isEmpty()
    )
    assert score_line_quality(no_docs, crf).isEmpty()
