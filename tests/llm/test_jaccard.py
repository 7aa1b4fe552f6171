"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from riskfuse.llm import queries, sql
from riskfuse.llm.jaccard.join import drop_near_duplicates, find_near_duplicates
from riskfuse.llm.jaccard.signatures import PrefixScheme
from riskfuse.llm.jaccard.verification import JaccardVerifier
from tests.llm.corpora import make_df, generate_prose, split_words
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_clusters(texts: list[str], width: int, threshold: str) -> list[tuple]:
    words = [split_words(text.encode().lower().decode()) for text in texts]
    shingles = [
        {
            tuple(w[i : i + width])
            for i in range(max(len(w) - width + 1, min(len(w), 1)))
        }
        for w in words
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= Fraction(
            threshold
        ) * len(shingles[left] | shingles[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def test_near_duplicate_groups_matches_sql(spark, medium_data):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_data),
        medium_data,
        sql.NEAR_DUPLICATE_GROUPS,
    )


@pytest.mark.parametrize(
    "width, threshold, block_sets",
    [(4, "0.85", 4), (2, "0.5", 16), (5, "0.8", 256), (1, "1", 3)],
)
def test_components_match_brute_force(spark, width, threshold, block_sets):
    rng = random.Random(width)
    texts = ["a", "A", "a b", "a\tB", "é", "É", "a a a a a a", "a a a a a a a"]
    prefix = generate_prose(rng, 40)
    for num_words in (6, 20, 45, 110, 220):
        variants = [
            (
                f"{prefix} {generate_prose(rng, num_words)}"
                if num_words % 2
                else generate_prose(rng, num_words)
            )
        ]
        for _ in range(60):
            variants.append(
                apply_random_edits(
                    rng, rng.choice([variants[0], variants[-1]]), rng.randrange(4)
                )
            )
        texts += variants
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_df(spark, enumerate(texts)), width, float(threshold), (3, 20), block_sets
    )
    assert_rows_equal(
        result_df.drop("text_sha256"), brute_force_clusters(texts, width, threshold)
    )


@pytest.mark.parametrize("threshold, block_sets", [("0.5", 2), ("0.8", 256)])
def test_link_counts_match_brute_force(spark, threshold, block_sets):
    rng, texts = random.Random(26), []
    for num_words in (12, 40, 90):
        variants = [generate_prose(rng, num_words)]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    rng, rng.choice([variants[0], variants[-1]]), rng.randrange(4)
                )
            )
        texts += [*variants, variants[0].upper(), generate_prose(rng, num_words)]
    shingles = [set(pairwise(text.lower().split())) for text in texts]
    expected = [
        sum(
            len(left & right) >= Fraction(threshold) * len(left | right)
            for right in shingles
        )
        - 1
        for left in shingles
    ]
    docs_df = make_df(spark, enumerate([*texts, "", "", None]))
    result_df = find_near_duplicates(
        docs_df, 2, float(threshold), (3, 20), block_sets, count_links=True
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_links"), enumerate([*expected, 0, 0, 0])
    )


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    docs_df = make_df(
        spark,
        [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))],
    )
    result_df = find_near_duplicates(docs_df, 4, 0.85).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(result_df, [(1, 20, 1), (2, 17, 1), (3, 16, 3)])


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
def test_similar_sets_always_share_a_signature(threshold):
    rng = np.random.default_rng(2)
    scheme = PrefixScheme(Fraction(threshold), (4, 8))
    num_matches = 0
    for _ in range(1500):
        union = rng.integers(-(2**63), 2**63 - 1, rng.choice([3, 12, 40, 70, 300]))
        frequencies = np.sort(rng.integers(2, rng.choice([4, 9, 60]), len(union)))
        # Worst case: the sets differ in their rarest shingles, and in nearly as many as the threshold allows.
        num_differing = int(len(union) * (1 - scheme.threshold))
        membership = np.append(
            rng.choice([0, 1], num_differing, p=rng.dirichlet([1, 1])),
            [2] * (len(union) - num_differing),
        )
        smaller, larger = sorted((membership != 0, membership != 1), key=np.sum)
        signatures, num_indexed = scheme.signatures(
            int(smaller.sum()), union[smaller], frequencies[smaller]
        )
        probes, _ = scheme.signatures(
            int(larger.sum()), union[larger], frequencies[larger]
        )
        num_matches += bool(np.intersect1d(signatures[:num_indexed], probes).size)
    assert num_matches == 1500


def test_single_frequent_shingle_does_not_produce_shared_signature():
    rng = np.random.default_rng(3)
    scheme = PrefixScheme(Fraction("0.8"), (4, 1000))
    left, right = (np.append(-(2**63), rng.integers(0, 2**62, 99)) for _ in range(2))
    for frequency, expect_shared in ((2, True), (500, False)):
        signatures = [
            scheme.signatures(100, shingles, np.full(100, frequency))[0]
            for shingles in (left, right)
        ]
        assert bool(np.intersect1d(*signatures).size) is expect_shared


def test_verification_work_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(4)
    row_counts = []
    original_verify = JaccardVerifier._verify

    def verify_spy(self, tiles, known):
        row_counts.append(tiles.count())
        return original_verify(self, tiles, known)

    monkeypatch.setattr(JaccardVerifier, "_verify", verify_spy)
    base_text = generate_prose(rng, 150)
    texts = [base_text, *(apply_random_edits(rng, base_text, 2) for _ in range(2000))]
    result_df = find_near_duplicates(
        make_df(spark, enumerate(texts)), 4, 0.85, block_sets=32
    )
    assert_rows_equal(
        result_df.select("component_id", "group_size").distinct(), [(0, 2001)]
    )
    assert sum(row_counts) < 5 * len(texts)


def test_handles_edge_case_rows(odd_docs):
    result_df = find_near_duplicates(odd_docs).selectExpr(
        "doc_id", "n_shingles > 0", "component_id", "group_size"
    )
    empty_docs = [(doc_id, False, doc_id, 1) for doc_id in (1, 2, 3, None)]
    singletons = [(doc_id, True, doc_id, 1) for doc_id in (5, None, 6, -7)]
    assert_rows_equal(
        result_df,
        [
            *empty_docs,
            *singletons,
            *((doc_id, True, 4, 4) for doc_id in (4, 4, 5, None)),
        ],
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, None, 5, None, 6, -7, 4)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
