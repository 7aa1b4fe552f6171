"""Detect toxic passages as maximal scoring segments, using Karlin-Altschul statistics (1990, 1993).

Each word is scored by the log-odds of its token in toxic versus clean text, with a Dirichlet prior that
shrinks rare tokens towards 0. Tokens are whole words or prefix stems, so inflected forms share statistics.
All words without a significant token get the same slightly negative score. The linear-time algorithm of
Ruzzo and Tompa (1999) finds every maximal segment, and extreme-value theory gives its E-value: the expected
number of segments scoring at least as high in a clean text of the same length. As a result, long clean
texts do not accumulate into false positives, and a toxic passage is not diluted by the surrounding text.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.lake import materialize, materialize_with_metrics
from riskfuse.llm.batches import (
    Words,
    to_list_array,
    chunk_bounds,
    lengths_to_offsets,
    offsets_to_segment_ids,
    apply_text_udf,
    sanitize_utf8,
    utf8_bytes,
)
from riskfuse.operators.joins import Lookup, join_lookup

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Suffix that marks a whole-word token. It cannot occur inside a word, since words are split on punctuation.
_WORD_END = "."
_PUNCTUATION_TO_SPACE = np.array(
    [ord(" ") if chr(c) in string.punctuation else c for c in range(256)], np.uint8
)

# Fraction of a token's pooled count that the prior adds as a pseudocount.
_POOLED_PRIOR = 0.005

# Within a text, a token is treated as spurious if another token has at least five times its evidence.
_MIN_EVIDENCE_RATIO = 0.2

# Cap on a token's count per document, so that one repetitive document cannot skew the frequencies.
_USES_PER_DOC = 3

_COUNTS_SCHEMA = (
    "token string, toxic_docs long, clean_docs long, toxic_uses long, clean_uses long"
)
_PREDICTION_TYPE = "struct<score: double, passages: array<struct<start: long, end: long, log_odds: double, e_value: double>>>"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)


def _split_normalized_words(texts: pa.Array) -> Words:
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    normalized = pa.py_buffer(_PUNCTUATION_TO_SPACE.take(data))
    return Words.of(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), normalized
        ).cast(pa.string())
    )


def _iter_tokens_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word tokens, then the stems of each length (null where the word is too short)."""
    yield pc.binary_join_element_wise(vocabulary, _WORD_END, "")
    lengths = pc.utf8_length(vocabulary)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )


def _lookup_token_ids(words: Words, known_tokens: Iterable[str]) -> np.ndarray:
    """Return each word's index in ``known_tokens``, or -1 if absent. A word must match at most one token."""
    known_tokens = pa.array(known_tokens, pa.string())
    token_ids = [
        pc.index_in(tokens, known_tokens).fill_null(-1).to_numpy()
        for tokens in _iter_tokens_and_stems(words.vocabulary)
    ]
    return np.max(token_ids, axis=0)[words.codes]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for chunk in chunk_bounds(batch["text"]):
            words, is_toxic = _split_normalized_words(batch["text"][chunk]), np.asarray(
                batch["label"][chunk]
            )
            word_doc_ids = offsets_to_segment_ids(words.offsets)
            for tokens in map(
                pc.dictionary_encode, _iter_tokens_and_stems(words.vocabulary)
            ):
                vocab_size, codes = (
                    len(tokens.dictionary),
                    tokens.indices.fill_null(-1).to_numpy()[words.codes],
                )
                pairs, term_counts = np.unique(
                    (word_doc_ids * vocab_size + codes)[codes >= 0], return_counts=True
                )
                doc_ids, token_ids = np.divmod(pairs, max(vocab_size, 1))
                counts = {
                    f"{label}_{unit}": np.bincount(
                        token_ids, label_mask * weight, vocab_size
                    ).astype(np.int64)
                    for unit, weight in (
                        ("docs", 1),
                        ("uses", np.minimum(term_counts, _USES_PER_DOC)),
                    )
                    for label, label_mask in (
                        ("toxic", is_toxic[doc_ids]),
                        ("clean", ~is_toxic[doc_ids]),
                    )
                }
                yield pa.record_batch({"token": tokens.dictionary, **counts})


def maximal_segments(
    lows: Sequence[float], highs: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of every maximal scoring segment, in linear time.

    ``lows`` and ``highs`` hold the cumulative score just before and just after each positive score.
    """
    stack = []
    for last, (low, high) in enumerate(zip(lows, highs)):
        first, predecessor = last, len(stack) - 1
        while True:
            # Each segment links to the nearest preceding segment that starts at a lower cumulative score.
            while predecessor >= 0 and stack[predecessor][2] >= low:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= high:
                break
            first, _, low, _, next_predecessor = stack[predecessor]
            del stack[predecessor:]
            predecessor = next_predecessor
        stack.append((first, last, low, high, predecessor))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _joint_surprisal(surprisals: Sequence[float]) -> float:
    """Return the negative log joint probability of the segments, given each one's negative log E-value."""
    best, *others = sorted(surprisals, reverse=True)
    totals = accumulate(
        (surprisal for surprisal in others if surprisal > 0), initial=best
    )
    next(totals)
    joint_surprisals = (
        total - k * math.log(total) + math.lgamma(k + 1)
        for k, total in enumerate(totals, 1)
    )
    return max([best, *joint_surprisals])


@dataclass(frozen=True)
class ToxicityModel:
    """The ``log_odds`` of the significant tokens (at most one per word) and a default score for ``other_words``.

    For true log-odds the extreme-value scale parameter is 1, so a clean text of n words is expected to contain
    at most ``rate`` * n * exp(-s) segments that score s or more.
    """

    log_odds: dict[str, float]
    other_words: float = -1.0
    rate: float = 1.0

    def judge(self, texts: pa.Array, significance: float) -> pa.Array:
        """Return the toxicity score and significant passages of each text."""
        words = _split_normalized_words(texts)
        scores = np.array([*self.log_odds.values(), 0.0])[
            _lookup_token_ids(words, self.log_odds)
        ]
        predictions = (
            self._verdict(scores[start:end], significance)
            for start, end in pairwise(words.offsets.tolist())
        )
        return pa.array(
            predictions,
            pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}),
        )

    def _verdict(
        self, scores: np.ndarray, significance: float
    ) -> tuple[float, list[tuple]]:
        if not len(hits := np.flatnonzero(scores)):
            return 0.0, []
        highs = np.cumsum(scores[hits]) + self.other_words * (
            hits - np.arange(len(hits))
        )
        segments = maximal_segments((highs - scores[hits]).tolist(), highs.tolist())
        log_search_space = math.log(self.rate * len(scores))
        threshold = -math.log(significance)
        passages = [
            (hits[first], hits[last] + 1, score, math.exp(log_search_space - score))
            for first, last, score in segments
            if score - log_search_space >= threshold
        ]
        surprisal = _joint_surprisal(
            [score - log_search_space for *_, score in segments]
        )
        return (1 + math.tanh((surprisal - threshold) / 2)) / 2, passages


def _drop_prefix_overlaps(significant: DataFrame) -> DataFrame:
    """Select tokens greedily by descending evidence, skipping prefixes and extensions of those already selected."""

    def select_non_overlapping(group: list[str]) -> Iterator[str]:
        selected, selected_stems = set(), set()
        for token in group:
            stems = {token[:length] for length in _STEM_LENGTHS}
            if token not in selected_stems and not stems & selected:
                yield token
                selected.add(token)
                selected_stems |= stems

    def select_per_group(groups: pa.Array) -> pa.Array:
        return pa.array(
            [list(select_non_overlapping(group.as_py())) for group in groups],
            pa.list_(pa.string()),
        )

    # Tokens can only overlap if they share the same shortest stem.
    sort_key = F.struct(
        (-F.col("evidence")).alias("weakness"),
        (-F.length("token")).alias("shortness"),
        "token",
    )
    groups = significant.groupBy(F.substring("token", 1, min(_STEM_LENGTHS)))
    groups = groups.agg(F.sort_array(F.collect_list(sort_key))["token"].alias("tokens"))
    tokens = groups.select(
        F.explode(F.arrow_udf(select_per_group, "array<string>")("tokens")).alias(
            "token"
        )
    )
    return join_lookup(significant, tokens, ["token"], "semi")


def _distinct_tokens(texts: pa.Array) -> pa.Array:
    words = _split_normalized_words(texts)
    tokens = pa.concat_arrays(
        list(_iter_tokens_and_stems(words.vocabulary))
    ).dictionary_encode()
    codes = (
        tokens.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), len(words.vocabulary))
    )
    vocab_size = max(len(tokens.dictionary), 1)
    doc_ids, word_ids = np.divmod(
        np.unique(offsets_to_segment_ids(words.offsets) * vocab_size + words.codes),
        vocab_size,
    )
    doc_ids, token_ids = np.divmod(
        np.unique((doc_ids * vocab_size + codes[:, word_ids])[codes[:, word_ids] >= 0]),
        vocab_size,
    )
    return to_list_array(
        tokens.dictionary.take(token_ids),
        lengths_to_offsets(np.bincount(doc_ids, minlength=len(texts))),
    )


def _drop_spurious_tokens(candidates: Lookup, toxic_texts: DataFrame) -> DataFrame:
    """Keep the candidates whose evidence exceeds ``_MIN_EVIDENCE_RATIO`` of the maximum in at least one toxic text.

    The rest merely co-occur with stronger tokens, like the rare words of a toxic text with many near-duplicates.
    """
    tokens = apply_text_udf(_distinct_tokens, "array<string>").alias("tokens")
    doc_tokens = toxic_texts.select(F.xxhash64("text").alias("text"), tokens)
    doc_tokens = join_lookup(
        doc_tokens.select("text", F.explode("tokens").alias("token")),
        candidates,
        ["token"],
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("text"))
    flagged = doc_tokens.select(
        *candidates.rows.columns,
        (F.col("evidence") > _MIN_EVIDENCE_RATIO * max_evidence).alias("tells"),
    )
    return flagged.filter("tells").drop("tells").distinct()


def fit_toxicity(
    labelled: DataFrame, pseudocount: float = 0.5, min_evidence: float = 3.0
) -> ToxicityModel:
    """Fit a toxicity model on all rows of ``text`` with a boolean ``label``.

    The Dirichlet prior adds ``pseudocount`` plus a small fraction of the pooled count to each token, split between
    the two classes in proportion to their size. A token is significant if it is overrepresented in toxic documents
    with a log-likelihood ratio of at least ``min_evidence``. The model has no vocabulary limit and keeps every
    significant token, unless it has a prefix overlap with a stronger one or only co-occurs with far stronger ones.
    The model is empty unless both labels are present. Duplicate rows count once.
    """
    texts = labelled.filter(F.col("label").isNotNull()).select(
        sanitize_utf8("text").alias("text"), "label"
    )
    texts = materialize(texts.distinct())
    partial_counts = texts.mapInArrow(_count_tokens, _COUNTS_SCHEMA)
    counts = partial_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    is_whole_word = F.col("token").endswith(_WORD_END)
    total_exprs = {
        name: F.zeroifnull(F.sum(F.when(is_whole_word, F.col(name))))
        for name in partial_counts.columns[1:]
    }
    counts, totals = materialize_with_metrics(
        counts, tokens=F.count_if(is_whole_word), **total_exprs
    )
    if not all(totals.values()):
        return ToxicityModel({})

    doc_freq = F.col("toxic_docs") + F.col("clean_docs")

    def lift(count_col: str) -> Column:
        return (
            F.col(count_col)
            / doc_freq
            / (totals[count_col] / (totals["toxic_docs"] + totals["clean_docs"]))
        )

    def smoothed_frequency(count_col: str) -> Column:
        class_share = totals[count_col] / (totals["toxic_uses"] + totals["clean_uses"])
        prior = pseudocount + _POOLED_PRIOR * (
            F.col("toxic_uses") + F.col("clean_uses")
        )
        prior_mass = (
            pseudocount * totals["tokens"]
            + _POOLED_PRIOR * totals[count_col] / class_share
        )
        return (F.col(count_col) + class_share * prior) / (
            totals[count_col] + class_share * prior_mass
        )

    evidence = sum(
        F.zeroifnull(F.col(name) * F.log(lift(name)))
        for name in ("toxic_docs", "clean_docs")
    )
    frequencies = counts.withColumns(
        {
            "toxic": smoothed_frequency("toxic_uses"),
            "clean": smoothed_frequency("clean_uses"),
        }
    )
    significant = frequencies.filter(
        (lift("toxic_docs") > 1) & (evidence >= min_evidence) & F.expr("toxic > clean")
    )
    token_stats = significant.select(
        "token", "toxic", "clean", evidence.alias("evidence")
    )
    candidates = Lookup.measure(_drop_prefix_overlaps(token_stats))
    if not (
        tokens := sorted(
            _drop_spurious_tokens(candidates, texts.filter("label")).collect()
        )
    ):
        return ToxicityModel({})
    toxic_mass = sum(row.toxic for row in tokens)
    clean_mass = sum(row.clean for row in tokens)
    log_odds = {row.token: math.log(row.toxic / row.clean) for row in tokens}
    return ToxicityModel(
        log_odds, math.log((1 - toxic_mass) / (1 - clean_mass)), toxic_mass
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Score each row's ``text``, returning ``doc_id``, a ``score`` from 0 to 1, ``predicted`` and ``passages``.

    The score reaches 0.5, and ``predicted`` becomes 1, when the probability of such segments in a clean text falls
    to ``significance``. A passage is a segment that is significant on its own. It spans the word offsets ``start``
    (inclusive) to ``end`` (exclusive), with words split on whitespace and ASCII punctuation. A text that is null,
    empty or has no significant token scores 0.

    Each row is scored independently on its full text, including duplicate rows and rows with a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    prediction = apply_text_udf(
        lambda texts: model.judge(texts, significance), _PREDICTION_TYPE
    )
    scored = docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
