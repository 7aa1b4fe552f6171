"""Line-level quality scoring: label lines as content or boilerplate, then score documents by content share.

A conditional random field (CRF) uses only a line's surface features and its neighbours' labels, so a short
line between paragraphs is kept while the same line in a menu is dropped. Labelling is a projection and
requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.lake import materialize
from riskfuse.llm import batches
from riskfuse.llm.batches import (
    Words,
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    segment_sums,
)
from riskfuse.llm.documents import WORD_PATTERN
from riskfuse.llm.line_chain import LineChain
from riskfuse.llm.sampling import sample_rows
from riskfuse.llm.shapes import SHAPE_FEATURES, shape_features
from riskfuse.operators.joins import join_lookup

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = "[.!?…。\"'”»)]\\s*$"

_PARAGRAPH_WORDS = 40
_NUM_FEATURES = len(SHAPE_FEATURES) + 7

_METRICS_TYPE = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "content_share: double, content_lines: array<boolean>, content: string>"
)


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines of a batch of texts, their words, and each text's line ``offsets``."""

    texts: pa.Array
    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Lines":
        lines = pc.split_pattern(texts, "\n")
        words = Words.of(lines.flatten())
        has_words = words.counts > 0
        words = replace(words, offsets=lengths_to_offsets(words.counts[has_words]))
        return cls(
            lines.flatten().filter(has_words),
            words,
            lengths_to_offsets(has_words)[lines.offsets.to_numpy()],
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        keys = (
            batches.offsets_to_segment_ids(self.offsets) * len(self.texts)
            + self.texts.dictionary_encode().indices.to_numpy()
        )
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    def features(self) -> np.ndarray:
        is_first, is_last = (
            np.isin(np.arange(len(self.texts)) + shift, self.offsets)
            for shift in (0, 1)
        )
        return np.column_stack(
            [
                shape_features(self.texts, self.words),
                pc.match_substring_regex(self.texts, _SENTENCE_END_PATTERN),
                1 / np.sqrt(self.words.counts),
                np.minimum(self.words.counts / _PARAGRAPH_WORDS, 1),
                self.repeats(),
                # A single-line text has neither a header nor a footer.
                is_first & ~is_last,
                is_last & ~is_first,
                np.ones(len(self.texts)),
            ]
        )


def _violates_quality_rule(line: Column) -> Column:
    """Check whether a line is mostly uppercase, symbol-heavy, highly repetitive, or a short fragment."""
    words = F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern))

    return (
        (count_matches(r"\p{Lu}") > count_matches(r"\p{Ll}") + 1)
        | (4 * count_matches(_SYMBOL_PATTERN) > F.size(words))
        | (3 * F.size(F.array_distinct(words)) < F.size(words))
        | (~line.rlike(_SENTENCE_END_PATTERN) & (F.size(words) < 5))
    )


def _bounded_sample(df: DataFrame, max_docs: int, max_doc_chars: int) -> DataFrame:
    return sample_rows(df.filter(F.length("text") <= max_doc_chars), "text", max_docs)


def _line_document_frequencies(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each ``line_hash`` in ``lines`` with ``holders``, the number of distinct texts in ``docs`` containing it."""
    hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), hashes.alias("hashes"))
    doc_lines = texts.select("text_hash", F.explode_outer("hashes").alias("line_hash"))
    matched_lines = join_lookup(
        doc_lines, lines.select("line_hash").distinct(), ["line_hash"], "semi"
    )
    return matched_lines.groupBy("line_hash").agg(
        F.count_distinct("text_hash").alias("holders")
    )


def label_lines_by_rule(
    docs: DataFrame,
    sample_docs: int = 1000,
    sample_doc_chars: int = 20_000,
    min_doc_freq: int = 3,
) -> DataFrame:
    """Generate weakly labelled training examples: ``text``, and ``marks`` that are true for content lines.

    Samples at most ``sample_docs`` distinct texts of up to ``sample_doc_chars`` characters. A line is boilerplate
    if it violates a quality heuristic, duplicates an earlier line in its text, or occurs in at least ``min_doc_freq``
    texts. The last rule is skipped for texts made up mostly of such lines, as near-duplicates are. Document
    frequency is computed over all distinct texts, regardless of length.
    """
    sample = materialize(
        _bounded_sample(docs.select("text"), sample_docs, sample_doc_chars)
    )
    lines = sample.select(
        "place", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(F.col("line").rlike(WORD_PATTERN)).withColumn(
        "line_hash", F.xxhash64("line")
    )
    recurrence = _line_document_frequencies(lines, docs).select(
        "line_hash", (F.col("holders") >= min_doc_freq).alias("recurs")
    )
    recurring_share = F.avg(F.col("recurs").cast("int")).over(
        Window.partitionBy("place")
    )
    is_duplicate = F.col("number") > F.min("number").over(
        Window.partitionBy("place", "line")
    )
    is_boilerplate = (
        _violates_quality_rule(F.col("line"))
        | is_duplicate
        | (F.col("recurs") & (recurring_share <= 0.5))
    )
    label = F.struct("number", (~is_boilerplate).alias("mark"))
    labelled_lines = join_lookup(lines, recurrence, ["line_hash"]).select(
        "place", label.alias("at")
    )
    labels = labelled_lines.groupBy("place").agg(
        F.array_sort(F.collect_list("at"))["mark"].alias("marks")
    )
    return materialize(sample.join(labels, "place").select("text", "marks"))


def fit_line_chain(
    examples: DataFrame, sample_docs: int = 1000, sample_doc_chars: int = 20_000
) -> LineChain:
    """Fit the CRF on rows of ``text`` and ``marks`` (one label per non-blank line, true for content).

    Uses at most ``sample_docs`` distinct texts of up to ``sample_doc_chars`` characters. With no examples,
    the model labels every line as content.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = _Lines.of(texts)
        return to_list_array(lines.features().ravel(), lines.offsets * _NUM_FEATURES)

    sample = _bounded_sample(
        examples.select("text", "marks").dropna(), sample_docs, sample_doc_chars
    )
    table = sample.select(
        "place",
        "marks",
        apply_text_udf(extract_features, "array<double>").alias("features"),
    ).toArrow()
    table = table.sort_by("place")
    (labels, offsets), (features, feature_offsets) = map(
        batches.flat_lists, (table["marks"], table["features"])
    )
    if not np.array_equal(offsets * _NUM_FEATURES, feature_offsets):
        raise ValueError(
            "each example needs exactly one mark for each of its lines with a word"
        )
    return LineChain.fit(
        features.reshape(-1, _NUM_FEATURES), labels.astype(int), offsets
    )


def _compute_quality_metrics(texts: pa.Array, model: LineChain) -> pa.Array:
    lines = _Lines.of(texts)
    words = replace(lines.words, offsets=lines.words.offsets[lines.offsets])
    is_content = model.decode(lines.features(), lines.offsets)
    content = to_list_array(
        lines.texts.filter(is_content).cast(pa.string()),
        lengths_to_offsets(is_content)[lines.offsets],
    )
    return batches.to_struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=words.total(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        n_dup_lines=segment_sums(lines.repeats(), lines.offsets),
        n_repeat_words=words.repeated_words(3),
        content_share=segment_sums(lines.words.counts * is_content, lines.offsets)
        / np.maximum(words.counts, 1),
        content_lines=to_list_array(is_content, lines.offsets),
        content=pc.binary_join(content, "\n"),
    )


def score_line_quality(
    docs: DataFrame,
    model: LineChain,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id`` with quality metrics for its ``text``, line labels, and a ``kept`` flag.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words in
    trigrams that occur at least twice. ``base_failed`` flags texts with too few words or too many repeated words.

    ``content_lines`` labels the non-blank lines, ``content`` joins those labelled as content, and ``content_share``
    is their fraction of the words. A text is kept if it passes the base checks and reaches ``min_content_share``.
    A null or empty text has all-zero metrics and fails.

    Each row is scored independently on its full text, including duplicate rows and rows with a null ID.
    Other columns are ignored, and empty input returns no rows.
    """
    metrics = apply_text_udf(
        lambda texts: _compute_quality_metrics(texts, model), _METRICS_TYPE
    )
    scored = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    passes_checks = ~base_failed & (F.col("content_share") >= min_content_share)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_checks})
