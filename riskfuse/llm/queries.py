"""Jobs that run each operator on the full tables in a data directory, with production parameters.

Jobs that train a model hold out a fold of the documents, selected by ``doc_id``, for evaluating accuracy.
"""

import os
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfuse.lake import materialize
from riskfuse.llm.documents import assign_fold, read_corpus_table, join_labels
from riskfuse.llm.exact_dedup import find_exact_duplicates
from riskfuse.llm.html.extraction import extract_main_text
from riskfuse.llm.jaccard.join import find_near_duplicates
from riskfuse.llm.language import fit_languages, identify_languages
from riskfuse.llm.line_quality import (
    fit_line_chain,
    score_line_quality,
    label_lines_by_rule,
)
from riskfuse.llm.mixing import (
    Census,
    Source,
    allocate_word_budget,
    mix_sources,
    build_pattern_lookup,
)
from riskfuse.llm.packing import pack_documents
from riskfuse.llm.quality_ranking import Ranking, fit_ranker, preferences_from_labels
from riskfuse.llm.secrets import GENERIC_RULES, find_secrets
from riskfuse.llm.tokens import TextEncoder
from riskfuse.llm.toxicity import fit_toxicity, score_toxicity
from riskfuse.operators.joins import join_lookup
from riskfuse.operators.partitioning import spread

# Training configuration: source weights (assigned round-robin), mix size relative to the corpus,
# maximum passes over any document, and the tokenizer file with its end-of-document token id.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5
MAX_REPEATS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", bytes_per_task=2**21
    )


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(held_out_fold).alias("held_out")


def compute_source_targets(corpus_stats: Census) -> dict[Source, float]:
    """Return the target word count for each source under the training configuration."""
    sizes = corpus_stats.source_sizes
    return allocate_word_budget(
        sizes,
        dict(zip(sizes, cycle(SOURCE_WEIGHTS))),
        MIX_SIZE * sum(sizes.values()),
        MAX_REPEATS,
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the configured tokenizer, loaded from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    encoder = TextEncoder(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        word_by_word=True,
    )
    pieces_df = pack_documents(docs, encoder, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces_df.select(
        *leading_cols, *(name for name in pieces_df.columns if name not in leading_cols)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in sequences of at most 2048 tokens, with a checksum of its token ids."""
    return pack_for_training(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    corpus_stats = Census.of(_read_documents(spark, data_dir))
    sizes = corpus_stats.source_sizes
    targets = compute_source_targets(corpus_stats)
    source_lookup = build_pattern_lookup(
        spark,
        [(source,) for source in sizes],
        source_size=pa.array(sizes.values(), pa.int64()),
        target=pa.array(map(targets.get, sizes), pa.float64()),
    )
    mix_df = join_lookup(
        mix_sources(corpus_stats, targets, MAX_REPEATS), source_lookup, ["pattern"]
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep_largest_id=True
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard similarity >= 0.85 on four-word shingles)."""
    groups_df = find_near_duplicates(
        _read_documents(spark, data_dir),
        shingle_words=4,
        threshold=0.85,
        count_links=True,
    )
    return groups_df.drop("text_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets: counts and a fingerprint for the generic kinds, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions_df = identify_languages(
        docs, fit_languages(docs.filter(~held_out), calibrate=False)
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_byte"
    )


def predicted_quality(
    spark: SparkSession, data_dir: str, docs_per_label: int = 1000
) -> DataFrame:
    """Predict each document's quality with a model trained on two thirds of the labels.

    The ranker is fitted on at most ``docs_per_label`` documents per label, and the threshold on all training labels.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    train_df = materialize(
        join_labels(docs, labels_df, "quality", docs_per_label=docs_per_label)
    )
    ranking = Ranking.of(
        docs, fit_ranker(preferences_from_labels(train_df, docs_per_label))
    )
    quantile = ranking.best_quantile(
        join_labels(ranking.strengths, labels_df, "quality", "strength")
    )
    return ranking.classify(quantile).select(
        "doc_id", held_out, "score", "predicted", "strength"
    )


def predicted_toxicity(
    spark: SparkSession, data_dir: str, docs_per_label: int = 50_000
) -> DataFrame:
    """Predict each document's toxicity and toxic passage count with a model trained on four fifths of the labels.

    Classes with more than ``docs_per_label`` documents are downsampled to about that many for training.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = score_toxicity(
        docs,
        fit_toxicity(
            join_labels(docs, labels_df, "toxic", docs_per_label=docs_per_label)
        ),
    )
    return scored_df.select(
        "doc_id", held_out, "score", "predicted", F.size("passages").alias("n_passages")
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it has enough words and content lines to be kept."""
    docs = _read_documents(spark, data_dir)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_line_quality(docs, fit_line_chain(label_lines_by_rule(docs)))
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "content_share"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        spread(
            read_corpus_table(spark, data_dir, "pages"), "page_id", bytes_per_task=2**19
        )
    )
