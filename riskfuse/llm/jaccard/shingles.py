"""Build word shingle sets and use corpus frequencies to find isolated documents and shared shingles."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.llm.batches import (
    Words,
    to_list_array,
    chunk_bounds,
    hash_strings,
    combine_hashes,
    lengths_to_offsets,
    sanitize_utf8,
)
from riskfuse.operators.joins import join_aggregate

# The prefilter samples this multiple of (1 - threshold), the fraction of shingles that a match may be missing.
_PREFILTER_MARGIN = 1.5


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct, ASCII-lowercased shingles of ``width`` words as sorted 64-bit hashes.

    A text shorter than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(words.offsets[1:], width),
        0,
    )
    windows = padded[:-width]
    for step in range(1, width):
        windows = combine_hashes(windows, padded[step : step - width])
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sets = (
        np.sort(windows[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sets
    ]


def _explode_shingles(
    texts: DataFrame, key: str, width: int, fraction: float = 1.0
) -> DataFrame:
    """Return a row of ``key``, set ``size`` and ``shingle`` per shingle in the lowest ``fraction`` of the hash range."""
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in chunk_bounds(batch["text"]):
                sets = shingle_sets(batch["text"][chunk], width)
                sampled = [hashes[hashes <= max_hash] for hashes in sets]
                lists = to_list_array(
                    np.concatenate(sampled).view(np.int64),
                    lengths_to_offsets(list(map(len, sampled))),
                )
                yield pa.record_batch(
                    {
                        key: batch[key][chunk],
                        "size": list(map(len, sets)),
                        "shingles": lists,
                    }
                )

    sanitized_texts = texts.select(key, sanitize_utf8("text").alias("text"))
    sets = sanitized_texts.mapInArrow(
        shingle_batches, f"{key} long, size long, shingles array<long>"
    )
    return sets.select(key, "size", F.explode("shingles").alias("shingle"))


def find_isolated_documents(
    docs: DataFrame, width: int, threshold: Fraction, corpus_bytes: int
) -> DataFrame:
    """Return the ``doc_id`` and set ``size`` of documents with too many unique shingles to match any other.

    All documents are sampled over the same hash range, so a shingle sampled once cannot occur in another
    document. This never discards a true match, and it prunes most of a corpus at a
    fraction of the cost of counting every shingle. The result is only valid for ids that appear in exactly one row.
    """
    sampled = _explode_shingles(
        docs, "doc_id", width, _PREFILTER_MARGIN * (1 - threshold)
    )
    # Collisions between truncated hashes are safe: they can only keep a document as a candidate.
    truncated_hash = F.col("shingle").bitwiseAND(2 ** corpus_bytes.bit_length() - 1)
    unique_counts = (
        sampled.groupBy(truncated_hash)
        .agg(
            F.count("*").alias("holders"),
            F.max("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "size")
        .count()
    )
    max_overlap = F.col("size") - F.col("count")
    return unique_counts.filter(
        max_overlap * threshold.denominator < F.col("size") * threshold.numerator
    ).drop("count")


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` with its set ``size`` and the shingles ``shared`` with other nodes, including frequencies."""
    occurrences = _explode_shingles(texts, "node", width)
    frequencies = (
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    entry = F.when(F.col("frequency").isNotNull(), F.struct("frequency", "shingle"))
    with_frequencies = join_aggregate(occurrences, frequencies, ["shingle"], "left")
    return with_frequencies.groupBy("node", "size").agg(
        F.collect_list(entry).alias("shared")
    )
