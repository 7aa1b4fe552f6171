"""Executor-side text utilities: size-bounded Arrow batches and dictionary-encoded words."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Target bytes of text per chunk. Intermediate arrays are roughly ten times this size.
CHUNK_BYTES = 2**21


def release_memory() -> None:
    """Release unused buffers to the OS. Arrow otherwise retains them for the worker's lifetime, even when idle."""
    pa.default_memory_pool().release_unused()


def chunk_bounds(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each exceeding ``CHUNK_BYTES`` by at most the size of its last text."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    for start, end in pairwise(boundaries):
        yield slice(start, end)
    release_memory()


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to a text column in chunks as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_bounds(texts)])

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each filter on the result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitize_utf8(text)
    )


def broadcast_with_worker_cache(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a bounded-size object and return a getter. Each worker reuses its own mutable copy across tasks."""
    # Use cloudpickle because a plain broadcast requires the object's class to be installed on the executors.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = pickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flat_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into its values and list offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. The inverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets of each text."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix another value into each unsigned 64-bit hash. The result is order-dependent."""
    # The multipliers come from the SplitMix64 generator.
    state = hashes * np.uint64(0x9E3779B97F4A7C15) + np.asarray(values, np.uint64)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return state ^ (state >> np.uint64(27))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, with one code per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """A batch of texts, tokenized on ASCII whitespace and dictionary-encoded.

    ``codes`` holds each word's index into ``vocabulary``, concatenated across texts, and ``offsets`` marks
    where each text starts. This lets expensive operations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        lists = pc.ascii_split_whitespace(texts)
        tokens = lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values`` (one value per vocabulary entry) over the words of each text."""
        return segment_sums(np.asarray(vocab_values)[self.codes], self.offsets)

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every word n-gram. N-grams never cross text boundaries."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def repeated_words(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram that occurs more than once in that text."""
        starts = self.window_starts(ngram_size)
        ngram_ids = offsets_to_segment_ids(self.offsets)[starts]
        for i in range(ngram_size):
            ngram_ids = factorize(
                ngram_ids * len(self.vocabulary) + self.codes[starts + i]
            )
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        covered = np.zeros(len(self.codes), bool)
        for i in range(ngram_size):
            covered[repeated_starts + i] = True
        return segment_sums(covered, self.offsets)
