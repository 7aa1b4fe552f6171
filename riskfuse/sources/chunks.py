"""Parallel reader for binary files made of independently compressed chunks.

One task reads only a file's chunk index. The chunks are then repartitioned, so a single large file
is decoded with the same parallelism as many small files.
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.operators.joins import Lookup, join_lookup
from riskfuse.operators.partitioning import estimate_num_partitions
from riskfuse.sources.landing import UNREADABLE, with_size
from riskfuse.sources.records import Record, map_records

# Exceptions that indicate a corrupt file. Filesystem errors are excluded and fail the task.
_CORRUPTION_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    ArithmeticError,
    struct.error,
    zlib.error,
)

_CHUNK_METADATA_FIELDS = {
    "object_key": pa.string(),
    "bytes": pa.int64(),
    "offset": pa.int64(),
    "reason": pa.string(),
}

# Compressed chunks take far longer to decode than Parquet of the same size.
_SPLITS_PER_TASK = 1 / 8


def _open(uri: str) -> pa.NativeFile:
    # Spark returns unescaped paths and uses Hadoop's s3a:// scheme for S3.
    fs, path = pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
    return fs.open_input_file(path)


def read_range(stream: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at ``offset``, raising ``ValueError`` if the range is out of bounds."""
    _validate_range(stream, offset, length)
    return stream.read_at(length, offset)


def _validate_range(stream: pa.NativeFile, offset: int, length: int) -> None:
    if not 0 <= offset <= offset + length <= stream.size():
        raise ValueError("the file is cut off")


def _to_error_record(error: Exception) -> Record:
    return {
        "reason": (
            str(error) if type(error) is ValueError else f"not of the format: {error!r}"
        )
    }


def _read_chunk_data(
    chunks: Iterable[Record], stream: pa.NativeFile
) -> Iterator[Record]:
    for chunk in chunks:
        has_offset = chunk.get("offset") is not None
        yield chunk | {
            "data": (
                read_range(stream, chunk["offset"], chunk["length"])
                if has_offset
                else None
            )
        }


def _fetch_chunks(chunks: Iterator[Record]) -> Iterator[Record]:
    for uri, file_chunks in groupby(chunks, itemgetter("object_key")):
        with _open(uri) as stream:
            yield from _read_chunk_data(file_chunks, stream)


@dataclass(frozen=True)
class ChunkedFormat:
    """Defines how to locate and decode the chunks of a file format.

    ``locate`` lists the ``offset``, ``length`` and ``layout`` of each chunk in an open file. ``decode``
    converts a chunk's bytes and layout into its ``content``.
    """

    locate: Callable[[pa.NativeFile], Iterable[Record]]
    layout: pa.DataType
    decode: Callable[[bytes, Any], Any]
    content: pa.DataType

    def read(self, files: DataFrame) -> DataFrame:
        """Return one row per chunk with ``object_key``, ``bytes`` (file size), ``offset`` and ``content``.

        A corrupt chunk has a ``reason`` instead of content. A file whose chunks cannot be located yields one such row.
        Without a ``body`` column, files are read from storage by byte range, so they can be of any size.
        """
        use_range_reads = "body" not in files.columns
        schema = pa.schema(
            _CHUNK_METADATA_FIELDS
            | {"length": pa.int64(), "layout": self.layout, "data": pa.binary()}
        )
        chunks = map_records(
            files.select("object_key", *([] if use_range_reads else ["body"])),
            self._listed,
            schema,
        )

        def decode_partition(rows: Iterator[Record]) -> Iterator[Record]:
            return map(self._decoded, _fetch_chunks(rows) if use_range_reads else rows)

        # Set the partition count explicitly, or the small metadata rows for range reads would all go to one task.
        total_bytes = with_size(files).agg(F.zeroifnull(F.sum("bytes"))).first()[0]
        repartitioned = chunks.repartition(
            estimate_num_partitions(files.sparkSession, total_bytes, _SPLITS_PER_TASK)
        )
        return map_records(
            repartitioned,
            decode_partition,
            pa.schema(_CHUNK_METADATA_FIELDS | {"content": self.content}),
        )

    def _listed(self, files: Iterator[Record]) -> Iterator[Record]:
        for file in files:
            with (
                pa.BufferReader(file["body"])
                if "body" in file
                else _open(file["object_key"])
            ) as stream:
                file_metadata = {
                    "object_key": file["object_key"],
                    "bytes": stream.size(),
                }
                try:
                    _validate_range(stream, 0, 1)
                    chunks = [file_metadata | chunk for chunk in self.locate(stream)]
                    for chunk in chunks:
                        _validate_range(stream, chunk["offset"], chunk["length"])
                except _CORRUPTION_ERRORS as error:
                    chunks = [file_metadata | _to_error_record(error)]
                yield from (
                    _read_chunk_data(chunks, stream) if "body" in file else chunks
                )

    def _decoded(self, chunk: Record) -> Record:
        if chunk["data"] is None:
            return chunk
        try:
            return chunk | {"content": self.decode(chunk["data"], chunk["layout"])}
        except _CORRUPTION_ERRORS as error:
            return chunk | _to_error_record(error)


def find_corrupt_files(chunks: DataFrame) -> DataFrame:
    """Return ``object_key``, ``bytes``, ``status`` and ``reason`` for each file with a chunk that failed to decode."""
    corrupt_by_file = chunks.filter(F.isnull("content")).groupBy("object_key", "bytes")
    return corrupt_by_file.agg(
        F.lit(UNREADABLE).alias("status"), F.min("reason").alias("reason")
    )


def filter_valid_chunks(
    chunks: DataFrame, corrupt_files: Lookup | None = None
) -> DataFrame:
    """Keep only the chunks of files that decoded without errors.

    Cache ``chunks`` first: unless ``corrupt_files`` is provided, they are scanned again to find corrupt files.
    """
    return join_lookup(
        chunks,
        corrupt_files or find_corrupt_files(chunks).select("object_key"),
        ["object_key"],
        "anti",
    )
