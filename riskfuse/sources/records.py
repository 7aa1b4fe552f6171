"""Apply a file reader to a DataFrame, keeping output batches small regardless of file size."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Record = dict[str, Any]

_BATCH_BYTES = 2**24


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterator[Record]],
    schema: pa.Schema,
) -> DataFrame:
    """Pass each partition's rows to ``func`` as dicts and return its output as a DataFrame with ``schema``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(pa.RecordBatch.from_pylist([record], schema))
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes > _BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))
