"""Sort-based exact deduplication. Compares full content, so hash collisions cannot cause false matches.

Texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent,
and each row is compared in full with the previous one. The partition key includes the id, which spreads
heavily duplicated texts across tasks to avoid skew. A run of duplicates at a batch boundary may continue
in another batch, so one row per boundary run keeps its text for a small second pass that merges them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import materialize
from riskfuse.llm.documents import text_or_empty, text_sha256, deduplicate_by_groups
from riskfuse.operators.joins import join_lookup

# Range partitioning uses a prefix of this length plus a full-text hash, keeping the sample small for long texts.
_SPLITTER_BYTES = 16

_RUNS_SCHEMA = "doc_id long, text_sha256 string, row long, run long, run_id long, run_size long, edge_content binary"


def fold_case_and_spacing(text: Column) -> Column:
    """Normalize text by lowercasing it, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        is_run_start = np.append(True, pc.not_equal(content[1:], content[:-1]))
        run_starts = np.flatnonzero(is_run_start)
        run_idx = np.cumsum(is_run_start) - 1
        # Match by hash rather than position: texts with colliding hashes may each span a partition boundary.
        at_boundary = is_run_start & np.isin(hashes, hashes[[0, -1]])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_sha256": batch["text_sha256"],
                "row": batch["row"],
                "run": batch["row"].take(run_starts[run_idx]),
                "run_id": batch["doc_id"].take(run_starts[run_idx]),
                "run_size": np.bincount(run_idx)[run_idx],
                "edge_content": content.take(
                    pa.array(np.arange(len(batch)), mask=~at_boundary)
                ),
            }
        )


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep_largest_id: bool = False,
) -> DataFrame:
    """Group ``doc_id`` and ``text`` rows whose text is byte-identical after ``normalize``.

    Returns each row's ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``, a ``kept``
    flag and the ``text_sha256`` of its original text. The smallest id is retained, or the largest with
    ``keep_largest_id``; null ids rank last. Exactly one row per group is kept, even among identical rows.
    Null and empty texts form one group, and long texts are compared in full.
    Other columns are ignored, and empty input produces empty output.
    """
    content = (normalize(text_or_empty()) if normalize else text_or_empty()).cast(
        "binary"
    )
    doc_id = F.col("doc_id").cast("long")

    def build_sort_key(id_col: Column) -> Column:
        return F.struct(
            id_col.isNull(), F.bitwise_not(id_col) if keep_largest_id else id_col
        )

    keyed_df = docs.select(
        doc_id, text_sha256().alias("text_sha256"), content.alias("content")
    ).withColumns(
        {
            "opening": F.substring("content", 1, _SPLITTER_BYTES),
            "hash": F.xxhash64("content"),
        }
    )
    sorted_df = (
        keyed_df.repartitionByRange("opening", "hash", "doc_id")
        .sortWithinPartitions("opening", "hash", "content", build_sort_key(doc_id))
        .select(
            "doc_id",
            "text_sha256",
            "content",
            "hash",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    runs = materialize(sorted_df.mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA))

    boundary_runs = runs.filter(F.col("edge_content").isNotNull())
    boundary_groups = boundary_runs.groupBy("edge_content").agg(
        F.min(F.struct(build_sort_key(doc_id), "row", "doc_id")).alias("first"),
        F.sum("run_size").alias("whole_size"),
    )
    merged_runs = boundary_runs.select("run", "edge_content").join(
        boundary_groups.hint("merge"), "edge_content"
    )
    merged_runs = merged_runs.selectExpr(
        "run", "first.row AS first_row", "first.doc_id AS first_id", "whole_size"
    )
    return join_lookup(runs, merged_runs, ["run"], "left").select(
        "doc_id",
        F.coalesce("first_id", "run_id").alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        (F.col("row") == F.coalesce("first_row", "run")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep_largest_id: bool = False,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    groups = find_exact_duplicates(docs, normalize, keep_largest_id)
    return deduplicate_by_groups(docs, groups.withColumnRenamed("kept", "leads"))
