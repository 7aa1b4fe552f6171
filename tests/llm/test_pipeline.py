"""Tests for the corpus pipeline and its individual stages."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskfuse.lake import materialize
from riskfuse.llm import queries
from riskfuse.llm.documents import SCHEMAS
from tests.llm.corpora import make_df, make_edge_case_rows, generate_prose

JOBS = (
    queries.packed_pieces,
    queries.source_mix,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.secret_spans,
    queries.predicted_languages,
    queries.predicted_quality,
    queries.predicted_toxicity,
    queries.line_quality_verdicts,
    queries.page_texts,
)


def count_ids_by_stage(spark, docs) -> dict[str, Counter]:
    """Run the stages in order and count the occurrences of each doc_id in every stage's output."""
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        doc_rows = docs.filter("start = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            doc_id for (doc_id,) in doc_rows.select("doc_id").collect()
        )
    return id_counts


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(17)
    texts = [generate_prose(rng, 200) for _ in range(30)]
    texts += ["12 34", texts[0], texts[1] + " And a little more.", texts[2].upper()]
    rows = [
        (i, text, "aa" if i % 2 else None, "abc"[i % 3]) for i, text in enumerate(texts)
    ]
    id_counts = count_ids_by_stage(
        spark,
        make_df(spark, rows, "doc_id long, text string, lang string, source string"),
    )
    assert id_counts["language_id"] == Counter(set(range(34)) - {30})
    assert id_counts["exact_dedup"] == Counter(set(range(34)) - {30, 31})
    assert id_counts["near_dedup"] == Counter(range(30))
    assert Counter(
        "abc"[doc_id % 3] for doc_id in id_counts["source_mixing"].elements()
    ) == {"a": 20, "b": 17, "c": 8}
    assert (
        max(id_counts["source_mixing"].values()) == 2
        and id_counts["packing"] == id_counts["source_mixing"]
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, odd_docs):
    docs = odd_docs.withColumns(
        {
            "lang": F.when(F.col("doc_id") > 4, "aa"),
            "source": F.lit(None).cast("string"),
        }
    )
    counts = {
        name: stage(spark, docs, "unused").count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("packing") > len(make_edge_case_rows())
    assert counts.pop("source_mixing") in range(8, 17)
    assert counts == {"language_id": 7, "exact_dedup": 7, "near_dedup": 9}
    assert not any(count_ids_by_stage(spark, docs.limit(0)).values())


@pytest.mark.parametrize("rows", [0, 3])
def test_all_jobs_handle_empty_and_all_null_tables(spark, tmp_path, rows):
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.table(dict.fromkeys(columns, pa.nulls(rows))),
            tmp_path / f"{name}.parquet",
        )
    assert [len(job(spark, str(tmp_path)).collect()) for job in JOBS] == [rows] * len(
        JOBS
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_end_to_end_pipeline_produces_full_sequences(spark, small_data):
    sequences = (
        corpus_pipeline.run(spark, small_data)
        .groupBy("sequence_id", "tier")
        .agg(F.sum("length").alias("ids"))
    )
    assert sequences.count() > 100 and sequences.filter("ids != tier").count() <= 1


def test_rerun_resumes_after_last_completed_stage(spark, small_data, lake, monkeypatch):
    input_counts = []

    def flaky_stage(_, docs, __):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise OSError("lost the cluster")
        return docs.limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, small_data, lake.root)
    assert corpus_pipeline.run(
        spark, small_data, lake.root
    ).count() == 50 and input_counts == [200, 100, 100]
