"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last return rows from their input and preserve all of its columns, regardless of their names. Empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskfuse import filesystem
from riskfuse.lake import Lake, cleanup_scratch_tables
from riskfuse.llm.documents import read_corpus_table
from riskfuse.llm.exact_dedup import drop_exact_duplicates
from riskfuse.llm.jaccard.join import drop_near_duplicates
from riskfuse.llm.language import fit_languages, filter_by_language
from riskfuse.llm.mixing import Census, mix_sources, resample_documents
from riskfuse.llm.queries import MAX_REPEATS, pack_for_training, compute_source_targets
from riskfuse.session import build_session
from riskfuse.sinks.files import overwrite_parquet


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents, labelled or not, that are in a language learned from the labelled documents.

    Texts that are null or contain no letters are dropped. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language(docs, fit_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each cluster connected by Jaccard similarity >= 0.8 on five-word shingles.

    Texts that are null or contain no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source, including null, is near its target word count.

    Upsampled copies keep their id. Texts without words are dropped, and duplicate rows count separately.
    """
    corpus_stats = Census.of(docs)
    return resample_documents(
        docs,
        corpus_stats,
        mix_sources(corpus_stats, compute_source_targets(corpus_stats), MAX_REPEATS),
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, and return sequence segments with their token ids."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet and reading it back.

    Each stage writes to its own directory in the processed zone of ``output_dir``, or of a new lake if
    omitted. A rerun against the same lake resumes after the last completed stage.
    """
    lake = Lake.at(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_complete = True
    for name, stage in STAGES:
        stage_dir = lake.processed(name)
        is_complete = is_complete and filesystem.exists(spark, f"{stage_dir}/_SUCCESS")
        docs = (
            spark.read.parquet(stage_dir)
            if is_complete
            else overwrite_parquet(stage(spark, docs, sf_dir), stage_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its scratch tables."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("lake", help="where the result of each stage goes")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        run(spark, args.data, args.lake)
    finally:
        cleanup_scratch_tables(spark)


if __name__ == "__main__":
    main()
