"""Read corpus tables and join operator results back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.llm.sampling import approx_sample_per_group
from riskfuse.operators.joins import Lookup, join_lookup
from riskfuse.sources.tables import get_table_path

SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "long", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, casting the columns listed in ``SCHEMAS`` and preserving any others."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    schema = SCHEMAS[name]
    return df.withColumns(
        {
            column: F.col(column).cast(schema[column])
            for column in df.columns
            if column in schema
        }
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def text_sha256() -> Column:
    """Return the SHA-256 hex digest of ``text``, used as a fingerprint by the deduplication operators."""
    return F.sha2(text_or_empty(), 256)


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def assign_fold(num_folds: int) -> Column:
    """Assign each row to a fold by hashing ``doc_id``. Return null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    feature_col: str = "text",
    docs_per_label: int | None = None,
) -> DataFrame:
    """Build training examples (``feature_col``, boolean ``label``) from documents labeled 0 or 1 in ``label_col``.

    If ``docs_per_label`` is set, roughly that many ids are sampled per label, so the join does not need to
    shuffle the documents. Documents with conflicting labels are treated as unlabeled.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("least"), F.max(label_col).alias("greatest"))
        .filter("least = greatest")
        .select("doc_id", (F.col("least") == 1).alias("label"))
    )
    if docs_per_label is not None:
        valid_labels = approx_sample_per_group(
            valid_labels, "label", "doc_id", docs_per_label
        ).drop("lot")
    return join_lookup(
        docs.select("doc_id", feature_col), valid_labels, ["doc_id"]
    ).select(feature_col, "label")


def deduplicate_by_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per duplicate group, preserving all columns.

    ``groups`` has one row per document: ``doc_id``, ``text_sha256``, ``leads`` (whether that pair is the
    group's representative) and ``group_size``. Only documents with duplicates enter the lookup table,
    and only rows that match a representative on both id and text need a tie-break.
    """

    def build_join_key(fingerprint: Column) -> Column:
        return F.concat(
            F.unhex(fingerprint), F.concat_ws("", "doc_id").cast("binary")
        ).alias("identity")

    duplicates = Lookup.measure(
        groups.filter("group_size > 1")
        .groupBy(build_join_key(F.col("text_sha256")))
        .agg(F.bool_or("leads").alias("leads"), F.count("*").alias("copies"))
        .filter("NOT leads OR copies > 1")
        .drop("copies")
    )
    keyed_df = docs.select(build_join_key(text_sha256()), F.struct("*").alias("row"))
    deduped_df = join_lookup(keyed_df, duplicates, ["identity"], "anti")
    tied_representatives = Lookup(
        duplicates.rows.filter("leads"), duplicates.size_bytes
    )
    if not tied_representatives.rows.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(F.to_json("row"))
        )
        ranked_df = join_lookup(
            keyed_df, tied_representatives, ["identity"], "semi"
        ).withColumn("place", row_number)
        deduped_df = deduped_df.unionByName(ranked_df.filter("place = 1").drop("place"))
    return deduped_df.select("row.*")
