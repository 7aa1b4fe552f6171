"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

1. Prefilter documents that have too many unique shingles to match any other document.
2. Deduplicate the remaining texts and count shingle frequencies.
3. Compute token-combination signatures from each set's rarest shingles.
4. Verify candidate pairs that share a signature and group the matches into connected components.

No stage drops or caps candidates, so the components equal those of an all-pairs comparison. The only
approximation is that shingles are identified by 64-bit hashes.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import materialize, materialize_with_metrics
from riskfuse.llm.documents import text_sha256, deduplicate_by_groups
from riskfuse.llm.jaccard.shingles import find_isolated_documents, find_shared_shingles
from riskfuse.llm.jaccard.signatures import PrefixScheme, compute_signatures
from riskfuse.llm.jaccard.verification import JaccardVerifier
from riskfuse.operators.joins import Lookup, join_lookup, join_aggregate


def _prefilter_documents(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_sha256``, plus its shingle set ``size`` if it provably has no match."""
    rows = docs.select("doc_id", "text_sha256", F.octet_length("text").alias("bytes"))
    rows, metrics = materialize_with_metrics(rows, bytes=F.zeroifnull(F.sum("bytes")))
    unique_ids = rows.groupBy("doc_id").count().filter("count = 1")
    isolated = find_isolated_documents(docs, width, threshold, metrics["bytes"]).join(
        unique_ids, "doc_id", "semi"
    )
    return materialize(rows.drop("bytes").join(isolated, "doc_id", "left"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: tuple[int, ...] = (32, 1024),
    block_sets: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows connected by a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component),
    ``group_size`` (the component's row count) and ``text_sha256``. ``class_limits`` are the
    frequencies above which shingles are indexed in pairs, triples and so on, and ``block_sets`` limits
    task size; neither affects the result.

    ``count_links`` adds ``n_links``, the exact number of other rows that each row matches. This requires
    comparing every pair of distinct texts in a near-duplicate group, which finding the components does not.

    Texts that are null or have no words never match, even each other. Other duplicate rows do match.
    Rows with a null id are clustered normally, but ``component_id`` is null only if there is no other id. The
    threshold is inclusive. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", text_sha256().alias("text_sha256")
    )
    prefiltered = _prefilter_documents(docs, shingle_words, exact_threshold)

    candidates = prefiltered.filter("size IS NULL").drop("size")
    distinct = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    )
    nodes = Lookup.measure(distinct.withColumn("node", F.monotonically_increasing_id()))
    texts = join_lookup(
        docs,
        nodes,
        ["text_sha256"],
        where=F.col("doc_id").eqNullSafe(F.col("least_id")),
    )
    shared_shingles = find_shared_shingles(
        texts.select("node", "text").dropDuplicates(["node"]), shingle_words
    )
    sets = materialize(
        compute_signatures(shared_shingles, PrefixScheme(exact_threshold, class_limits))
    )
    verifier = JaccardVerifier(sets, exact_threshold, block_sets)
    labels = verifier.components()

    labelled = nodes.rows.join(sets.select("node", "size"), "node", "left").join(
        labels, "node", "left"
    )
    if count_links:
        labelled = labelled.join(verifier.link_counts(nodes.rows), "node", "left")
        labelled = labelled.withColumn(
            "links", F.zeroifnull("links") + F.col("copies") - 1
        )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node")).filter(
            "size > 0"
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("least_id").alias("group_id"), F.sum("copies").alias("rows")
    )
    grouped = candidates.join(
        join_aggregate(labelled, groups, ["component"]), "text_sha256", "left"
    )
    return (
        prefiltered.filter("size IS NOT NULL")
        .unionByName(grouped, allowMissingColumns=True)
        .select(
            "doc_id",
            F.zeroifnull("size").alias("n_shingles"),
            F.coalesce("group_id", "doc_id").alias("component_id"),
            F.coalesce("rows", F.lit(1)).alias("group_size"),
            *([F.zeroifnull("links").alias("n_links")] if count_links else []),
            "text_sha256",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`find_near_duplicates` group, preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words, threshold)
    return deduplicate_by_groups(
        docs,
        groups.withColumn("leads", F.col("doc_id").eqNullSafe(F.col("component_id"))),
    )
