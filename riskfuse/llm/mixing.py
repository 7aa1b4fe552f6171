"""Mix sources to target weights when a document may belong to several sources.

Word counts are aggregated by *pattern*, the set of sources a document belongs to. A min-cost flow allocates
each pattern's words to the source quotas. A pattern's marginal cost rises with use, so nothing is repeated
while a source can still draw on less-used words. Only the flow network, with one node per pattern and source,
is collected to the driver. Each pattern's documents are then sorted in seeded random order and selected by
cumulative word count until its allocation is met, wrapping around if necessary.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfuse.lake import materialize_with_metrics
from riskfuse.llm.documents import text_or_empty, word_count
from riskfuse.operators.joins import join_lookup

Source = str | None
Pattern = tuple[Source, ...]

# Number of marginal cost increments per full pass over a pattern's words.
_STEPS_PER_PASS = 16

_DOCS_PER_BUCKET = 200_000
_BUCKETS_PER_TASK = 4


def allocate_word_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: float,
) -> dict[Source, float]:
    """Allocate a word budget by weight, redistributing any excess over ``max_repeats`` times a source's size."""
    targets = dict.fromkeys(sizes, 0.0)
    sources = sorted(
        (source for source in sizes if weights.get(source, 0) > 0),
        key=lambda s: sizes[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in sources)
    for source in sources:
        targets[source] = float(
            min(
                budget * weights[source] / remaining_weight, max_repeats * sizes[source]
            )
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _find_augmenting_path(
    start: Pattern, flow: Mapping[Source, Counter], demand: Mapping[Source, int]
) -> list[tuple[Pattern, Source]]:
    """Find a path to a source with unmet demand, where each pattern reroutes flow from the preceding source."""
    paths = [[(start, source)] for source in start]
    visited = set(start)
    for path in paths:
        _, last_source = path[-1]
        if demand.get(last_source):
            return path
        for supplier in +flow[last_source]:
            paths += [
                [*path, (supplier, source)]
                for source in supplier
                if source not in visited
            ]
            visited.update(supplier)
    return []


def route_words(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: float
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's words to its sources as a min-cost max-flow with convex costs.

    Uses successive shortest paths. Only drawing from a pattern has a cost, so any path that starts at
    the cheapest step with remaining capacity is a shortest path.
    """
    demand = dict(quotas)
    outflow = Counter()
    flow = defaultdict(Counter)
    for step in range(1, math.ceil(max_repeats * _STEPS_PER_PASS) + 1):
        for pattern, words in supply.items():
            capacity = int(words * min(step / _STEPS_PER_PASS, max_repeats))
            while outflow[pattern] < capacity and (
                path := _find_augmenting_path(pattern, flow, demand)
            ):
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                _, last_source = path[-1]
                amount = min(
                    capacity - outflow[pattern],
                    demand[last_source],
                    *(flow[s][p] for p, s in reverse_edges),
                )
                for supplier, source in path:
                    flow[source][supplier] += amount
                for supplier, source in reverse_edges:
                    flow[source][supplier] -= amount
                outflow[pattern] += amount
                demand[last_source] -= amount
    return {
        p: {source: flow[source][p] for source in p if flow[source][p]} for p in supply
    }


def _source_membership(sources: Column | None) -> Column:
    source_array = (
        F.array("source") if sources is None else F.coalesce(sources, F.array())
    )
    return F.array_sort(F.array_distinct(source_array.cast("array<string>")))


def _row_key(membership: Column) -> Column:
    """Build a key from a document's ID, text and sources. Rows with the same key are interchangeable."""
    return F.concat_ws(
        ":", "doc_id", F.xxhash64(text_or_empty(), F.to_json(membership))
    )


@dataclass(frozen=True)
class Census:
    """Materialized word counts and source membership per document, plus word totals per pattern."""

    sized: DataFrame
    documents: int
    patterns: dict[Pattern, int]
    membership: Column

    @classmethod
    def of(
        cls, docs: DataFrame, sources: Column | None = None, max_patterns: int = 100_000
    ) -> "Census":
        """Count the words in rows of ``doc_id`` and ``text``.

        ``sources`` lists each row's sources and defaults to its ``source`` column. Null is a valid source,
        but a row with a null or empty list belongs to no source. Raises ``ValueError`` if there are more
        than ``max_patterns`` patterns, since the flow network must fit on the driver.
        """
        membership = _source_membership(sources)
        rows = docs.select(
            "doc_id",
            _row_key(membership).alias("row_key"),
            membership.alias("sources"),
            word_count().alias("size"),
        )
        doc_sizes, metrics = materialize_with_metrics(rows, documents=F.count("*"))
        patterns = (
            doc_sizes.groupBy("sources")
            .sum("size")
            .orderBy("sources")
            .take(max_patterns + 1)
        )
        if len(patterns) > max_patterns:
            raise ValueError(
                f"the documents have over {max_patterns} combinations of sources; use coarser sources"
            )
        return cls(
            doc_sizes,
            metrics["documents"],
            {tuple(pattern): words for pattern, words in patterns},
            membership,
        )

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Word count per source, ordered by source name (code point order, null last)."""
        sizes = Counter()
        for pattern, words in self.patterns.items():
            sizes.update(dict.fromkeys(pattern, words))
        return dict(
            sorted(sizes.items(), key=lambda item: (item[0] is None, item[0] or ""))
        )


def _with_cumulative_words(census: Census, seed: int) -> DataFrame:
    """Add each document's word offset in its pattern's seeded order (``before``) and the pattern's total ``words``.

    The cumulative sum is computed in small hash buckets, so a dominant pattern does not cause task skew.
    """
    num_partitions = int(
        census.sized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = max(
        _BUCKETS_PER_TASK * num_partitions, census.documents // _DOCS_PER_BUCKET
    ).bit_length()
    sort_key = F.xxhash64("row_key", F.lit(seed))
    bucketed = census.sized.withColumns(
        {
            "pattern": F.to_json("sources"),
            "lot": sort_key,
            "stretch": F.shiftright(sort_key, 64 - bucket_bits),
        }
    )
    pattern_window = Window.partitionBy("pattern")
    buckets = bucketed.groupBy("pattern", "stretch").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "pattern",
        "stretch",
        (F.sum("size").over(pattern_window.orderBy("stretch")) - F.col("size")).alias(
            "earlier"
        ),
        F.sum("size").over(pattern_window).alias("words"),
    )
    bucket_window = Window.partitionBy("pattern", "stretch").orderBy("lot", "row_key")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = join_lookup(
        bucketed.withColumn("so_far", running_total), buckets, ["pattern", "stretch"]
    )
    return with_offsets.withColumn("before", F.expr("earlier + so_far - size"))


def build_pattern_lookup(
    spark: SparkSession, patterns: Iterable[Pattern], **columns: pa.Array
) -> DataFrame:
    """Build a small lookup table of per-pattern values, with ``pattern`` as the join key."""
    table = pa.table({"pattern": pa.array(patterns, pa.list_(pa.string())), **columns})
    return spark.createDataFrame(table).withColumn("pattern", F.to_json("pattern"))


def mix_sources(
    census: Census,
    targets: Mapping[Source, float],
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample each source to its target word count, using no document more than ``max_repeats`` times.

    Returns each row's ``doc_id``, ``row_key``, ``pattern`` and ``size``, its sampled word count including repeats
    (``taken``), and a per-source breakdown of that count (``credits``). Targets are met exactly when the data
    allows. At most one document per pattern is partially sampled, regardless of length, and null or empty texts
    contribute nothing. Duplicate rows and rows with a null ID count as separate documents. The result is
    deterministic for a given seed, regardless of row order. Other columns are ignored, and empty input
    returns no rows.
    """
    flow = route_words(
        census.patterns,
        {source: round(words) for source, words in targets.items()},
        max_repeats,
    )
    # Assign each of a pattern's sources a consecutive range of word offsets, starting at 0.
    ends = [
        list(
            accumulate((flow[pattern].get(source, 0) for source in pattern), initial=0)
        )
        for pattern in flow
    ]
    boundaries = build_pattern_lookup(
        census.sized.sparkSession, flow, ends=pa.array(ends, pa.list_(pa.int64()))
    )
    plan = join_lookup(_with_cumulative_words(census, seed), boundaries, ["pattern"])

    def count_words_before(position: Column) -> Column:
        """Count the document's words among the first ``position`` words of its pattern, with wraparound."""
        words = F.greatest("words", F.lit(1))
        last_pass = F.least(
            F.greatest(position % words - F.col("before"), F.lit(0)), F.col("size")
        )
        return F.call_function("div", position, words) * F.col("size") + last_pass

    def build_credit(source: Column, index: Column) -> Column:
        words = count_words_before(F.col("ends")[index + 1]) - count_words_before(
            F.col("ends")[index]
        )
        return F.struct(source.alias("source"), words.alias("words"))

    sampled_words = count_words_before(F.element_at("ends", -1))
    credits = F.transform("sources", build_credit)
    return plan.select(
        "doc_id",
        "row_key",
        "pattern",
        "size",
        sampled_words.alias("taken"),
        credits.alias("credits"),
    )


def resample_documents(docs: DataFrame, census: Census, mix: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with all columns, each repeated as many times as ``mix`` specifies.

    Texts are never truncated: a partially sampled document is rounded to the nearest number of copies.
    """
    copies = F.zeroifnull(F.round(F.try_divide("taken", "size"))).cast("int")
    # Duplicate rows share a key, so sum their copies and replicate only the first row.
    copy_counts = mix.groupBy("row_key").agg(
        F.sum(copies).alias("copies"), F.count("*").alias("alike")
    )
    copy_counts, metrics = materialize_with_metrics(
        copy_counts.filter("copies > 0"), alike=F.max("alike")
    )
    rows = docs.select(
        _row_key(census.membership).alias("row_key"), F.struct("*").alias("row")
    )
    if (metrics["alike"] or 0) > 1:
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy(F.to_json("row"))
        )
        rows = rows.withColumn("place", row_number).filter("place = 1")
    sampled_rows = rows.join(copy_counts.hint("shuffle_hash"), "row_key")
    return sampled_rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
