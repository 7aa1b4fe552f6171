"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's *strength* is a weighted sum of its features, and the log-odds that it is preferred to another
document equal their difference in strength. The weights minimise the logistic loss on feature
differences over a bounded sample of preference pairs. Pairwise comparisons give no absolute decision
threshold, so it is set at a quantile of the strengths across the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.lake import materialize, materialize_with_metrics
from riskfuse.llm.batches import (
    Words,
    to_list_array,
    flat_lists,
    hash_strings,
    offsets_to_segment_ids,
    apply_text_udf,
)
from riskfuse.llm.sampling import sample_per_group, sample_rows
from riskfuse.llm.shapes import SHAPE_FEATURES, shape_features
from riskfuse.operators.partitioning import estimate_num_partitions

_WORD_BUCKETS = 256
_NUM_FEATURES = len(SHAPE_FEATURES) + _WORD_BUCKETS

# Scale down the many word features relative to the few shape features to avoid overfitting small samples.
_WORD_SCALE = 0.25

_NEWTON_STEPS = 25

# Histogram bins per unit of strength. Quantiles are exact up to this resolution.
_BINS_PER_UNIT = 256


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    buckets = (hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_BUCKETS).astype(
        np.int64
    )[words.codes]
    counts = np.bincount(
        offsets_to_segment_ids(words.offsets) * _WORD_BUCKETS + buckets,
        minlength=len(texts) * _WORD_BUCKETS,
    )
    term_frequencies = (
        counts.reshape(-1, _WORD_BUCKETS) / np.maximum(words.counts, 1)[:, None]
    )
    return np.hstack(
        [shape_features(texts, words), _WORD_SCALE * np.sqrt(term_frequencies)]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        _extract_features(texts).astype(np.float32).ravel(),
        np.arange(len(texts) + 1) * _NUM_FEATURES,
    )


def preferences_from_labels(
    labelled_df: DataFrame, docs_per_label: int = 1000, rivals: int = 4
) -> DataFrame:
    """Build ``better``/``worse`` preference pairs from rows with ``text`` and a boolean ``label``.

    Up to ``docs_per_label`` texts are sampled per class, and each is paired with about ``rivals`` texts from the
    other class, or more if it is in the minority class. Returns no pairs if only one class is present.
    """
    sample_df = sample_per_group(
        labelled_df.select("text", "label"), "label", "text", docs_per_label
    )
    sample_df, label_counts = materialize_with_metrics(
        sample_df, good=F.count_if("label"), bad=F.count_if(~F.col("label"))
    )
    good_is_majority = label_counts["good"] >= label_counts["bad"]
    majority_df, minority_df = (
        sample_df.filter(F.col("label") == label)
        for label in (good_is_majority, not good_is_majority)
    )
    pair_index = F.explode(
        F.sequence(F.col("place") * rivals, (F.col("place") + 1) * rivals - 1)
    )
    exploded_df = majority_df.select(
        F.col("text").alias("one"), pair_index.alias("turn")
    )
    pairs_df = exploded_df.withColumn(
        "place", F.col("turn") % max(1, min(label_counts.values())) + 1
    ).join(minority_df, "place")
    return pairs_df.select(
        *(("one", "text") if good_is_majority else ("text", "one"))
    ).toDF("better", "worse")


def fit_ranker(
    preferences_df: DataFrame, max_pairs: int = 20_000, ridge: float = 1e-4
) -> np.ndarray:
    """Fit feature weights on a sample of at most ``max_pairs`` pairs of ``better`` and ``worse`` texts.

    Pairs are deduplicated. If there are no pairs, all weights are 0.
    """
    sample_df = sample_rows(
        preferences_df.select("better", "worse"), F.struct("better", "worse"), max_pairs
    )
    sample_df = sample_df.repartition(
        estimate_num_partitions(sample_df.sparkSession, 0), "place"
    )
    feature_cols = [
        apply_text_udf(_extract_feature_lists, "array<float>", name).alias(name)
        for name in ("better", "worse")
    ]
    diffs_df = sample_df.select("place", *feature_cols).select(
        "place", F.zip_with("better", "worse", lambda a, b: a - b)
    )
    feature_diffs = (
        flat_lists(diffs_df.toArrow().sort_by("place").column(1))[0]
        .reshape(-1, _NUM_FEATURES)
        .astype(float)
    )

    weights = np.zeros(_NUM_FEATURES)
    penalty = ridge * max(1, len(feature_diffs))
    for _ in range(_NEWTON_STEPS):
        error_prob = (1 - np.tanh(feature_diffs @ weights / 2)) / 2
        hessian = (
            feature_diffs.T * (error_prob * (1 - error_prob))
        ) @ feature_diffs + penalty * np.eye(_NUM_FEATURES)
        step = np.linalg.solve(
            hessian, feature_diffs.T @ error_prob - penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _strength_bin() -> Column:
    return F.floor(F.col("strength") * _BINS_PER_UNIT).alias("bin")


@dataclass(frozen=True)
class Ranking:
    """The materialized ``doc_id`` and ``strength`` of all documents, with candidate thresholds in ``cuts``.

    Each threshold lies midway between two non-empty strength bins, or outside their range. Features and
    weights are bounded, so the number of thresholds is also bounded.
    """

    strengths: DataFrame
    cuts: np.ndarray
    shares_below: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, weights: np.ndarray) -> "Ranking":
        """Rank ``doc_id``/``text`` rows. Identical texts tie, and a null or empty text has strength 0.

        Each row is scored independently on its full text, including duplicates and rows with a null id.
        Other columns are ignored, and empty input produces no rows.
        """
        strength = apply_text_udf(
            lambda texts: pa.array((_extract_features(texts) * weights).sum(axis=1)),
            "double",
        )
        strengths_df = materialize(docs.select("doc_id", strength.alias("strength")))
        bins, counts = np.array(
            sorted(strengths_df.groupBy(_strength_bin()).count().collect()) or [(0, 1)]
        ).T
        bin_centers = (bins + 0.5) / _BINS_PER_UNIT
        thresholds = np.concatenate(
            [
                bin_centers[:1] - 1,
                (bin_centers[:-1] + bin_centers[1:]) / 2,
                bin_centers[-1:] + 1,
            ]
        )
        return cls(
            strengths_df, thresholds, np.append(0, counts.cumsum()) / counts.sum()
        )

    def best_quantile(self, labelled_df: DataFrame) -> float:
        """Return the quantile that misclassifies the fewest rows, given their ``strength`` and boolean ``label``.

        Among tied thresholds, the one closest to their midpoint is chosen. Returns 0 for empty input.
        """
        bin_totals = (
            labelled_df.groupBy(_strength_bin())
            .agg(F.sum(F.when(F.col("label"), 1).otherwise(-1)))
            .collect()
        )
        if not bin_totals:
            return 0.0
        bins, net_positives = np.array(sorted(bin_totals)).T
        errors = np.append(0, net_positives.cumsum())[
            np.searchsorted((bins + 0.5) / _BINS_PER_UNIT, self.cuts)
        ]
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = self.cuts[best_indices[[0, -1]]].mean()
        return float(
            self.shares_below[
                best_indices[np.abs(self.cuts[best_indices] - midpoint).argmin()]
            ]
        )

    def classify(self, quantile: float) -> DataFrame:
        """Return each ``doc_id`` and ``strength``, with ``predicted`` 0 for the bottom ``quantile`` and 1 otherwise.

        ``score`` is the probability of being preferred to a document at the threshold, so it is at least 0.5
        exactly when 1 is predicted. Tied documents share a class, chosen to keep the split closest to the quantile.
        """
        threshold = float(self.cuts[np.abs(self.shares_below - quantile).argmin()])
        score = 1 / (1 + F.exp(threshold - F.col("strength")))
        return self.strengths.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )
