"""Language identification by cross-parsing, following Ziv and Merhav (1993).

A text is greedily parsed from left to right into the longest phrases that occur in a language's *exemplar*,
a sample of its labelled text. A suffix automaton of the exemplar finds them in one step per byte. Each phrase
costs the bits of a pointer into the exemplar, which normalizes for exemplar length, and the language that
encodes the text in the fewest bits is predicted. Prediction is a projection and requires no shuffle.
"""

import math
from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfuse.lake import materialize_with_metrics
from riskfuse.llm.batches import (
    to_struct_array,
    broadcast_with_worker_cache,
    lengths_to_offsets,
    apply_text_udf,
    sanitize_utf8,
    segment_sums,
    utf8_bytes,
)
from riskfuse.llm.sampling import sample_per_group

UNDETERMINED = "und"

# Parsing is vectorized over lanes of this many bytes. Phrases end at lane boundaries, equally for all languages.
_LANE_BYTES = 256

# These bytes never occur in UTF-8. They pad a text's last lane and mark unused transition slots, respectively.
_FILLER, _NO_MOVE = 0xFF, 0xFE

_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)],
    np.uint8,
)

# Phrase counts are a coarse signal, so it takes a margin of this many bits to double a language's odds.
_BITS_PER_DOUBLING = 4

# A language's baseline cost is this quantile of its texts' costs. Its limit adds this fraction of the gap to the
# raw byte cost, which tolerates names and quotations but not another language.
_USUAL_SHARE, _LEEWAY = 0.9, 0.25

# Costs vary more for short texts, so a text of n bytes may exceed the limit by this many bits times sqrt(n).
_SCATTER_BITS = 4


def _normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and text offsets, collapsing each run of ASCII non-letters to one space."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    data = _LETTER_OR_SPACE.take(data)
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton of ``symbols`` and return each state's transitions. State 0 is the start state."""
    transitions = [{}]
    suffix_link = [-1]
    max_len = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def _assign_state_offsets(states: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique positive offset so that no two transitions collide at slot ``offset + byte``."""
    offsets = []
    offset_used = bytearray(1024)
    slot_used = bytearray(1024)
    cursor = 256
    for transitions in states:
        min_byte = min(transitions, default=0)
        offset = cursor - min_byte
        while offset_used[offset] or any(
            slot_used[offset + byte] for byte in transitions
        ):
            offset += 1
        for flags in (offset_used, slot_used):
            flags.extend(bytes(offset + min_byte - cursor))
        for byte in transitions:
            slot_used[offset + byte] = True
        offset_used[offset], cursor = True, offset + min_byte
        offsets.append(offset)
    return offsets


class PhraseCounter:
    """An exemplar's suffix automaton stored as flat arrays. A failed transition starts the next phrase.

    A state is an offset into the arrays. It has a transition for a byte if slot ``offset + byte`` is labelled
    with that byte. Offset 0 has no transitions.
    """

    def __init__(self, exemplar: np.ndarray):
        self.bits_per_phrase = math.log2(len(exemplar) + 256)
        root_transitions, *states = _build_suffix_automaton(exemplar.tolist())
        offsets = [0, *_assign_state_offsets(states)]
        self._restarts = np.array(
            [offsets[root_transitions.get(byte, 0)] for byte in range(256)], np.int32
        )
        self._labels = np.full(max(offsets) + 256, _NO_MOVE, np.uint8)
        self._targets = np.zeros(len(self._labels), np.int32)
        for offset, transitions in zip(offsets[1:], states):
            for byte, target in transitions.items():
                self._labels[offset + byte], self._targets[offset + byte] = (
                    byte,
                    offsets[target],
                )

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes. A byte missing from the exemplar counts as its own phrase."""
        state, continuations = np.zeros((2, lanes.shape[1]), np.int32)
        for step_bytes in lanes:
            slot = state + step_bytes
            has_transition = self._labels.take(slot) == step_bytes
            state = np.where(
                has_transition,
                self._targets.take(slot),
                self._restarts.take(step_bytes),
            )
            continuations += has_transition
        return (lanes != _FILLER).sum(axis=0) - continuations


class LanguageModel:
    """Per-language exemplars, their automata, and optional cost ``limits`` in bits per byte."""

    def __init__(
        self, exemplars: Mapping[str, str], limits: Mapping[str, float] | None = None
    ):
        self.exemplars = dict(sorted(exemplars.items()))
        self.limits = dict(limits or {})
        self._counters = [
            PhraseCounter(_normalize_text_bytes(pa.array([text]))[0])
            for text in self.exemplars.values()
        ]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, confidence score, and cross-entropy under that language."""
        data, offsets = _normalize_text_bytes(texts)
        sizes = np.diff(offsets)
        padding = -sizes % _LANE_BYTES
        lane_offsets = lengths_to_offsets(sizes + padding) // _LANE_BYTES
        padded = np.insert(data, np.repeat(offsets[1:], padding), _FILLER)
        lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)

        bits = np.array(
            [
                segment_sums(c.phrases(lanes), lane_offsets) * c.bits_per_phrase
                for c in self._counters
            ]
        )
        # Include raw bytes as a baseline, so a text that no language compresses gets a low score.
        costs = np.vstack([bits, 8 * sizes])
        odds = np.exp2((costs.min(axis=0) - costs) / _BITS_PER_DOUBLING)
        return to_struct_array(
            lang_pred=pa.array(self.exemplars).take(bits.argmin(axis=0)),
            score=odds[:-1].max(axis=0) / odds.sum(axis=0),
            bits_per_byte=bits.min(axis=0) / sizes,
        )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit_languages(
    examples: DataFrame,
    docs_per_language: int = 1000,
    exemplar_chars: int = 100_000,
    model_chars: int = 4_000_000,
    calibrate: bool = True,
) -> LanguageModel:
    """Fit a model on rows of ``text`` and ``lang``, skipping rows with no language or no letters.

    Each language's exemplar is built from equal-length excerpts of a sample of at most ``docs_per_language``
    distinct texts. Exemplars are capped at ``exemplar_chars`` characters each and ``model_chars`` in total.
    The model uses about 15 bytes of memory per exemplar byte.

    With ``calibrate``, each language with at least two texts also gets a cost limit for :func:`filter_by_language`.
    """
    texts = examples.filter(_has_letter()).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    sample = sample_per_group(texts, "lang", "text", docs_per_language)
    sample, metrics = materialize_with_metrics(
        sample, languages=F.count_if(F.col("place") == 1)
    )
    max_chars = min(exemplar_chars, model_chars // max(1, metrics["languages"]))
    return LanguageModel(
        _build_exemplars(sample, max_chars),
        _calibrate_limits(sample, max_chars) if calibrate else None,
    )


def _build_exemplars(sample: DataFrame, chars_per_language: int) -> dict[str, str]:
    length = F.floor(
        chars_per_language / F.count("*").over(Window.partitionBy("lang"))
    ).cast("int")
    # The middle of a text is the least likely to be a header or a footer.
    excerpt = F.substring(
        "text",
        F.greatest((F.length("text") - length) / 2 + 1, F.lit(1)).cast("int"),
        length,
    )
    exemplar = F.array_join(F.array_sort(F.collect_list("excerpt")), " ")
    return dict(
        sample.select("lang", excerpt.alias("excerpt"))
        .groupBy("lang")
        .agg(exemplar)
        .collect()
    )


def _calibrate_limits(sample: DataFrame, chars_per_language: int) -> dict[str, float]:
    """Estimate each language's bits-per-byte limit, using every fourth text as a holdout set."""
    is_holdout = F.col("place") % 4 == 2
    model = LanguageModel(
        _build_exemplars(sample.filter(~is_holdout), chars_per_language)
    )
    predictions = sample.filter(is_holdout).select(
        "lang", _predict_language(sample, model).alias("guess")
    )
    correct_predictions = predictions.filter(F.col("lang") == F.col("guess.lang_pred"))
    baseline_costs = correct_predictions.groupBy("lang").agg(
        F.percentile("guess.bits_per_byte", _USUAL_SHARE)
    )
    return {
        lang: cost + _LEEWAY * max(8 - cost, 0)
        for lang, cost in baseline_costs.collect()
    }


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    schema = "struct<lang_pred: string, score: double, bits_per_byte: double>"
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(schema)
    if not model.exemplars:
        return undetermined
    get_model = broadcast_with_worker_cache(docs.sparkSession, model)
    return F.when(
        _has_letter(), apply_text_udf(lambda texts: get_model().identify(texts), schema)
    ).otherwise(undetermined)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``text``, returning ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte``.

    Scores range from 0 to 1, and ties go to the first language by name. A text that is null or has no
    letters gets ``und`` with a score of 0, as does every text if the model has no languages.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` is in one of ``languages`` with a score of at least ``min_score``.

    A text that exceeds its predicted language's bits-per-byte limit is treated as an unknown language and dropped.
    Languages without a limit are filtered by score alone.

    By default, all of the model's languages are allowed. If the model has no languages, only texts without
    letters are dropped.
    """
    if not model.exemplars:
        return docs.filter(_has_letter())
    is_allowed = F.col("guess.lang_pred").isin(
        list(model.exemplars if languages is None else languages)
    )
    scored = docs.filter(_has_letter()).select(
        F.struct("*").alias("row"), _predict_language(docs, model).alias("guess")
    )
    limits = F.create_map(
        *(
            F.lit(x)
            for lang in model.exemplars
            for x in (lang, model.limits.get(lang, math.inf))
        )
    )
    tolerance = _SCATTER_BITS / F.sqrt(F.octet_length("row.text"))
    within_limit = (
        F.col("guess.bits_per_byte") <= limits[F.col("guess.lang_pred")] + tolerance
    )
    return scored.filter(
        is_allowed & within_limit & (F.col("guess.score") >= min_score)
    ).select("row.*")
