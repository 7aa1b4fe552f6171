"""Language-agnostic surface features of documents and lines, used by the quality models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskfuse.llm.batches import Words, offsets_to_segment_ids, segment_sums, utf8_bytes

# ASCII character classes. All other bytes are treated as lowercase letters.
_CHAR_CLASSES = {
    "spaces": b" \t\n\v\f\r",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets": b"\"'()[]{}-/",
    "symbols": b"#*$%&|<>@^~=+_\\`",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
            if byte in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)

SHAPE_FEATURES = (
    "small_letters",
    *_CHAR_CLASSES,
    "short_words",
    "letterless_words",
    "stutter",
    "repeated_phrases",
    "word_length",
    "length",
)


def shape_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of ``SHAPE_FEATURES`` per text. Ratios are square-root transformed to amplify small values."""
    data, offsets = utf8_bytes(texts)
    num_classes = len(_CHAR_CLASSES) + 1
    char_counts = np.bincount(
        offsets_to_segment_ids(offsets) * num_classes + _BYTE_TO_CHAR_CLASS.take(data),
        minlength=len(texts) * num_classes,
    )
    char_ratios = (
        char_counts.reshape(-1, num_classes) / np.maximum(np.diff(offsets), 1)[:, None]
    )

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    safe_word_counts = np.maximum(words.counts, 1)
    equals_next_word = np.zeros(len(words.codes), bool)
    bigram_starts = words.window_starts(2)
    equals_next_word[bigram_starts] = (
        words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    )
    word_feature_counts = (
        words.total(word_lengths <= 3),
        words.total(pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))),
        segment_sums(equals_next_word, words.offsets),
        words.repeated_words(3),
    )
    return np.column_stack(
        [
            np.sqrt(char_ratios),
            *(np.sqrt(count / safe_word_counts) for count in word_feature_counts),
            np.log1p(words.total(word_lengths) / safe_word_counts) / 2,
            np.log1p(words.counts) / 8,
        ]
    )
