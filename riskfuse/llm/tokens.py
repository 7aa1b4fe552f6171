"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskfuse.llm.batches import Words, to_list_array, flat_lists, lengths_to_offsets

# Capacity of the per-worker word cache (about 30 bytes per word), and the tokenizer batch size.
_KNOWN_WORDS = 1_500_000
_WORDS_PER_CALL = 256

_SPACING_PROBE = " One  two's,\tthree\n\n4 5 "


class TextEncoder:
    """A serializable tokenizer, so executors do not need a copy of the tokenizer file.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In that case,
    ``word_by_word`` lets each worker cache the ids of each distinct word, which is several times faster.
    """

    def __init__(self, tokenizer_file: str | Path, word_by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        self._known = self._tokenized(pa.array([], pa.string()))
        per_word_ids = [
            token_id for word in _SPACING_PROBE.split() for token_id in self._ids(word)
        ]
        if word_by_word and per_word_ids != self._ids(_SPACING_PROBE):
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it cannot go word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets. No special tokens are added."""
        if not self._word_by_word:
            return flat_lists(
                pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
            )
        words = Words.of(texts)
        token_ids, word_offsets = flat_lists(
            self._ids_of_words(words.vocabulary.cast(pa.string())).take(words.codes)
        )
        return token_ids, word_offsets[words.offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        cached_entries = self._known.filter(pc.is_in(self._known["word"], words))
        new_entries = self._tokenized(
            words.filter(pc.invert(pc.is_in(words, cached_entries["word"])))
        )
        self._known = pa.concat_tables([self._known, new_entries]).slice(
            0, _KNOWN_WORDS
        )
        lookup = pa.concat_tables([cached_entries, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _tokenized(self, words: pa.Array) -> pa.Table:
        token_ids = []
        lengths = []
        word_list = words.to_pylist()
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return pa.table(
            {
                "word": words,
                "ids": to_list_array(
                    np.array(token_ids, np.uint32), lengths_to_offsets(lengths)
                ),
            }
        )
