"""Tests for sequence packing, checking that pieces round-trip to each document's token IDs."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfuse.llm import queries, tokens
from riskfuse.llm.documents import read_corpus_table
from riskfuse.llm.packing import (
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_windows,
)
from riskfuse.llm.tokens import TextEncoder
from tests.llm.corpora import make_df, make_edge_case_rows
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def tokenizer(tokenizers):
    return Tokenizer.from_file(str(tokenizers / "word_bpe_49k.json"))


@pytest.fixture
def encoder(tokenizers):
    return TextEncoder(tokenizers / "word_bpe_49k.json", word_by_word=True)


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def check_contiguous_pieces(
    pieces: list, group_col: str, offset_col: str
) -> dict[int, int]:
    """Assert that each group's pieces are contiguous from offset 0 and return the total length per group."""
    lengths_by_group = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert (
            piece[offset_col] == sum(lengths_by_group[piece[group_col]])
            and piece.length > 0
        )
        lengths_by_group[piece[group_col]].append(piece.length)
    return {key: sum(lengths) for key, lengths in lengths_by_group.items()}


def test_job_packs_every_token_once_with_minimal_padding(spark, small_data, tokenizer):
    docs = collect_rows(
        read_corpus_table(spark, small_data, "documents").select("doc_id", "text")
    )
    ids = {doc_id: encode_token_ids(tokenizer, text) for doc_id, text in docs}
    pieces = queries.packed_pieces(spark, small_data)
    pieces = pieces.collect()
    assert check_contiguous_pieces(pieces, "doc_id", "start") == {
        doc_id: len(encoded) // 4 for doc_id, encoded in ids.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id]) // 4
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
    lengths = check_contiguous_pieces(pieces, "sequence_id", "offset").values()
    assert (
        max(lengths) == 2048
        and sum(length not in (512, 1024, 2048) for length in lengths) <= 1
    )


def test_word_by_word_encoding_matches_full_text_encoding(
    tokenizer, encoder, monkeypatch
):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 50)
    fragments = st.sampled_from(
        [" ", "\n", " ", "́", "\x1c", "'s", "ΑΣ", "İ", "<|endoftext|>", "12", "it", "!"]
    )

    @given(st.lists(st.lists(fragments | st.text(max_size=3)).map("".join), max_size=4))
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    check()


def test_tokenizer_that_encodes_whitespace_requires_full_text_mode(tokenizers):
    tokenizer_path = tokenizers / "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="white space"):
        TextEncoder(tokenizer_path, word_by_word=True)
    ids, _ = TextEncoder(tokenizer_path).encode(pa.array(["two  words", ""]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(tokenizer_path)).encode("two  words").ids
    )


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    windows = plan_windows([13, 3, 7, 1, 16 + 4, 2], tiers=[4, 8, 16])
    layouts = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert layouts == [(16, [16]), (16, [13, 3]), (8, [7, 1]), (4, [4]), (4, [2])]


@given(st.lists(st.integers(1, 70), max_size=200))
def test_windows_are_full_and_steps_are_balanced(lengths):
    windows = plan_windows(lengths, tiers=[8, 16, 32])
    assert all(
        sum(piece.length for piece in window.pieces) == window.tier
        for window in windows[:-1]
    )
    for doc_index, length in enumerate(lengths):
        starts, sizes = zip(
            *sorted(
                (p.start, p.length)
                for w in windows
                for p in w.pieces
                if p.document == doc_index
            )
        )
        assert [*starts, length] == list(accumulate(sizes, initial=0))

    steps = defaultdict(list)
    for window, step, device in balance_steps(windows, devices=2, device_tokens=32):
        steps[step].append((window, device))
    for step, next_step in zip(steps.values(), list(steps.values())[1:]):
        (tier,) = {window.tier for window, _ in step}
        if next_step[0][0].tier == tier:
            assert [
                sum(tier for _, device in step if device == device_id)
                for device_id in (0, 1)
            ] == [32, 32]
            assert min(w.attention_cost for w, _ in step) >= max(
                w.attention_cost for w, _ in next_step
            )


def test_result_is_independent_of_partitioning(spark, small_data, encoder):
    docs = read_corpus_table(spark, small_data, "documents")
    baseline, repartitioned = (
        pack_documents(df, encoder, 1, pool_bytes=100_000)
        for df in (docs, docs.repartition(5))
    )
    assert_rows_equal(baseline, collect_rows(repartitioned))
    for sequence in assemble_sequences(baseline, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.tier and set(ids[sum(sequence.lengths) :]) <= {7}


def test_edge_case_rows_are_packed_without_losing_tokens(odd_docs, tokenizer, encoder):
    packed = defaultdict(bytearray)
    for piece in pack_documents(odd_docs, encoder, 1).orderBy("start").collect():
        packed[piece.doc_id, piece.copy, piece.doc_tokens] += piece.ids
    actual = [(doc_id, zlib.crc32(ids)) for (doc_id, _, _), ids in packed.items()]
    assert_rows_equal(
        actual,
        [
            (doc_id, zlib.crc32(encode_token_ids(tokenizer, text)))
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_heavily_duplicated_row_is_distributed_across_pools(spark, encoder):
    pieces = pack_documents(
        make_df(spark, [(1, "word " * 20)] * 3000), encoder, 1, pool_bytes=20_000
    )
    pool_counts = collect_rows(
        pieces.filter("start = 0").groupBy(F.shiftright("sequence_id", 32)).count()
    )
    assert len(pool_counts) > 20 and max(count for _, count in pool_counts) < 200
    assert (
        list(check_contiguous_pieces(pieces.collect(), "copy", "start").values())
        == [21] * 3000
    )


def test_empty_input_returns_no_rows(no_docs, encoder):
    assert pack_documents(no_docs, encoder, 1).isEmpty()
