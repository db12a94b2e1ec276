"""Tests for sequence packing: exact token ID round trips, and best fit against a linear scan."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayflow.llm import queries
from quayflow.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from quayflow.llm.tokens import Encoder, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    provided,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_dir

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x85\u00a0\u2003\u3000aé1.\U0001f6a2",
    "  ",
    "'s",
    "'",
    "ll",
    " the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>"]


def make_reference_encoder(vocab_name: str = "byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(read_vocabulary(vocab_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    encode = make_reference_encoder()
    encoded = [(doc_id, np.array([*encode(text), 1], "<u4")) for doc_id, text in rows]
    return [
        (doc_id, start, len(token_ids), token_ids[start : start + capacity].tobytes())
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), capacity)
    ]


def sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    end_offsets = [
        list(accumulate(piece.length for piece in seq)) for seq in sequences.values()
    ]
    assert [[piece.offset for piece in seq] for seq in sequences.values()] == [
        [0, *offsets[:-1]] for offsets in end_offsets
    ]
    return [offsets[-1] for offsets in end_offsets]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(read_vocabulary(name))
    reference_encode = make_reference_encoder(name)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        _, (token_ids, offsets) = encoder.encode(
            [pa.array(["the a."]), pa.array(texts, pa.string())]
        )
        assert [list(part) for part in np.split(token_ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_finds_best_fit_window(case):
    capacity, lengths = case
    packer = BestFitPacker(capacity)
    used_tokens = defaultdict(int)
    for length in lengths:
        expected_offset = max(
            (size for size in used_tokens.values() if size + length <= capacity),
            default=0,
        )
        window, offset = packer.place(length)
        assert offset == used_tokens[window] == expected_offset
        used_tokens[window] += length


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randrange(60)) for _ in range(150)
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4]), (4, "another text")]
    input_df = with_clashing_columns(documents(spark, rows))
    options = {"end_id": 1, "sequence_length": 50, "documents_per_pool": 40}
    packed_df = pack_documents(input_df, read_vocabulary(), **options)
    pieces = packed_df.collect()
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ]
    assert_same_rows(actual, expected_pieces(rows, 50))
    assert max(sequence_lengths(pieces)) == 50
    repartitioned_df = input_df.repartition(3)
    assert_same_rows(
        pack_documents(repartitioned_df, read_vocabulary(), **options), pieces
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(1, "a b c d e f"), (2, "a b"), (3, "a b c"), (4, "a b c d e f g h")]
    packed_df = pack_documents(
        documents(spark, rows), read_vocabulary(), end_id=1, sequence_length=10
    )
    sequences = assemble_sequences(packed_df, pad_id=7, sequence_length=10).collect()
    token_ids = {doc_id: [*make_reference_encoder()(text), 1] for doc_id, text in rows}
    actual = {
        tuple(row.lengths): list(np.frombuffer(row.ids, "<u4")) for row in sequences
    }
    assert actual == {
        (9,): [*token_ids[4], 7],
        (7, 3): token_ids[1] + token_ids[2],
        (4,): token_ids[3],
    }


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), read_vocabulary(), end_id=1).isEmpty()


def test_packs_provided_documents_with_low_padding_overhead(spark):
    pieces = queries.packed_pieces(spark, get_data_dir("sf0.01")).collect()
    expected = expected_pieces(
        provided("documents", "doc_id", "text", scale="sf0.01"), 2048
    )
    assert_same_rows(
        [
            (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
            for piece in pieces
        ],
        [(*piece[:3], zlib.crc32(piece[3])) for piece in expected],
    )
    assert 0.99 * 2048 < np.mean(sequence_lengths(pieces)) <= 2048
