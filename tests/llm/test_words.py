"""Tests for word tokenization and for the integer packing used in shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayflow.llm import parcels, words
from quayflow.llm.arrays import lengths_to_offsets
from tests.llm.corpus import split_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\r\x0bab\x00\u00a0é\U0001f6a2")),
    st.integers(0, 2),
)
def test_split_words_matches_regex_reference(texts, offset):
    actual = words.split_words(pa.array(texts, pa.string())[offset:])
    words_per_text = pa.LargeListArray.from_arrays(
        actual.offsets, actual.strings
    ).to_pylist()
    assert words_per_text == [split_words(text) for text in texts[offset:]]


def test_slices_are_bounded_and_cover_every_text():
    long_text = "x" * (words.SLICE_BYTES // 3)
    texts = [long_text] * 7 + [None, long_text * 9, ""]
    slices = words.compute_text_slices(pa.array(texts))
    assert [text for row_slice in slices for text in texts[row_slice]] == texts
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 3


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 99), min_size=1)
    )
)
def test_integer_packing_round_trips(int_lists):
    values = np.array([value for int_list in int_lists for value in int_list], np.int64)
    offsets = lengths_to_offsets(
        np.array([len(int_list) for int_list in int_lists], np.int64)
    )
    packed_varints = parcels.pack_varints(
        parcels.delta_encode(values, offsets), offsets
    )
    assert np.array_equal(
        parcels.delta_decode(*parcels.unpack_varints(packed_varints)), values
    )
    for i, int_list in enumerate(int_lists):
        assert (
            list(
                parcels.delta_decode(
                    *parcels.unpack_varints(packed_varints.slice(i, 1))
                )
            )
            == int_list
        )
        packed_raw = parcels.pack_raw(values, offsets).slice(i, 1)
        assert list(parcels.unpack_raw(packed_raw, "i8")[0]) == int_list
