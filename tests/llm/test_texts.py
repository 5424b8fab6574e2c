"""Tests for the array kernels shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.llm.parcels import pack, unpack
from lapsewatch.llm.texts import Words, text_slices, sliding_window_argmin

TEXTS = st.lists(st.text("aB é\t\n\x00\u00a0\U0001f600", max_size=12), max_size=8)


@given(TEXTS)
def test_word_splitting_matches_bytes_split_per_text(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:], fold_case=True)
    actual = [
        words.spellings[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [text.encode().lower().split() for text in texts]


@given(TEXTS)
def test_slices_cover_all_texts_within_byte_limit(texts):
    chunks = [
        texts[row_slice] for row_slice in text_slices(pa.array(texts, pa.string()), 10)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= 10 for chunk in chunks
    )


@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 9))
def test_sliding_window_argmin_returns_first_index_on_ties(values, width):
    starts = range(len(values) - width + 1)
    expected = [start + np.argmin(values[start : start + width]) for start in starts]
    assert (
        sliding_window_argmin(np.array(values, np.uint64) << 32, width).tolist()
        == expected
    )


@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.booleans())))
def test_pack_unpack_round_trip(records):
    dtype = np.dtype([("key", "<u8"), ("flag", "?")])
    assert unpack(pack(np.array(records, dtype)), dtype).tolist() == records
