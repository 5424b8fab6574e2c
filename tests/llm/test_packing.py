"""Tests that sequence packing emits every token exactly once, with minimal padding."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewatch.llm.packing import (
    BestFitPacker,
    Packing,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from lapsewatch.llm.queries import PACKING_VOCABULARY, packing_report
from lapsewatch.llm.tokenizing import text_encoder, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    read_sample_rows,
)

VOCABULARY_PATH = vocabulary_path(PACKING_VOCABULARY)
TEXT_FRAGMENTS = [
    "It",
    "'s",
    "ΑΣ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    *"eJ\u030c4.,! \t\x0b\x01\x1c\xa0",
]


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "byte_bpe_50k.json"])
def encoders(request):
    path = vocabulary_path(request.param)
    return text_encoder(path), Tokenizer.from_file(path)


def reference_token_ids(rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(VOCABULARY_PATH).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encodings)
    ]


def sequence_lengths(pieces):
    """Return the sorted sequence lengths, asserting that each sequence is contiguous."""
    piece_lengths = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sum(piece_lengths[piece.sequence_id]) and piece.length > 0
        )
        piece_lengths[piece.sequence_id].append(piece.length)
    return sorted(map(sum, piece_lengths.values()))


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize(
    ("max_padding", "closed", "still_open"),
    [(10, [[7, 2]], [[6], [5]]), (0, [[7, 2, 1], [5, 5]], [])],
)
def test_best_fit_closes_fullest_window(max_padding, closed, still_open):
    packer = BestFitPacker(
        Packing(1, capacity=10, open_windows=2, max_padding=max_padding)
    )
    emitted = list(
        packer.pack(Piece(0, size, 0, np.zeros(size)) for size in (5, 7, 2, 6))
    )
    assert [[len(piece.ids) for piece in window.pieces] for window in emitted] == closed
    assert [
        [len(piece.ids) for piece in window.pieces] for window in packer.open
    ] == still_open


def test_report_covers_every_token_once_with_minimal_padding(spark, data_dir):
    pieces = packing_report(spark, data_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, token_ids in reference_token_ids(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    ):
        doc_pieces = pieces_by_doc.pop(doc_id)
        assert [0, *accumulate(p.length for p in doc_pieces)] == [
            *(p.start for p in doc_pieces),
            len(token_ids),
        ]
        for piece in doc_pieces:
            expected_ids = np.array(
                token_ids[piece.start : piece.start + piece.length], "<u4"
            )
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(expected_ids),
                len(token_ids),
            )
    lengths = sequence_lengths(pieces)
    assert not pieces_by_doc and 2048 - 16 <= lengths[1] <= lengths[-1] <= 2048


def test_packs_edge_cases_and_remainders_across_partitions(spark):
    packing = Packing(end_id=1, capacity=100, open_windows=3, max_padding=4)
    pieces_df = pack_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS, 7), VOCABULARY_PATH, packing
    )
    rows = pieces_df.collect()
    actual = [
        (row.doc_id, row.start + i, token_id)
        for row in rows
        for i, token_id in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]
    encoded_docs = reference_token_ids(EDGE_CASE_DOCUMENTS)
    expected = [
        (doc_id, *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert 96 <= sequence_lengths(rows)[1] <= sequence_lengths(rows)[-1] <= 100


@pytest.mark.parametrize(("text", "padding"), [("a b c", []), ("a b c d", [7] * 5)])
def test_pads_sequences_unless_length_is_power_of_two(spark, text, padding):
    packing = Packing(end_id=1, capacity=10)
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, text)]), VOCABULARY_PATH, packing
    )
    [sequence] = build_padded_sequences(pieces_df, packing, pad_id=7).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == reference_token_ids([(1, text)])[0][1] + padding
    )


def test_empty_table(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), VOCABULARY_PATH, Packing(end_id=1)
        ).collect()
        == []
    )
