"""Test substring deduplication against brute force, and the k-way merge against a plain sort."""

import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.llm import suffix_dedup
from lapsewatch.llm.corpus import select_keyed_texts
from lapsewatch.llm.loser_tree import merge_runs
from lapsewatch.llm.queries import repeat_report
from lapsewatch.llm.suffix_dedup import remove_repeats
from lapsewatch.llm.suffix_runs import (
    ROW_KEY_FIELDS,
    AnchorConfig,
    Run,
    Suffixes,
    extract_anchored_suffixes,
    common_prefix_lengths,
    build_sorted_runs,
)
from lapsewatch.llm.texts import to_bytes_and_offsets
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"a" * 40]), max_size=5
).map(b"".join)
parametrize_routes = pytest.mark.parametrize(
    "route", [{}, {"max_direct": 1}], ids=["direct", "relayed"]
)


def reference_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = True
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), list(
            zip(span_bounds[::2], span_bounds[1::2])
        ), kept_bytes


def run_suffix_dedup(spark, rows, length, **settings):
    results = remove_repeats(
        make_documents_df(spark, rows), length, **settings
    ).collect()
    return to_sorted_tuples(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), r.kept_bytes) for r in results
    )


def build_suffix_entries(texts, anchoring):
    keys = np.array([(i, 0) for i in range(len(texts))], ROW_KEY_FIELDS)
    return Suffixes.joined(
        list(
            extract_anchored_suffixes(
                *to_bytes_and_offsets(pa.array(texts)), keys, anchoring
            )
        )
    )


@given(st.lists(st.lists(BYTE_STRINGS, max_size=6).map(sorted), max_size=7))
def test_loser_tree_returns_sorted_order_and_lcp_lengths(runs):
    strings = sum(runs, [])
    lcps = [length for run in runs for length in common_prefix_lengths(run).tolist()]
    order, merged_lcps = merge_runs(strings, lcps, [0, *accumulate(map(len, runs))])
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)
    assert merged_lcps == [
        len(commonprefix(pair)) for pair in pairwise([b"", *sorted(strings)])
    ]


def test_merge_skips_known_common_prefixes():
    class PrefixGuardedBytes(bytes):
        def __getitem__(self, key):
            assert (key.start if isinstance(key, slice) else key) >= 100
            return bytes(self)[key]

    heads = [b"x" * 100 + tail for tail in (b"a", b"b")]
    guarded = [PrefixGuardedBytes(b"x" * 100 + tail) for tail in (b"cz", b"ca")]
    order, _ = merge_runs(
        [heads[0], guarded[0], heads[1], guarded[1]], [0, 100, 0, 100], [0, 2, 4]
    )
    assert order == [0, 2, 3, 1]


def test_front_coding_round_trips_and_suffixes_are_sparse():
    text = generate_text(1, 3000)
    suffixes = build_suffix_entries([text, text[50:]], AnchorConfig(200))
    assert len(suffixes.entries) < 2 * len(text) / 50
    [(_, run)] = build_sorted_runs(suffixes, np.zeros(len(suffixes.entries), int))
    decoded = Run.decoded(*run.front_coded())
    assert decoded.suffixes.entries == sorted(suffixes.entries)
    assert np.array_equal(decoded.suffixes.places, run.suffixes.places)


def test_multi_pass_bucket_merge_matches_brute_force(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_ENTRIES_PER_SORT", 20)
    anchoring = AnchorConfig(30)
    texts = [generate_text(n % 25, 40, vocabulary=4) for n in range(40)]
    suffixes = build_suffix_entries(texts, anchoring)
    runs = build_sorted_runs(suffixes, suffixes.places["id"])
    rows = [
        dict(zip(["headers", "tails"], run.front_coded()), settled=None)
        for _, run in runs
    ]
    batches = suffix_dedup._merge_bucket([pa.RecordBatch.from_pylist(rows)], anchoring)
    spans = [span for batch in batches for span in batch.to_pylist()]
    expected = reference_suffix_dedup(list(enumerate(texts)), 30)
    assert {
        (span["id"], pos) for span in spans for pos in range(span["start"], span["end"])
    } == {
        (doc_id, pos)
        for doc_id, _, doc_spans, _ in expected
        for span in doc_spans
        for pos in range(*span)
    }


def test_report_matches_brute_force(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_suffix_dedup(rows, 200)
    ]
    assert to_sorted_tuples(
        repeat_report(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


@parametrize_routes
def test_boundary_conditions_and_edge_case_documents(spark, route):
    letters = "".join(random.Random(0).choices("abcdefgh", k=2000))
    rows = [(1, f"1{letters[:199]}1"), (2, f"2{letters[:199]}2"), (3, letters[200:400])]
    rows += [(4, f"4{letters[200:400]}4"), (5, letters[400:500]), (6, letters[500:600])]
    rows += [
        (7, letters[400:600]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, letters[600:850] * 2),
    ]
    rows += [
        (11, f"é{letters[900:1100]}é"),
        (12, f"©{letters[900:1100]}è"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert run_suffix_dedup(spark, rows, 200, **route) == to_sorted_tuples(
        reference_suffix_dedup(rows, 200)
    )


@pytest.mark.parametrize("length", [1, 13, 24])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 300)))) for n in range(40)]
    assert run_suffix_dedup(spark, rows, length) == to_sorted_tuples(
        reference_suffix_dedup(rows, length)
    )


@parametrize_routes
def test_hot_prefixes_with_shuffle_join_match_brute_force(spark, monkeypatch, route):
    monkeypatch.setattr(suffix_dedup, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(suffix_dedup, "_SAMPLE_SHARE", 1.0)
    line = generate_text(1, 19)
    passage = generate_text(2, 60)
    rows = [
        (
            n,
            f"{generate_text(n, 9, 3)} {line} {generate_text(n + 300, 9, 3)} {passage * (n % 2)} {generate_text(-n, 30)}",
        )
        for n in range(10, 160)
    ]
    assert len(
        suffix_dedup._find_hot_prefixes(
            select_keyed_texts(make_documents_df(spark, rows)), AnchorConfig(200)
        )
    )
    assert run_suffix_dedup(spark, rows, 200, **route) == to_sorted_tuples(
        reference_suffix_dedup(rows, 200)
    )


@parametrize_routes
def test_empty_table(spark, route):
    assert run_suffix_dedup(spark, [], 200, **route) == []
