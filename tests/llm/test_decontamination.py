"""Tests for benchmark overlap detection against a brute-force n-gram comparison."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lapsewatch.llm import decontamination
from lapsewatch.llm.decontamination import (
    ContaminationRule,
    benchmark_overlap,
    drop_contaminated,
)
from lapsewatch.llm.queries import contamination_report
from lapsewatch.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(rows, items, window=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def collect_overlap(spark, rows, items, window=13):
    benchmark = create_small_dataframe(spark, items, "item_id long, text string")
    overlap = benchmark_overlap(
        make_documents_df(spark, rows), benchmark, ContaminationRule(window)
    )
    return to_sorted_tuples(overlap.drop("spans").collect())


def test_report_matches_brute_force(spark, data_dir):
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    items = read_sample_rows(data_dir, "benchmark", "item_id", "text")
    expected = []
    for *counts, ids, contaminated in reference_overlap(rows, items):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append((*counts, len(ids), digest, contaminated))
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(
        contamination_report(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_handles_short_duplicate_and_edge_case_items(spark):
    words = generate_text(1, 40).split()
    items = [
        (1, " ".join(words)),
        (1, "ONE"),
        (2, "la-la"),
        (2, "la-la"),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (None, generate_text(903, 14)),
        (10, " ".join(words[5:12])),
        (11, "la " * 30),
    ]
    rows = [
        (size, "x " + ", ".join(words[3 : 3 + size]).upper()) for size in (12, 13, 30)
    ]
    rows += [(50 + size, " ".join(words[-size:])) for size in (12, 13, 14)]
    rows += [
        (70, " ".join(words[20:26])),
        (71, " ".join(words[26:35])),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert collect_overlap(spark, rows, items) == to_sorted_tuples(
        reference_overlap(rows, items)
    )


@pytest.mark.parametrize("window", [6, 13])
def test_shuffle_join_with_two_word_vocabulary(spark, monkeypatch, window):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_FINGERPRINTS", 0)
    rng = random.Random(window)
    items = [
        (n, generate_text(n, rng.randint(window - 2, window + 9), vocabulary=2))
        for n in range(6)
    ]
    rows = [
        (n, generate_text(100 + n, rng.randint(0, 300), vocabulary=2))
        for n in range(60)
    ]
    assert collect_overlap(spark, rows, items, window) == to_sorted_tuples(
        reference_overlap(rows, items, window)
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = generate_text(1, 13)
    rows = [
        (1, f"{passage} {generate_text(2, 247)}"),
        (1, f"{passage} {generate_text(2, 248)}"),
        (None, passage),
    ]
    docs = make_documents_df(spark, [*rows, (None, None)])
    clean_docs = drop_contaminated(
        docs, create_small_dataframe(spark, [(0, passage)], "item_id long, text string")
    )
    assert clean_docs.dtypes == docs.dtypes
    assert to_sorted_tuples(
        clean_docs.select("doc_id", "text").collect()
    ) == to_sorted_tuples([rows[1], (None, None)])


def test_empty_tables(spark):
    assert collect_overlap(spark, [], [(1, "some item")]) == []
    assert collect_overlap(spark, [(1, "some text")], []) == [(1, 2, 0, [], False)]
