"""Tests for the quality classifier's held-out accuracy and its subword features."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapsewatch.llm.quality_classifier import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from lapsewatch.llm.queries import quality_scores
from lapsewatch.llm.subwords import CHAR_NGRAM_SIZES, SubwordFeatures
from lapsewatch.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

SMALL_TRAINING_CONFIG = TrainingConfig(slots=1 << 14, shards=2, epochs=2, min_steps=200)

# Documents with odd IDs are deliberately corrupted to serve as low-quality examples.
EXAMPLES = [
    (n, generate_text(n, 30).replace(" ", "$$$ ") if n % 2 else generate_text(n, 30))
    for n in range(60)
]
LABELS = [(n, 1 - n % 2) for n in range(40)]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@given(st.lists(st.text("ab é\n", max_size=15), min_size=1, max_size=4))
def test_bags_contain_words_bigrams_and_char_ngrams(texts):
    features = SubwordFeatures.of(pa.array(texts), 2**31 - 1)
    for text, (_, weights) in zip(texts, features.bags(), strict=True):
        words = text.split()
        bigrams = [
            ("stutter",) if a == b else (a, b) for a, b in zip([None, *words], words)
        ]
        char_ngrams = [
            f" {word} "[i : i + size]
            for word in words
            for size in CHAR_NGRAM_SIZES
            for i in range(len(word) + 3 - size)
        ]
        counts = Counter([None, *zip(words), *bigrams, *char_ngrams])
        assert sorted(weights * counts.total()) == pytest.approx(
            sorted(counts.values())
        )


def test_scoring_means_match_weighted_training_bags():
    features = SubwordFeatures.of(
        pa.array(["", generate_text(1, 50), "a", generate_text(2, 9)]), 100
    )
    values = np.random.default_rng(0).random(100)
    expected = [weights @ values[slots] for slots, weights in features.bags()]
    assert features.means(values) == pytest.approx(expected)


def test_held_out_accuracy(spark, data_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert sorted(zip(scores)) == sorted(
        read_sample_rows(data_dir, "documents", "doc_id")
    )
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    for expected_label, min_recall in [(0, 0.7), (1, 0.95)]:
        held_out_rows = [
            scores[key]
            for key, label in labels
            if label == expected_label and scores[key].held_out
        ]
        assert (
            np.mean([row.predicted == expected_label for row in held_out_rows])
            >= min_recall
        )


def test_scores_edge_cases_and_model_is_independent_of_partitioning(spark):
    rows = EXAMPLES + EDGE_CASE_DOCUMENTS
    labels = LABELS + [
        (None, 1),
        (0, None),
        (1, 7),
        (999, 0),
        (-1, 0),
        (-6, 1),
        (-7, 1),
        (-7, 0),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(
        docs_df, make_labels_df(spark, labels), SMALL_TRAINING_CONFIG
    )
    reordered_model = fit_quality_model(
        make_documents_df(spark, rows[::-1], 1),
        make_labels_df(spark, labels),
        SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(model.embeddings, reordered_model.embeddings)
    scores = [row.score for row in score_quality(docs_df, model).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.dtypes == docs_df.dtypes
    unlabeled_rows = filtered_df.filter("doc_id BETWEEN 40 AND 59").collect()
    assert sorted(row.doc_id for row in unlabeled_rows) == list(range(40, 60, 2))


@pytest.mark.parametrize(("rows", "labels"), [([], LABELS), (EXAMPLES, [])])
def test_scores_default_to_one_half_without_training_data(spark, rows, labels):
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(
        docs_df, make_labels_df(spark, labels), SMALL_TRAINING_CONFIG
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        0.5
    ] * len(rows)
