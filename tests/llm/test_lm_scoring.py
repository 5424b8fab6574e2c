"""Tests for the Pitman-Yor model using a reference Gibbs sampler, invariants and held-out text."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lapsewatch.llm.lm_scoring import LanguageModel, score_documents
from lapsewatch.llm.queries import language_model_scores
from lapsewatch.llm.seating import PitmanYor, log_stirling
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    read_sample_rows,
)

END_TOKEN = None


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def reference_base_scores(rows, is_held_out):
    counts = Counter(
        t for doc_id, text in rows if not is_held_out(doc_id) for t in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score


def assert_base_scores_match(scored, rows, is_held_out):
    actual = to_sorted_tuples(row[:6] for row in scored)
    expected = to_sorted_tuples(reference_base_scores(rows, is_held_out))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


class ReferenceGibbsSampler:
    """Chinese restaurant process sampler that tracks each table and reseats customers singly."""

    def __init__(self, level, parent, rng):
        self.level = level
        self.parent = parent
        self.draw = rng
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def new_table(self, token):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.predict(token)
        )
        return (self.level.strength + self.level.discount * self.n_tables) * parent_prob

    def predict(self, token):
        discounted_count = sum(
            size - self.level.discount for size in self.tables[token]
        )
        return (discounted_count + self.new_table(token)) / (
            self.level.strength + self.n_customers
        )

    def move(self, token, delta):
        sizes = self.tables[token]
        weights = [
            *(size - self.level.discount for size in sizes),
            self.new_table(token),
        ]
        [table] = self.draw.choices(
            range(len(sizes) + (delta > 0)), weights if delta > 0 else sizes
        )
        n_tables_before = len(sizes)
        sizes.append(0)
        sizes[table] += delta
        sizes[:] = filter(None, sizes)
        self.n_customers += delta
        self.n_tables += len(sizes) - n_tables_before
        if len(sizes) != n_tables_before and not isinstance(self.parent, float):
            self.parent.move(token, delta)


def reference_sampler_scores(train_texts, texts, model, sweeps=60):
    rng = random.Random(0)
    bigrams = [
        bigram
        for text in train_texts
        for bigram in pairwise([END_TOKEN, *tokenize(text)])
    ]
    parent = ReferenceGibbsSampler(
        model.parent, 1 / (len({token for _, token in bigrams}) + 1), rng
    )
    contexts = defaultdict(lambda: ReferenceGibbsSampler(model.contexts, parent, rng))
    samples_by_bigram = {
        bigram: []
        for text in texts
        for bigram in pairwise([END_TOKEN, *tokenize(text)])
    }
    for sweep in range(sweeps):
        for context, token in bigrams:
            if sweep:
                contexts[context].move(token, -1)
            contexts[context].move(token, +1)
        for (context, token), samples in samples_by_bigram.items():
            samples.append(contexts[context].predict(token))
    return [
        sum(
            math.log10(np.mean(samples_by_bigram[bigram][10:]))
            for bigram in pairwise([END_TOKEN, *tokenize(text)])
        )
        for text in texts
    ]


def test_weighted_stirling_numbers_sum_to_rising_factorial():
    discount, strength, customers = 0.6, 2.0, 9
    table_weights = np.cumprod(strength + discount * np.arange(customers))
    total = np.exp(log_stirling(discount)[customers, 1 : customers + 1]) @ table_weights
    assert total == pytest.approx(np.prod(strength + np.arange(customers)))


@pytest.mark.parametrize("customers", [2, 40, 300, 1500])
@pytest.mark.parametrize("rate", [0.01, 3.0, 80.0, 20_000.0])
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    table_counts = np.arange(1, customers + 1)
    log_weights = log_stirling(0.8, 1500)[
        customers, table_counts
    ] + table_counts * math.log(rate)
    weights = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = weights @ table_counts
    std = math.sqrt(weights @ (table_counts - mean) ** 2)
    samples = PitmanYor(0.8, 1.0).draw_tables(
        np.full(40_000, customers), np.full(40_000, rate), np.random.default_rng(0)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.15 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.02)


def test_scores_match_reference_sampler(spark):
    texts = [
        f"{generate_text(n, 12, 6)} {generate_text(n % 4, 8, 300)} {generate_text(n, 4, 200)}"
        for n in range(50)
    ]
    model = LanguageModel(
        PitmanYor(0.6, 2.0), PitmanYor(0.5, 3.0), burn_in=3, samples=5
    )
    scored = score_documents(
        make_documents_df(spark, list(enumerate(texts))), col("doc_id") >= 40, model
    )
    scores = [row.score for row in sorted(scored.collect())]
    assert scores == pytest.approx(
        reference_sampler_scores(texts[:40], texts, model), rel=0.025
    )


def test_probabilities_sum_to_one(spark):
    # Each training word occurs once, so all but the last have the same end-of-text probability.
    words = "a b c d e".split()
    rows = [(0, " ".join(words)), (1, ""), (2, "x"), (3, "x x")]
    rows += [(10 + i, f"{word} x") for i, word in enumerate(words)] + [(20, "x a x")]
    model = LanguageModel(burn_in=0, samples=1)
    scored = score_documents(make_documents_df(spark, rows), col("doc_id") > 0, model)
    doc_probs = {row.doc_id: 10**row.score for row in scored.collect()}
    p_unknown = doc_probs[3] / doc_probs[2]
    p_known = (1 - p_unknown) / 6
    p_first_unknown = doc_probs[2] / p_known
    p_unknown_then_end = doc_probs[20] / p_first_unknown / p_known
    p_first_known = sum(doc_probs[10 + i] for i in range(5)) / p_unknown_then_end
    assert doc_probs[1] + p_first_unknown + p_first_known == pytest.approx(1, abs=1e-5)


def test_sample_corpus_has_exact_counts_and_beats_unigrams_on_held_out_text(
    spark, data_dir
):
    scored = language_model_scores(spark, data_dir).collect()
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert_base_scores_match(
        scored, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8


def test_edge_case_scores_are_partition_invariant_without_held_out_leakage(spark):
    model = LanguageModel(burn_in=0, samples=1, bucket_bytes=100_000)
    held_out = col("doc_id") == -7
    scored, reordered = (
        score_documents(
            make_documents_df(spark, rows, num_partitions), held_out, model
        ).collect()
        for rows, num_partitions in [
            (EDGE_CASE_DOCUMENTS, 1),
            (EDGE_CASE_DOCUMENTS[::-1], 5),
        ]
    )
    assert_base_scores_match(
        scored, EDGE_CASE_DOCUMENTS, lambda doc_id: doc_id in (-7, None)
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored)
    assert sorted(row.score for row in scored) == pytest.approx(
        sorted(row.score for row in reordered), rel=1e-12
    )


def test_relayed_scores_match_direct_scores(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS[:-1],
        *((doc_id, generate_text(doc_id, 150, 200)) for doc_id in range(60)),
    ]
    model = LanguageModel(burn_in=0, samples=2, bucket_bytes=3000)
    direct, relayed = (
        to_sorted_tuples(
            score_documents(
                make_documents_df(spark, rows), col("doc_id") > 50, config
            ).collect()
        )
        for config in (model, replace(model, max_direct=1))
    )
    assert relayed == direct


def test_sampler_is_deterministic_after_shuffle_file_loss(spark):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 60, 30)) for doc_id in range(30)]
    )
    scored = score_documents(
        docs, col("doc_id") < 5, LanguageModel(burn_in=1, samples=1)
    )
    before = to_sorted_tuples(scored.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_tuples(scored.collect()) == before


@pytest.mark.parametrize(
    "rows", [[], [(1, "nothing was learned")]], ids=["empty", "untrained"]
)
def test_empty_training_set(spark, rows):
    model = LanguageModel(burn_in=0, samples=1)
    scored = score_documents(make_documents_df(spark, rows), lit(True), model).collect()
    assert to_sorted_tuples(scored) == [(1, True, 4, 0, 0, 0.0, 0.0, 1.0)] * len(rows)
