"""Tests for gradient boosting histograms, using synthetic data."""

import numpy as np
import pytest

from lapsewatch.models import boosting
from lapsewatch.models.inputs import InputShape, cached_training_set, sum_over_batches


@pytest.fixture(scope="module")
def training_set(spark):
    """Yield a training set with two numeric features and one categorical feature.

    The numeric features have two and five distinct values. The categorical feature has more
    slots than a single byte can index.
    """
    encoded_df = spark.range(25_000).selectExpr(
        "id AS client_id",
        "DATE '2024-01-01' AS snapshot_date",
        "array(double(id % 2), double(id % 5)) AS numeric_values",
        "array(int(IF(id % 7 = 0, 299, id % 301 - 1))) AS slot_ids",
        "int(pmod(xxhash64(id), 20) < id % 2 + id % 5 + IF(id % 7 = 0, 9, 0)) AS target_churn_60d",
    )
    with cached_training_set(encoded_df, InputShape(2, (300,))) as dataset:
        yield dataset


def test_histogram_size_is_determined_by_bin_edges(training_set, monkeypatch):
    histogram_lengths = []

    def spy_sum_over_batches(rows, tasks, length, term):
        histogram_lengths.append(length)
        return sum_over_batches(rows, tasks, length, term)

    monkeypatch.setattr(boosting, "sum_over_batches", spy_sum_over_batches)
    boosting.BoostingLearner(1, max_depth=1, learning_rate=1, seed=1).fit(training_set)
    assert histogram_lengths == [2 * (3 + 6 + 301)]


def test_trees_aggregated_together_use_separate_row_subsamples(training_set):
    learner = boosting.BoostingLearner(
        4, max_depth=3, learning_rate=0.3, row_share=0.6, seed=1
    )
    scorer = learner.fit(training_set)
    training_pdf = training_set.rows.toPandas()
    numeric_bins = map(
        np.searchsorted, scorer.edges, np.stack(training_pdf.numeric_values).T
    )
    bins = np.column_stack([*numeric_bins, np.stack(training_pdf.slot_ids) + 1])
    rng = np.random.default_rng(1)
    labels = training_pdf.label.to_numpy()
    for _ in scorer.trees:
        rng.permutation(training_set.shape.width)

    assert scorer.trees[0].splits[0] == (2, 300, 300)
    log_odds = np.full(len(training_pdf), scorer.prior_log_odds)
    for tree, seed in zip(scorer.trees, rng.integers(2**63, size=4, dtype=np.uint64)):
        sample_mask = (
            boosting._hash_to_uniform(
                training_pdf.draw.to_numpy().view(np.uint64), seed
            )
            < 0.6
        )
        leaf_ids = tree.route(bins)
        probabilities = 1 / (1 + np.exp(-log_odds))
        residual_sums = np.bincount(leaf_ids, sample_mask * (labels - probabilities))
        newton_steps = residual_sums / (
            np.bincount(leaf_ids, sample_mask * probabilities * (1 - probabilities)) + 1
        )
        assert np.allclose(
            np.array(tree.leaves)[leaf_ids], newton_steps[leaf_ids], rtol=1e-9
        )
        log_odds += 0.3 * newton_steps[leaf_ids]
