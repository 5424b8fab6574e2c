"""Test the compute cost of logistic regression training and preprocessing on synthetic data."""

import numpy as np
import pytest

from lapsewatch.models import logistic
from lapsewatch.models.churn_model import LOGISTIC, fit_models
from lapsewatch.models.inputs import InputShape, cached_training_set, sum_over_batches
from lapsewatch.operators.quantiles import exact_quantiles


@pytest.fixture
def rows(spark):
    return spark.range(3000, numPartitions=2).selectExpr(
        "id AS client_id",
        "DATE '2024-01-01' AS snapshot_date",
        "pmod(xxhash64(id, 1), 100) / 50D AS signal",
        "int(pmod(xxhash64(id, 2), 300) < pmod(xxhash64(id, 1), 100)) AS target_churn_60d",
    )


@pytest.fixture
def passes(monkeypatch) -> list[str]:
    """Record the physical plan of the input DataFrame for each training pass."""
    plans = []

    def spy_sum_over_batches(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return sum_over_batches(df, *args)

    monkeypatch.setattr(logistic, "sum_over_batches", spy_sum_over_batches)
    return plans


def test_fit_converges_in_few_passes_with_many_rare_categories(rows, passes):
    slot_ids_expr = (
        "array(int(pmod(xxhash64(client_id), 601)) - 1, int(client_id % 3)) AS slot_ids"
    )
    encoded_df = rows.selectExpr("*", "array(signal) AS numeric_values", slot_ids_expr)
    with cached_training_set(encoded_df, InputShape(1, (600, 3))) as training_set:
        logistic.LogisticLearner().fit(training_set)
    assert len(passes) <= 8


def test_fit_does_not_shuffle_training_data(rows, passes):
    fit_models(rows, [LOGISTIC])
    assert passes and not [plan for plan in passes if "Exchange" in plan]


def test_training_pass_aggregates_only_one_triangle_of_hessian(rows, monkeypatch):
    lengths = set()

    def spy_sum_over_batches(*args):
        sums = sum_over_batches(*args)
        lengths.add((args[2], len(sums)))
        return sums

    monkeypatch.setattr(logistic, "sum_over_batches", spy_sum_over_batches)
    slot_ids_expr = "array(int(client_id % 8)) AS slot_ids"
    encoded_df = rows.selectExpr("*", "array(signal) AS numeric_values", slot_ids_expr)
    with cached_training_set(encoded_df, InputShape(1, (8,))) as training_set:
        logistic.LogisticLearner().fit(training_set)
    assert lengths == {(1 + 2 * 10 + 10 * 11 // 2, 2 + 10 + 10 // 2)}


@pytest.mark.parametrize("own_axis_slots", [20, 1024])
def test_hessian_matches_dense_computation(monkeypatch, own_axis_slots):
    monkeypatch.setattr(logistic, "OWN_AXIS_SLOTS", own_axis_slots)
    rng = np.random.default_rng(1)
    shape = InputShape(2, (3, 90, 70))
    unseen_slot = shape.width + 1
    slot_ids = np.array([rng.integers(-1, count, 500) for count in shape.slot_counts])
    slots = np.where(
        slot_ids < 0, unseen_slot, slot_ids + np.array(shape.slot_offsets)[:, None]
    )
    numeric_values = rng.normal(size=(2, 500))
    variances = rng.random(500)
    subspace = logistic._Subspace.of(
        shape, rng.random(unseen_slot), rng.normal(size=(4, unseen_slot))
    )

    dense_inputs = np.zeros((unseen_slot + 1, 500))
    dense_inputs[:2], dense_inputs[shape.width], dense_inputs[slots, np.arange(500)] = (
        numeric_values,
        1,
        1,
    )
    projected = np.vstack(
        [
            dense_inputs[subspace.axes],
            subspace.directions.T @ dense_inputs[:unseen_slot],
        ]
    )
    hessian = logistic._Block(numeric_values, slots, np.zeros(500)).hessian(
        variances, subspace
    )
    assert np.allclose(
        hessian, (projected * variances) @ projected.T, rtol=1e-12, atol=1e-12
    )


def test_median_is_exact_across_batches(spark):
    df = spark.range(50_001, numPartitions=2).selectExpr(
        "id * 7919 % 50001 / 8 - 4000 AS value"
    )
    assert exact_quantiles(df, ["value"], 2, [1])["value"].at(1) == 25_000 / 8 - 4000
