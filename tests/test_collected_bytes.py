"""Test how many bytes logistic regression jobs collect to the driver, using synthetic features."""

from datetime import date

import numpy as np
import pytest

from lapsewatch.models import inputs
from lapsewatch.models.logistic import LogisticLearner
from lapsewatch.plans import training
from lapsewatch.plans.inputs import Mart, get_mart_table
from lapsewatch.streaming.scoring import stream_model_scoring
from tests.building import make_client, make_product, write_tables

ROWS, REGIONS = 4500, 50

# One numeric feature, the one-hot regions, one activity segment and the intercept.
NUM_WEIGHTS = 1 + REGIONS + 1 + 1

# The objective, optimality gap and step as doubles, then the axis indices packed two per double.
BYTES_PER_PASS = 8 * (2 + NUM_WEIGHTS + (NUM_WEIGHTS + 1) // 2)


@pytest.fixture
def regional(spark, outputs) -> Mart:
    features_df = spark.range(ROWS, numPartitions=1).selectExpr(
        "id div 3 AS client_id",
        "add_months(DATE '2024-07-01', int(id % 3 * 6)) AS snapshot_date",
        "id % 7 AS txn_count_90d",
        f"string(id div 3 % {REGIONS}) AS region",
        "'active' AS activity_segment",
        "int(pmod(xxhash64(id), 20) > 10 + id % 7) AS target_churn_60d",
    )
    get_mart_table(outputs).replace(
        features_df, [date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1)]
    )
    return Mart(outputs.path)


@pytest.fixture
def collected(spark, monkeypatch) -> set[int]:
    """Record the distinct result sizes, in bytes, collected by passes over the data."""
    dataframe_cls = type(spark.range(0))
    result_sizes = set()
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        rows = original_collect(df)
        if df.columns == ["sums"]:
            result_sizes.add(sum(len(row.sums) for row in rows))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    return result_sizes


@pytest.mark.parametrize(("tasks", "fan_in"), [(1, 64), (5, 64), (5, 2)])
def test_sum_over_batches_finalizes_the_total_once(
    spark, monkeypatch, collected, tasks, fan_in
):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    monkeypatch.setattr(inputs, "MERGE_FAN_IN", fan_in)
    df = spark.range(100, numPartitions=tasks)
    mean = inputs.sum_over_batches(
        df, tasks, 2, count_and_sum, lambda total: total[1:] / total[0]
    )
    assert mean.tolist() == [49.5] and collected == {8}


def test_infinite_inputs_raise_value_error(spark):
    encoded_df = spark.range(9, numPartitions=1).selectExpr(
        "id AS client_id",
        "DATE '2024-01-01' AS snapshot_date",
        "array(double('inf')) AS numeric_values",
        "array(0) AS slot_ids",
        "int(id % 2) AS target_churn_60d",
    )
    with (
        inputs.cached_training_set(
            encoded_df, inputs.InputShape(1, (1,))
        ) as training_set,
        pytest.raises(ValueError, match="not finite"),
    ):
        LogisticLearner().fit(training_set)


def test_batch_scoring_does_not_collect_hessian(spark, regional, collected):
    scores_df = training.logistic_regression_scores(spark, "no sources", mart=regional)
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == ROWS
    assert collected == {BYTES_PER_PASS}


def test_fitting_coefficients_does_not_collect_hessian(spark, regional, collected):
    assert (
        training.logistic_coefficients(spark, "no sources", mart=regional).count()
        == NUM_WEIGHTS
    )
    assert collected == {BYTES_PER_PASS}


def test_stream_scoring_does_not_collect_hessian(spark, regional, collected):
    assert stream_model_scoring(spark, "no sources", regional.mart_dir).count() == ROWS
    assert collected == {BYTES_PER_PASS}


def test_saved_model_scoring_does_not_collect_hessian(
    spark, regional, collected, tmp_path
):
    source_dir = write_tables(
        tmp_path / "bank",
        bank_clients=[make_client(1)],
        bank_products=[make_product(1, 0)],
    )
    assert training.saved_model_scoring(spark, source_dir, mart=regional).count() == 1
    assert collected == {BYTES_PER_PASS}


def test_feature_importance_does_not_collect_hessian(spark, regional, collected):
    assert (
        training.top_feature_importance(spark, "no sources", mart=regional).count()
        == 2 * 20
    )
    assert collected == {BYTES_PER_PASS}
