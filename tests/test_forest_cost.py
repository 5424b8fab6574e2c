"""Test how random forest training and scoring execute on synthetic data."""

import pytest
from pyspark.ml.regression import RandomForestRegressor

from lapsewatch.models import inputs
from lapsewatch.models.churn_model import FOREST, LEARNERS
from tests.test_query_plans import physical_plan


def test_feature_vectors_are_built_once_and_preserve_partitioning_and_order(
    spark, monkeypatch
):
    monkeypatch.setattr(inputs, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda _, vectors_df: vectors_df)
    encoded_df = spark.range(400, numPartitions=2).selectExpr(
        "id * 7 % 400 AS client_id",
        "DATE '2024-01-01' AS snapshot_date",
        "array(double(id)) AS numeric_values",
        "array(int(id % 4) - 1) AS slot_ids",
        "int(id % 2) AS target_churn_60d",
    )
    with inputs.cached_training_set(
        encoded_df, inputs.InputShape(1, (3,))
    ) as training_set:
        vectors_df = LEARNERS[FOREST].fit(training_set).model
        plan = physical_plan(vectors_df)
        assert "InMemory" not in plan and "UDF" not in plan.rpartition(") Exchange")[2]
        expected_df = training_set.shape.with_vector(training_set.rows)
        select_exprs = ("spark_partition_id()", "label", "features")
        assert (
            vectors_df.selectExpr(*select_exprs).collect()
            == expected_df.selectExpr(*select_exprs).collect()
        )


@pytest.mark.parametrize(
    ("numbers", "slot_counts"), [(2, (3, 4)), (0, (3, 4)), (2, ())]
)
def test_arrow_batch_scoring_matches_mllib_predictions(spark, numbers, slot_counts):
    encoded_df = spark.range(1500, numPartitions=2).selectExpr(
        "id AS client_id",
        "DATE '2024-01-01' AS snapshot_date",
        f"slice(array(id % 7 / 1e9D, id % 11 * -1e12D), 1, {numbers}) AS numeric_values",
        f"slice(array(int(id % 4) - 1, int(id % 5) - 1), 1, {len(slot_counts)}) AS slot_ids",
        "int(pmod(xxhash64(id), 40) < id % 7 + id % 11 + id % 4 * 3 + id % 5) AS target_churn_60d",
    )
    shape = inputs.InputShape(numbers, slot_counts)
    with inputs.cached_training_set(encoded_df, shape) as training_set:
        scorer = LEARNERS[FOREST].fit(training_set)
    scored_df = scorer.score(encoded_df, shape, "score").select("client_id", "score")
    expected_df = scorer.model.transform(shape.with_vector(encoded_df)).select(
        "client_id", "prediction"
    )
    assert "ArrowEvalPython" in physical_plan(scored_df)
    assert scored_df.collect() == expected_df.collect()
    assert scored_df.select("score").distinct().count() > 10
