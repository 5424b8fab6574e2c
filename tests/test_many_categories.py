"""Test what training and scoring collect to the driver for synthetic high-cardinality features."""

from datetime import date

import numpy as np
import pytest

from lapsewatch.models import logistic
from lapsewatch.models.categories import CategoryEncoder, fit_vocabulary
from lapsewatch.models.inputs import InputShape, cached_training_set, sum_over_batches
from lapsewatch.operators import joins
from lapsewatch.plans import training
from lapsewatch.plans.inputs import Mart, get_mart_table
from lapsewatch.session import materialize
from lapsewatch.streaming.runtime import TriggerConfig
from lapsewatch.streaming.scoring import stream_model_scoring
from tests.building import make_client, make_product, write_tables

NUM_ROWS = 9000


@pytest.fixture
def scattered(spark, outputs) -> Mart:
    """Build a three-snapshot mart: 600 clients share three regions and 2,400 have a unique one."""
    features_df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id div 3 AS client_id",
        "add_months(DATE '2024-07-01', int(id % 3 * 6)) AS snapshot_date",
        "id % 7 AS txn_count_90d",
        "string(IF(id < 1800, id div 600, id div 3)) AS region",
        "IF(id % 5 = 0, 'inactive', 'active') AS activity_segment",
        "int(pmod(xxhash64(id), 20) > 10 + id % 7) AS target_churn_60d",
    )
    get_mart_table(outputs).replace(
        features_df, [date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1)]
    )
    return Mart(outputs.path)


@pytest.fixture
def lookups(monkeypatch) -> list[str]:
    """Record the name of the last column of each materialized lookup table."""
    column_names = []

    def spy_materialize(df):
        column_names.append(df.columns[-1])
        return materialize(df)

    monkeypatch.setattr(joins, "materialize", spy_materialize)
    return column_names


def test_fit_collects_four_bytes_per_weight_per_pass_and_converges(spark, monkeypatch):
    result_sizes, shape = [], InputShape(1, (3000,))

    def spy_sum_over_batches(*args):
        result = sum_over_batches(*args)
        result_sizes.append(result.nbytes)
        return result

    monkeypatch.setattr(logistic, "sum_over_batches", spy_sum_over_batches)
    encoded_df = spark.range(9000, numPartitions=1).selectExpr(
        "id AS client_id",
        "DATE '2024-01-01' AS snapshot_date",
        "array(id % 7 / 3D - 1) AS numeric_values",
        "array(int(pmod(xxhash64(id, 1), 3000))) AS slot_ids",
        "int(pmod(xxhash64(id), 20) > 10 + id % 7) AS target_churn_60d",
    )
    with cached_training_set(encoded_df, shape) as training_set:
        weights = np.array(logistic.LogisticLearner().fit(training_set).weights)

    rows = encoded_df.selectExpr(
        "numeric_values[0]", "slot_ids[0]", "target_churn_60d"
    ).collect()
    numeric_values, slot_ids, labels = map(np.array, zip(*rows))
    margins = weights[0] * numeric_values + weights[1 + slot_ids] + weights[-1]
    residuals = 1 / (1 + np.exp(-margins)) - labels
    gradient = weights + [
        numeric_values @ residuals,
        *np.bincount(slot_ids, residuals, 3000),
        residuals.sum(),
    ]
    objective = (
        np.logaddexp(0, margins).sum() - labels @ margins + weights @ weights / 2
    )
    assert gradient @ gradient / 2 <= logistic.TOLERANCE * objective

    subspace_bytes = 12 * (2 + logistic.OWN_AXIS_SLOTS + logistic.SHARED_DIRECTIONS)
    assert max(result_sizes) <= subspace_bytes + 4 * len(weights)


def test_stream_scoring_reuses_category_index_across_batches(spark, scattered, lookups):
    trigger = TriggerConfig(files_per_batch=1)
    scores_df = stream_model_scoring(spark, "no sources", scattered.mart_dir, trigger)
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == NUM_ROWS
    # The lookup table is materialized once for training and once for the loaded model.
    assert lookups.count("region_slot") == 2


def test_saved_model_joins_only_high_cardinality_feature(
    spark, scattered, lookups, tmp_path
):
    source_dir = write_tables(
        tmp_path / "bank",
        bank_clients=[make_client(1)],
        bank_products=[make_product(1, 0)],
    )
    assert training.saved_model_scoring(spark, source_dir, mart=scattered).count() == 1
    assert lookups == ["region_slot", "region_slot"]


@pytest.mark.parametrize(("max_inline", "joined"), [(1, 2), (2, 1), (4, 1), (5, 0)])
def test_joined_and_inline_lookups_produce_same_slot_ids(
    spark, lookups, max_inline, joined
):
    train_df = spark.range(61).selectExpr(
        "string(id % 3) AS city_type", "string(id % 2) AS gender"
    )
    encoder = CategoryEncoder(
        materialize(fit_vocabulary(train_df, train_df.columns)), max_inline
    )
    rows = [(1, "2", "1"), (2, None, "new"), (3, "new", None), (3, "new", None)]
    df = spark.createDataFrame(
        rows, "client_id bigint, city_type string, gender string"
    )
    actual = sorted(encoder.with_slot_ids(df).select("client_id", "slot_ids").collect())
    assert actual == [(1, [2, 1]), (2, [0, -1]), (3, [-1, 0]), (3, [-1, 0])]
    assert len(lookups) == joined


def test_feature_importance_counts_rows_without_joining_categories(
    spark, scattered, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_first = dataframe_cls.first

    def spy_first(df):
        if "count(1)" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_first(df)

    monkeypatch.setattr(dataframe_cls, "first", spy_first)
    assert (
        training.top_feature_importance(
            spark, "no sources", top=5, mart=scattered
        ).count()
        == 10
    )
    assert plans and not [plan for plan in plans if "Join" in plan]
