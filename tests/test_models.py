"""Tests for preprocessing and model training on small synthetic datasets."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lapsewatch.models import boosting
from lapsewatch.models import inputs as layout
from lapsewatch.models.categories import CategoryEncoder, fit_vocabulary
from lapsewatch.models.churn_model import (
    BOOSTED,
    FOREST,
    LEARNERS,
    LOGISTIC,
    ChurnModel,
    fit_models,
)
from lapsewatch.models.inputs import InputShape, TrainingSet, cached_training_set
from lapsewatch.models.logistic import LogisticLearner
from lapsewatch.models.numeric import fit_scalings
from lapsewatch.models.preprocessing import Preprocessor
from lapsewatch.models.reasons import compute_top_reasons
from lapsewatch.session import materialize, create_small_dataframe
from tests import brute_force
from tests.building import SNAPSHOT_DAY


def test_scaling_imputes_median_before_computing_statistics(spark):
    rows = [(1.0, 0.1, None), (2.0, 0.1, None), (4.0, None, None), (9.0, 0.1, None)]
    df = create_small_dataframe(
        spark, [*rows, (None, 0.1, None)], "a double, flat double, empty double"
    )
    varying, constant = fit_scalings(df, ["a", "flat", "empty"])
    imputed = np.array([1, 2, 4, 9, 3])
    assert varying == (
        "a",
        1,
        3.0,
        pytest.approx(imputed.mean()),
        pytest.approx(imputed.std()),
    )
    assert constant == ("flat", 1, 0.1, 0.1, 1.0)


@pytest.fixture(scope="module")
def vocabulary(spark):
    regions = ["b"] * 20 + ["a"] * 20 + [""] * 19 + ["it's"] + [None] * 2
    df = create_small_dataframe(
        spark, [(name, None) for name in regions], "region string, gender string"
    )
    return materialize(fit_vocabulary(df, ["region", "gender"]))


def test_vocabulary_groups_rare_values_and_breaks_ties_by_code_point(vocabulary):
    assert set(map(tuple, vocabulary.collect())) == {
        ("region", "a", 22, True, "cat__region_a"),
        ("region", "b", 20, False, "cat__region_b"),
        ("region", "", 19, False, "rare__region"),
        ("region", "it's", 1, False, "rare__region"),
    }


@pytest.mark.parametrize("max_inline", [0, 100])
def test_encoder_imputes_nulls_and_ignores_unseen_categories(
    spark, vocabulary, max_inline
):
    encoder = CategoryEncoder(vocabulary, max_inline)
    regions = list(enumerate([None, "b", "it's", "new"]))
    encoded_df = encoder.with_slot_ids(
        create_small_dataframe(spark, regions, "client_id int, region string")
    )
    slots = dict(encoded_df.select("client_id", encoder.slot_names()).collect())
    assert slots == {
        0: ["cat__region_a"],
        1: ["cat__region_b"],
        2: ["rare__region"],
        3: [],
    }


def test_feature_vector_maps_slots_to_correct_indices(spark):
    schema = "numeric_values array<double>, slot_ids array<int>"
    df = create_small_dataframe(spark, [([7.0], [2, -1, 0])], schema)
    vector = InputShape(1, (3, 2, 1)).with_vector(df).first().features
    assert vector.toArray().tolist() == [7, 0, 0, 1, 0, 0, 1]
    wide_vector = InputShape(1, (3, 2000, 1)).with_vector(df).first().features
    assert wide_vector.indices.tolist() == [0, 3, 2004]


@pytest.fixture(scope="module")
def sample(spark):
    """Return synthetic train and holdout DataFrames.

    The features are a predictive numeric column, a duplicate of it, a noise column with
    outliers and nulls, and a predictive categorical column.
    """
    rng = np.random.default_rng(4)
    signal = rng.normal(size=3000)
    region = rng.choice(["north", "south", None], 3000)
    noise = np.where(rng.random(3000) < 0.1, np.nan, rng.standard_cauchy(3000) ** 3)
    probabilities = 1 / (1 + np.exp(3 - 2 * signal - (region == "south")))
    columns = {"signal": signal, "twin": signal, "noise": noise, "region": region}
    keys = {"client_id": np.arange(3000), "snapshot_date": SNAPSHOT_DAY}
    target = {"target_churn_60d": (rng.random(3000) < probabilities).astype("int32")}
    df = materialize(spark.createDataFrame(pd.DataFrame(keys | columns | target)))
    return df.where("client_id < 2000"), df.where("client_id >= 2000")


@pytest.fixture(scope="module")
def preprocessor(sample):
    return Preprocessor.fit(sample[0])


@pytest.fixture(scope="module")
def training_set(sample, preprocessor):
    with cached_training_set(
        preprocessor.encode(sample[0]), preprocessor.shape
    ) as cached_set:
        yield cached_set


def held_out_auc(model: ChurnModel, holdout_df) -> float:
    scored_pdf = model.score(holdout_df).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    return brute_force.roc_auc(scored_pdf.target_churn_60d, scored_pdf.score)


def assert_gradient_is_zero(training_set: TrainingSet) -> None:
    scorer = LogisticLearner().fit(training_set)
    shape = training_set.shape
    rows = shape.with_vector(scorer.score(training_set.rows, shape, "score")).collect()
    inputs = np.array([[*row.features.toArray(), 1] for row in rows])
    labels = np.array([row.label for row in rows])
    weights = np.array(scorer.weights)
    assert np.abs(brute_force.logistic_gradient(inputs, labels, weights)).max() < 1e-4
    assert [row.score for row in rows] == pytest.approx(
        1 / (1 + np.exp(-inputs @ weights))
    )


def test_logistic_fit_converges_to_zero_gradient(training_set):
    assert_gradient_is_zero(training_set)


def test_logistic_fit_converges_with_over_1000_features(sample, preprocessor):
    slot_expr = "int(pmod(xxhash64(client_id), 1101)) - 1"
    wide_df = preprocessor.encode(sample[0]).withColumn(
        "slot_ids", expr(f"array(slot_ids[0], {slot_expr}, int(client_id % 40))")
    )
    with cached_training_set(wide_df, InputShape(3, (2, 1100, 40))) as training_set:
        assert_gradient_is_zero(training_set)


def test_tree_aggregation_gives_same_weights(training_set, monkeypatch):
    expected_weights = LogisticLearner().fit(training_set).weights
    monkeypatch.setattr(layout, "MERGE_FAN_IN", 2)
    repartitioned = replace(
        training_set, rows=materialize(training_set.rows.repartition(3)), tasks=3
    )
    assert LogisticLearner().fit(repartitioned).weights == pytest.approx(
        expected_weights, abs=1e-8
    )


def test_forest_is_independent_of_cluster_size(sample, preprocessor, monkeypatch):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_TASK", 400)
    shape, scores = preprocessor.shape, []
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        encoded_df = preprocessor.encode(sample[0].repartition(cores))
        with cached_training_set(encoded_df, shape) as training_set:
            scored_df = (
                LEARNERS[FOREST].fit(training_set).score(encoded_df, shape, "score")
            )
        scores.append(dict(scored_df.select("client_id", "score").collect()))
    assert scores[0] == scores[1]


def test_boosting_starts_from_prior_and_applies_newton_steps_with_shrinkage(
    training_set, monkeypatch
):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    learner = boosting.BoostingLearner(
        6, max_depth=2, learning_rate=0.3, input_share=0.6, seed=1
    )
    scorer = learner.fit(training_set)
    scored_pdf = scorer.score(training_set.rows, training_set.shape, "score").toPandas()
    numeric_bins = map(
        np.searchsorted, scorer.edges, np.stack(scored_pdf.numeric_values).T
    )
    bins = np.column_stack([*numeric_bins, np.stack(scored_pdf.slot_ids) + 1])
    probabilities = np.full(len(scored_pdf), scored_pdf.label.mean())
    for tree in scorer.trees:
        used_inputs = {
            column if column < 3 else 2 + low
            for column, low, high in tree.splits
            if low <= high
        }
        assert len(tree.tried) == 3 and used_inputs and used_inputs <= set(tree.tried)
        leaf_ids = tree.route(bins)
        hessians = np.bincount(leaf_ids, probabilities * (1 - probabilities)) + 1
        newton_steps = (
            np.bincount(leaf_ids, scored_pdf.label - probabilities) / hessians
        )
        odds = (
            probabilities / (1 - probabilities) * np.exp(0.3 * newton_steps[leaf_ids])
        )
        probabilities = odds / (1 + odds)
    assert scored_pdf.score.tolist() == pytest.approx(probabilities)


def test_boosting_selects_split_with_max_gain(training_set):
    scorer = boosting.BoostingLearner(1, max_depth=1, learning_rate=1, seed=1).fit(
        training_set
    )
    rows = training_set.shape.with_vector(training_set.rows).collect()
    inputs = np.array([row.features.toArray() for row in rows])
    labels = np.array([row.label for row in rows])

    def leaf_gain(mask):
        return (labels[mask] - labels.mean()).sum() ** 2 / (
            mask.sum() * labels.var() + 1
        )

    splits = [
        (column, edge)
        for column, edges in enumerate([*scorer.edges, [0], [0]])
        for edge in edges
    ]
    gains = [
        leaf_gain(inputs[:, column] <= edge) + leaf_gain(inputs[:, column] > edge)
        for column, edge in splits
    ]
    assert sum(scorer.gains) == pytest.approx(max(gains))


def test_top_reasons_are_largest_mean_centered_contributions(
    sample, preprocessor, training_set
):
    train_df = sample[0]
    model = ChurnModel(LOGISTIC, preprocessor, LogisticLearner().fit(training_set))
    rows = (
        preprocessor.shape.with_vector(preprocessor.encode(train_df))
        .sort("client_id")
        .collect()
    )
    terms = (
        np.array([row.features.toArray() for row in rows]) * model.scorer.weights[:-1]
    )
    by_feature = np.column_stack([terms[:, :3], terms[:, 3:].sum(axis=1)])
    contributions = pd.DataFrame(
        by_feature - by_feature.mean(axis=0), columns=preprocessor.features
    )

    reasons = (
        compute_top_reasons(model, train_df, 0.2, reasons=3)
        .toPandas()
        .sort_values("reason_rank")
    )
    assert set(reasons.client_id) == set(
        model.score(train_df).toPandas().query("score >= 0.2").index
    )
    assert "region" in set(reasons.feature)
    for client_id, client_reasons in reasons.groupby("client_id"):
        largest = contributions.loc[client_id].nlargest(3)
        assert client_reasons.contribution.tolist() == pytest.approx(
            largest[largest > 0].tolist()
        )
        expected = contributions.loc[client_id, client_reasons.feature]
        assert client_reasons.contribution.tolist() == pytest.approx(expected.tolist())


def test_forest_holdout_auc_and_save_load_round_trip(spark, sample, outputs):
    train_df, holdout_df = sample
    (model,) = fit_models(train_df, [FOREST])
    assert held_out_auc(model, holdout_df) > 0.85
    trees = model.scorer.model.trees
    assert len(trees) == 40 and max(tree.depth for tree in trees) <= 8
    importances = dict(model.importances(spark).collect())
    assert math.fsum(importances.values()) == pytest.approx(1)
    assert importances["num__signal"] > importances["num__noise"]
    model.save(outputs.model_folder(FOREST))
    nodes_df = spark.read.parquet(
        f"{outputs.model_folder(FOREST).latest().path}/ensemble/data"
    )
    assert nodes_df.agg(F.min("nodeData.rawCount")).first()[0] >= 50
    loaded_model = ChurnModel.load(outputs.model_folder(FOREST))
    assert (
        loaded_model.score(holdout_df)
        .toPandas()
        .equals(model.score(holdout_df).toPandas())
    )


def test_short_boosting_run_holdout_auc_after_save_and_load(
    sample, preprocessor, training_set, outputs
):
    learner = replace(LEARNERS[BOOSTED], rounds=12)
    ChurnModel(BOOSTED, preprocessor, learner.fit(training_set)).save(
        outputs.model_folder(BOOSTED)
    )
    assert (
        held_out_auc(ChurnModel.load(outputs.model_folder(BOOSTED)), sample[1]) > 0.85
    )


def test_models_handle_single_class_training_data(sample):
    train_df, holdout_df = sample
    for model in fit_models(train_df.where("target_churn_60d = 0"), list(LEARNERS)[:3]):
        assert model.score(holdout_df).toPandas().score.between(0, 0.1).all()


def test_encode_error_lists_missing_features(sample, preprocessor):
    with pytest.raises(ValueError, match="region, twin"):
        preprocessor.encode(sample[1].drop("twin", "region"))


def test_fit_raises_on_empty_training_data(sample):
    with pytest.raises(ValueError, match="no training rows"):
        fit_models(sample[0].limit(0), [FOREST])
