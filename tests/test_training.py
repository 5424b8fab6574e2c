"""Tests for the training jobs on the sample bank data, evaluated on held-out months."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from lapsewatch.columns import KEY_COLUMNS
from lapsewatch.models.churn_model import BOOSTED, BOOSTED_DEEP, LEARNERS, ChurnModel
from lapsewatch.plans import training
from tests import brute_force

ACTIVITY_COLUMNS = [*KEY_COLUMNS, "txn_count_90d", "app_login_count_90d"]


def assert_auc_meets_activity_baseline(scores, mart) -> None:
    rows = (
        mart.select(ACTIVITY_COLUMNS)
        .toPandas()
        .merge(scores.toPandas(), how="outer", validate="1:1")
    )
    assert rows.score.between(0, 1).all() and rows.txn_count_90d.notna().all()
    test_rows = rows.query("split == 'test'")
    auc = brute_force.roc_auc(test_rows.target_churn_60d, test_rows.score)
    assert auc >= brute_force.activity_baseline_auc(test_rows) - 0.02


@pytest.mark.parametrize(
    "job", [training.logistic_regression_scores, training.random_forest_scores]
)
def test_standard_models_meet_baseline_auc_on_test_split(spark, stored, mart, job):
    assert_auc_meets_activity_baseline(job(spark, "no sources", mart=stored), mart)


@pytest.mark.parametrize(
    ("job", "name", "depth", "input_share"),
    [
        (training.boosted_trees_scores, BOOSTED, 4, 0.85),
        (training.boosted_deep_trees_scores, BOOSTED_DEEP, 5, 1.0),
    ],
)
def test_boosted_models_use_expected_hyperparameters(
    spark, stored, mart, outputs, job, name, depth, input_share
):
    assert_auc_meets_activity_baseline(
        job(spark, "no sources", outputs.path, mart=stored), mart
    )
    model = ChurnModel.load(outputs.model_folder(name))
    trees = model.scorer.trees
    assert (len(trees), model.scorer.learning_rate) == (160, 0.05)
    n_sampled_features = round(input_share * model.preprocessor.shape.width)
    assert {(tree.depth, len(set(tree.tried))) for tree in trees} == {
        (depth, n_sampled_features)
    }
    assert len({frozenset(tree.tried) for tree in trees}) == (
        160 if input_share < 1 else 1
    )
    importances = (
        outputs.read_report(f"feature_importance_{name}").toPandas().importance
    )
    assert importances.sum() == pytest.approx(1)


def test_include_boosted_selects_best_of_all_five_models(
    spark, stored, outputs, monkeypatch
):
    for name in (BOOSTED, BOOSTED_DEEP):
        monkeypatch.setitem(LEARNERS, name, replace(LEARNERS[name], rounds=3))
    job = training.train_and_evaluate
    metrics = job(
        spark, "no sources", outputs.path, include_boosted=True, mart=stored
    ).toPandas()
    assert metrics.model.value_counts().to_dict() == dict.fromkeys(LEARNERS, 3)
    valid_auc = metrics.query("split == 'valid'").set_index("model").roc_auc
    assert (
        outputs.read_report("best_model_summary").first().best_model
        == valid_auc.idxmax()
    )


def test_top_importances_match_first_rows_of_saved_reports(spark, stored, outputs):
    top = training.top_feature_importance(
        spark, "no sources", outputs.path, mart=stored
    ).toPandas()
    assert sorted(set(top.model)) == ["logistic_regression", "random_forest"]
    for model, rows in top.sort_values("importance_rank").groupby("model"):
        report = outputs.read_report(f"feature_importance_{model}").toPandas()
        assert rows.feature.tolist() == report.feature[:20].tolist()
        assert report.importance.is_monotonic_decreasing


def test_backtest_folds_train_only_on_matured_labels(spark, stored, mart, outputs):
    scores = training.walk_forward_backtest(
        spark, "", outputs.path, mart=stored
    ).toPandas()
    activity = mart.select(ACTIVITY_COLUMNS).toPandas()
    fold_metrics = (
        outputs.read_report("backtest_metrics").toPandas().set_index("fold_start")
    )
    assert len(fold_metrics) == 4
    assert len(scores) == (activity.snapshot_date >= fold_metrics.index.min()).sum()
    for fold_start, fold in scores.merge(activity).groupby("fold_start"):
        n_matured_labels = (
            activity.snapshot_date + timedelta(days=60) < fold_start
        ).sum()
        auc = brute_force.roc_auc(fold.target_churn_60d, fold.score)
        assert set(fold.train_rows) == {n_matured_labels}
        assert fold_metrics.roc_auc[fold_start] == pytest.approx(auc)
        assert auc >= brute_force.activity_baseline_auc(fold) - 0.02


def test_training_rejects_invalid_input(mart, outputs):
    with pytest.raises(ValueError, match="target_churn_60d"):
        training.run_training(mart.drop("target_churn_60d"), outputs)
    with pytest.raises(ValueError, match="No rows in split test"):
        training.run_training(mart.where("snapshot_date < '2025-07-01'"), outputs)
    null_label_df = mart.withColumn(
        "target_churn_60d", expr("nullif(target_churn_60d, 1)")
    )
    with pytest.raises(PySparkException, match="null or non-numeric"):
        training.run_training(null_label_df, outputs)
