"""Jobs for churn model training, persistence and batch scoring."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from lapsewatch.columns import KEY_COLUMNS, SNAPSHOT_COL, TARGET_COL, require_columns
from lapsewatch.evaluation import comparison, curves, targeting, thresholds
from lapsewatch.evaluation.outcomes import MODEL_AND_SPLIT
from lapsewatch.features.feature_set import FeatureSet
from lapsewatch.features.labels import HORIZON_DAYS
from lapsewatch.functions.calendar import SCORING_DATE, month_start, quarter_start
from lapsewatch.functions.scores import (
    PRIOR_MODEL,
    OPERATING_THRESHOLD,
    scores_by_model,
)
from lapsewatch.functions.splits import DEFAULT_SPLIT, TEST, TRAIN, TimeSplit
from lapsewatch.models import churn_model
from lapsewatch.models.churn_model import FOREST, LOGISTIC, ChurnModel, fit_models
from lapsewatch.models.reasons import compute_top_reasons
from lapsewatch.monitoring.psi import count_rows_per_snapshot
from lapsewatch.operators.ranking import top_n_per_group
from lapsewatch.plans.inputs import FROM_SOURCES, Mart
from lapsewatch.plans.mart import write_scoring_rows
from lapsewatch.plans.preparation import summarise_splits, write_feature_lists
from lapsewatch.session import materialize, run_concurrently, create_small_dataframe
from lapsewatch.sources.mart_exchange import validated
from lapsewatch.sources.outputs import OutputStore, stage_as_parquet
from lapsewatch.sources.tables import BankTables

TEST_PREDICTIONS = "test_predictions"


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    include_boosted: bool = False,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Train the churn models, evaluate them on each split, select the best and save the results."""
    features = mart.for_many_scans(spark, data_dir)
    return run_training(
        features, OutputStore(spark, output_dir), split, include_boosted
    )


def run_training(
    mart: DataFrame,
    outputs: OutputStore,
    split: TimeSplit = DEFAULT_SPLIT,
    include_boosted: bool = False,
    write_curves: bool = False,
) -> DataFrame:
    """Run the ``train_and_evaluate`` pipeline on any stored feature table and return the metrics.

    ``write_curves`` also writes every point of the test ROC and precision-recall curves.
    """
    require_columns(mart, [*KEY_COLUMNS, TARGET_COL], "the feature table")
    split_summary = summarise_splits(mart, split)
    mart = validated(mart)
    model_names = churn_model.STANDARD_MODELS + (
        churn_model.BOOSTED_MODELS if include_boosted else ()
    )
    models = fit_and_save(mart.filter(split.is_train()), model_names, outputs)

    scored = churn_model.score_with_models(
        models, split.assign(mart), [*KEY_COLUMNS, "split", TARGET_COL]
    )
    predictions = stage_as_parquet(scored)
    test_predictions = predictions.filter(col("split") == TEST).drop("split")
    metrics, *_ = run_concurrently(
        outputs.spark,
        lambda: comparison.all_measures(scores_by_model(predictions), MODEL_AND_SPLIT),
        lambda: outputs.write_table(TEST_PREDICTIONS, test_predictions),
        lambda: outputs.write_report(
            "time_split_summary", split_summary, "min_snapshot_date"
        ),
        lambda: write_feature_lists(FeatureSet.of(mart), outputs),
    )
    metrics = outputs.write_report("model_metrics", metrics, "split", desc("roc_auc"))
    _write_best_model_reports(
        comparison.leaderboard(metrics, model_names), test_predictions, outputs
    )
    if write_curves:
        score_steps = curves.score_steps(scores_by_model(test_predictions), ["model"])
        outputs.write_table("test_curves", curves.curve_points(score_steps, ["model"]))
    return metrics


def fit_and_save(
    train_df: DataFrame, model_names: Sequence[str], outputs: OutputStore
) -> list[ChurnModel]:
    """Fit the models and save each with its preprocessor and full feature importance report."""

    def save_model(model: ChurnModel) -> None:
        model.save(outputs.model_folder(model.name))
        if model.name != PRIOR_MODEL:
            report_name = f"feature_importance_{model.name}"
            outputs.write_report(
                report_name, model.importances(outputs.spark), *_importance_sort_order()
            )

    models = fit_models(train_df, model_names)
    run_concurrently(outputs.spark, *(partial(save_model, model) for model in models))
    return models


def prior_baseline_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Score every row with the training churn rate, as a baseline for the other models."""
    labels = mart.for_many_scans(spark, data_dir, [TARGET_COL])
    return _fit_and_score(labels, PRIOR_MODEL, split, OutputStore(spark, output_dir))


def logistic_regression_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Train the logistic model on the training period and score every client-month."""
    features = mart.for_many_scans(spark, data_dir)
    return _fit_and_score(features, LOGISTIC, split, OutputStore(spark, output_dir))


def random_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Train the random forest on the training period and score every client-month."""
    features = mart.for_many_scans(spark, data_dir)
    return _fit_and_score(features, FOREST, split, OutputStore(spark, output_dir))


def boosted_trees_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Train the boosted model with row and column subsampling and score every client-month."""
    features = mart.for_many_scans(spark, data_dir)
    return _fit_and_score(
        features, churn_model.BOOSTED, split, OutputStore(spark, output_dir)
    )


def boosted_deep_trees_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Train the boosted model with deeper trees and score every client-month."""
    features = mart.for_many_scans(spark, data_dir)
    return _fit_and_score(
        features, churn_model.BOOSTED_DEEP, split, OutputStore(spark, output_dir)
    )


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Fit the logistic model and return its coefficients, with their magnitudes as importances."""
    train_df = mart.training_period(spark, split).for_many_scans(spark, data_dir)
    (model,) = fit_and_save(train_df, [LOGISTIC], OutputStore(spark, output_dir))
    feature_names = [*model.preprocessor.input_names, "intercept"]
    rows = list(
        zip(feature_names, model.scorer.weights, [*model.scorer.importances(), None])
    )
    return create_small_dataframe(
        spark, rows, "feature string, coefficient double, importance double"
    )


def top_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = 20,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Return the ``top`` features by importance for the logistic and random forest models."""
    train_df = mart.training_period(spark, split).for_many_scans(spark, data_dir)
    models = fit_and_save(train_df, [LOGISTIC, FOREST], OutputStore(spark, output_dir))
    importance_dfs = (
        model.importances(spark).withColumn("model", lit(model.name))
        for model in models
    )
    importances = reduce(DataFrame.union, importance_dfs)
    ranked = top_n_per_group(
        importances, ["model"], _importance_sort_order(), top, "importance_rank"
    )
    return ranked.select("model", "importance_rank", "feature", "importance")


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_date: date = SCORING_DATE,
    model_name: str = LOGISTIC,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Score clients as of ``scoring_date`` with a saved model, training it first if missing."""
    tables = BankTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    model, scoring_df = _prepare_model_and_scoring_data(
        tables, model_name, scoring_date, outputs, split, mart
    )
    scored = model.score_and_flag(scoring_df)
    return outputs.write_table(
        "scores", scored.select(*KEY_COLUMNS, "value_segment", "score", "flagged")
    )


def churn_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scoring_date: date = SCORING_DATE,
    reasons: int = 3,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """List the top contributing features for each client flagged by the saved logistic model."""
    tables = BankTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    model, scoring_df = _prepare_model_and_scoring_data(
        tables, LOGISTIC, scoring_date, outputs, split, mart
    )
    top_reasons = compute_top_reasons(model, scoring_df, OPERATING_THRESHOLD, reasons)
    return outputs.write_table("churn_reasons", top_reasons)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Score each quarter with a logistic model retrained on the labels known at its start."""
    features = mart.for_many_scans(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    fold_starts = {
        quarter_start(day) for day in mart.snapshots(spark) if split.of(day) != TRAIN
    }
    folds = run_concurrently(
        spark, *(partial(_score_quarter, features, day) for day in sorted(fold_starts))
    )
    scores = outputs.write_table("backtest_scores", reduce(DataFrame.union, folds))
    metrics = comparison.all_measures(scores, ["fold_start"])
    outputs.write_report("backtest_metrics", metrics, "fold_start")
    return scores


def _prepare_model_and_scoring_data(
    tables: BankTables,
    model_name: str,
    scoring_date: date,
    outputs: OutputStore,
    split: TimeSplit,
    mart: Mart,
) -> tuple[ChurnModel, DataFrame]:
    """Load a model, training it first if missing, and concurrently write the scoring dataset."""

    def load_or_train_model() -> ChurnModel:
        if not outputs.model_folder(model_name).exists():
            train_mart = mart.training_period(tables.spark, split)
            fit_and_save(
                train_mart.for_many_scans(tables.spark, tables.folder),
                [model_name],
                outputs,
            )
        return ChurnModel.load(outputs.model_folder(model_name))

    model, scoring_df = run_concurrently(
        tables.spark,
        load_or_train_model,
        lambda: write_scoring_rows(tables, scoring_date, outputs),
    )
    return model, scoring_df


def _score_quarter(mart: DataFrame, start: date) -> DataFrame:
    train_df = mart.filter(col(SNAPSHOT_COL) < start - timedelta(days=HORIZON_DAYS))
    (model,) = fit_models(train_df, [LOGISTIC])
    quarter_df = mart.filter(
        (col(SNAPSHOT_COL) >= start) & (col(SNAPSHOT_COL) < month_start(start, 3))
    )
    fold_columns = [
        lit(start).alias("fold_start"),
        lit(train_df.count()).cast("long").alias("train_rows"),
    ]
    return materialize(
        model.score(quarter_df).select(*KEY_COLUMNS, *fold_columns, TARGET_COL, "score")
    )


def _fit_and_score(
    mart: DataFrame, model_name: str, split: TimeSplit, outputs: OutputStore
) -> DataFrame:
    split.require_all(map(split.of, count_rows_per_snapshot(mart)))
    (model,) = fit_and_save(mart.filter(split.is_train()), [model_name], outputs)
    return model.score(split.assign(mart)).select(
        *KEY_COLUMNS, "split", TARGET_COL, "score"
    )


def _write_best_model_reports(
    leaderboard: DataFrame, predictions: DataFrame, outputs: OutputStore
) -> None:
    summary = comparison.best_model_summary(leaderboard)
    scored = scores_by_model(predictions, [summary.first().best_model])
    threshold_metrics = thresholds.threshold_measures(scored, groups=[])
    confusion_matrix = thresholds.confusion_counts(scored, [], [OPERATING_THRESHOLD])
    run_concurrently(
        outputs.spark,
        lambda: outputs.write_report("best_model_summary", summary),
        lambda: outputs.write_report(
            "threshold_report", threshold_metrics, "threshold"
        ),
        lambda: outputs.write_report("confusion_matrix_best_model", confusion_matrix),
        lambda: outputs.write_report(
            "churn_decile_report",
            targeting.deciles(scored, []),
            targeting.riskiest_decile_first(),
        ),
    )


def _importance_sort_order() -> list[Column]:
    return [desc("importance"), asc("feature")]
