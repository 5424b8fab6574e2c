"""Jobs that evaluate the scores of production models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.columns import CLIENT_COL, SNAPSHOT_COL, TARGET_COL
from lapsewatch.evaluation import calibration, comparison, curves, targeting, thresholds
from lapsewatch.evaluation.outcomes import MODEL_AND_SPLIT
from lapsewatch.functions.expressions import unpivot_as_labels
from lapsewatch.functions.scores import (
    OPERATING_THRESHOLD,
    get_model_names,
    get_non_prior_models,
    scores_by_model,
)
from lapsewatch.functions.splits import DEFAULT_SPLIT, TEST, VALID, TimeSplit
from lapsewatch.plans.inputs import load_labelled_predictions
from lapsewatch.session import materialize
from lapsewatch.sources import schemas
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.tables import BankTables

SLICE_DIMENSIONS = (SNAPSHOT_COL, "customer_segment", "region")


def scored_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Write each score with its observed churn label."""
    predictions_df = load_labelled_predictions(BankTables(spark, data_dir), split)
    return OutputStore(spark, output_dir).write_table("scored_outcomes", predictions_df)


def model_auc(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute exact ROC-AUC and average precision per model and split."""
    return curves.areas_under_curves(
        _load_model_scores(spark, data_dir, split), MODEL_AND_SPLIT
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC per model and month within ``max_error``, without sorting the scores."""
    return curves.estimated_roc_auc(
        _load_model_scores(spark, data_dir), ["model", SNAPSHOT_COL], max_error
    )


def roc_pr_curves(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute every point on each model's ROC and precision-recall curves."""
    steps_df = curves.score_steps(
        _load_model_scores(spark, data_dir, split), MODEL_AND_SPLIT
    )
    return curves.curve_points(steps_df, MODEL_AND_SPLIT)


def top_share_metrics(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute recall and lift when targeting the top 10% or 20% of clients by risk."""
    scores_df = scores_by_model(
        materialize(load_labelled_predictions(BankTables(spark, data_dir), split))
    )
    steps_df = curves.score_steps(scores_df, MODEL_AND_SPLIT)
    return targeting.top_share_measures(scores_df, steps_df, MODEL_AND_SPLIT)


def threshold_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[float] = thresholds.CANDIDATE_THRESHOLDS,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Report contact volume, precision and recall at each candidate threshold."""
    scores_df = _load_model_scores(spark, data_dir, split)
    report_df = thresholds.threshold_measures(scores_df, MODEL_AND_SPLIT, candidates)
    output_store = OutputStore(spark, output_dir)
    return output_store.write_report(
        "thresholds_by_model", report_df, *MODEL_AND_SPLIT, "threshold"
    )


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Report the confusion matrix per model and split at the operating threshold."""
    scores_df = _load_model_scores(spark, data_dir, split)
    report_df = thresholds.confusion_counts(scores_df, MODEL_AND_SPLIT, [threshold])
    return OutputStore(spark, output_dir).write_report(
        "confusion_by_model", report_df, *MODEL_AND_SPLIT
    )


def decile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Report churn rate, capture rate and lift by risk decile for each model."""
    report_df = targeting.deciles(
        _load_model_scores(spark, data_dir, split), MODEL_AND_SPLIT
    )
    order_by = [*MODEL_AND_SPLIT, targeting.riskiest_decile_first()]
    return OutputStore(spark, output_dir).write_report(
        "deciles_by_model", report_df, *order_by
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: TimeSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Select the best model by validation ROC-AUC and compare all models on the test split."""
    predictions_df = _load_holdout_predictions(spark, data_dir, split)
    metrics_df = comparison.ranking_measures(
        scores_by_model(predictions_df), MODEL_AND_SPLIT
    )
    leaderboard_df = comparison.leaderboard(metrics_df, get_model_names(predictions_df))
    summary_df = comparison.best_model_summary(leaderboard_df)
    OutputStore(spark, output_dir).write_report("best_model_in_use", summary_df)
    return leaderboard_df


def best_f1_threshold(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Tune each model's threshold for F1 on the validation split and evaluate it on test."""
    scores_df = scores_by_model(_load_holdout_predictions(spark, data_dir, split))
    valid_df, test_df = (
        scores_df.filter(col("split") == name) for name in (VALID, TEST)
    )
    return thresholds.tune_for_f1(valid_df, test_df)


def score_calibration(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Recalibrate the scores on validation labels so that thresholds remain meaningful."""
    predictions_df = _load_holdout_predictions(spark, data_dir, split)
    return calibration.calibrate(predictions_df, get_non_prior_models(predictions_df))


def model_performance_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by month, segment and region to expose poor ranking or miscalibration."""
    tables = BankTables(spark, data_dir)
    enriched_df = load_labelled_predictions(tables).join(
        tables.read(schemas.CLIENTS), CLIENT_COL, "left"
    )
    slice_cols = unpivot_as_labels(SLICE_DIMENSIONS).alias("dimension", "slice_value")
    sliced_df = scores_by_model(enriched_df).select(
        "model", "score", TARGET_COL, slice_cols
    )
    group_cols = ["model", "dimension", "slice_value"]
    return curves.areas_under_curves(sliced_df, group_cols).selectExpr(
        *group_cols, "rows", "base_churn_rate AS churn_rate", "mean_score", "roc_auc"
    )


def _load_model_scores(
    spark: SparkSession, data_dir: str, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    return scores_by_model(
        load_labelled_predictions(BankTables(spark, data_dir), split)
    )


def _load_holdout_predictions(
    spark: SparkSession, data_dir: str, split: TimeSplit
) -> DataFrame:
    tables = BankTables(spark, data_dir)
    return materialize(load_labelled_predictions(tables, split, since=split.train_end))
