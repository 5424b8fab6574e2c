"""Probability calibration with Platt scaling: fit an intercept and slope on a model's log odds."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, greatest, lit, log1p

from lapsewatch.columns import TARGET_COL
from lapsewatch.functions.expressions import clipped_log_odds
from lapsewatch.functions.scores import scores_by_model
from lapsewatch.functions.splits import TEST, VALID
from lapsewatch.models.inputs import InputShape, cached_training_set
from lapsewatch.models.logistic import LogisticLearner
from lapsewatch.session import run_concurrently, create_small_dataframe

# Scores are clipped to [epsilon, 1 - epsilon] to keep log odds and log loss finite.
SCORE_EPSILON = 0.001

_SCHEMA = (
    "model string, valid_rows bigint, intercept double, slope double,"
    " test_log_loss_before double, test_log_loss_after double"
)


def calibrate(outcomes: DataFrame, models: Sequence[str]) -> DataFrame:
    """Calibrate each model on the validation split and report test log loss before and after.

    ``outcomes`` is a materialized predictions table with the ``split`` and target columns.
    """
    fit_tasks = (partial(_calibrate_model, outcomes, model) for model in models)
    return create_small_dataframe(
        outcomes.sparkSession,
        run_concurrently(outcomes.sparkSession, *fit_tasks),
        _SCHEMA,
    )


def _calibrate_model(outcomes: DataFrame, model: str) -> tuple:
    scores_df = scores_by_model(outcomes, [model])
    log_odds = clipped_log_odds("score", SCORE_EPSILON)
    input_exprs = {
        "numeric_values": array(log_odds),
        "slot_ids": array().cast("array<int>"),
    }
    validation_df = scores_df.filter(col("split") == VALID).withColumns(input_exprs)
    with cached_training_set(validation_df, InputShape(numbers=1)) as training_set:
        slope, intercept = LogisticLearner().fit(training_set).weights
    test_df = scores_df.filter(col("split") == TEST)
    losses_df = test_df.select(
        _mean_log_loss(log_odds), _mean_log_loss(intercept + slope * log_odds)
    )
    return (model, training_set.size, intercept, slope, *losses_df.first())


def _mean_log_loss(log_odds: Column) -> Column:
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return avg(softplus - col(TARGET_COL) * log_odds)
