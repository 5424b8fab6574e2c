"""Helpers for predictions tables, which have one ``score_<model>`` column per model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from lapsewatch.columns import SCORE_COL
from lapsewatch.functions.expressions import nan_to_null

SCORE_PREFIX = "score_"

# Baseline model that gives every client the same score. Use it for comparison only, not decisions.
PRIOR_MODEL = "dummy_prior"

# Clients scoring at or above this threshold are treated as likely to churn.
OPERATING_THRESHOLD = 0.20


def score_column(model: str) -> str:
    """Return the name of a model's score column."""
    return SCORE_PREFIX + model


def get_model_names(predictions: DataFrame) -> list[str]:
    """Return the model names in a predictions table, in column order."""
    score_columns = (
        name for name in predictions.columns if name.startswith(SCORE_PREFIX)
    )
    return [name.removeprefix(SCORE_PREFIX) for name in score_columns]


def get_non_prior_models(predictions: DataFrame) -> list[str]:
    """Return the model names in column order, excluding the prior baseline."""
    return [model for model in get_model_names(predictions) if model != PRIOR_MODEL]


def choose_model(predictions: DataFrame, preferred: str | None = None) -> str:
    """Return ``preferred`` if present, otherwise the first model other than the prior baseline."""
    if preferred in get_model_names(predictions):
        return preferred
    models = get_non_prior_models(predictions)
    if not models:
        raise ValueError(
            "The predictions have no score column other than that of the prior"
        )
    return models[0]


def select_model_score(
    predictions: DataFrame, preferred: str | None = None
) -> DataFrame:
    """Keep only the chosen model's score, as ``churn_score`` with NaN replaced by null."""
    selected_col = score_column(choose_model(predictions, preferred))
    scored_df = predictions.withColumn(SCORE_COL, nan_to_null(selected_col))
    return scored_df.drop(*map(score_column, get_model_names(predictions)))


def scores_by_model(
    predictions: DataFrame, models: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the score columns into ``(model, score)`` rows, dropping null and NaN scores."""
    available_models = get_model_names(predictions)
    score_structs = [
        struct(lit(model).alias("model"), col(score_column(model)).alias("score"))
        for model in models or available_models
    ]
    unpivoted_df = predictions.select("*", inline(array(*score_structs))).drop(
        *map(score_column, available_models)
    )
    return unpivoted_df.filter("score IS NOT NULL AND NOT isnan(score)")
