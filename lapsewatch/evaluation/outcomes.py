"""Join stored scores with observed churn outcomes."""

from pyspark.sql import DataFrame

from lapsewatch.columns import KEY_COLUMNS, TARGET_COL
from lapsewatch.features.labels import HORIZON_DAYS
from lapsewatch.functions.scores import get_model_names, score_column
from lapsewatch.functions.splits import DEFAULT_SPLIT, TimeSplit
from lapsewatch.operators.time_joins import with_inactivity_flag

MODEL_AND_SPLIT = ["model", "split"]


def with_outcomes(
    scores_df: DataFrame, activity_df: DataFrame, split: TimeSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Add the split and churn label to scores, which must be unique by client and snapshot.

    The label is derived from activity alone, so clients outside the feature table are labelled too.
    """
    labelled_df = split.assign(
        with_inactivity_flag(scores_df, activity_df, HORIZON_DAYS, TARGET_COL)
    )
    return labelled_df.select(
        *KEY_COLUMNS,
        "split",
        TARGET_COL,
        *map(score_column, get_model_names(scores_df))
    )
