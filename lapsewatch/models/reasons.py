"""Reason codes that explain high churn scores from the logistic model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    posexplode_outer,
    sort_array,
    when,
    zip_with,
)

from lapsewatch.columns import KEY_COLUMNS
from lapsewatch.functions.expressions import nested_literal
from lapsewatch.models.churn_model import ChurnModel


def compute_top_reasons(
    model: ChurnModel, df: DataFrame, threshold: float, reasons: int
) -> DataFrame:
    """Return the top positive log-odds contributions for each row scoring at least ``threshold``.

    Contributions are relative to the average training row. Standardised numeric features are
    already centred; categorical features are centred by subtracting their mean slot weight.
    """
    preprocessor = model.preprocessor
    scorer = model.scorer
    weights_by_input = dict(zip(preprocessor.input_names, scorer.weights))
    mean_terms = dict.fromkeys(preprocessor.features, 0.0)
    for feature, slot, share in preprocessor.categories.slot_shares():
        mean_terms[feature] += share * weights_by_input[slot]

    contributions = zip_with(
        "feature_terms",
        nested_literal(list(mean_terms.values()), "array<double>"),
        lambda term, mean_term: term - mean_term,
    )
    feature_names = nested_literal(preprocessor.features, "array<string>").alias(
        "feature"
    )
    named_contributions = arrays_zip(contributions.alias("contribution"), feature_names)
    top_reasons = F.slice(sort_array(named_contributions, asc=False), 1, reasons)
    # A non-outer explode would add an inferred filter that encodes, scores and ranks each row again.
    return (
        scorer.score_with_terms(preprocessor.encode(df), preprocessor.shape, "score")
        .select(
            *KEY_COLUMNS,
            "score",
            when(col("score") >= threshold, top_reasons).alias("strongest")
        )
        .select("*", posexplode_outer("strongest").alias("index", "reason"))
        .filter("reason.contribution > 0")
        .selectExpr(
            *KEY_COLUMNS,
            "score",
            "index + 1 AS reason_rank",
            "reason.feature",
            "reason.contribution"
        )
    )
