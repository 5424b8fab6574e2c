"""Business segmentation rules, retention actions, and risk and business segment reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, expr

from lapsewatch.columns import (
    KEY_COLUMNS,
    SCORE_COL,
    SNAPSHOT_COL,
    TARGET_COL,
    require_columns,
)
from lapsewatch.features.segments import DISSATISFIED, SHARP_DROP_THRESHOLD
from lapsewatch.functions.expressions import first_match
from lapsewatch.functions.scores import select_model_score
from lapsewatch.retention.risk import AT_RISK_CONDITION, with_risk_segments


class Playbook(NamedTuple):
    """A rule mapping at-risk clients that match a SQL condition to a segment and an action."""

    segment: str
    condition: str
    action: str


HIGH_VALUE_CONDITION = "value_segment IN ('high_value', 'premium_value')"

# Segmentation rules for at-risk clients, in priority order: the first match wins.
PLAYBOOKS = (
    Playbook(
        "high_value_high_risk",
        HIGH_VALUE_CONDITION,
        "Personal manager call with tailored retention offer",
    ),
    Playbook(
        "complaint_driven_churn",
        DISSATISFIED,
        "Service recovery and priority support follow-up",
    ),
    Playbook(
        "digital_drop_off",
        f"app_login_change_pct_30d < {SHARP_DROP_THRESHOLD} OR days_since_last_app_login > 45",
        "Push campaign with cashback for app activity",
    ),
    Playbook(
        "low_product_engagement",
        "active_products_count <= 1",
        "Automated cross-sell / product education campaign",
    ),
    Playbook(
        "low_value_high_risk",
        "value_segment = 'low_value'",
        "Low-cost automated SMS or push retention campaign",
    ),
)
STANDARD_MONITORING = "standard_monitoring"
NO_ACTION = "No immediate retention action"
ACTIONABLE_CONDITION = f"business_segment != '{STANDARD_MONITORING}'"

# Mart columns joined to each score. No rule or report depends on the optional ones.
DESCRIPTIVE_COLUMNS = (
    "customer_segment",
    "value_segment",
    "activity_segment",
    "digital_segment",
    "complaint_segment",
    "estimated_monthly_income",
    "net_value_3m",
    "active_products_count",
    "txn_count_90d",
    "app_login_count_90d",
    "complaints_count_90d",
    "avg_satisfaction_score_90d",
    "app_login_change_pct_30d",
    "days_since_last_app_login",
)
OPTIONAL_COLUMNS = (
    "customer_segment",
    "activity_segment",
    "digital_segment",
    "complaint_segment",
)
REQUIRED_COLUMNS = [
    name for name in DESCRIPTIVE_COLUMNS if name not in OPTIONAL_COLUMNS
]


def segment_customers(
    predictions: DataFrame,
    mart: DataFrame,
    preferred_model: str | None = None,
    descriptive_columns: Sequence[str] = DESCRIPTIVE_COLUMNS,
    labelled: bool = True,
) -> DataFrame:
    """Enrich each prediction with a risk segment, mart features, a business segment and an action.

    Predictions without a matching mart row are kept with null features. If ``labelled`` is true
    and the mart has the target column, the target is part of the join key, since a mismatch means
    the two inputs were built from different data.
    """
    base_columns = [*KEY_COLUMNS, TARGET_COL] if labelled else KEY_COLUMNS
    require_columns(predictions, base_columns, "the predictions")
    require_columns(mart, [*KEY_COLUMNS, *REQUIRED_COLUMNS], "the feature table")
    scored = select_model_score(predictions, preferred_model).select(
        *base_columns, SCORE_COL
    )
    join_keys = [name for name in base_columns if name in mart.columns]
    feature_columns = [name for name in descriptive_columns if name in mart.columns]
    ranked = with_risk_segments(scored)
    scored_dates = broadcast(ranked.select(SNAPSHOT_COL).distinct())
    filtered_mart = mart.select(*join_keys, *feature_columns).join(
        scored_dates, SNAPSHOT_COL, "left_semi"
    )
    features = filtered_mart.dropDuplicates(KEY_COLUMNS)

    conditions = [
        expr(f"{AT_RISK_CONDITION} AND ({playbook.condition})")
        for playbook in PLAYBOOKS
    ]
    segments, _, actions = zip(*PLAYBOOKS)
    return ranked.join(features.hint("merge"), join_keys, "left").select(
        *scored.columns,
        *feature_columns,
        "risk_segment",
        first_match(zip(conditions, segments), STANDARD_MONITORING).alias(
            "business_segment"
        ),
        first_match(zip(conditions, actions), NO_ACTION).alias("recommended_action"),
    )


def build_risk_profile(segments: DataFrame) -> DataFrame:
    """Aggregate churn, score, income, value, activity and complaint metrics per risk segment."""
    avg_columns = (
        "net_value_3m",
        "active_products_count",
        "txn_count_90d",
        "app_login_count_90d",
    )
    return (
        segments.filter("risk_segment IS NOT NULL")
        .groupBy("risk_segment")
        .agg(
            *_size_and_churn_aggregates(),
            # Cast to double because a decimal average would be limited to six decimal places.
            avg(col("estimated_monthly_income").cast("double")).alias(
                "avg_estimated_income"
            ),
            *(avg(name).alias(f"avg_{name}") for name in avg_columns),
            expr("count_if(complaints_count_90d > 0) / count(*) AS complaint_rate"),
        )
    )


def build_action_profile(segments: DataFrame) -> DataFrame:
    """Aggregate row count, churn rate, average score and average value per retention action."""
    return segments.groupBy("business_segment", "recommended_action").agg(
        *_size_and_churn_aggregates(), avg("net_value_3m").alias("avg_net_value_3m")
    )


def _size_and_churn_aggregates() -> list[Column]:
    return [
        count("*").alias("customers"),
        avg(TARGET_COL).alias("actual_churn_rate"),
        avg(SCORE_COL).alias("avg_churn_score"),
    ]
