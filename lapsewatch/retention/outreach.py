"""Retention call lists and outcome analysis of past retention campaigns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from lapsewatch.columns import (
    CLIENT_COL,
    KEY_COLUMNS,
    SCORE_COL,
    SNAPSHOT_COL,
    TARGET_COL,
)
from lapsewatch.features import marketing
from lapsewatch.functions.calendar import last_days
from lapsewatch.functions.expressions import first_match, to_label
from lapsewatch.operators.measures import has_events
from lapsewatch.operators.point_in_time import attach_measures
from lapsewatch.operators.ranking import top_n_per_group
from lapsewatch.retention.risk import AT_RISK_CONDITION
from lapsewatch.retention.segmentation import HIGH_VALUE_CONDITION

CALL_LIST_COLUMNS = ["region", "net_value_3m", "value_segment"]

# A client's response is the deepest funnel stage reached by any message in the last 90 days.
RESPONSE_MEASURES = {
    "clicked": has_events(last_days(90), "clicked_flag = 1"),
    "opened": has_events(last_days(90), "opened_flag = 1"),
    "contacted": has_events(last_days(90)),
}


def build_call_list(
    risk_segments: DataFrame, mart: DataFrame, calls_per_region: int
) -> DataFrame:
    """Return the top high-value, at-risk clients per snapshot and region by value at risk."""
    candidates = (
        risk_segments.filter(AT_RISK_CONDITION)
        .join(mart.filter(HIGH_VALUE_CONDITION).hint("merge"), KEY_COLUMNS)
        .withColumn("region", to_label("region"))
        .withColumn("value_at_risk", col(SCORE_COL) * col("net_value_3m"))
    )
    sort_order = [desc("value_at_risk"), CLIENT_COL]
    calls = top_n_per_group(
        candidates, [SNAPSHOT_COL, "region"], sort_order, calls_per_region, "call_rank"
    )
    return calls.select(
        *KEY_COLUMNS, "region", "call_rank", SCORE_COL, "net_value_3m", "value_at_risk"
    )


def compute_contact_outcomes(
    risk_segments: DataFrame, snapshots: Sequence[date], contacts: DataFrame
) -> DataFrame:
    """Aggregate churn by risk segment and response to retention messages before the snapshot."""
    messages = marketing.events(contacts).filter(marketing.RETENTION_CAMPAIGN)
    spine = risk_segments.filter("risk_segment IS NOT NULL")
    response = first_match(
        ((col(name) == 1, name) for name in RESPONSE_MEASURES), otherwise="none"
    )
    return (
        attach_measures(spine, snapshots, [(messages, RESPONSE_MEASURES)])
        .groupBy("risk_segment", response.alias("response"))
        .agg(
            count("*").alias("customers"),
            F.sum(TARGET_COL).alias("churners"),
            avg(TARGET_COL).alias("churn_rate"),
            avg(SCORE_COL).alias("avg_churn_score"),
        )
    )
