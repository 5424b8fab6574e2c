"""Eligibility funnel and churn rates by month, segment and inactivity horizon."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    when,
)

from lapsewatch.columns import CLIENT_COL, SNAPSHOT_COL, TARGET_COL
from lapsewatch.features.mart import ELIGIBILITY_CONDITION
from lapsewatch.functions.calendar import FUTURE
from lapsewatch.functions.expressions import unpivot_as_labels, safe_divide
from lapsewatch.operators.measures import min_value
from lapsewatch.operators.point_in_time import attach_measures
from lapsewatch.session import materialize


def funnel(features_df: DataFrame) -> DataFrame:
    """Count registered clients and those meeting each eligibility criterion, per snapshot."""
    stages = {
        "with_transactions": "txn_count_90d > 0",
        "with_logins": "app_login_count_90d > 0",
        "with_products": "active_products_count > 0",
        "eligible": ELIGIBILITY_CONDITION,
        "product_only": f"{ELIGIBILITY_CONDITION} AND txn_count_90d + app_login_count_90d = 0",
        "excluded": f"NOT ({ELIGIBILITY_CONDITION})",
    }
    count_exprs = (
        expr(f"count_if({condition}) AS {name}") for name, condition in stages.items()
    )
    return features_df.groupBy(SNAPSHOT_COL).agg(
        count("*").alias("registered"), *count_exprs
    )


def monthly_churn_trend(mart_df: DataFrame, macro_calendar_df: DataFrame) -> DataFrame:
    """Compute the churn rate and month-over-month label change counts for each snapshot."""
    client_window = Window.partitionBy(CLIENT_COL).orderBy(SNAPSHOT_COL)
    has_previous_month = lag(SNAPSHOT_COL).over(client_window) == add_months(
        SNAPSHOT_COL, -1
    )
    label_change = when(
        has_previous_month, col(TARGET_COL) - lag(TARGET_COL).over(client_window)
    )
    return (
        mart_df.select(SNAPSHOT_COL, TARGET_COL, label_change.alias("flip"))
        .groupBy(SNAPSHOT_COL)
        .agg(
            count("*").alias("rows_count"),
            F.sum(TARGET_COL).alias("churners"),
            avg(TARGET_COL).alias("churn_rate"),
            count_if(col("flip") == 1).alias("new_churners"),
            count_if(col("flip") == -1).alias("recovered"),
        )
        .join(
            macro_calendar_df.withColumnRenamed("month", SNAPSHOT_COL),
            SNAPSHOT_COL,
            "left",
        )
    )


def by_segment(mart_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the churn rate for each dimension value and its lift over the overall rate."""
    # A client's dimension values rarely change, so pre-aggregating leaves far fewer rows to unpivot.
    client_counts_df = mart_df.groupBy(CLIENT_COL, *dimensions).agg(
        count("*").alias("rows"), F.sum(TARGET_COL).alias("churners")
    )
    segments_df = materialize(
        client_counts_df.select(
            "*", unpivot_as_labels(dimensions).alias("dimension", "segment")
        )
        .groupBy("dimension", "segment")
        .agg(
            F.sum("rows").alias("rows_count"),
            count_distinct(CLIENT_COL).alias("unique_clients"),
            F.sum("churners").alias("churners"),
        )
    )
    # Each dimension counts every mart row once, so pooling all segments gives the overall rate.
    (overall_rate,) = segments_df.select(
        safe_divide(F.sum("churners"), F.sum("rows_count"))
    ).first()
    churn_rate = safe_divide("churners", "rows_count")
    lift = safe_divide(churn_rate, lit(overall_rate))
    return segments_df.withColumns({"churn_rate": churn_rate, "lift": lift})


def churn_by_horizon(
    mart_df: DataFrame,
    activity_df: DataFrame,
    snapshots: Sequence[date],
    horizons: Sequence[int],
) -> DataFrame:
    """Compute churn per snapshot and label horizon (in days), and count churners who returned."""
    next_activity_measures = {"next_day": min_value("day", FUTURE)}
    is_after_horizon = f"datediff(next_day, {SNAPSHOT_COL}) > horizon_days"
    churner_count = count_if(expr(f"next_day IS NULL OR {is_after_horizon}"))
    return (
        attach_measures(mart_df, snapshots, [(activity_df, next_activity_measures)])
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy(SNAPSHOT_COL, "horizon_days")
        .agg(
            count("*").alias("rows_count"),
            churner_count.alias("churners"),
            (churner_count / count("*")).alias("churn_rate"),
            count_if(expr(is_after_horizon)).alias("returned"),
        )
    )
