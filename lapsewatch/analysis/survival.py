"""Kaplan-Meier survival analysis of the time to a client's first churn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lag,
    lit,
    months_between,
    product,
    struct,
    trunc,
)

from lapsewatch.columns import CLIENT_COL, SNAPSHOT_COL, TARGET_COL
from lapsewatch.functions.expressions import unpivot_as_labels

OVERALL_COHORT = "all"


def survival_curves(mart_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute an overall survival curve and one curve for each dimension value at entry.

    Clients enter at their first snapshot and exit at their first churn. Those who never churn are
    right-censored at their last snapshot: they are at risk until then but not counted as churned.
    """
    lifetimes_df = mart_df.groupBy(CLIENT_COL).agg(
        F.min(struct(SNAPSHOT_COL, *dimensions)).alias("entry"),
        expr(f"min({SNAPSHOT_COL}) FILTER (WHERE {TARGET_COL} = 1) AS churned_at"),
        F.max(SNAPSHOT_COL).alias("last_seen"),
    )
    exit_month = trunc(coalesce("churned_at", "last_seen"), "month")
    duration_months = months_between(exit_month, trunc(SNAPSHOT_COL, "month")).cast(
        "int"
    )
    exits_df = (
        lifetimes_df.select(
            "entry.*",
            "churned_at",
            "last_seen",
            lit(OVERALL_COHORT).alias(OVERALL_COHORT),
        )
        .select(
            "*",
            unpivot_as_labels([OVERALL_COHORT, *dimensions]).alias(
                "dimension", "segment"
            ),
        )
        .groupBy("dimension", "segment", duration_months.alias("exit"))
        .agg(count("churned_at").alias("churned"), count("*").alias("exits"))
    )
    exit_window = Window.partitionBy("dimension", "segment").orderBy("exit")
    at_risk_window = exit_window.rowsBetween(0, Window.unboundedFollowing)
    survival_window = Window.partitionBy("dimension", "segment").orderBy(
        "months_since_entry"
    )
    return (
        exits_df.withColumn("at_risk", F.sum("exits").over(at_risk_window))
        .withColumn("previous_exit", lag("exit", default=-1).over(exit_window))
        .withColumn(
            "months_since_entry", expr("explode(sequence(previous_exit + 1, exit))")
        )
        .selectExpr(
            "dimension",
            "segment",
            "months_since_entry",
            "at_risk",
            "IF(months_since_entry = exit, churned, 0) AS churned",
            "IF(months_since_entry = exit, exits - churned, 0) AS censored",
        )
        .withColumn(
            "survival", product(expr("1 - churned / at_risk")).over(survival_window)
        )
    )
