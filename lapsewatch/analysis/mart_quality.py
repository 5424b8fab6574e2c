"""Data-quality checks on the feature table. They report findings without modifying the data."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit, when

from lapsewatch.columns import (
    CLIENT_COL,
    KEY_COLUMNS,
    SNAPSHOT_COL,
    TARGET_COL,
    require_columns,
)
from lapsewatch.features.mart import ELIGIBILITY_COLUMNS
from lapsewatch.functions.expressions import unpivot_as_labels, safe_divide
from lapsewatch.session import create_small_dataframe

VALID_AGE_RANGE = (18, 90)

NON_NULL_COLUMNS = (*KEY_COLUMNS, TARGET_COL, *ELIGIBILITY_COLUMNS)
BREAKDOWN_COLUMNS = (TARGET_COL, "customer_segment", "activity_segment", SNAPSHOT_COL)
CHECKED_COLUMNS = [
    name
    for name in dict.fromkeys([*NON_NULL_COLUMNS, *BREAKDOWN_COLUMNS, "client_age"])
    if name not in KEY_COLUMNS
]

_REPORT_SCHEMA = (
    "check_name string, item string, item_count bigint, rate double,"
    " min_snapshot_date date, max_snapshot_date date"
)


def build_quality_report(mart_df: DataFrame) -> DataFrame:
    """Run eight checks in two scans of a materialized mart and return one row per check and item.

    The checks cover summary statistics, duplicate keys, nulls in required columns, out-of-range
    ages, class balance, and the churn rate by customer segment, activity segment and snapshot.
    """
    require_columns(mart_df, [*KEY_COLUMNS, *CHECKED_COLUMNS], "the feature table")
    totals = _compute_totals(mart_df)
    count_rows = [
        ("summary", "unique_clients", totals.clients),
        ("duplicates", "unique_client_snapshots", totals.pairs),
        ("duplicates", "duplicate_rows", totals.rows - totals.pairs),
        ("age", "invalid_age_rows", totals.invalid_ages),
        *(("nulls", name, totals[f"null_{name}"]) for name in NON_NULL_COLUMNS),
    ]
    summary_row = (
        "summary",
        "rows",
        totals.rows,
        totals.churn_rate,
        totals.first,
        totals.last,
    )
    report_rows = [summary_row, *((*row, None, None, None) for row in count_rows)]
    return create_small_dataframe(
        mart_df.sparkSession, report_rows, _REPORT_SCHEMA
    ).unionByName(_compute_breakdowns(mart_df, totals.rows), allowMissingColumns=True)


def _compute_totals(mart_df: DataFrame) -> Row:
    count_exprs = {
        "rows": count("*"),
        "labelled": count(TARGET_COL),
        "churners": F.sum(TARGET_COL),
        "invalid_ages": count_if(~col("client_age").between(*VALID_AGE_RANGE)),
        **{f"null_{name}": count_if(col(name).isNull()) for name in NON_NULL_COLUMNS},
    }
    per_key_df = mart_df.groupBy(*KEY_COLUMNS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return per_key_df.agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs),
        count("*").alias("pairs"),
        count_distinct(CLIENT_COL).alias("clients"),
        safe_divide(F.sum("churners"), F.sum("labelled")).alias("churn_rate"),
        F.min(SNAPSHOT_COL).alias("first"),
        F.max(SNAPSHOT_COL).alias("last"),
    ).first()


def _compute_breakdowns(mart_df: DataFrame, total_rows: int) -> DataFrame:
    is_target = col("column") == TARGET_COL
    return (
        mart_df.select(
            TARGET_COL, unpivot_as_labels(BREAKDOWN_COLUMNS).alias("column", "item")
        )
        .groupBy("column", "item")
        .agg(count("*").alias("item_count"), avg(TARGET_COL).alias("churn_rate"))
        .select(
            when(is_target, "target").otherwise(col("column")).alias("check_name"),
            "item",
            "item_count",
            when(is_target, safe_divide("item_count", lit(total_rows)))
            .otherwise(col("churn_rate"))
            .alias("rate"),
        )
    )
