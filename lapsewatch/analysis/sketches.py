"""One-pass estimates from mergeable sketches, for tables too large to count or sort exactly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    posexplode,
)

from lapsewatch.columns import CLIENT_COL, SNAPSHOT_COL
from lapsewatch.functions.calendar import last_days
from lapsewatch.functions.expressions import nested_literal, double_array
from lapsewatch.operators.periods import Periods
from lapsewatch.session import create_small_dataframe

# 2**15 HyperLogLog buckets give a standard error of 0.6%.
HLL_LOG_BUCKETS = 15

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# Features are sketched in batches. This gives enough groups to merge in parallel, but few enough
# that Spark aggregates in memory instead of falling back to sort-based aggregation.
FEATURES_PER_BATCH = 6


def active_clients(
    activity_df: DataFrame, snapshots: Sequence[date], window_days: Sequence[int]
) -> DataFrame:
    """Estimate the distinct client count for each snapshot and lookback window.

    Each row is added once to its period's sketch; overlapping windows are unions of these sketches.
    """
    periods = Periods(snapshots, map(last_days, window_days))
    period_sketches_df = (
        activity_df.filter(periods.covers("day"))
        .groupBy(periods.number_of("day").alias("period"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(CLIENT_COL, HLL_LOG_BUCKETS).alias("clients"),
        )
    )

    def aggregate_window(days: int) -> Column:
        window_filter = periods.only_within(last_days(days))
        return expr(
            f"struct({days} AS window_days, sum(rows) {window_filter} AS activity_rows,"
            f" hll_sketch_estimate(hll_union_agg(clients) {window_filter}) AS active_clients)"
        )

    estimates_df = (
        period_sketches_df.select("*", periods.snapshots_of("period"))
        .groupBy(SNAPSHOT_COL)
        .agg(array(*map(aggregate_window, window_days)).alias("windows"))
        .select(SNAPSHOT_COL, inline("windows"))
    )
    windows = [(snapshot, days) for snapshot in snapshots for days in window_days]
    windows_df = create_small_dataframe(
        activity_df.sparkSession, windows, f"{SNAPSHOT_COL} date, window_days int"
    )
    return windows_df.join(estimates_df, [SNAPSHOT_COL, "window_days"], "left").fillna(
        0
    )


def approx_quantiles_sql(value_expr: str, num_bins: int) -> str:
    """Build SQL for the ``num_bins - 1`` approximate cut points of equal-frequency bins."""
    probabilities = ", ".join(f"{k / num_bins}D" for k in range(1, num_bins))
    return (
        f"percentile_approx({value_expr}, array({probabilities}), {QUANTILE_ACCURACY})"
    )


def feature_deciles(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Estimate the nine deciles of each numeric feature per group, with exact non-null counts."""
    batch_size = FEATURES_PER_BATCH
    batches = (
        double_array(features[start : start + batch_size])
        for start in range(0, len(features), batch_size)
    )
    value_exprs = (f"get(bundle, {index})" for index in range(batch_size))
    sketches_sql = ", ".join(
        f"struct(count({value_expr}) AS value_count, {approx_quantiles_sql(value_expr, 10)} AS cuts)"
        for value_expr in value_exprs
    )
    feature_names = nested_literal(list(features), "array<string>")
    return (
        df.select(group_col, posexplode(array(*batches)).alias("number", "bundle"))
        .groupBy(group_col, "number")
        .agg(expr(f"array({sketches_sql}) AS sketches"))
        .select(group_col, "number", posexplode("sketches").alias("member", "sketch"))
        .select("*", posexplode("sketch.cuts").alias("cut_index", "estimate"))
        .select(
            group_col,
            feature_names[col("number") * batch_size + col("member")].alias("feature"),
            (col("cut_index") + 1).alias("decile"),
            "sketch.value_count",
            "estimate",
        )
    )
