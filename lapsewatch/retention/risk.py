"""Risk segmentation by churn score quintile, from very low to very high."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, lit, when

from lapsewatch.analysis.sketches import approx_quantiles_sql
from lapsewatch.columns import CLIENT_COL, KEY_COLUMNS, SCORE_COL, SNAPSHOT_COL
from lapsewatch.functions.expressions import nested_literal
from lapsewatch.operators.ranking import equal_frequency_bin, with_row_numbers

RISK_SEGMENTS = ["very_low", "low", "medium", "high", "very_high"]
AT_RISK_CONDITION = "risk_segment IN ('high', 'very_high')"


def with_risk_segments(scored: DataFrame) -> DataFrame:
    """Add ``risk_segment`` by exact quintile of ``churn_score``; null for unscored rows."""
    flagged = scored.withColumn("is_scored", col(SCORE_COL).isNotNull())
    ranked = with_row_numbers(flagged, ["is_scored"], [SCORE_COL, *KEY_COLUMNS])
    segment = _segment_names()[equal_frequency_bin(len(RISK_SEGMENTS)) - 1]
    return ranked.select(
        *scored.columns, when(col("is_scored"), segment).alias("risk_segment")
    )


def compute_approx_cutoffs(scored: DataFrame) -> list[float]:
    """Return the approximate upper bound of each segment but the last, or ``[]`` if no scores."""
    (cutoffs,) = scored.selectExpr(
        approx_quantiles_sql(SCORE_COL, len(RISK_SEGMENTS))
    ).first()
    return cutoffs or []


def with_segments_by_cutoff(scored: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Add ``risk_segment`` and ``upper_cutoff`` from fixed cutoffs; tied scores share a segment."""
    segment_index = sum(
        ((col(SCORE_COL) > cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    upper_cutoff = get(nested_literal(list(cutoffs), "array<double>"), segment_index)
    return scored.withColumns(
        {"risk_segment": _segment_names()[segment_index], "upper_cutoff": upper_cutoff}
    )


def risk_segment_sort_order() -> Column:
    """Return a sort key that orders risk segments from lowest to highest risk."""
    return array_position(_segment_names(), col("risk_segment"))


def compute_segment_migration(segments: DataFrame) -> DataFrame:
    """Count transitions between risk segments from each snapshot to the one a month later."""
    (latest_snapshot,) = segments.select(F.max(SNAPSHOT_COL)).first()
    segmented = segments.filter("risk_segment IS NOT NULL")
    from_segments = segmented.filter(
        col(SNAPSHOT_COL) < lit(latest_snapshot)
    ).selectExpr(
        *KEY_COLUMNS,
        f"add_months({SNAPSHOT_COL}, 1) AS arrival",
        "risk_segment AS from_segment",
    )
    to_segments = segmented.selectExpr(
        CLIENT_COL, f"{SNAPSHOT_COL} AS arrival", "risk_segment AS to_segment"
    )
    from_segment_window = Window.partitionBy(SNAPSHOT_COL, "from_segment")
    return (
        from_segments.join(to_segments, [CLIENT_COL, "arrival"], "left")
        .fillna({"to_segment": "unscored"})
        .groupBy(SNAPSHOT_COL, "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn(
            "share", col("customers") / F.sum("customers").over(from_segment_window)
        )
    )


def _segment_names() -> Column:
    return nested_literal(RISK_SEGMENTS, "array<string>")
