"""Drift of churn scores after the training period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, concat, expr, get, lit, posexplode

from lapsewatch.analysis.sketches import approx_quantiles_sql
from lapsewatch.columns import KEY_COLUMNS, SCORE_COL, SNAPSHOT_COL
from lapsewatch.functions.expressions import nested_literal
from lapsewatch.functions.scores import select_model_score
from lapsewatch.functions.splits import SPLITS, TRAIN, TimeSplit
from lapsewatch.monitoring.binning import QUANTILE_BINS, NumericBins
from lapsewatch.monitoring.psi import Sides, psi_component, count_rows_per_snapshot
from lapsewatch.session import materialize


def compute_score_drift(
    mart_df: DataFrame, predictions_df: DataFrame, split: TimeSplit
) -> DataFrame:
    """Bin the scores of the mart's rows by their exact training deciles and compare the splits.

    Predictions often cover only the test period. The result is empty unless all three splits
    have scores.
    """
    scores_df = (
        select_model_score(predictions_df)
        .select(*KEY_COLUMNS, SCORE_COL)
        .dropna()
        .dropDuplicates(KEY_COLUMNS)
    )
    mart_scores_df = materialize(
        scores_df.join(mart_df.hint("merge"), KEY_COLUMNS, "left_semi").select(
            SNAPSHOT_COL, SCORE_COL
        )
    )
    sides = Sides.by_split(
        count_rows_per_snapshot(mart_scores_df), split, prefix="score_"
    )
    if len(sides.sizes) < len(SPLITS):
        mart_scores_df = mart_scores_df.filter(lit(False))
    return NumericBins.fit(
        mart_scores_df.filter(split.is_train()), [SCORE_COL]
    ).compare(mart_scores_df, sides)


def compute_approx_score_drift(scores_df: DataFrame) -> DataFrame:
    """Compare the splits of materialized ``(model, split, score)`` rows by training decile.

    Bin edges are approximate, but the shares for those edges are exact. Empty bins are kept.
    """
    train_df = scores_df.filter(col("split") == TRAIN)
    quantiles_df = train_df.groupBy("model").agg(
        expr(approx_quantiles_sql("score", QUANTILE_BINS))
    )
    edges = nested_literal(dict(quantiles_df.collect()), "map<string, array<double>>")[
        col("model")
    ]
    bin_index_sql = " + ".join(
        f"int(score > edges[{index}])" for index in range(QUANTILE_BINS - 1)
    )
    shares = (avg(expr(f"int(bin_index = {index})")) for index in range(QUANTILE_BINS))
    shares_df = materialize(
        scores_df.withColumn("edges", edges)
        .filter("edges IS NOT NULL")
        .withColumn("bin_index", expr(bin_index_sql))
        .groupBy("model", "split")
        .agg(array(*shares).alias("shares"))
    )
    expected_df = shares_df.filter(col("split") == TRAIN).selectExpr(
        "model", "shares AS expected"
    )
    return (
        shares_df.filter(col("split") != TRAIN)
        .join(expected_df, "model")
        .select("*", posexplode("shares").alias("bin_index", "actual_pct"))
        .select(
            "model",
            concat(lit(f"{TRAIN}_vs_"), "split").alias("comparison"),
            (col("bin_index") + 1).alias("bin"),
            get(edges, "bin_index").alias("upper_edge"),
            get("expected", "bin_index").alias("expected_pct"),
            "actual_pct",
        )
        .withColumn("psi_component", psi_component())
    )
