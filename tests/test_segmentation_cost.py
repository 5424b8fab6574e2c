"""Tests for how much of a synthetic feature table is shuffled during segmentation."""

from pyspark.sql.functions import lit, month

from lapsewatch.retention.segmentation import REQUIRED_COLUMNS, segment_customers
from tests.test_query_plans import physical_plan


def test_mart_is_filtered_to_scored_dates_before_shuffle(spark):
    keys_df = spark.range(60, numPartitions=2).selectExpr(
        "id div 6 AS client_id",
        "add_months(DATE '2024-01-01', int(id % 6)) AS snapshot_date",
    )
    feature_cols = dict.fromkeys(REQUIRED_COLUMNS, month("snapshot_date"))
    mart_df = keys_df.withColumns(feature_cols | {"value_segment": lit("low_value")})
    predictions_df = keys_df.filter("month(snapshot_date) = 3").withColumn(
        "score_a", keys_df.client_id / 10
    )
    segments_df = segment_customers(predictions_df, mart_df, labelled=False)
    assert "LeftSemi" in physical_plan(segments_df).partition("partial_first")[0]
    actual = segments_df.select("client_id", "txn_count_90d").collect()
    assert sorted(actual) == [(client_id, 3) for client_id in range(10)]
