"""Tests for the population stability index (PSI) and data quality checks on synthetic data."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from lapsewatch.analysis.mart_quality import build_quality_report
from lapsewatch.functions.splits import DEFAULT_SPLIT
from lapsewatch.monitoring import psi
from lapsewatch.session import create_small_dataframe

TRAIN_DAY = date(2024, 5, 1)
TEST_DAY = date(2025, 8, 1)


def make_psi_inputs(spark, expected, actual, data_type):
    rows = [(TRAIN_DAY, value) for value in expected] + [
        (TEST_DAY, value) for value in actual
    ]
    df = create_small_dataframe(spark, rows, f"snapshot_date date, x {data_type}")
    return df, psi.Sides.by_split(psi.count_rows_per_snapshot(df), DEFAULT_SPLIT)


def test_psi_status_changes_at_thresholds(spark):
    rows = [("c", str(value), value) for value in (0.0999, 0.10, 0.2499, 0.25)]
    bins_df = create_small_dataframe(
        spark, rows, "comparison string, feature string, psi_component double"
    )
    statuses = [
        row.status for row in psi.summarise_psi(bins_df).orderBy("psi").collect()
    ]
    assert statuses == [
        "stable",
        "moderate_shift",
        "moderate_shift",
        "significant_shift",
    ]


def test_quality_checks_find_duplicates_and_nulls(mart):
    valid_df = mart.filter(
        "snapshot_date = '2024-01-01' AND client_age BETWEEN 18 AND 90"
    )
    invalid_values = {
        "client_id": lit(None),
        "txn_count_90d": lit(None),
        "client_age": lit(17),
    }
    report = build_quality_report(
        valid_df.union(valid_df.limit(3).withColumns(invalid_values))
    ).collect()
    counts = {(row.check_name, row.item): row.item_count for row in report}
    assert counts["duplicates", "duplicate_rows"] == 2
    assert counts["nulls", "client_id"] == counts["nulls", "txn_count_90d"] == 3
    assert (counts["age", "invalid_age_rows"], counts["nulls", "snapshot_date"]) == (
        3,
        0,
    )
