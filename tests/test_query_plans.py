"""Tests for the physical plan properties that the jobs rely on to scale."""

import contextlib
import io
import re
import threading
from collections import Counter
from datetime import date

import pytest
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.ranking import with_running_totals
from lapsewatch.plans import analysis, features, retention
from lapsewatch.plans.inputs import FROM_SOURCES, load_labelled_predictions
from lapsewatch.sources.tables import BankTables

# Redirecting stdout affects all threads, and jobs checkpoint from several threads concurrently.
EXPLAIN_LOCK = threading.Lock()


def physical_plan(df) -> str:
    with EXPLAIN_LOCK, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_mart_scans_each_table_once_and_stays_in_codegen(spark, data_dir):
    operators = parse_plan_operators(physical_plan(FROM_SOURCES.rows(spark, data_dir)))
    assert operators.count("Scan") == 7
    assert operators.count("Exchange") == 1 + 2 * 6
    assert not [
        name
        for name in operators
        if re.search("Broadcast|Cartesian|Python|Object", name)
    ]


def test_large_mart_uses_more_partitions_without_extra_shuffles(
    spark, data_dir, mart, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr("lapsewatch.features.mart.MAX_ROWS_PER_TASK", 1000)
    df = FROM_SOURCES.rows(spark, data_dir)
    plan = physical_plan(df)
    assert parse_plan_operators(plan).count("Exchange") == 1 + 2 * 6
    assert len(re.findall(r"hashpartitioning\(client_id#\d+L, 11\)", plan)) == 1 + 6
    assert Counter(df.collect()) == Counter(mart.collect())


def test_feature_group_pushes_down_date_filters_and_prunes_columns(spark, data_dir):
    plan = physical_plan(features.transaction_mix_features(spark, data_dir))
    assert parse_plan_operators(plan).count("Scan") == 2
    assert "GreaterThanOrEqual(transaction_date,2023-10-03)" in plan
    assert "LessThan(transaction_date,2025-10-01)" in plan
    assert not [
        line for line in plan.splitlines() if "ReadSchema" in line and "amount" in line
    ]


@pytest.mark.parametrize(
    ("since", "first"), [(None, "2024-01-02"), (date(2025, 1, 1), "2025-01-02")]
)
def test_labelled_predictions_read_only_activity_after_scoring_date(
    spark, data_dir, since, first
):
    plan = physical_plan(
        load_labelled_predictions(BankTables(spark, data_dir), since=since)
    )
    assert parse_plan_operators(plan).count("Scan") == 4
    for column in ("transaction_date", "event_date", "open_date"):
        assert f"GreaterThanOrEqual({column},{first})" in plan
        assert f"LessThanOrEqual({column},2025-11-30)" in plan


def test_job_on_stored_mart_does_not_scan_source_tables(spark, stored):
    plan = physical_plan(
        analysis.churn_survival_curves(spark, "no sources", mart=stored)
    )
    assert parse_plan_operators(plan).count("Scan") == 1


@pytest.fixture
def stored_steps(spark, monkeypatch) -> list:
    """Record the physical plan and result of every DataFrame that a job checkpoints."""
    dataframe_cls = type(spark.range(0))
    checkpoints = []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plan = physical_plan(df)
        result = original_checkpoint(df)
        checkpoints.append((plan, result))
        return result

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return checkpoints


def test_segmentation_scans_large_tables_once(spark, data_dir, stored_steps):
    retention.business_actions_report(spark, data_dir)
    plans = "".join(plan for plan, _ in stored_steps)
    for column in ("transaction_date", "event_date"):
        assert len(re.findall(rf"ReadSchema: .*{column}", plans)) == 1


def test_call_list_applies_window_limit_before_shuffle(spark, data_dir):
    plan = physical_plan(retention.retention_call_list(spark, data_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles_on(column: str, df) -> int:
    return len(re.findall(rf"hashpartitioning\([^)]*\b{column}#", physical_plan(df)))


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_large_joins_partition_by_block_or_salt_to_avoid_skew(spark):
    skewed_df = spark.range(100).selectExpr("id % 2 AS hot", "id")
    assert (
        count_shuffles_on(
            "block", with_running_totals(skewed_df, ["hot"], ["id"], ["id"])
        )
        == 3
    )
    lookup_df = spark.range(2).selectExpr("id AS hot", "id AS value")
    assert (
        count_shuffles_on(
            "salt",
            lookup_join(skewed_df, lookup_df, ["hot"], "id", max_broadcast_rows=0),
        )
        == 3
    )
