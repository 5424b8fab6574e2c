"""Test reports on small synthetic datasets against hand-computed expected values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from lapsewatch.analysis import churn, screening, survival
from lapsewatch.features.feature_set import FeatureSet
from lapsewatch.plans import analysis
from lapsewatch.retention import experiment, outreach, risk
from lapsewatch.session import create_small_dataframe
from lapsewatch.sources.schemas import CONTACTS
from lapsewatch.sources.tables import BankTables
from tests.building import (
    SNAPSHOT_DAY,
    make_app_event,
    make_client,
    day,
    make_transaction,
    make_ticket,
    write_tables,
)

JULY, AUGUST, SEPTEMBER, OCTOBER = (date(2024, month, 1) for month in (7, 8, 9, 10))


def make_snapshot_df(spark, rows, columns="target_churn_60d int"):
    return create_small_dataframe(
        spark, rows, f"client_id long, snapshot_date date, {columns}"
    )


def test_churn_trend_counts_label_changes_only_between_consecutive_months(spark):
    rows = [
        (1, JULY, 0),
        (1, AUGUST, 1),
        (1, SEPTEMBER, 0),
        (2, JULY, 0),
        (2, SEPTEMBER, 1),
    ]
    seasons_df = create_small_dataframe(
        spark, [(AUGUST, 1)], "month date, is_holiday_season int"
    )
    assert sorted(
        churn.monthly_churn_trend(make_snapshot_df(spark, rows), seasons_df).collect()
    ) == [
        (JULY, 2, 0, 0.0, 0, 0, None),
        (AUGUST, 1, 1, 1.0, 1, 0, 1),
        (SEPTEMBER, 2, 1, 0.5, 0, 1, None),
    ]


def test_longer_horizons_yield_fewer_churners(spark):
    mart_df = make_snapshot_df(
        spark, [(client_id, SNAPSHOT_DAY, 0) for client_id in range(4)]
    )
    activity_rows = [(0, day(30)), (1, day(31)), (2, day(61)), (3, day(0))]
    activity_df = create_small_dataframe(
        spark, activity_rows, "client_id long, day date"
    )
    assert sorted(
        churn.churn_by_horizon(mart_df, activity_df, [SNAPSHOT_DAY], [30, 60]).collect()
    ) == [
        (SNAPSHOT_DAY, 30, 4, 3, 0.75, 2),
        (SNAPSHOT_DAY, 60, 4, 2, 0.5, 1),
    ]


def test_survival_keeps_censored_clients_at_risk_until_last_snapshot(spark):
    rows = [(1, JULY, 1), (1, AUGUST, 0), (2, AUGUST, 0), (3, JULY, 0), (3, OCTOBER, 1)]
    curve_df = survival.survival_curves(
        make_snapshot_df(spark, [*rows, (4, JULY, 0), (4, OCTOBER, 0)]), []
    )
    assert [row[2:] for row in sorted(curve_df.collect())] == [
        (0, 4, 1, 1, 0.75),
        (1, 2, 0, 0, 0.75),
        (2, 2, 0, 0, 0.75),
        (3, 2, 1, 1, 0.375),
    ]


def test_audit_detects_orphan_pre_registration_and_duplicate_rows(spark, tmp_path):
    clients = [make_client(1, registration_date=day(0)), make_client(2)]
    transactions = [
        make_transaction(1, -1),
        make_transaction(1, 0),
        make_transaction(1, 0),
        make_transaction(9, 0),
        make_transaction(9, 1),
    ]
    source_dir = write_tables(
        tmp_path, bank_clients=clients, bank_transactions=transactions
    )
    findings = {
        row[0]: row[1:] for row in analysis.audit_sources(spark, source_dir).collect()
    }
    assert findings["bank_transactions"] == (5, 2, 1, 1, 1, 1)
    assert findings["app_events"] == (0, 0, 0, 0, 0, 2)


def test_segment_migration_marks_clients_without_next_score_as_unscored(spark):
    rows = [(1, JULY, "low"), (1, AUGUST, "high"), (2, JULY, "low"), (2, AUGUST, None)]
    segments_df = make_snapshot_df(
        spark, [*rows, (3, JULY, "low"), (4, JULY, None)], "risk_segment string"
    )
    assert sorted(risk.compute_segment_migration(segments_df).collect()) == [
        (JULY, "low", "high", 1, 1 / 3),
        (JULY, "low", "unscored", 2, 2 / 3),
    ]


def test_contact_outcomes_group_clients_by_highest_recent_engagement(spark, tmp_path):
    def make_contact(client_id, offset, campaign_type="retention", **flags):
        return {
            "client_id": client_id,
            "contact_date": day(offset),
            "campaign_type": campaign_type,
            **flags,
        }

    contacts = [
        make_contact(1, -90, clicked_flag=1),
        make_contact(1, -5, opened_flag=1),
        make_contact(2, -1),
    ]
    contacts += [
        make_contact(3, 0),
        make_contact(3, -91),
        make_contact(4, -5, "cashback"),
    ]
    contacts_df = BankTables(
        spark, write_tables(tmp_path, marketing_contacts=contacts)
    ).read(CONTACTS)
    rows = [
        (client_id, SNAPSHOT_DAY, client_id % 2, client_id / 8, "high")
        for client_id in range(1, 5)
    ]
    segments_df = make_snapshot_df(
        spark, rows, "target_churn_60d int, churn_score double, risk_segment string"
    )
    assert sorted(
        outreach.compute_contact_outcomes(
            segments_df, [SNAPSHOT_DAY], contacts_df
        ).collect()
    ) == [
        ("high", "clicked", 1, 1, 1.0, 0.125),
        ("high", "contacted", 1, 0, 0.0, 0.25),
        ("high", "none", 2, 1, 0.5, 0.4375),
    ]


def test_baseline_metrics_average_post_snapshot_outcomes(spark, tmp_path):
    monthly_values = [
        {"client_id": 1, "month": month, "net_value": Decimal(5)}
        for month in (JULY, SEPTEMBER)
    ]
    source_dir = write_tables(
        tmp_path,
        bank_transactions=[make_transaction(1, offset) for offset in (0, 1, 60, 61)],
        app_events=[make_app_event(1, 3)],
        support_tickets=[
            make_ticket(1, 2),
            make_ticket(1, 3),
            make_ticket(2, 4, ticket_type="complaint"),
        ],
        customer_value_monthly=monthly_values,
    )
    rows = [(1, JULY, 0, "s"), (2, JULY, 1, "s"), (3, JULY, 1, "standard_monitoring")]
    segments_df = make_snapshot_df(
        spark, rows, "target_churn_60d int, business_segment string"
    )
    metrics_df = experiment.compute_baseline_metrics(
        segments_df, [JULY], BankTables(spark, source_dir)
    )
    assert metrics_df.collect() == [("s", 2, 0.5, 1.0, 0.5, 2.5, 1.0, 0.5)]


def test_minimum_detectable_effect_counts_distinct_clients(spark):
    rows = [
        (client_id, month, client_id % 2, "s")
        for client_id in range(8)
        for month in (JULY, AUGUST)
    ]
    segments_df = make_snapshot_df(
        spark, rows, "target_churn_60d int, business_segment string"
    )
    expected_mde = (1.959964 + 0.841621) * math.sqrt(0.25 / 4 + 0.25 / 4)
    (row,) = experiment.compute_minimum_detectable_effect(
        segments_df, significance=0.05, power=0.8
    ).collect()
    assert row == ("s", 8, 0.5, pytest.approx(expected_mde))


def test_correlations_impute_nulls_and_are_null_for_constant_columns(spark):
    rows = [(1.0, 3.0, 0.1, None), (None, 1.0, 0.1, None), (3.0, 2.0, 0.1, None)]
    df = create_small_dataframe(
        spark, rows, "b double, a double, flat double, empty double"
    )
    assert sorted(screening.compute_correlations(df, df.columns).collect()) == [
        ("a", "b", -0.5),
        ("a", "flat", None),
        ("b", "flat", None),
    ]
    assert screening.compute_correlations(df.limit(0), df.columns).isEmpty()


def test_information_value_of_predictive_and_constant_features(spark):
    rows = [(1, 1, "F")] * 3 + [(1, 0, None), (0, 1, "F")] + [(0, 0, None)] * 3
    df = create_small_dataframe(
        spark, rows, "target_churn_60d int, flag int, gender string"
    )
    df = df.selectExpr("*", "7 AS flat")
    ranked_features = (
        screening.compute_information_values(df, FeatureSet.of(df))
        .sort("iv_rank")
        .collect()
    )
    assert ranked_features == [
        ("flag", "numeric", 2, pytest.approx(math.log(3)), 1),
        ("gender", "categorical", 2, pytest.approx(math.log(3)), 2),
        ("flat", "numeric", 1, 0.0, 3),
    ]
    with pytest.raises(ValueError, match="both churners and stayers"):
        screening.compute_information_values(
            df.filter("target_churn_60d = 1"), FeatureSet.of(df)
        )
