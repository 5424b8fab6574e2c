"""Tests for the customer segmentation rules and the retention A/B experiment."""

import math

import pytest

from lapsewatch.functions.scores import choose_model
from lapsewatch.plain_sql import load_sql
from lapsewatch.plans import retention
from lapsewatch.retention import experiment
from lapsewatch.retention.segmentation import REQUIRED_COLUMNS, segment_customers
from lapsewatch.session import create_small_dataframe
from tests.building import SNAPSHOT_DAY, day
from tests.comparing import run_sql

# Overrides are cumulative: each case clears the condition that matched in the previous case.
PRIORITY_CASES = [
    ({}, "high_value_high_risk"),
    ({"value_segment": "low_value"}, "complaint_driven_churn"),
    ({"avg_satisfaction_score_90d": None}, "digital_drop_off"),
    ({"days_since_last_app_login": None}, "low_product_engagement"),
    ({"active_products_count": 2}, "low_value_high_risk"),
    ({"value_segment": "medium_value"}, "standard_monitoring"),
]


def test_first_matching_rule_applies_only_to_at_risk_clients(spark):
    base_row = dict.fromkeys(REQUIRED_COLUMNS, 0) | {
        "snapshot_date": SNAPSHOT_DAY,
        "value_segment": "premium_value",
        "avg_satisfaction_score_90d": 2,
        "days_since_last_app_login": 46,
    }
    rows = [base_row | {"client_id": client_id} for client_id in (0, 0, 99)]
    values = base_row
    for client_id, (overrides, _) in enumerate(PRIORITY_CASES, start=13):
        values = values | overrides
        rows.append(values | {"client_id": client_id})
    scores = [(client_id, SNAPSHOT_DAY, 0, client_id / 20) for client_id in range(20)]
    predictions_df = create_small_dataframe(
        spark,
        [*scores, (99, SNAPSHOT_DAY, 0, math.nan)],
        "client_id bigint, snapshot_date date, target_churn_60d int, score_m double",
    )
    mart_df = spark.createDataFrame(rows)
    segments = segment_customers(predictions_df, mart_df).sort("client_id").collect()
    default_segment = ["standard_monitoring"]
    expected = (
        default_segment * 13
        + [segment for _, segment in PRIORITY_CASES]
        + default_segment * 2
    )
    assert [row.business_segment for row in segments] == expected
    assert segments[-1].churn_score is segments[-1].risk_segment is None


def test_choose_model_returns_preferred_or_first_non_dummy_model(spark):
    predictions_df = create_small_dataframe(
        spark, [], "score_dummy_prior double, score_b double, score_a double"
    )
    assert [choose_model(predictions_df, name) for name in (None, "a", "absent")] == [
        "b",
        "a",
        "b",
    ]
    with pytest.raises(ValueError, match="no score column"):
        choose_model(predictions_df.select("score_dummy_prior"))
    with pytest.raises(ValueError, match="client_id, snapshot_date, target_churn_60d"):
        segment_customers(predictions_df, predictions_df)


def test_arm_assignment_depends_on_seed_but_not_row_order(spark, many_partitions):
    rows = [(n, day(0), "digital_drop_off", "high", None, 0) for n in range(101)]
    rows += [(n, day(31), "standard_monitoring", "low", None, 0) for n in range(10)]
    schema = (
        "client_id bigint, snapshot_date date, business_segment string, risk_segment string,"
        " value_segment string, target_churn_60d int"
    )

    def get_treatment_ids(ordered_rows, seed):
        assignments = experiment.assign_arms(
            create_small_dataframe(spark, ordered_rows, schema), seed
        ).collect()
        assert {row.client_id for row in assignments} == set(range(10, 101))
        return {row.client_id for row in assignments if row.arm == "treatment"}

    treatment_ids = get_treatment_ids(rows, seed=42)
    assert len(treatment_ids) == 45
    assert 45 < sum(treatment_ids) / 45 < 65
    assert (
        treatment_ids
        == get_treatment_ids(rows[::-1], seed=42)
        != get_treatment_ids(rows, seed=43)
    )


def test_readout_matches_persisted_assignment(spark, data_dir, outputs):
    readout = retention.ab_readout(spark, data_dir, outputs.path).collect()
    segments_pdf = run_sql(load_sql("customer_segmentation"), data_dir).to_pandas()
    latest_pdf = segments_pdf.sort_values("snapshot_date").drop_duplicates(
        "client_id", keep="last"
    )
    assigned_pdf = outputs.read_table("ab_assignment").toPandas().merge(latest_pdf)
    assert (
        len(assigned_pdf)
        == (latest_pdf.business_segment != "standard_monitoring").sum()
    )
    for _, stratum in assigned_pdf.groupby(experiment.STRATA):
        assert (stratum.arm == "treatment").sum() == len(stratum) // 2
    for row in readout:
        segment_pdf = assigned_pdf[
            assigned_pdf.business_segment == row.business_segment
        ]
        control, treatment = (
            1 - segment_pdf.target_churn_60d[segment_pdf.arm == arm]
            for arm in experiment.ARMS
        )
        assert (row.control_size, row.treatment_size) == (len(control), len(treatment))
        assert (row.control_retained, row.treatment_retained) == (
            control.sum(),
            treatment.sum(),
        )


def test_balance_check_means_match_assigned_arms(spark, data_dir, stored):
    assigned_pdf = retention.ab_assignment(spark, data_dir, mart=stored).toPandas()
    joined_pdf = assigned_pdf.merge(
        run_sql(load_sql("customer_segmentation"), data_dir).to_pandas()
    )
    assert len(joined_pdf) == assigned_pdf.client_id.nunique() > 0
    means = joined_pdf.groupby(["arm", "business_segment"]).churn_score.mean()
    balance_pdf = retention.ab_balance_check(spark, data_dir, mart=stored).toPandas()
    score_balance_pdf = balance_pdf.query("covariate == 'churn_score'").set_index(
        "business_segment"
    )
    for arm in experiment.ARMS:
        assert score_balance_pdf[f"{arm}_mean"].dropna().to_dict() == pytest.approx(
            means[arm].to_dict()
        )


def test_covariate_balance_is_standardized_mean_difference(spark):
    rows = [("s", "control", value, 5) for value in (1.0, 3.0, None)]
    rows += [("s", "treatment", value, 5) for value in (2.0, 6.0)]
    assigned_df = create_small_dataframe(
        spark, rows, "business_segment string, arm string, x double, same int"
    )
    balance_rows = experiment.compute_covariate_balance(
        assigned_df, ["x", "same"]
    ).collect()
    results = {row.covariate: row[2:] for row in balance_rows}
    assert results == {
        "x": (2, 4, pytest.approx(2 / math.sqrt(5))),
        "same": (5, 5, None),
    }


def test_readout_computes_z_score_or_null_when_undefined(spark):
    rows = [("mixed", "control", churned) for churned in (1, 1, 0)]
    rows += [("mixed", "treatment", 0)] * 2 + [("lonely", "control", 0)]
    rows += [("all stay", arm, 0) for arm in experiment.ARMS]
    assigned_df = create_small_dataframe(
        spark, rows, "business_segment string, arm string, target_churn_60d int"
    )
    results = {
        row[0]: (row.uplift, row.z_score)
        for row in experiment.compute_experiment_readout(assigned_df).collect()
    }
    assert results == {
        "mixed": pytest.approx((2 / 3, 2 / 3 / math.sqrt(0.6 * 0.4 * (1 / 3 + 1 / 2)))),
        "lonely": (None, None),
        "all stay": (0.0, None),
    }
