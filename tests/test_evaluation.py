"""Test ranking metrics on small examples, and compare estimates with exact values."""

import math

import numpy as np
import pytest
from lapsewatch.plain_sql import load_sql
from lapsewatch.plans import evaluation
from lapsewatch.session import create_small_dataframe
from tests import brute_force
from tests.building import SNAPSHOT_DAY
from tests.comparing import run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")

EXAMPLES = {
    "tied": [(0.9, 1), (0.5, 0), (0.5, 1), (0.2, 0), (0.1, 1)],
    "no churn": [(0.1, 0), (0.05, 0)],
    "one row": [(0.7, 1)],
}


def make_scored_df(spark, examples):
    rows = [
        (model, client_id, SNAPSHOT_DAY, *pair)
        for model, score_label_pairs in examples.items()
        for client_id, pair in enumerate(score_label_pairs)
    ]
    schema = "model string, client_id int, snapshot_date date, score double, target_churn_60d int"
    return create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="module")
def stored_scores(data_dir):
    return run_sql(load_sql("scores_by_model"), data_dir).to_pandas()


def test_approx_monthly_auc_within_tolerance(spark, data_dir, stored_scores):
    monthly_groups = stored_scores.groupby(["model", "snapshot_date"])
    estimates = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == monthly_groups.ngroups
    for row in estimates:
        month_pdf = monthly_groups.get_group((row.model, row.snapshot_date))
        assert (row.rows, row.churners) == (len(month_pdf), month_pdf.y.sum())
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(month_pdf.y, month_pdf.score), abs=0.002
        )


def test_calibration_minimizes_regularized_log_loss(spark, data_dir, stored_scores):
    clipped_scores = stored_scores.score.clip(0.001, 0.999)
    scores_pdf = stored_scores.assign(
        log_odds=np.log(clipped_scores / (1 - clipped_scores)), one=1.0
    )
    fits = evaluation.score_calibration(spark, data_dir).collect()
    assert [fit.model for fit in fits] == ["champion", "challenger"]
    for fit in fits:
        model_pdf = scores_pdf[scores_pdf.model == fit.model]
        valid_pdf, test_pdf = (
            model_pdf[model_pdf["split"] == "valid"],
            model_pdf[model_pdf["split"] == "test"],
        )
        weights = np.array([fit.intercept, fit.slope])
        design_matrix = valid_pdf[["one", "log_odds"]].to_numpy()
        assert (
            np.abs(
                brute_force.logistic_gradient(
                    design_matrix, valid_pdf.y.values, weights
                )
            ).max()
            < 1e-5
        )
        calibrated_log_odds = fit.intercept + fit.slope * test_pdf.log_odds
        losses = [
            (np.logaddexp(0, z) - test_pdf.y * z).mean()
            for z in (test_pdf.log_odds, calibrated_log_odds)
        ]
        assert [fit.test_log_loss_before, fit.test_log_loss_after] == pytest.approx(
            losses
        )
        assert fit.valid_rows == len(valid_pdf)
